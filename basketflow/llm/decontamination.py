"""Benchmark decontamination: find short test items inside long documents.

The search follows LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016). MinHash estimates Jaccard similarity, a poor
proxy for containment unless both set sizes are known. Items are therefore partitioned by size. Each partition splits
documents into windows of its maximum item size and converts the containment threshold into a minimum number of matching
MinHash values. Candidates are then verified against all shingles of the document.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from basketflow.llm.arrays import (
    HashIndex,
    chunk_by_group,
    list_array,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    struct_array,
)
from basketflow.llm.identity import anti_join_ids
from basketflow.llm.texts import (
    NOT_ALPHANUMERIC,
    HashLists,
    Texts,
    Words,
    make_text_udf,
)
from basketflow.llm.workers import per_worker
from basketflow.sources.scratch import materialize

MIN_WINDOW_SIZE = 16
MIN_PERMUTATIONS = 64
# Target number of index hits or shingles to verify per chunk. One document can exceed it by at most the index size.
ENTRIES_PER_CHUNK = 200_000
MATCHES_SCHEMA = "array<struct<item_id: bigint, shared_shingles: bigint, item_shingles: bigint, containment: double>>"


@dataclass(frozen=True)
class ContainmentSearchConfig:
    """Match criteria and tuning parameters for the containment search.

    A document contains an item if it has at least ``threshold`` of the item's distinct shingles of ``shingle_words``
    words. Case (A-Z) and ASCII punctuation are ignored. The false negative probability is at most ``miss_probability``,
    regardless of where the shingles occur in the document. To bound the broadcast size, the benchmark is searched in
    blocks of at most ``block_items`` items and about ``block_characters`` characters. Each block requires one pass over
    the documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-7
    block_items: int = 30_000
    block_characters: int = 8_000_000

    def words(self, texts: Texts) -> Words:
        """Lowercase texts and split them into words. Used for both items and documents."""
        return texts.lower().split(NOT_ALPHANUMERIC)

    def agreement(self, item_size: int, window_size: int) -> float:
        """Return a lower bound on the probability that a contained item's MinHash value matches some window's."""
        return self.threshold * item_size / (item_size + window_size)


def min_matching_hashes(
    num_permutations: int, collision_prob: float, miss_probability: float
) -> int:
    """Return the highest required match count that keeps the lower binomial tail within ``miss_probability``."""
    min_matches = 0
    pmf = (1 - collision_prob) ** num_permutations
    cdf = pmf
    while (
        cdf <= miss_probability and min_matches < num_permutations * collision_prob / 2
    ):
        pmf *= (
            (num_permutations - min_matches)
            / (min_matches + 1)
            * collision_prob
            / (1 - collision_prob)
        )
        min_matches, cdf = min_matches + 1, cdf + pmf
    return max(1, min_matches)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """Return one LSH band key per MinHash value. ``signatures`` has a row per permutation and a column per set."""
    return mix64(
        signatures + (np.arange(len(signatures), dtype=np.uint64) << 32)[:, None]
    ).ravel()


@dataclass(frozen=True)
class SizePartition:
    """MinHash index of the items whose shingle count exceeds the previous partition's and is at most ``window``."""

    window: int
    items: np.ndarray
    bands: HashIndex
    votes: int

    def candidates(
        self, signatures: np.ndarray, window_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (document, item) pairs, given the window signatures and each document's window count.

        Pairs are yielded in chunks of documents, since a prompt shared by many items makes all of them candidates.
        """
        step = self.window // MIN_WINDOW_SIZE
        merged_counts = -(-window_counts // step)
        starts = (
            np.repeat(sizes_to_offsets(window_counts)[:-1], merged_counts)
            + concat_ranges(0, merged_counts) * step
        )
        merged_signatures = (
            np.minimum.reduceat(signatures, starts, axis=1) if step > 1 else signatures
        )
        keys = _band_keys(merged_signatures)
        hit_idx, hit_counts = self.bands.count(keys)
        hit_docs = sizes_to_parent_indices(merged_counts)[hit_idx % max(1, len(starts))]
        keys = keys[hit_idx]
        order = np.lexsort((keys, hit_docs))
        distinct_idx = order[mark_run_starts(hit_docs[order], keys[order])]
        for chunk in chunk_by_group(
            hit_docs[distinct_idx], hit_counts[distinct_idx], ENTRIES_PER_CHUNK
        ):
            query_idx, match_idx = self.bands.find(keys[distinct_idx[chunk]])
            pair_keys = hit_docs[distinct_idx[chunk]][query_idx] * len(
                self.items
            ) + match_idx % len(self.items)
            pairs, match_counts = np.unique(pair_keys, return_counts=True)
            doc_idx, local_item_idx = np.divmod(
                pairs[match_counts >= self.votes], len(self.items)
            )
            yield doc_idx, self.items[local_item_idx]


class BenchmarkIndex:
    """Containment search index for one block of benchmark items."""

    def __init__(
        self,
        item_ids: list[int | None],
        item_texts: list[str],
        config: ContainmentSearchConfig,
    ):
        self.search = config
        self.item_ids = pa.array(item_ids, pa.int64())
        words = config.words(Texts.of(pa.array(item_texts, pa.string())))
        self.sets = words.shingles(config.shingle_words).distinct()
        offsets = sizes_to_offsets(self.sets.sizes)
        is_short = words.counts < config.shingle_words
        self.short_items = []
        for length in np.unique(words.counts[is_short & (words.counts > 0)]).tolist():
            item_idx = np.flatnonzero(words.counts == length)
            self.short_items.append(
                (length, item_idx, HashIndex(self.sets.hashes[offsets[item_idx]]))
            )

        long_item_idx = np.flatnonzero(~is_short)
        sizes = self.sets.sizes[long_item_idx]
        window_sizes = np.maximum(
            MIN_WINDOW_SIZE, 2 ** np.ceil(np.log2(sizes)).astype(np.int64)
        )
        collision_probs = {
            int(size): config.agreement(sizes[window_sizes == size].min(), size)
            for size in np.unique(window_sizes)
        }

        required_permutations = math.log(config.miss_probability) / math.log1p(
            -min(collision_probs.values(), default=0.5)
        )
        num_permutations = max(MIN_PERMUTATIONS, math.ceil(required_permutations))
        self.multipliers = (
            mix64(np.arange(1, num_permutations + 1)).astype(np.uint32) | 1
        )
        hashes = self.sets.hashes[concat_ranges(offsets[long_item_idx], sizes)].astype(
            np.uint32
        )
        starts = sizes_to_offsets(sizes)[:-1]
        signatures = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in self.multipliers
            ]
        )
        self.partitions = [
            SizePartition(
                window_size,
                long_item_idx[window_sizes == window_size],
                HashIndex(_band_keys(signatures[:, window_sizes == window_size])),
                min_matching_hashes(
                    num_permutations, collision_prob, config.miss_probability
                ),
            )
            for window_size, collision_prob in collision_probs.items()
        ]

    def _window_signatures(self, shingles: HashLists) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of the minimum-size windows (one column each) and the window count per document."""
        window_counts = -(-shingles.sizes // MIN_WINDOW_SIZE)
        offsets = sizes_to_offsets(shingles.sizes)
        starts = (
            np.repeat(offsets[:-1], window_counts)
            + concat_ranges(0, window_counts) * MIN_WINDOW_SIZE
        )
        indices = np.minimum(
            starts + np.arange(MIN_WINDOW_SIZE)[:, None],
            np.repeat(offsets[1:] - 1, window_counts),
        )
        hashes = shingles.hashes.astype(np.uint32)[indices]
        return (
            np.stack(
                [(hashes * multiplier).min(axis=0) for multiplier in self.multipliers]
            ),
            window_counts,
        )

    def _shared_shingles(
        self, shingles: HashLists, doc_idx: np.ndarray, item_idx: np.ndarray
    ) -> np.ndarray:
        """For each (document, item) pair, return the exact number of the item's shingles that occur in the document."""
        candidate_docs = np.unique(doc_idx)
        doc_hashes = shingles.hashes[
            concat_ranges(
                sizes_to_offsets(shingles.sizes)[candidate_docs],
                shingles.sizes[candidate_docs],
            )
        ]
        doc_keys = doc_hashes + np.repeat(
            mix64(candidate_docs), shingles.sizes[candidate_docs]
        )
        pair_idx = sizes_to_parent_indices(self.sets.sizes[item_idx])
        item_hashes = self.sets.hashes[
            concat_ranges(
                sizes_to_offsets(self.sets.sizes)[item_idx], self.sets.sizes[item_idx]
            )
        ]
        return np.bincount(
            pair_idx[np.isin(item_hashes + mix64(doc_idx)[pair_idx], doc_keys)],
            minlength=len(item_idx),
        )

    def _contained(self, shingles: HashLists) -> Iterator[np.ndarray]:
        """Yield candidates that pass exact verification as three rows: document, item and shared shingle count."""
        signatures, window_counts = self._window_signatures(shingles)
        for partition in self.partitions:
            for doc_idx, item_idx in partition.candidates(signatures, window_counts):
                sizes = self.sets.sizes[item_idx]
                for chunk in chunk_by_group(doc_idx, sizes, ENTRIES_PER_CHUNK):
                    shared_counts = self._shared_shingles(
                        shingles, doc_idx[chunk], item_idx[chunk]
                    )
                    is_contained = shared_counts / sizes[chunk] >= self.search.threshold
                    yield np.stack([doc_idx[chunk], item_idx[chunk], shared_counts])[
                        :, is_contained
                    ]

    def _quoted(self, words: Words) -> Iterator[np.ndarray]:
        """Yield exact n-gram matches for items shorter than a shingle, in the same format as ``_contained``."""
        for length, item_idx, index in self.short_items:
            ngrams = words.shingles(length)
            hit_idx, _ = index.count(ngrams.hashes)
            hits = HashLists(
                ngrams.hashes[hit_idx],
                np.diff(np.searchsorted(hit_idx, sizes_to_offsets(ngrams.sizes))),
            ).distinct()
            query_idx, match_idx = index.find(hits.hashes)
            yield np.stack(
                [
                    sizes_to_parent_indices(hits.sizes)[query_idx],
                    item_idx[match_idx],
                    np.ones_like(match_idx),
                ]
            )

    def matches(self, texts: Texts) -> pa.Array:
        """Return the list of benchmark items contained in each text."""
        words = self.search.words(texts)
        shingles = words.shingles(self.search.shingle_words)
        all_matches = np.hstack(
            [
                np.empty((3, 0), np.int64),
                *self._contained(shingles),
                *self._quoted(words),
            ]
        )
        doc_idx, item_idx, shared_counts = all_matches[
            :, np.argsort(all_matches[0], kind="stable")
        ]
        sizes = self.sets.sizes[item_idx]
        match_structs = struct_array(
            item_id=self.item_ids.take(item_idx),
            shared_shingles=shared_counts,
            item_shingles=sizes,
            containment=shared_counts / sizes,
        )
        return list_array(match_structs, np.bincount(doc_idx, minlength=len(texts)))


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, config: ContainmentSearchConfig
) -> Iterator[tuple[list[int | None], list[str]]]:
    """Yield the ids and texts of the distinct items in size-bounded blocks. Always yields at least one block."""
    ids, texts, num_chars = [], [], 0
    for item_id, text in (
        benchmark_df.select("item_id", "text")
        .dropna(subset="text")
        .distinct()
        .toLocalIterator()
    ):
        if len(ids) >= config.block_items or num_chars >= config.block_characters:
            yield ids, texts
            ids, texts, num_chars = [], [], 0
        ids.append(item_id)
        texts.append(text)
        num_chars += len(text)
    yield ids, texts


def _search_block(
    docs_df: DataFrame, get_index: Callable[[], BenchmarkIndex]
) -> DataFrame:
    matches_udf = make_text_udf(
        lambda texts: get_index().matches(texts), MATCHES_SCHEMA
    )
    matches_df = docs_df.select("doc_id", matches_udf("text").alias("matches"))
    return materialize(matches_df.select("doc_id", inline("matches")), "matches")


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Return one row per document and contained item: doc_id, item_id, shared_shingles, item_shingles, containment.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns and is deduplicated on them. Null texts and texts
    without words never match. An item shorter than a shingle matches wherever its words appear consecutively. Ids are
    passed through unchanged, so they may be null, and duplicate documents produce duplicate matches. Document text is
    never shuffled.
    """
    match_dfs = []
    for ids, texts in _iter_benchmark_blocks(benchmark_df, config):
        with per_worker(
            docs_df.sparkSession,
            lambda *block: BenchmarkIndex(*block, config),
            ids,
            texts,
        ) as get_index:
            match_dfs.append(_search_block(docs_df, get_index))
    return reduce(DataFrame.unionByName, match_dfs)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, all rows that share their ids, and rows with a null id."""
    valid_df = docs_df.filter(col("doc_id").isNotNull())
    return anti_join_ids(
        valid_df,
        find_contamination(valid_df, benchmark_df, config).select("doc_id").distinct(),
    )
