"""Exact substring deduplication: remove every passage that occurs earlier in the corpus (Lee et al., 2022).

Suffix sorting costs many times the size of the text, so only candidate text is sorted. Identical documents are
deduplicated first, and a prefilter reduces the rest to segments that contain no unique anchor. The prefilter may yield
false positives but never false negatives. Sorting the suffixes of these segments makes identical passages adjacent.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zip_with,
)

from basketflow.llm.arrays import (
    ODD_MULTIPLIER,
    flatten_lists,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    get_run_lengths,
    mark_run_starts,
)
from basketflow.llm.identity import (
    deduplicate_by_id,
    semi_join_ids,
    with_canonical_id,
    anti_join_ids,
)
from basketflow.llm.packing import to_byte_matrix
from basketflow.llm.shared_hashes import find_duplicate_hash_positions
from basketflow.llm.steps import stored
from basketflow.llm.suffix_sort import (
    Block,
    BlockTable,
    iter_blocks,
    full_window_positions,
    sample_period,
    with_first_occurrences,
)
from basketflow.llm.texts import LOW_BYTE_MASKS, HashLists, Texts, iter_text_slices
from basketflow.session import get_shuffle_partitions
from basketflow.sources.scratch import materialize

ORIGIN_DTYPE = np.dtype([("doc_id", ">u8"), ("offset", ">u4")])
SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint"
TEXT_BLOCKS_SCHEMA = "block int, symbols binary, places array<bigint>, doc_ids array<bigint>, starts array<bigint>"

# UTF-8 never uses the byte 255, so adding 1 to every byte frees 0 for use as a terminator.
BYTE_TO_SYMBOL = bytes([*range(1, 256), 0])


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding repeated passages of at least ``min_bytes``.

    The other settings affect only performance: text is sorted in blocks of about ``block_bytes``, and into buckets of
    about ``bucket_symbols`` suffixes.
    """

    min_bytes: int = 100
    block_bytes: int = 2**19
    bucket_symbols: int = 600_000

    @property
    def seed_bytes(self) -> int:
        """The length of the short substrings whose hashes are used to select anchors."""
        return min(8, max(1, self.min_bytes // 4))

    @property
    def anchor_bytes(self) -> int:
        """The maximum anchor length that guarantees every passage contains an anchor."""
        return (self.min_bytes + self.seed_bytes) // 2

    def anchors(self, texts: Texts) -> tuple[np.ndarray, HashLists]:
        """Return the positions and hashes of the closed syncmers (Edgar, 2021).

        A closed syncmer is a substring whose minimum seed hash is at either end. Selection depends only on the
        substring itself, so an anchor within a repeated passage is also repeated.
        """
        byte_windows = texts.eights()
        mixed_seeds = byte_windows & LOW_BYTE_MASKS[self.seed_bytes]
        mixed_seeds *= ODD_MULTIPLIER
        seed_hashes = mixed_seeds.view(np.uint32)[1::2].copy()
        last_offset = self.anchor_bytes - self.seed_bytes
        window_min = seed_hashes
        window_size = 1
        while window_size <= last_offset:
            step = min(window_size, last_offset + 1 - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        positions = np.flatnonzero(
            (window_min == seed_hashes[: len(window_min)])
            | (window_min == seed_hashes[last_offset:])
        )
        text_ends = texts.offsets[np.searchsorted(texts.offsets, positions, "right")]
        positions = positions[positions + self.anchor_bytes <= text_ends]
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            hashes = mix64(
                hashes
                + (
                    byte_windows[positions + offset]
                    & LOW_BYTE_MASKS[min(8, self.anchor_bytes - offset)]
                )
            )
        return positions, HashLists(
            hashes, np.diff(np.searchsorted(positions, texts.offsets))
        )


def _split_segments(
    search: RepeatSearchConfig,
    texts: Texts,
    doc_ids: np.ndarray,
    shared_anchors: pa.Array,
) -> pa.RecordBatch:
    """Return the segments between unique anchors, each with its minimum-hash anchor.

    Long segments are split into overlapping chunks.
    """
    (positions, anchors), (shared_indices, shared_counts) = search.anchors(
        texts
    ), flatten_lists(shared_anchors)
    unique_positions = np.delete(
        positions,
        shared_indices + np.repeat(sizes_to_offsets(anchors.sizes)[:-1], shared_counts),
    )
    starts = np.sort(np.concatenate([texts.offsets[:-1], unique_positions + 1]))
    ends = np.sort(
        np.concatenate([unique_positions + search.anchor_bytes - 1, texts.offsets[1:]])
    )

    stride = max(1, search.block_bytes // 8)
    chunk_counts = -(-np.maximum(0, ends - starts - search.min_bytes + 1) // stride)
    starts = np.repeat(starts, chunk_counts) + concat_ranges(0, chunk_counts) * stride
    ends = np.minimum(
        np.repeat(ends, chunk_counts), starts + stride + search.min_bytes - 1
    )

    first_indices = np.searchsorted(positions, starts)
    counts = (
        np.searchsorted(positions, ends - search.anchor_bytes, "right") - first_indices
    )
    indices = concat_ranges(first_indices, counts)
    min_indices = indices[
        np.lexsort((anchors.hashes[indices], sizes_to_parent_indices(counts)))[
            sizes_to_offsets(counts)[:-1]
        ]
    ]
    doc_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_indices],
            "start": starts - texts.offsets[doc_indices],
            "content": pa.array(
                [texts.content[start:end] for start, end in zip(starts, ends)],
                pa.binary(),
            ),
            "anchor": anchors.hashes[min_indices].view(np.int64),
            "anchor_offset": positions[min_indices] - starts,
        }
    )


@stored
def _copies(docs: DataFrame) -> DataFrame:
    """Return each document's size and the id of the first document with the same text."""
    fingerprint_cols = octet_length("text").cast("bigint").alias("bytes"), unhex(
        sha2("text", 256)
    ).alias("digest")
    return with_canonical_id(
        materialize(docs.select("doc_id", *fingerprint_cols), "digests")
    )


@stored
def _shared_anchors(
    docs: DataFrame, total_bytes: int, search: RepeatSearchConfig
) -> DataFrame:
    expected_anchors = 2 * total_bytes // (search.anchor_bytes - search.seed_bytes + 1)
    duplicate_positions = find_duplicate_hash_positions(
        docs, lambda texts: search.anchors(texts)[1], expected_anchors
    )
    return duplicate_positions.groupBy("doc_id").agg(
        collect_list("place").alias("shared")
    )


@stored
def _stretches(
    docs: DataFrame, total_bytes: int, search: RepeatSearchConfig
) -> DataFrame:
    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch
            for texts in iter_text_slices(batch["text"]):
                batch_slice = remaining[: len(texts)]
                remaining = remaining[len(texts) :]
                yield _split_segments(
                    search,
                    texts,
                    batch_slice["doc_id"].to_numpy(),
                    batch_slice["shared"],
                )

    shared_anchors = _shared_anchors(docs, total_bytes, search)
    candidates = semi_join_ids(docs, shared_anchors).join(shared_anchors, "doc_id")
    return candidates.mapInArrow(
        extract_segments,
        "doc_id bigint, start bigint, content binary, anchor bigint, anchor_offset bigint",
    )


def _build_text_block(
    block_id: int, stretches: list[tuple], period: int
) -> pa.RecordBatch:
    """Concatenate segments in corpus order, padding to align each minimum-hash anchor to a multiple of ``period``."""
    doc_ids, starts, contents, anchor_offsets = zip(*sorted(stretches))
    symbols, segment_offsets = bytearray(), []
    for content, anchor_offset in zip(contents, anchor_offsets):
        symbols += bytes(-(len(symbols) + anchor_offset) % period)
        segment_offsets.append(len(symbols))
        symbols += content.translate(BYTE_TO_SYMBOL) + b"\0"
    columns = {
        "symbols": [bytes(symbols)],
        "places": [segment_offsets],
        "doc_ids": [doc_ids],
        "starts": [starts],
    }
    return pa.record_batch({"block": pa.array([block_id], pa.int32())} | columns)


@stored
def _text_blocks(
    stretches: DataFrame, count: int, search: RepeatSearchConfig
) -> DataFrame:
    """Pack segments into about ``count`` blocks, clustered by minimum-hash anchor so each block has few distinct keys.

    Each task increments its block ids by the session's maximum partition count, which keeps ids unique across tasks.
    """
    max_partitions = get_shuffle_partitions(stretches.sparkSession)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId()
        buffer = []
        buffered_bytes = 0
        period = sample_period(search.min_bytes)
        for segment in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            buffer.append(segment)
            buffered_bytes += len(segment[2])
            if buffered_bytes >= search.block_bytes:
                yield _build_text_block(block_id, buffer, period)
                block_id = block_id + max_partitions
                buffer = []
                buffered_bytes = 0
        if buffer:
            yield _build_text_block(block_id, buffer, period)

    sort_keys = "anchor", "doc_id", "start"
    partitioned = stretches.repartitionByRange(
        min(count, max_partitions), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return partitioned.select("doc_id", "start", "content", "anchor_offset").mapInArrow(
        pack_blocks, TEXT_BLOCKS_SCHEMA
    )


def _locate_positions(
    block: Block, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map positions in a block to document ids and offsets within those documents."""
    segment_offsets, doc_ids, starts = (
        block[name].values.to_numpy() for name in ("places", "doc_ids", "starts")
    )
    segment_indices = np.searchsorted(segment_offsets, positions, "right") - 1
    return (
        doc_ids[segment_indices],
        starts[segment_indices] + positions - segment_offsets[segment_indices],
    )


def _encode_origins(block: Block, positions: np.ndarray) -> np.ndarray:
    doc_ids, offsets = _locate_positions(block, positions)
    origins = np.empty(len(positions), ORIGIN_DTYPE)
    origins["doc_id"], origins["offset"] = (
        doc_ids.view(np.uint64) ^ np.uint64(2**63),
        offsets,
    )
    return to_byte_matrix(origins)


def _iter_repeated_spans(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        positions = full_window_positions(
            np.frombuffer(block["symbols"].as_buffer(), np.uint8)[:, None], min_bytes
        )
        repeat_positions = positions[
            np.frombuffer(block["first"].as_buffer(), np.uint8)[positions] == 0
        ]
        is_run_start = mark_run_starts(
            repeat_positions - np.arange(len(repeat_positions))
        )
        doc_ids, starts = _locate_positions(block, repeat_positions[is_run_start])
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "end": starts + get_run_lengths(is_run_start) - 1 + min_bytes,
            }
        )


@stored
def _distinct_stretches(stretches: DataFrame) -> DataFrame:
    dedup_keys = "anchor", "anchor_offset", "content"
    return (
        stretches.groupBy(*dedup_keys)
        .agg(F.min(struct("doc_id", "start")).alias("at"))
        .select("at.*", *dedup_keys)
    )


def _find_segment_repeats(
    stretches: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    """Return spans of repeated text, which may overlap.

    Only the first occurrence of each segment is suffix-sorted. Its duplicates are returned directly as spans.
    """
    spark = stretches.sparkSession
    distinct_segments = _distinct_stretches(stretches)
    spans = stretches.select(
        "doc_id", "start", (col("start") + length("content")).alias("end")
    )
    duplicate_spans = spans.join(distinct_segments, ["doc_id", "start"], "left_anti")

    total_bytes = distinct_segments.agg(F.sum(length("content"))).first()[0] or 0
    num_blocks = total_bytes // search.block_bytes + 1
    blocks_df = _text_blocks(distinct_segments, num_blocks, search)
    block_table = BlockTable(
        blocks_df, num_blocks, total_bytes, bucket_symbols=search.bucket_symbols
    )
    marked = with_first_occurrences(
        block_table, search.min_bytes, _encode_origins, ORIGIN_DTYPE.itemsize
    )
    return marked.mapInArrow(
        partial(_iter_repeated_spans, search.min_bytes), SPANS_SCHEMA
    ).unionByName(duplicate_spans)


@stored
def _repeated_spans(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    long_docs = docs.filter(octet_length("text") >= search.min_bytes)
    doc_info = _copies(long_docs)
    duplicates = doc_info.filter(col("doc_id") != col("original"))
    segments = _stretches(
        anti_join_ids(long_docs, duplicates),
        doc_info.agg(F.sum("bytes")).first()[0] or 0,
        search,
    )
    spans = _find_segment_repeats(segments, search).union(
        duplicates.select("doc_id", lit(0), "bytes")
    )

    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked_spans = spans.withColumn(
        "opening", when(col("start") <= prev_max_end, None).otherwise(col("start"))
    )
    span_groups = marked_spans.withColumn(
        "start", F.max("opening").over(doc_window)
    ).groupBy("doc_id", "start")
    merged_by_doc = span_groups.agg(F.max("end").alias("end")).groupBy("doc_id")
    return merged_by_doc.agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(content))
    retained_parts = zip_with(
        starts,
        ends,
        lambda start, end: content.substr(start + 1, end - start).cast("string"),
    )
    return array_join(retained_parts, "").cast("binary")


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove repeated passages from the documents.

    Returns one row per document: ``doc_id``, ``n_bytes``, the removed ``spans`` as ascending (start, end) offsets, and
    the remaining bytes in ``kept``.

    A byte is removed if it lies in a ``min_bytes`` window of the UTF-8 text that also occurs earlier: in a document
    with a smaller id, or at a smaller offset in the same document, overlaps included. Passages never cross document
    boundaries and are matched against the original input. A span boundary may split a multibyte character, so ``kept``
    is binary. Null text is treated as empty. Rows with a null id are dropped, and for duplicate ids the
    lexicographically greatest text is used.
    """
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"))
    spans = _repeated_spans(unique_docs, search)
    content = coalesce("text", lit("")).cast("binary")
    n_bytes = length(content).cast("bigint").alias("n_bytes")
    affected = semi_join_ids(unique_docs, spans).join(spans, "doc_id")
    unchanged = anti_join_ids(unique_docs, spans).select(
        "doc_id", n_bytes, array(), content
    )
    return affected.select(
        "doc_id", n_bytes, "spans", _remove_spans(content, col("spans")).alias("kept")
    ).union(unchanged)
