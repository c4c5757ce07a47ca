"""Distributed suffix sorting with the DC3 (difference cover) algorithm (Kärkkäinen, Sanders and Burkhardt, 2006).

1. Sort the triples at positions 1 and 2 modulo 3, and use each triple's rank as its lexicographic name.
2. Recursively sort the reduced string of names, which is two thirds as long, to rank the sampled suffixes.
3. Merge in the remaining suffixes. A common shift of at most two moves any two suffixes into the sample, so they can be
   compared using a few symbols and one sample rank.

Suffixes are compared up to a given depth, and those with equal prefixes share a rank. The number of recursion levels is
therefore logarithmic in the depth, regardless of repeat length. Comparisons are exact and do not rely on hashes.

The input is a table of blocks, each a string of fixed-width symbols in which an all-zero symbol terminates each text.
Every sort is a sample sort across all blocks: a block deduplicates its keys, range-partitions them into buckets, and
receives one result per distinct key. This limits skew: even a key covering a third of the corpus costs only one record
per block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketflow.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    get_run_lengths,
    mark_run_starts,
)
from basketflow.llm.packing import (
    to_byte_matrix,
    from_byte_matrix,
    bucket_order,
    group_by_bucket,
    pack_rows,
    pack_by_bucket,
    unpack_rows,
)
from basketflow.llm.steps import materialize_step
from basketflow.session import get_shuffle_partitions

# Up to this depth, a full prefix is barely larger than a merge record, so prefixes are sorted directly.
MAX_DIRECT_SORT_DEPTH = 10
LOCAL_RANK_BYTES = 4
SAMPLES_PER_BUCKET = 64
BUCKETS_PER_PARTITION = 16

# ``route`` is the destination bucket. Each block also emits two metadata rows, marked by negative ``part`` values,
# which pass through the shuffle and are used to reassemble its results.
MESSAGES_SCHEMA = "block int, part int, route int, cell binary"
SLOTS_NOTE, BUCKETS_NOTE = -2, -1

# Maps each shift to the two residues that it moves into the sample.
DIFFERENCE_COVER = {0: (1, 2), 1: (0, 1), 2: (2, 0)}
# Maps each residue to the two shifts that move it into the sample.
SHIFTS = np.array([(1, 2), (0, 1), (2, 0)])

Block = dict[str, pa.Scalar]
OriginsFn = Callable[[Block, np.ndarray], np.ndarray]
BucketResultFn = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def _read_symbols(block: Block, width: int, column: str = "symbols") -> np.ndarray:
    return np.frombuffer(block[column].as_buffer(), np.uint8).reshape(-1, width)


@dataclass(frozen=True)
class BlockTable:
    """A table of (block, symbols) with block ids below roughly ``count`` and about ``length`` symbols in total.

    Each symbol is ``width`` bytes, and only the terminator ends in a zero byte. ``read`` returns a block's symbols
    as a byte matrix of that width. Sorts use one bucket per ``bucket_symbols`` symbols.
    """

    rows: DataFrame
    count: int
    length: int
    width: int = 1
    bucket_symbols: int = 600_000
    read: Callable[[Block, int], np.ndarray] = _read_symbols

    @property
    def buckets(self) -> int:
        """The number of range buckets. The shuffle partition count caps this, and hence the splitter sample size."""
        max_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(
            self.rows.sparkSession
        )
        return max(1, min(max_buckets, math.ceil(self.length / self.bucket_symbols)))

    @property
    def rank_width(self) -> int:
        """The size in bytes of an encoded rank: the bucket id followed by the rank within the bucket."""
        return math.ceil((self.buckets - 1).bit_length() / 8) + LOCAL_RANK_BYTES


def _to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    return from_byte_matrix(matrix, f"S{matrix.shape[1]}")


def _sliding_windows(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a view of each window of ``length`` symbols as a single value."""
    width = symbols.shape[1]
    return np.ndarray(
        max(0, len(symbols) - length + 1),
        f"V{length * width}",
        symbols,
        strides=(width,),
    )


def _concat_byte_columns(*columns: np.ndarray) -> np.ndarray:
    records = np.empty(
        len(columns[0]),
        [(f"f{index}", column.dtype) for index, column in enumerate(columns)],
    )
    for name, column in zip(records.dtype.names, columns):
        records[name] = column
    return to_byte_matrix(records)


def full_window_positions(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all windows of ``depth`` symbols that fit within a text."""
    ends = np.flatnonzero(symbols[:, -1] == 0)
    starts = np.append(0, ends + 1)[:-1]
    return concat_ranges(starts, np.maximum(0, ends - starts - depth + 1))


def to_sample_indices(positions: np.ndarray, length: int) -> np.ndarray:
    """Map sampled positions to indices in the reduced string, where residue 1 precedes residue 2."""
    quotients = positions // 3
    return quotients + (positions - 3 * quotients - 1) * (length // 3 + 1)


def sort_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a byte matrix's rows, and a mask of sorted rows that differ from the previous row.

    Sorts on the first eight non-constant columns packed into an integer, comparing full rows only to break ties.
    """
    prefixes = np.zeros(len(keys), np.uint64)
    strings = _to_byte_strings(keys)
    for column in islice(
        (
            column
            for column in map(np.ascontiguousarray, keys.T)
            if (column != column[:1]).any()
        ),
        8,
    ):
        prefixes <<= 8
        prefixes |= column
    order = np.argsort(prefixes)
    is_new_prefix = mark_run_starts(prefixes[order])
    is_new_key = mark_run_starts(strings.take(order))
    run_ids = np.cumsum(is_new_prefix)
    needs_tiebreak = np.zeros(len(keys) + 1, bool)
    needs_tiebreak[run_ids[is_new_key & ~is_new_prefix]] = True
    tied = np.flatnonzero(needs_tiebreak[run_ids])
    order[tied] = order[tied[np.argsort(strings.take(order[tied]), kind="stable")]]
    is_new_key[tied] = mark_run_starts(strings.take(order[tied]))
    return order, is_new_key


@dataclass(frozen=True)
class TupleOrder:
    """Orders all suffixes, or only the sampled ones, by directly comparing their first ``depth`` symbols."""

    width: int
    depth: int
    sampled: bool = False

    @property
    def record_bytes(self) -> int:
        """The size in bytes of one suffix's sort record."""
        return self.depth * self.width

    def positions(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the positions to sort, their indices in the output, and the output length."""
        positions = full_window_positions(symbols, self.depth)
        if not self.sampled:
            return positions, positions, len(symbols)
        positions = positions[np.flatnonzero(positions // 3 * 3 != positions)]
        return (
            positions,
            to_sample_indices(positions, len(symbols)),
            2 * (len(symbols) // 3 + 1),
        )

    def records(
        self, block: Block, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Build a byte matrix with a self-contained sort record for each suffix in ``positions``."""
        return to_byte_matrix(_sliding_windows(symbols, self.depth)[positions])

    def comparisons(
        self, records: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (record indices, leader count, sort keys) for each group of records comparable by one sort key.

        Leaders are listed first. Each pair of records is compared in exactly one group where at least one is a leader.
        """
        yield np.arange(len(records)), len(records), records

    def ranks(self, records: np.ndarray) -> np.ndarray:
        """Rank each record by the number of smaller records. Adjacent records with equal prefixes share a rank."""
        ranks = np.zeros(len(records), np.int64)
        for indices, num_leaders, keys in self.comparisons(records):
            order, is_new_key = sort_rows(keys)
            is_leader = order < num_leaders
            run_starts = np.repeat(
                np.flatnonzero(is_new_key), get_run_lengths(is_new_key)
            )
            ranks[indices[order]] += np.where(
                is_leader, run_starts, sizes_to_offsets(is_leader)[run_starts]
            )
        return ranks

    def buckets(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each record's bucket id, which is the number of splitters smaller than it."""
        buckets = np.zeros(len(records), np.int64)
        for (indices, num_leaders, keys), (_, num_leader_bounds, bounds) in zip(
            *map(self.comparisons, (records, splitters))
        ):
            record_keys = _to_byte_strings(keys)
            bound_keys = _to_byte_strings(bounds)
            buckets[indices[:num_leaders]] += np.searchsorted(
                np.sort(bound_keys), record_keys[:num_leaders]
            )
            buckets[indices[num_leaders:]] += np.searchsorted(
                np.sort(bound_keys[:num_leader_bounds]), record_keys[num_leaders:]
            )
        return buckets


@dataclass(frozen=True)
class MergeOrder(TupleOrder):
    """Orders suffixes by up to two leading symbols, a sampled suffix's rank, and the remaining tail symbols.

    Blocks must include the ``ranks`` of their reduced string, at ``rank_width`` bytes per rank.
    """

    rank_width: int = 0

    @property
    def tail(self) -> int:
        """The number of prefix symbols not covered by a sample rank."""
        return self.depth - 3 * sample_depth(self.depth)

    @property
    def record_bytes(self) -> int:
        return 1 + (2 + self.tail) * self.width + 2 * self.rank_width

    def records(
        self, block: Block, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = _sliding_windows(_read_symbols(block, self.rank_width, "ranks"), 1)
        residues = positions % 3
        sample_ranks = [
            ranks[to_sample_indices(positions + shifts[residues], len(symbols))]
            for shifts in SHIFTS.T
        ]
        head = _sliding_windows(symbols, 2)[positions]
        tail = _sliding_windows(symbols, self.tail)[positions + self.depth - self.tail]
        return _concat_byte_columns(
            residues.astype(np.uint8), *sample_ranks, head, tail
        )

    def comparisons(
        self, records: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        indices = [np.flatnonzero(records[:, 0] == residue) for residue in range(3)]
        field_offsets = np.cumsum([1, self.rank_width, self.rank_width, 2 * self.width])
        _, leader_ranks, follower_ranks, heads, tails = zip(
            *(np.hsplit(records.take(rows, 0), field_offsets) for rows in indices)
        )
        for shift, (leader, follower) in DIFFERENCE_COVER.items():
            keys = [
                np.hstack(
                    [
                        heads[residue][:, : shift * self.width],
                        rank,
                        tails[residue][:, shift * self.width :],
                    ]
                )
                for residue, rank in (
                    (leader, leader_ranks[leader]),
                    (follower, follower_ranks[follower]),
                )
            ]
            yield np.concatenate([indices[leader], indices[follower]]), len(
                indices[leader]
            ), np.vstack(keys)


def sample_depth(depth: int) -> int:
    """Return the sort depth for the reduced string, so that a shifted rank never extends past ``depth`` symbols."""
    return (depth - 2) // 3


def sample_period(depth: int) -> int:
    """Return the alignment period: copies of a text a multiple of this apart in a block share keys at every level."""
    return (
        1 if depth <= MAX_DIRECT_SORT_DEPTH else 3 * sample_period(sample_depth(depth))
    )


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Iterate over batch rows as dicts of Arrow scalars, without copying the values."""
    return (
        dict(zip(batch.schema.names, values))
        for batch in batches
        for values in zip(*batch.columns)
    )


def _distinct(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-occurrence index of each distinct record, and the dictionary code of every record."""
    values = pa.Array.from_buffers(
        pa.binary(records.shape[1]), len(records), [None, pa.py_buffer(records)]
    )
    codes = pc.dictionary_encode(values).indices.to_numpy()
    return np.flatnonzero(mark_run_starts(np.maximum.accumulate(codes))), codes


def _choose_splitters(blocks: BlockTable, order: TupleOrder) -> np.ndarray:
    """Sample boundary records that split the sort order into roughly equal ranges, at most one per bucket."""
    num_buckets, read = blocks.buckets, blocks.read
    sample_rate = min(1.0, num_buckets * SAMPLES_PER_BUCKET / max(1, blocks.length))

    def sample_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            symbols = read(block, order.width)
            rng = np.random.default_rng(block["block"].as_py())
            positions = order.positions(symbols)[0]
            sampled_positions = rng.choice(
                positions, rng.binomial(len(positions), sample_rate)
            )
            yield pa.record_batch(
                {"cell": [pack_rows(order.records(block, symbols, sampled_positions))]}
            )

    samples_df = blocks.rows.mapInArrow(sample_records, "cell binary").filter(
        F.length("cell") > 0
    )
    records = unpack_rows(
        samples_df.toArrow()["cell"] if num_buckets > 1 else [], order.record_bytes
    )[0]
    return records[
        np.argsort(order.ranks(records))[
            np.arange(1, num_buckets)[: len(records)] * len(records) // num_buckets
        ]
    ]


@dataclass(frozen=True)
class SampleSort:
    """A three-phase sample sort: partition records into buckets, sort each bucket, and reassemble results by block.

    ``answer`` maps a bucket id and its records' ranks and origins to result rows of ``answer_bytes`` bytes. If
    ``origins`` is set, only the first occurrence of each record within a block receives a result.
    """

    read: Callable[[Block, int], np.ndarray]
    order: TupleOrder
    splitters: np.ndarray
    answer: BucketResultFn
    answer_bytes: int
    origins: OriginsFn | None = None
    origin_bytes: int = 0

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deduplicate each block's records and route them to their buckets."""
        for block in iter_blocks(batches):
            symbols = self.read(block, self.order.width)
            positions, output_indices, output_length = self.order.positions(symbols)
            records = self.order.records(block, symbols, positions)
            first_indices, codes = _distinct(records)
            records, slots = records.take(first_indices, 0), np.zeros(
                output_length, np.int32
            )
            buckets = self.order.buckets(records, self.splitters)
            if self.origins:
                records = np.hstack(
                    [records, self.origins(block, positions[first_indices])]
                )
                output_indices = output_indices[first_indices]
                codes = codes[first_indices]
            slots[output_indices] = codes + 1
            block_id, (bucket_ids, payloads) = block["block"].as_py(), pack_by_bucket(
                records, buckets
            )
            metadata = [
                pack_rows(to_byte_matrix(values.astype(np.int32)))
                for values in (np.diff(slots, prepend=0), buckets)
            ]
            yield pa.record_batch(
                {
                    "block": pa.array([block_id] * (2 + len(bucket_ids)), pa.int32()),
                    "part": pa.array(
                        [SLOTS_NOTE, BUCKETS_NOTE, *bucket_ids], pa.int32()
                    ),
                    "route": pa.array(
                        [block_id % (len(self.splitters) + 1)] * 2 + bucket_ids,
                        pa.int32(),
                    ),
                    "cell": metadata + payloads,
                }
            )

    def reply(self, messages: pa.Table) -> pa.Table:
        """Sort one bucket and return the results for each request, passing metadata rows through unchanged."""
        metadata = messages.filter(pc.less(messages["part"], 0))
        requests = messages.filter(pc.greater(messages["part"], -1))
        if not len(requests):
            return metadata
        rows, sizes = unpack_rows(
            requests["cell"], self.order.record_bytes + self.origin_bytes
        )
        records, origins = np.hsplit(rows, [self.order.record_bytes])
        results = self.answer(
            requests["part"][0].as_py(),
            self.order.ranks(np.ascontiguousarray(records)),
            origins,
        )
        payloads = pa.array(
            [
                pack_rows(chunk)
                for chunk in np.split(results, sizes_to_offsets(sizes)[1:-1])
            ]
        )
        return pa.concat_tables(
            [metadata, requests.drop_columns("cell").append_column("cell", payloads)]
        )

    def assemble(self, messages: pa.Table) -> bytes:
        """Reassemble one block's results in output order, zero-filling positions that have no result."""
        payloads = messages.sort_by("part")["cell"]
        slot_deltas, buckets = (
            from_byte_matrix(unpack_rows(payloads[i : i + 1], 4)[0], np.int32)
            for i in (0, 1)
        )
        results = np.zeros(len(buckets) + 1, f"V{self.answer_bytes}")
        results[1:][bucket_order(buckets)] = from_byte_matrix(
            unpack_rows(payloads[2:], self.answer_bytes)[0], results.dtype
        )
        return results.take(np.cumsum(slot_deltas)).tobytes()

    def run(self, blocks: BlockTable, target_df: DataFrame, column: str) -> DataFrame:
        """Sort ``blocks`` and add each block's results to its row in ``target_df`` as ``column``."""

        def append_results(messages: pa.Table, row: pa.Table) -> pa.Table:
            return row.append_column(column, pa.array([self.assemble(messages)]))

        buckets = group_by_bucket(
            blocks.rows.mapInArrow(self.ask, MESSAGES_SCHEMA),
            "route",
            len(self.splitters) + 1,
        )
        results_df = buckets.applyInArrow(
            lambda messages: self.reply(messages), MESSAGES_SCHEMA
        )
        cogrouped = group_by_bucket(results_df, "block", blocks.count).cogroup(
            group_by_bucket(target_df, "block", blocks.count)
        )
        return cogrouped.applyInArrow(
            append_results, StructType(list(target_df.schema)).add(column, "binary")
        )


def _encode_ranks(
    width: int, bucket: int, ranks: np.ndarray, _origins: np.ndarray
) -> np.ndarray:
    """Encode (bucket id, local rank) to sort like a global rank. Values are odd, so none looks like the terminator."""
    encoded = (bucket << 8 * LOCAL_RANK_BYTES) + 2 * ranks + 1
    return to_byte_matrix(encoded.astype(">u8"))[:, -width:]


def _is_earliest(_bucket: int, ranks: np.ndarray, origins: np.ndarray) -> np.ndarray:
    """Return 1 for the record with the smallest origin in each run of equal prefixes, and 0 for the rest."""
    is_earliest = np.ones(len(ranks), np.uint8)
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    order = tied[
        sort_rows(
            np.hstack([to_byte_matrix(ranks[tied].astype(">u4")), origins[tied]])
        )[0]
    ]
    is_earliest[order] = mark_run_starts(ranks[order])
    return is_earliest[:, None]


def _build_rank_sort(blocks: BlockTable, order: TupleOrder) -> SampleSort:
    encode_ranks = partial(_encode_ranks, blocks.rank_width)
    return SampleSort(
        blocks.read,
        order,
        _choose_splitters(blocks, order),
        encode_ranks,
        blocks.rank_width,
    )


def _build_reduced_strings(sample: BlockTable) -> BlockTable:
    """Replace each sampled triple with its lexicographic name. Triples no wider than a rank are used as is."""
    order = TupleOrder(sample.width, 3, sampled=True)
    read = sample.read

    def read_triples(block: Block, width: int) -> np.ndarray:
        symbols = read(block, order.width)
        padded = np.pad(symbols, ((0, 5), (0, 0)))
        length = 3 * (len(symbols) // 3 + 1)
        sampled = np.concatenate(
            [padded[residue : residue + length] for residue in (1, 2)]
        )
        triples = sampled.reshape(-1, width)
        triples[np.flatnonzero(sampled[:, -1] == 0) // 3] = 0
        return triples

    def rank_triples() -> DataFrame:
        return _build_rank_sort(sample, order).run(
            sample, sample.rows.select("block"), "symbols"
        )

    if order.record_bytes <= LOCAL_RANK_BYTES:
        return replace(sample, width=order.record_bytes, read=read_triples)
    reduced_df = materialize_step(sample.rows.sparkSession, "names", rank_triples)
    return replace(sample, rows=reduced_df, width=sample.rank_width, read=_read_symbols)


def _build_suffix_order(
    blocks: BlockTable, depth: int
) -> tuple[BlockTable, TupleOrder]:
    """Return the blocks, with sample ``ranks`` added if needed, and the ordering that compares all their suffixes."""
    if depth <= MAX_DIRECT_SORT_DEPTH:
        return blocks, TupleOrder(blocks.width, depth)
    sample = replace(blocks, length=blocks.length * 2 // 3)

    def sort_sample() -> DataFrame:
        return with_suffix_ranks(
            _build_reduced_strings(sample), sample_depth(depth), blocks.rows
        )

    ranked_df = materialize_step(blocks.rows.sparkSession, "ranks", sort_sample)
    return replace(blocks, rows=ranked_df), MergeOrder(
        blocks.width, depth, rank_width=sample.rank_width
    )


def with_suffix_ranks(
    blocks: BlockTable, depth: int, target_df: DataFrame
) -> DataFrame:
    """Add ``ranks``, an inverse suffix array with gaps, to ``target_df``, which must have one row per block.

    Each position gets a ``rank_width``-byte rank that sorts like its next ``depth`` symbols, or zeros if fewer remain.
    """
    prepared, order = _build_suffix_order(blocks, depth)
    return _build_rank_sort(prepared, order).run(prepared, target_df, "ranks")


def with_first_occurrences(
    blocks: BlockTable, depth: int, origins: OriginsFn, origin_bytes: int
) -> DataFrame:
    """Add a ``first`` column with one byte per position: 1 at the first occurrence of each ``depth``-symbol window.

    ``origins`` maps a block's positions to byte keys that decide which occurrence is earliest. The keys must be
    ascending within a block.
    """

    def mark_first_occurrences() -> DataFrame:
        prepared, order = _build_suffix_order(blocks, depth)
        sort = SampleSort(
            blocks.read,
            order,
            _choose_splitters(prepared, order),
            _is_earliest,
            1,
            origins,
            origin_bytes,
        )
        return sort.run(prepared, blocks.rows, "first")

    return materialize_step(
        blocks.rows.sparkSession, "first-occurrences", mark_first_occurrences
    )
