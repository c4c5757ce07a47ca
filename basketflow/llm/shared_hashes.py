"""Find text-derived hashes that occur more than once in a corpus."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketflow.llm.arrays import (
    is_duplicated,
    mix64,
    concat_ranges,
    get_run_lengths,
    mark_run_starts,
)
from basketflow.llm.packing import (
    to_byte_matrix,
    from_byte_matrix,
    group_by_bucket,
    pack_by_bucket,
    unpack_rows,
)
from basketflow.llm.texts import HashLists, Texts, iter_text_slices

MAX_BUFFERED_ENTRIES = 500_000
ENTRY_DTYPE = np.dtype(
    [("hash", "<u8"), ("doc_id", "<i8"), ("place", "<i4"), ("settled", "?")]
)


def _entries(
    batches: Iterator[pa.RecordBatch], hash_fn: Callable[[Texts], HashLists]
) -> Iterator[np.ndarray]:
    """Yield one entry per hash occurrence, in arrays of about ``MAX_BUFFERED_ENTRIES``."""
    buffer = []
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for texts in iter_text_slices(batch["text"]):
            hash_lists = hash_fn(texts)
            entries = np.zeros(len(hash_lists.hashes), ENTRY_DTYPE)
            entries["hash"], entries["place"] = hash_lists.hashes, concat_ranges(
                0, hash_lists.sizes
            )
            entries["doc_id"], doc_ids = (
                np.repeat(doc_ids[: len(texts)], hash_lists.sizes),
                doc_ids[len(texts) :],
            )
            buffer.append(to_byte_matrix(entries))
            if sum(map(len, buffer)) >= MAX_BUFFERED_ENTRIES:
                yield from_byte_matrix(np.concatenate(buffer), ENTRY_DTYPE)
                buffer = []
    if buffer:
        yield from_byte_matrix(np.concatenate(buffer), ENTRY_DTYPE)


def find_duplicate_hash_positions(
    docs: DataFrame, hash_fn: Callable[[Texts], HashLists], expected_hashes: int
) -> DataFrame:
    """Return one row per occurrence of a duplicate hash: its ``doc_id`` and index (``place``) in that document's list.

    To avoid skew, a task sends only its first occurrence of a hash to that hash's bucket. The other occurrences are
    known duplicates (``settled``) and are spread across all buckets, so even a hash that appears in a third of the
    documents does not produce an oversized bucket.
    """
    num_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        expected_hashes // MAX_BUFFERED_ENTRIES,
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _entries(batches, hash_fn):
            hashes = entries["hash"].copy()
            order = np.argsort(hashes)
            is_run_start = mark_run_starts(hashes[order])
            run_lengths = get_run_lengths(is_run_start)
            repeat_indices = order[
                order
                != np.repeat(
                    np.minimum.reduceat(order, np.flatnonzero(is_run_start)),
                    run_lengths,
                )
            ]
            entries["settled"][order] = np.repeat(run_lengths > 1, run_lengths)
            hashes[repeat_indices] = mix64(entries["doc_id"][repeat_indices])
            entries["hash"][repeat_indices] = 0
            bucket_ids, payloads = pack_by_bucket(
                to_byte_matrix(entries), (hashes >> 16) % num_buckets
            )
            yield pa.record_batch(
                {
                    "bucket": pa.array(bucket_ids, pa.int32()),
                    "entries": pa.array(payloads, pa.binary()),
                }
            )

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        entries = from_byte_matrix(
            unpack_rows(bucket["entries"], ENTRY_DTYPE.itemsize)[0], ENTRY_DTYPE
        )
        duplicate_mask = entries["settled"] | is_duplicated(entries["hash"].copy())
        return pa.table(
            {
                "doc_id": entries["doc_id"][duplicate_mask],
                "place": entries["place"][duplicate_mask],
            }
        )

    # Sort for determinism, so that a retried task sends every entry to the same bucket as before.
    bucketed = (
        docs.select("doc_id", "text")
        .sortWithinPartitions("doc_id")
        .mapInArrow(assign_buckets, "bucket int, entries binary")
    )
    return group_by_bucket(bucketed, "bucket", num_buckets).applyInArrow(
        find_bucket_duplicates, "doc_id bigint, place int"
    )
