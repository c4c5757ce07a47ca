"""Pack many small fixed-width records into a few rows for efficient shuffling.

Spark's per-row overhead would exceed the record size, so each task packs its records into one binary blob per bucket.
Blobs are byte-transposed (all first bytes, then all second bytes, and so on) so that unused high bytes compress well
during the shuffle.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from basketflow.llm.arrays import mark_run_starts
from basketflow.session import get_shuffle_partitions


def to_byte_matrix(records: np.ndarray) -> np.ndarray:
    """Convert fixed-width records to a byte matrix with one row per record."""
    return (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.dtype.itemsize)
    )


def from_byte_matrix(matrix: np.ndarray, dtype: np.dtype | str) -> np.ndarray:
    """Convert a byte matrix back to records of ``dtype``. Inverse of ``to_byte_matrix``."""
    return np.ascontiguousarray(matrix).reshape(-1).view(dtype)


def pack_rows(matrix: np.ndarray) -> bytes:
    """Serialize a byte matrix to a single blob in column-major order."""
    return np.ascontiguousarray(matrix.T).tobytes()


def unpack_rows(
    blobs: Iterable[pa.Scalar], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize blobs, returning their concatenated rows and the row count of each blob."""
    matrices = [
        np.frombuffer(blob.as_buffer(), np.uint8).reshape(width, -1).T for blob in blobs
    ]
    row_counts = np.array([len(matrix) for matrix in matrices], np.int64)
    rows = np.empty((row_counts.sum(), width), np.uint8)
    return (np.concatenate(matrices, out=rows) if matrices else rows), row_counts


def bucket_order(buckets: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by bucket, which is the order ``pack_by_bucket`` uses."""
    return np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )


def pack_by_bucket(
    matrix: np.ndarray, buckets: np.ndarray
) -> tuple[list[int], list[bytes]]:
    """Return the non-empty bucket IDs in ascending order and the packed blob for each."""
    order = bucket_order(buckets)
    starts = np.flatnonzero(mark_run_starts(buckets[order]))
    blobs = [
        pack_rows(matrix.take(order[start:end], axis=0))
        for start, end in pairwise([*starts, len(order)])
    ]
    return buckets[order[starts]].tolist(), blobs


def group_by_bucket(df: DataFrame, bucket_column: str, n_buckets: int) -> GroupedData:
    """Group by bucket ID (from 0 to roughly ``n_buckets``), distributing the buckets evenly across partitions."""
    return df.repartitionById(
        max(1, min(n_buckets, get_shuffle_partitions(df.sparkSession))), bucket_column
    ).groupBy(bucket_column)
