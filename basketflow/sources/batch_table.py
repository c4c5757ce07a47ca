"""Append-only Parquet tables written in numbered batches, for jobs that must resume after an interruption."""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketflow.sources.filesystem import (
    exists,
    archive_existing,
    read_text,
    write_text,
)
from basketflow.sources.scratch import materialize, new_scratch_path, scratch_scope
from basketflow.sources.tables import read_folders

MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
COMPACT_EVERY = 16
CLUSTERED_PAGE_ROWS = 1000


def keep_all(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, so that compaction merges files without dropping any rows."""
    return rows


def _get_key_range(rows: DataFrame, key: str) -> tuple:
    return rows.agg(F.min(key), F.max(key)).first()


def _no_key_repeats(key: str, *parts: DataFrame) -> bool:
    keys = reduce(DataFrame.union, (df.select(key) for df in parts))
    return keys.groupBy(key).count().filter("count > 1").isEmpty()


class CheckedKeys(NamedTuple):
    """A batch's min and max key, and whether all of its keys are known to be new and unique."""

    span: tuple
    all_new: bool


@dataclass(frozen=True)
class BatchTable:
    """A single-writer table stored as ``batch-<n>`` subfolders, numbered consecutively from 0.

    A batch is committed once Spark writes its ``_SUCCESS`` marker, so readers never see a partial batch and an
    interrupted write can be retried. Committed batches are immutable.

    With ``compact``, every 16 batches are also compacted into one ``batches-<first>-<last>`` folder, every 16 of those
    into another, and so on. Readers prefer the largest folders, so they open few even after a long-running stream.

    With ``cluster_by``, each folder is sorted by those columns and written with small Parquet pages, so that a filter
    on the first column skips nearly all files and pages.
    """

    spark: SparkSession
    path: str
    schema: str
    compact: Callable[[DataFrame], DataFrame] | None = None
    cluster_by: Sequence[str] = ()

    def _folder(self, start: int, count: int = 1) -> str:
        return (
            f"{self.path}/batch-{start}"
            if count == 1
            else f"{self.path}/batches-{start}-{start + count - 1}"
        )

    def _is_finished(self, start: int, count: int = 1) -> bool:
        return exists(self.spark, f"{self._folder(start, count)}/_SUCCESS")

    def _store(self, rows: DataFrame, start: int, count: int = 1) -> None:
        archive_existing(self.spark, self._folder(start, count))
        writer = rows.write
        if self.cluster_by:
            sorted_rows = rows.sortWithinPartitions(*self.cluster_by)
            writer = sorted_rows.write.option(
                "parquet.page.row.count.limit", CLUSTERED_PAGE_ROWS
            )
        writer.option(MARK_SUCCESS, True).parquet(
            self._folder(start, count), compression="zstd"
        )

    def _write(self, rows: DataFrame, start: int, count: int = 1) -> None:
        if not self.cluster_by:
            self._store(rows, start, count)
            return
        # Materialize first: range partitioning scans its input once to sample the boundaries and again to shuffle.
        with scratch_scope(self.spark):
            self._store(
                materialize(rows, "unclustered").repartitionByRange(*self.cluster_by),
                start,
                count,
            )

    def _cover(self, start: int, end: int) -> Iterator[str]:
        while start < end:
            count = 1
            while start + count * COMPACT_EVERY <= end and self._is_finished(
                start, count * COMPACT_EVERY
            ):
                count *= COMPACT_EVERY
            yield self._folder(start, count)
            start += count

    def next_batch(self) -> int:
        """Return the next batch id, which equals the number of committed batches."""
        limit = 1
        while self._is_finished(limit - 1):
            limit *= 2
        return bisect_left(
            range(limit),
            True,
            lo=limit // 2,
            key=lambda batch_id: not self._is_finished(batch_id),
        )

    def read(self, start: int = 0, before: int | None = None) -> DataFrame:
        """Read the committed batches from ``start`` (inclusive) up to ``before`` (exclusive), if given."""
        end = self.next_batch() if before is None else before
        return read_folders(self.spark, self.schema, list(self._cover(start, end)))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self.read(batch_id, batch_id + 1)

    def _keys_near(
        self, rows: DataFrame, key: str, key_range: tuple | None
    ) -> DataFrame:
        existing_keys = self.read().select(key)
        if self.next_batch() == 0:
            return existing_keys
        return existing_keys.filter(
            col(key).between(*(key_range or _get_key_range(rows, key)))
        )

    def unseen(
        self,
        rows: DataFrame,
        key: str,
        repeats_are_rare: bool = False,
        checked: CheckedKeys | None = None,
    ) -> DataFrame:
        """Return the distinct ``rows`` whose ``key`` is not yet in the table.

        When keys are assigned in arrival order, their range prunes nearly all files using Parquet footer statistics.
        With ``repeats_are_rare``, the keys are checked first and full rows are shuffled only if there is a duplicate.
        If ``rows`` is a subset of a batch already passed to ``check_keys``, pass that result as ``checked``.
        """
        if checked and checked.all_new:
            return rows
        existing_keys = self._keys_near(rows, key, checked.span if checked else None)
        if repeats_are_rare and _no_key_repeats(key, rows, existing_keys):
            return rows
        return rows.distinct().join(existing_keys, key, "left_anti")

    def append(self, rows: DataFrame, gathered: bool = False) -> None:
        """Write the next batch. Set ``gathered`` to skip the shuffle for rows already partitioned by ``cluster_by``."""
        end, count = self.next_batch() + 1, COMPACT_EVERY
        (self._store if gathered else self._write)(rows, end - 1)
        while self.compact and end % count == 0:
            self._write(self.compact(self.read(end - count, end)), end - count, count)
            count *= COMPACT_EVERY


class TableSnapshot:
    """A scratch copy of a table's current batches with ``transform`` applied, read in place of those batches."""

    def __init__(self, table: BatchTable, transform: Callable[[DataFrame], DataFrame]):
        self.table = table
        self.batches = table.next_batch()
        self.folder = new_scratch_path(table.spark, "excerpt")
        transform(table.read(before=self.batches)).write.parquet(
            self.folder, compression="zstd"
        )

    def read(self, before: int) -> DataFrame:
        """Read the snapshot plus any batches appended since, up to ``before`` (exclusive)."""
        newer_folders = self.table._cover(self.batches, before)
        return read_folders(
            self.table.spark, self.table.schema, [self.folder, *newer_folders]
        )


def check_keys(
    rows: DataFrame,
    key: str,
    tables: Iterable[BatchTable],
    key_range: tuple | None = None,
) -> CheckedKeys:
    """Check for duplicate keys across a batch and all of its target ``tables``. Pass ``key_range`` if it is known."""
    key_range = key_range or _get_key_range(rows, key)
    return CheckedKeys(
        key_range,
        _no_key_repeats(
            key, rows, *(table._keys_near(rows, key, key_range) for table in tables)
        ),
    )


def register_run_settings(
    spark: SparkSession, folder: str, settings: Mapping[str, object]
) -> None:
    """Record the settings of a resumable run, or raise if the run was started with different settings."""
    path = f"{folder}/_settings.json"
    requested = json.dumps(settings, sort_keys=True)
    recorded = read_text(spark, path) if exists(spark, path) else ""
    if not recorded:
        write_text(spark, path, requested)
    elif recorded != requested:
        raise ValueError(
            f"{folder} holds a run with the settings {recorded}, not {requested}. Choose another folder."
        )
