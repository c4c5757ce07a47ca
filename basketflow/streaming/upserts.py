"""Tables that are incrementally derived from a source table, batch by batch.

Batch n of a downstream table holds the changes caused by batch n of its source. If a run is interrupted between two
writes, the downstream table catches up from the stored batches, so every update can be safely interrupted and retried.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from basketflow.operators.ordering import top_n_per_group
from basketflow.operators.skew import HotKeys, join_dimension
from basketflow.session import (
    fits_broadcast,
    estimate_partition_count,
    get_shuffle_partitions,
)
from basketflow.sources.batch_table import BatchTable

MAX_IDS = 100_000
MAX_RANGES = 256
MAX_WIDE_RANGES = 8


def catch_up(
    follower: BatchTable,
    source: BatchTable,
    derive: Callable[[int], DataFrame],
    gathered: bool = False,
) -> None:
    """Append ``derive(n)`` for each batch n that is in ``source`` but not yet in ``follower``."""
    for batch_id in range(follower.next_batch(), source.next_batch()):
        follower.append(derive(batch_id), gathered)


def filter_by_batch_keys(
    stored: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the stored rows whose key occurs in ``batch_df``. This is a plain scan if the keys can be broadcast."""
    return join_dimension(
        stored, batch_df.select(*keys).distinct(), keys, "left_semi", hot_keys
    )


class IdRanges:
    """Range predicates covering a batch's ids, used for data skipping on tables clustered by that id.

    No ranges are built for a batch with more than ``MAX_IDS`` ids, and small tables are not filtered.

    Evaluating hundreds of ranges costs far more per row than reading the row. Such a predicate is used only if each id
    has its own range, so that few pages remain to be evaluated. Other batches use a few wide ranges.

    Set ``use_filters`` to false to avoid computing ranges for tables with little left to skip.

    Pass a materialized table with one row per id as ``unique_ids_df``, if available, to read the ids from it instead of
    from the batch.
    """

    def __init__(
        self,
        batch_df: DataFrame,
        column: str,
        use_filters: bool = True,
        unique_ids_df: DataFrame | None = None,
    ):
        self.batch = batch_df
        self.column = column
        self.filters = use_filters
        self.one_per_id = unique_ids_df

    @cached_property
    def _ids(self) -> list[int]:
        return sorted(row[0] for row in self._distinct.dropna().take(MAX_IDS + 1))

    def _condition(self, clustered: bool) -> str:
        ids = self._ids
        if not 0 < len(ids) <= MAX_IDS:
            return "true" if ids else "false"
        max_ranges = (
            MAX_RANGES if clustered and len(ids) <= MAX_RANGES else MAX_WIDE_RANGES
        )
        split_indices = nlargest(
            max_ranges - 1, range(1, len(ids)), key=lambda i: ids[i] - ids[i - 1]
        )
        ranges = (
            (ids[start], ids[end - 1])
            for start, end in pairwise([0, *sorted(split_indices), len(ids)])
        )
        return " OR ".join(
            f"({self.column} >= {low} AND {self.column} <= {high})"
            for low, high in ranges
        )

    def narrow(
        self, stored: DataFrame, *extra_columns: str, clustered: bool = True
    ) -> DataFrame:
        """Prefilter by the batch's id ranges and its bounds on ``extra_columns``. Non-matching rows may remain."""
        if not self.filters or fits_broadcast(stored):
            return stored
        for column in extra_columns:
            stored = stored.filter(
                col(column).between(
                    *self.batch.agg(F.min(column), F.max(column)).first()
                )
            )
        return stored.filter(self._condition(clustered))

    @cached_property
    def _distinct(self) -> DataFrame:
        if self.one_per_id is not None:
            return self.one_per_id.select(self.column)
        return self.batch.select(self.column).distinct()

    def place(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Repartition by id to match ``gather``. A shuffle join always uses the session's shuffle partition count."""
        target_partitions = (
            num_partitions
            if fits_broadcast(self._distinct)
            else get_shuffle_partitions(df.sparkSession)
        )
        return df.repartition(target_partitions, self.column)

    def gather(
        self, stored: DataFrame, num_partitions: int, clustered: bool = True
    ) -> DataFrame:
        """Fetch the stored rows for the batch's ids in one shuffle that later per-id steps reuse. Assumes no hot keys."""
        ids = self._distinct
        candidates = self.narrow(stored, clustered=clustered)
        if fits_broadcast(ids):
            return self.place(
                candidates.join(broadcast(ids), self.column, "left_semi"),
                num_partitions,
            )
        # Use an inner join: Spark would push a semi join below the repartition and shuffle twice.
        return self.place(candidates, num_partitions).join(
            self.place(ids, num_partitions).hint("shuffle_hash"), self.column
        )


class UpsertTable:
    """A merge-on-read table. Upserts append changed rows, and the row with the highest ``batch`` per key is current."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        clustered: bool = False,
    ):
        self.keys = keys
        self.versions = BatchTable(
            spark, path, f"{schema}, batch int", self.newest, keys if clustered else ()
        )

    def newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version for each key."""
        return top_n_per_group(versions, self.keys, [desc("batch")], 1).drop("rank")

    def current(self) -> DataFrame:
        """Return the current state of the table, with one row per key."""
        versions = self.versions.read()
        return self.newest(
            versions.repartition(estimate_partition_count(versions), *self.keys)
        )

    def follow(
        self,
        source: BatchTable,
        compute_changes: Callable[[int], DataFrame],
        gathered: bool = False,
    ) -> None:
        """Upsert ``compute_changes(n)`` for each new batch n of ``source``."""
        catch_up(
            self.versions,
            source,
            lambda batch_id: compute_changes(batch_id).withColumn(
                "batch", lit(batch_id)
            ),
            gathered,
        )
