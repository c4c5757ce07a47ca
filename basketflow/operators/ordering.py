"""Skew-aware ranking, row numbering and previous-value lookups that never sort a hot group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from basketflow.operators.skew import HotKeys
from basketflow.session import estimate_partition_count, get_shuffle_partitions
from basketflow.sources.scratch import materialize

SortOrder = Sequence[Column | str]

SLICE_KEY = ["_group", "_slice"]


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``rank``.

    Spark applies the limit on the map side too, so a hot group shuffles at most ``n`` rows from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= n)


def collect_in_order(value: Column | str, *order: Column | str) -> Column:
    """Collect ``value`` into an array sorted ascending by ``order``. Groups must already be limited to a few rows."""
    item = col(value) if isinstance(value, str) else value
    return sort_array(
        collect_list(struct(struct(*order).alias("order"), item.alias("item")))
    )["item"]


def _range_partition_groups(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, num_partitions: int
) -> DataFrame:
    """Range-partition groups into evenly sized consecutive slices; ``_place`` increments by one within a slice.

    Range boundaries are sampled from the data, so even rows with the same timestamp are split. The result is
    materialized because recomputing it could choose different boundaries. The slice count is at most the number of
    partitions plus the number of groups.
    """
    partitioned = rows.repartitionByRange(num_partitions, *keys, *order)
    indexed = partitioned.sortWithinPartitions(*keys, *order).withColumns(
        {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    return materialize(indexed, "slices").withColumn(
        "_group", struct(*keys) if keys else lit(0)
    )


def _preceding_rows_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _number_in_slices(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, num_partitions: int
) -> DataFrame:
    """Number the rows within each slice, then offset them by the row count of the group's preceding slices."""
    sliced = _range_partition_groups(rows, keys, order, num_partitions)
    slice_sizes = sliced.groupBy(SLICE_KEY).agg(
        count("*").alias("rows"), F.min("_place").alias("start")
    )
    preceding_count = coalesce(
        F.sum("rows").over(_preceding_rows_window(["_group"], ["_slice"])), lit(0)
    )
    offsets = slice_sizes.select(
        *SLICE_KEY,
        (preceding_count - col("start") + 1).alias("_shift"),
        F.sum("rows").over(Window.partitionBy("_group")).alias("group_size"),
    )
    position = (col("_place") + col("_shift")).alias("position")
    return sliced.join(broadcast(offsets), SLICE_KEY).select(
        *rows.columns, position, "group_size"
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, hot: HotKeys | None = None
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the ``group_size``. ``order`` must leave no ties.

    Regular groups use a window; hot groups are sorted across all partitions.
    """

    def number_with_window(regular_rows: DataFrame) -> DataFrame:
        ordered_window = Window.partitionBy(*keys).orderBy(*order)
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return regular_rows.withColumns(
            {
                "position": row_number().over(ordered_window).cast("bigint"),
                "group_size": count("*").over(unbounded_window),
            }
        )

    hot = hot or HotKeys(rows, *keys)
    return hot.route(
        rows,
        number_with_window,
        lambda hot_rows: _number_in_slices(hot_rows, keys, order, hot.partitions),
    )


def number_all_rows(
    rows: DataFrame, order: SortOrder, keys: Sequence[str] = ()
) -> DataFrame:
    """Number rows like ``number_rows``, for a whole table or a small, fixed number of groups that are all large."""
    return _number_in_slices(rows, keys, order, estimate_partition_count(rows))


def look_back(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value: Column
) -> DataFrame:
    """Add ``earlier``, the last non-null ``value`` in the group's preceding rows. Not suitable for hot groups."""
    return rows.withColumn(
        "earlier",
        last(value, ignorenulls=True).over(_preceding_rows_window(keys, order)),
    )


def look_back_in_slices(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value: Column
) -> DataFrame:
    """Apply ``look_back`` to hot groups per slice, falling back to the last non-null value of the preceding slices."""
    sliced = _range_partition_groups(
        rows, keys, order, get_shuffle_partitions(rows.sparkSession)
    )
    end_values = sliced.groupBy(SLICE_KEY).agg(
        max_by(value, when(value.isNotNull(), col("_place"))).alias("end")
    )
    start_values = look_back(end_values, ["_group"], ["_slice"], col("end")).select(
        *SLICE_KEY, col("earlier").alias("_start")
    )
    joined = look_back(sliced, SLICE_KEY, ["_place"], value).join(
        broadcast(start_values), SLICE_KEY
    )
    return joined.select(*rows.columns, coalesce("earlier", "_start").alias("earlier"))
