"""Skew-aware joins and aggregations for tables dominated by a hot key, such as the walk-in account."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode_outer,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from basketflow.session import (
    estimate_size_bytes,
    fits_broadcast,
    estimate_partition_count,
    get_shuffle_partitions,
)
from basketflow.sources.scratch import materialize

HOT_KEY_SETTING = "spark.basketflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
SAMPLES_PER_HOT_KEY = 100
MIN_FILE_SPLIT_BYTES = 4 * 2**20
SALT_COLUMN = "_salt"

Transform = Callable[[DataFrame], DataFrame]


def _get_sampling_settings(rows: DataFrame) -> tuple[int, float]:
    """Return the row count threshold for hot keys and the sampling fraction needed to detect them."""
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    return threshold, min(1.0, SAMPLES_PER_HOT_KEY / threshold)


class HotKeys:
    """Detect and handle the keys of a table that would skew a shuffle.

    A key is hot if it has more than ``spark.basketflow.hotKeyRows`` rows and would fill over half of an average shuffle
    partition, so there are fewer than two per partition. Hot keys only determine which plan processes a row. Every row
    goes through exactly one plan and both give the same result, so it is safe to detect hot keys from a sample, which
    is taken lazily on first use.

    If the keys come from an expensive per-row transform, pass its input as ``rows`` and the transform as ``expand``.
    """

    def __init__(
        self, rows: DataFrame, *columns: str, expand: Transform = lambda rows: rows
    ):
        self.rows = rows
        self.columns = columns
        self.expand = expand
        self.partitions = get_shuffle_partitions(rows.sparkSession)

    @cached_property
    def hashes(self) -> list[int]:
        """The hashes of the hot keys."""
        threshold, fraction = _get_sampling_settings(self.rows)
        sampled_keys = self.expand(self.rows.sample(fraction, seed=0)).select(
            xxhash64(*self.columns).alias("key")
        )
        frequent_keys = (
            sampled_keys.rollup("key")
            .count()
            .filter(col("count") > threshold * fraction)
        )
        counts = dict(frequent_keys.orderBy(desc("count")).take(2 * self.partitions))
        half_partition_rows = counts.pop(None, 0) / self.partitions / 2
        return [key for key, count in counts.items() if count > half_partition_rows]

    @classmethod
    def with_maximum(
        cls, rows: DataFrame, value: Column, *columns: str
    ) -> tuple[object, list["HotKeys"]]:
        """Return the maximum of ``value`` and the hot keys of each of ``columns``, computed in a single pass."""
        (threshold, fraction), hot_keys_per_column = _get_sampling_settings(rows), [
            cls(rows, column) for column in columns
        ]
        keys = array(lit(None), *(xxhash64(column) for column in columns))
        sampled = rows.select(
            value.alias("value"), when(rand(0) < fraction, keys).alias("keys")
        )
        exploded = sampled.select(
            "value", posexplode_outer("keys").alias("place", "key")
        ).fillna({"place": 0})
        key_counts = exploded.groupBy("place", "key").agg(
            F.count("*").alias("rows"), F.max("value").alias("greatest")
        )
        frequent_keys = key_counts.filter(
            (col("place") == 0) | (col("rows") > threshold * fraction)
        )
        top_counts = frequent_keys.orderBy(desc("rows"), "place").take(
            1 + 2 * sum(hot.partitions for hot in hot_keys_per_column)
        )
        for column_index, hot in enumerate(hot_keys_per_column, start=1):
            column_counts = (row for row in top_counts if row.place == column_index)
            hot.hashes = [
                row.key
                for row in column_counts
                if row.rows > top_counts[0].rows * fraction / hot.partitions / 2
            ]
        return top_counts[0].greatest if top_counts else None, hot_keys_per_column

    @property
    def matches(self) -> Column:
        """A predicate that is true for rows with a hot key; never null."""
        return xxhash64(*self.columns).isin(self.hashes) if self.hashes else lit(False)

    def route(self, rows: DataFrame, regular: Transform, hot: Transform) -> DataFrame:
        """Apply separate transforms to regular-key and hot-key rows and union the results."""
        if not self.hashes:
            return regular(rows)
        return regular(rows.filter(~self.matches)).unionByName(
            hot(rows.filter(self.matches))
        )

    def separate(self, rows: DataFrame) -> list[tuple[DataFrame, "HotKeys"]]:
        """Split into regular-key rows and materialized hot-key rows, each paired with keys that use a single route.

        Use this for plans that ``route`` the same rows several times, where each call would otherwise scan the table
        twice.
        """
        if not self.hashes:
            return [(rows, self)]
        regular_rows = rows.filter(~self.matches)
        hot_rows = materialize(rows.filter(self.matches), "hot-rows")
        return [
            (regular_rows, SingleRouteKeys(self, is_hot=False)),
            (hot_rows, SingleRouteKeys(self, is_hot=True)),
        ]

    def gather(self, regular_rows: DataFrame) -> DataFrame:
        """Repartition regular-key rows by key, so that later operations on that key can reuse a single shuffle."""
        return regular_rows.repartition(
            estimate_partition_count(self.rows), *self.columns
        )

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Salt the fact side of a join using its first non-key id column, such as the line id, and its partition id.

        This spreads out even a hot key confined to one input partition, and keeps salts stable across task retries.
        """
        row_id = next(
            (
                name
                for name in facts.columns
                if name.endswith("_id") and name not in self.columns
            ),
            lit(0),
        )
        salt = pmod(
            xxhash64(row_id) % self.partitions + spark_partition_id(), self.partitions
        ).cast("int")
        return facts.withColumn(SALT_COLUMN, when(self.matches, salt).otherwise(0))

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Salt the dimension side of a join, replicating only hot-key rows."""
        max_salt = when(self.matches, self.partitions - 1).otherwise(0)
        return dimension.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))


class SingleRouteKeys(HotKeys):
    """A ``HotKeys`` variant for rows whose keys are known to be either all hot or all regular."""

    def __init__(self, parent: HotKeys, is_hot: bool):
        super().__init__(parent.rows, *parent.columns)
        self.hashes = parent.hashes if is_hot else []

    def route(self, rows: DataFrame, regular: Transform, hot: Transform) -> DataFrame:
        return hot(rows) if self.hashes else regular(rows)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one or a few rows per key.

    The dimension is broadcast if it passes the size check. Otherwise a shuffle join is used, with the hot keys of
    ``facts`` (including the null key) salted across all partitions. If ``facts`` is expensive to compute, pass the
    ``hot`` keys of its source table.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)
    hot = hot or HotKeys(facts, *keys)
    if not hot.hashes:
        return facts.join(dimension, keys, how)
    return (
        hot.scatter(facts)
        .join(hot.replicate(dimension), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def aggregate_per_key(rows: DataFrame, hot: HotKeys, aggregate: Transform) -> DataFrame:
    """Apply ``aggregate``, a chain of aggregations that all group by the key, minimizing shuffles while avoiding skew.

    Regular keys are shuffled once, and every step of the chain reuses that partitioning. Hot keys stay distributed
    and rely on map-side partial aggregation at each step.
    """
    return hot.route(
        rows, lambda regular_rows: aggregate(hot.gather(regular_rows)), aggregate
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 1000
) -> DataFrame:
    """Perform a many-to-many inner join on keys that have many rows on both sides.

    Each key's matches are split into tiles of about ``tile_rows`` by ``tile_rows``, which are distributed across all
    partitions. Both sides are read twice, so pass materialized tables.
    """

    def count_buckets(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy(*keys).agg(ceil(F.count("*") / tile_rows).alias(f"{axis}s"))

    grid = materialize(
        count_buckets(left, "_row").join(count_buckets(right, "_column"), list(keys)),
        "tiles",
    )
    tile_keys = [*keys, "_row", "_column"]
    num_partitions = max(
        estimate_partition_count(left), estimate_partition_count(right)
    )

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            join_dimension(df, grid, keys, "inner")
            .withColumn(
                hashed_axis, pmod(xxhash64(*df.columns), col(f"{hashed_axis}s"))
            )
            .withColumn(
                replicated_axis,
                explode(sequence(lit(0), col(f"{replicated_axis}s") - 1)),
            )
            .drop("_rows", "_columns")
            .repartition(num_partitions, *tile_keys)
        )

    joined = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row").hint("merge"), tile_keys
    )
    return joined.drop("_row", "_column")


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores if the table is too small for a split scan. Use before expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, key)
        if estimate_size_bytes(rows) < num_cores * MIN_FILE_SPLIT_BYTES
        else rows
    )
