"""Best sellers by segment and by season, and the cold-start recommendations built from them."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_union,
    asc,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    flatten,
    isnotnull,
    lit,
    month,
    posexplode,
    struct,
)

from basketflow.functions.metrics import safe_divide
from basketflow.operators.dimensions import (
    KIND_COLUMNS,
    SEGMENT_COLUMNS,
    get_product_kinds,
)
from basketflow.operators.ordering import collect_in_order, top_n_per_group
from basketflow.operators.sequences import LIST_LENGTH, get_lookback_cutoff
from basketflow.operators.skew import HotKeys, join_dimension
from basketflow.sources.scratch import materialize, materialize_concurrently


def best_seller_order() -> list[Column]:
    """Return the sort order shared by all best-seller lists."""
    return [desc("line_count"), asc("product_id")]


def count_lines_per_segment(
    lines: DataFrame, people: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Compute each product's ``line_count`` by customer country and age group. Both are null for unknown customers."""
    segments = people.select("customer_id", *SEGMENT_COLUMNS)
    segmented_lines = join_dimension(
        lines.select("customer_id", "product_id"), segments, "customer_id", hot=hot
    )
    return segmented_lines.groupBy(*SEGMENT_COLUMNS, "product_id").agg(
        count("*").alias("line_count")
    )


def build_pick_struct(level: str, line_count: Column) -> Column:
    """Build a recommendation entry from the row's product, its source level and its line count at that level."""
    return struct(
        "product_id",
        lit(level).alias("level"),
        line_count.cast("bigint").alias("line_count"),
    )


def take_distinct_picks(picks: Column, limit: int = LIST_LENGTH) -> Column:
    """Deduplicate ``picks`` by product, keeping first occurrences, and return the first ``limit`` entries."""
    deduplicated = F.filter(
        picks,
        lambda entry, idx: array_position(picks.product_id, entry.product_id)
        == idx + 1,
    )
    return F.slice(deduplicated, 1, limit)


def explode_picks(recommendations: DataFrame) -> DataFrame:
    """Explode ``picks`` into one row per customer and entry, with a 1-based ``rank``."""
    entries = recommendations.select(
        "customer_id", posexplode("picks").alias("place", "entry")
    )
    return entries.select("customer_id", (col("place") + 1).alias("rank"), "entry.*")


class BestSellers(NamedTuple):
    """The five best sellers at each level, as arrays: per segment, per country, and a single global row.

    Five are enough to fill any list, because deduplication cannot drop more entries from a level than are already selected.
    """

    by_segment: DataFrame
    by_country: DataFrame
    overall: DataFrame


def _aggregate_top_picks(
    sales: DataFrame, keys: Sequence[str], level: str
) -> DataFrame:
    counts = sales.groupBy(*keys, "product_id").agg(
        F.sum("line_count").alias("line_count")
    )
    order = best_seller_order()
    top_products = (
        top_n_per_group(counts, keys, order, LIST_LENGTH)
        if keys
        else counts.orderBy(*order).limit(LIST_LENGTH)
    )
    entries = collect_in_order(
        build_pick_struct(level, col("line_count")), -col("line_count"), "product_id"
    )
    return top_products.groupBy(*keys).agg(entries.alias(f"{level}_picks"))


def best_sellers(
    lines: DataFrame, products: DataFrame, people: DataFrame
) -> BestSellers:
    """Rank catalog products by line count. Lines are counted once, then rolled up to all three levels."""
    sales = materialize(
        count_lines_per_segment(lines, people).join(
            products, "product_id", "left_semi"
        ),
        "segment-sales",
    )
    keys_by_level = {"segment": SEGMENT_COLUMNS, "country": ["country"], "global": []}
    picks_by_level = {
        level: _aggregate_top_picks(sales, keys, level)
        for level, keys in keys_by_level.items()
    }
    return BestSellers(*materialize_concurrently(**picks_by_level))


def with_popular_picks(recipients: DataFrame, top_sellers: BestSellers) -> DataFrame:
    """Add ``picks``: each recipient's segment best sellers, backfilled from their country and then ``global_picks``."""
    joined = join_dimension(
        join_dimension(recipients, top_sellers.by_segment, SEGMENT_COLUMNS),
        top_sellers.by_country,
        "country",
    )
    return (
        joined.withColumn("global_picks", top_sellers.overall.scalar())
        .withColumn(
            "picks",
            flatten(
                array_compact(array("segment_picks", "country_picks", "global_picks"))
            ),
        )
        .withColumn("picks", take_distinct_picks(col("picks")))
        .drop("segment_picks", "country_picks")
    )


def recommend_cold_start(
    lines: DataFrame, products: DataFrame, people: DataFrame
) -> DataFrame:
    """Recommend five products to each customer with no purchases, based on their segment's best sellers."""
    recipients = people.join(
        lines.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return explode_picks(
        with_popular_picks(recipients, best_sellers(lines, products, people))
    )


def backtest_cold_start(
    lines: DataFrame, products: DataFrame, people: DataFrame, holdout_period: timedelta
) -> DataFrame:
    """Compute the hit rate of cold-start recommendations per country.

    Lists are built as of ``holdout_period`` ago and evaluated on customers whose first purchase came after that cutoff.
    """
    cutoff = get_lookback_cutoff(lines, holdout_period)
    train_lines = lines.filter(col("ts") <= cutoff)
    holdout_lines = lines.filter(col("ts") > cutoff)
    first_purchases = (
        lines.groupBy("customer_id")
        .agg(F.min("ts").alias("since"))
        .filter(col("since") > cutoff)
    )
    new_customers = people.join(first_purchases, "customer_id", "left_semi")
    holdout_purchases = holdout_lines.select(
        "customer_id", "product_id", lit(True).alias("bought")
    ).distinct()
    recommended_ids = col("picks.product_id")
    global_ids = col("global_picks.product_id")

    def has_hit(product_ids: Column) -> Column:
        return bool_or(col("bought") & array_contains(product_ids, col("product_id")))

    return (
        with_popular_picks(new_customers, best_sellers(train_lines, products, people))
        .withColumn(
            "product_id", explode_outer(array_union(recommended_ids, global_ids))
        )
        .join(holdout_purchases, ["customer_id", "product_id"], "left")
        .groupBy("customer_id", "country")
        .agg(
            has_hit(recommended_ids).alias("hit"),
            has_hit(global_ids).alias("global_hit"),
        )
        .groupBy("country")
        .agg(
            count("*").alias("newcomers"),
            count_if("hit").alias("hits"),
            count_if("global_hit").alias("global_hits"),
        )
        .withColumns(
            {
                "hit_rate": safe_divide("hits", "newcomers"),
                "global_hit_rate": safe_divide("global_hits", "newcomers"),
            }
        )
    )


def compute_seasonal_trends(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the line count, best seller and ``seasonal_index`` per product kind and month of the year.

    The index is the kind's share of that month's lines divided by its share of all lines, so above 1 means in season.
    """
    monthly_counts = (
        lines.filter(isnotnull("ts"))
        .groupBy("product_id", month("ts").alias("month_of_year"))
        .count()
    )
    best_seller = F.min(struct(-col("count"), "product_id")).product_id.alias(
        "top_product_id"
    )
    by_kind = monthly_counts.join(get_product_kinds(products), "product_id").groupBy(
        *KIND_COLUMNS, "month_of_year"
    )
    kind_month_sales = materialize(
        by_kind.agg(F.sum("count").alias("line_count"), best_seller), "kind-months"
    )
    monthly_totals = kind_month_sales.groupBy("month_of_year").agg(
        F.sum("line_count").alias("month_lines")
    )
    baseline_share = (
        F.sum("line_count").over(Window.partitionBy(KIND_COLUMNS))
        / kind_month_sales.agg(F.sum("line_count")).scalar()
    )
    seasonal_index = col("line_count") / col("month_lines") / baseline_share
    # Safe to broadcast: the monthly totals have at most twelve rows.
    return kind_month_sales.join(broadcast(monthly_totals), "month_of_year").select(
        *KIND_COLUMNS,
        "month_of_year",
        "line_count",
        seasonal_index.alias("seasonal_index"),
        "top_product_id",
    )
