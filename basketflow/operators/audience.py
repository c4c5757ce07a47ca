"""Approximate aggregates over a very large history, using fixed-size sketches that merge map-side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    to_date,
    trunc,
    when,
    xxhash64,
)

from basketflow.functions.metrics import sum_money
from basketflow.operators.dimensions import (
    SEGMENT_COLUMNS,
    filter_lines_with_customer,
    with_product_columns,
)
from basketflow.operators.skew import join_dimension

# 2 ** 14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 1000
PERCENTILES = (10, 25, 50, 75, 90, 99)


def estimate_audience_counts(
    lines: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Count lines and approximate distinct buyers and invoices by month, store country and category, with rollups.

    HyperLogLog sketches are built once at the finest grain and merged for the three rollup levels.
    """
    group_cols = ["month_start", "country", "category"]
    distinct_keys = {"buyers": "customer_id", "invoices": "invoice_id"}
    dated_lines = lines.filter(isnotnull("ts")).withColumn(
        "month_start", trunc(to_date("ts"), "month")
    )
    enriched_lines = join_dimension(
        with_product_columns(dated_lines, products, "category"),
        stores.select("store_id", "country"),
        "store_id",
    )
    # Hash the ids first because the sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(when(isnotnull(key), xxhash64(key)), SKETCH_BITS).alias(name)
        for name, key in distinct_keys.items()
    ]
    level = lit(["category", "country", "month", "all"])[bit_count(grouping_id())]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in distinct_keys
    ]
    return (
        enriched_lines.groupBy(group_cols)
        .agg(count("*").alias("line_count"), *sketches)
        .rollup(group_cols)
        .agg(level.alias("level"), F.sum("line_count").alias("line_count"), *estimates)
        .select("level", *group_cols, "line_count", *distinct_keys)
    )


def estimate_spending_quantiles(
    lines: DataFrame, customers: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of buyers' total spending per country and age group, with a rank error of at most 0.1%."""
    totals = (
        filter_lines_with_customer(lines)
        .groupBy("customer_id")
        .agg(sum_money("line_total").alias("spending"))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    buyers = totals.join(customers, "customer_id", "left")
    quantiles = buyers.groupBy(SEGMENT_COLUMNS).agg(
        count("*").alias("customers"),
        percentile_approx("spending", probabilities, QUANTILE_ACCURACY).alias(
            "spending"
        ),
    )
    percentile_cols = inline(arrays_zip(lit(list(percentiles)), "spending")).alias(
        "percentile", "spending"
    )
    return quantiles.select(*SEGMENT_COLUMNS, "customers", percentile_cols).select(
        *SEGMENT_COLUMNS, "percentile", "customers", "spending"
    )
