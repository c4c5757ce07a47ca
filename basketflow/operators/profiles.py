"""Customer profiles: spending, purchase frequency and preferences.

A profile is built from two aggregates, purchase totals and preference counts. Both can be merged across batches of
lines, which lets the live tables update a profile incrementally without re-aggregating the customer's history.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    extract,
    isnotnull,
    lit,
    stack,
    struct,
    when,
)

from basketflow.functions.metrics import sum_money, safe_divide, sum_or_zero
from basketflow.functions.text import MISSING_TEXT
from basketflow.operators.dimensions import (
    DEMOGRAPHIC_COLUMNS,
    KIND_COLUMNS,
    LINE_COLUMNS,
    LineKeys,
    filter_lines_with_customer,
    with_product_columns,
)
from basketflow.operators.ordering import top_n_per_group
from basketflow.operators.skew import aggregate_per_key


class FavoriteSpec(NamedTuple):
    """A profile column that lists the most frequent values of one attribute of a customer's lines."""

    column: str
    attribute: str
    length: int
    when_unknown: str | None


FAVORITE_SPECS = (
    FavoriteSpec("favorite_category", "category", 1, None),
    FavoriteSpec("top_subcategories", "sub_category", 3, ""),
    FavoriteSpec("favorite_colors", "color", 3, MISSING_TEXT),
    FavoriteSpec("favorite_sizes", "size", 2, MISSING_TEXT),
)
TOTAL_COLUMNS = [
    "total_orders",
    "total_items",
    "total_spending",
    "first_purchase",
    "last_purchase",
    "line_items",
]
PROFILE_COLUMNS = [
    "customer_id",
    *TOTAL_COLUMNS,
    "avg_order_value",
    "purchase_frequency_days",
    *(spec.column for spec in FAVORITE_SPECS),
    *DEMOGRAPHIC_COLUMNS,
]


def _line_agg_exprs() -> list[Column]:
    return [
        sum_or_zero("quantity").alias("total_items"),
        sum_money("line_total").alias("total_spending"),
        F.min("ts").alias("first_purchase"),
        F.max("ts").alias("last_purchase"),
        count("product_id").alias("line_items"),
    ]


def _totals_rollup_exprs() -> list[Column]:
    return [
        *(
            F.sum(column).alias(column)
            for column in ("total_orders", "total_items", "line_items")
        ),
        sum_money("total_spending").alias("total_spending"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    ]


def purchase_totals(lines: DataFrame) -> DataFrame:
    """Aggregate each customer's orders, items, spending, first and last purchase and ``line_count``, including returns."""
    order_count = count_distinct("invoice_id").alias("total_orders")
    return lines.groupBy("customer_id").agg(
        order_count, *_line_agg_exprs(), count("*").alias("line_count")
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per customer. No invoice may be counted in more than one input row."""
    return totals.groupBy("customer_id").agg(
        *_totals_rollup_exprs(), F.sum("line_count").alias("line_count")
    )


def with_order_rates(totals: DataFrame) -> DataFrame:
    """Add the average order value and the elapsed days (full 24-hour periods) per order."""
    elapsed_days = extract(lit("DAY"), col("last_purchase") - col("first_purchase"))
    return totals.withColumns(
        {
            "avg_order_value": safe_divide("total_spending", "total_orders"),
            "purchase_frequency_days": coalesce(
                safe_divide(elapsed_days, "total_orders"), lit(0.0)
            ),
        }
    )


def taste_counts(described_lines: DataFrame) -> DataFrame:
    """Count ``lines`` per customer, ``attribute`` and non-null ``value`` for the attributes in ``FAVORITE_SPECS``."""
    stack_args = [
        arg
        for spec in FAVORITE_SPECS
        for arg in (lit(spec.attribute), col(spec.attribute))
    ]
    unpivoted = described_lines.select(
        "customer_id",
        stack(lit(len(FAVORITE_SPECS)), *stack_args).alias("attribute", "value"),
    )
    non_null = unpivoted.filter(col("value").isNotNull())
    return non_null.groupBy("customer_id", "attribute", "value").agg(
        count("*").alias("lines")
    )


def add_taste_counts(counts: DataFrame) -> DataFrame:
    """Sum the preference counts from multiple batches of lines."""
    return counts.groupBy("customer_id", "attribute", "value").agg(
        F.sum("lines").alias("lines")
    )


def compute_favorites(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """List each customer's favorites by descending line count, breaking ties in code point order.

    An attribute with no values yields null. Any ``extra_aggs`` are computed over the top values of all attributes.
    """
    max_length = max(spec.length for spec in FAVORITE_SPECS)
    top_values = top_n_per_group(
        counts, ["customer_id", "attribute"], [desc("lines"), "value"], max_length
    )

    def concat_top_values(spec: FavoriteSpec) -> Column:
        ranked_values = [
            expr(
                f"max(value) FILTER (WHERE rank = {rank} AND attribute = '{spec.attribute}')"
            )
            for rank in range(1, spec.length + 1)
        ]
        return when(
            ranked_values[0].isNotNull(), concat_ws(", ", *ranked_values)
        ).alias(spec.column)

    return top_values.groupBy("customer_id").agg(
        *map(concat_top_values, FAVORITE_SPECS), *extra_aggs
    )


def _summarize_customers(described_lines: DataFrame) -> DataFrame:
    """Compute totals and favorites in one aggregation chain, treating the invoice as an extra attribute that holds the measures."""
    measures = struct("quantity", "line_total", "ts", "product_id")
    null_measures = lit(None)
    stack_args = [
        arg
        for spec in FAVORITE_SPECS
        for arg in (lit(spec.attribute), col(spec.attribute), null_measures)
    ]
    stacked = stack(
        lit(len(FAVORITE_SPECS) + 1),
        lit("invoice"),
        "invoice_id",
        measures,
        *stack_args,
    )
    unpivoted = described_lines.select(
        "customer_id", stacked.alias("attribute", "value", "amounts")
    )
    keys = ["customer_id", "attribute", "value"]
    is_invoice = col("attribute") == "invoice"
    filtered = unpivoted.filter(is_invoice | isnotnull("value")).select(
        *keys, "amounts.*"
    )
    per_value = filtered.groupBy(keys).agg(
        count("*").alias("lines"), *_line_agg_exprs()
    )
    order_count = (is_invoice & isnotnull("value")).cast("int")
    partial_totals = per_value.withColumns(
        {"total_orders": order_count, "value": when(~is_invoice, col("value"))}
    )
    return compute_favorites(
        partial_totals.groupBy(keys).agg(
            F.sum("lines").alias("lines"), *_totals_rollup_exprs()
        ),
        *_totals_rollup_exprs(),
    )


def assemble_profiles(summaries: DataFrame, people: DataFrame) -> DataFrame:
    """Enrich each customer's row of totals and favorites with order rates and demographics."""
    joined = with_order_rates(summaries).join(people, "customer_id", "left")
    return joined.withColumns(
        {
            spec.column: coalesce(spec.column, lit(spec.when_unknown))
            for spec in FAVORITE_SPECS
        }
    )


def build_customer_profiles(
    lines: DataFrame,
    products: DataFrame,
    people: DataFrame,
    hot: LineKeys | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build one profile per customer in ``lines``, with demographics from ``people``.

    Pass precomputed ``purchase_totals`` as ``totals``, if available, to avoid shuffling invoices, timestamps and amounts.
    """
    hot = hot or LineKeys.of(lines)
    enriched_lines = with_product_columns(
        filter_lines_with_customer(lines).select(LINE_COLUMNS),
        products,
        *KIND_COLUMNS,
        "color",
        hot=hot.products,
    )
    if totals is None:
        summaries = aggregate_per_key(
            enriched_lines, hot.customers, _summarize_customers
        )
    else:
        favorites = aggregate_per_key(
            enriched_lines,
            hot.customers,
            lambda rows: compute_favorites(taste_counts(rows)),
        )
        summaries = totals.join(favorites, "customer_id", "left")
    return assemble_profiles(summaries, people).select(PROFILE_COLUMNS)
