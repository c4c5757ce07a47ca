"""Last-touch attribution of clicks and purchases to impressions, and the resulting rate metrics."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from basketflow.functions.metrics import sum_money, safe_divide, sum_or_zero
from basketflow.operators.ordering import look_back, look_back_in_slices
from basketflow.operators.skew import HotKeys

ATTRIBUTION_WINDOW = timedelta(hours=24)
ATTRIBUTION_KEYS = ["customer_id", "product_id"]

# Maps each rate to its numerator column. The denominator is always the impression count.
RATE_NUMERATORS = {
    "click_through_rate": "clicked",
    "conversion_rate": "converted",
    "revenue_per_recommendation": "revenue",
}
OUTCOME_COLUMNS = ["impressions", *RATE_NUMERATORS.values()]


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Keep impressions, clicks and purchases with a non-null timestamp, customer and product."""
    has_required_fields = (
        isnotnull("ts") & isnotnull("customer_id") & isnotnull("product_id")
    )
    return events.filter(
        has_required_fields & col("kind").isin("impression", "click", "purchase")
    )


def attribute(
    events: DataFrame,
    window: timedelta = ATTRIBUTION_WINDOW,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per impression with its attributed ``click_count``, ``purchase_count`` and ``revenue``.

    A click or purchase is attributed to the latest impression for the same customer and product at most ``window``
    earlier, breaking ties by highest event id. Redelivered events are deduplicated. The lookup scans a single sorted
    sequence, so the cost stays linear regardless of how often a product was shown.
    """
    valid_events = filter_attributable_events(events).select(
        "event_id", "ts", *ATTRIBUTION_KEYS, "kind", "slot", "amount"
    )
    is_impression = col("kind") == "impression"
    is_purchase = col("kind") == "purchase"

    def attribute_events(
        df: DataFrame, look_back_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        order = ["ts", ~is_impression, "event_id"]
        sequence = look_back_fn(
            df.distinct(),
            ATTRIBUTION_KEYS,
            order,
            when(is_impression, struct("ts", "event_id")),
        )
        in_window = col("ts") <= col("earlier.ts") + lit(window)
        impression_id = when(is_impression, col("event_id")).when(
            in_window, col("earlier.event_id")
        )
        attributed = sequence.withColumn("event_id", impression_id).filter(
            isnotnull("event_id")
        )
        return attributed.groupBy(*ATTRIBUTION_KEYS, "event_id").agg(
            F.min("ts").alias("ts"),
            F.max(when(is_impression, col("slot"))).alias("slot"),
            count_if(col("kind") == "click").alias("click_count"),
            count_if(is_purchase).alias("purchase_count"),
            sum_money(when(is_purchase, col("amount"))).alias("revenue"),
        )

    hot = hot or HotKeys(valid_events, *ATTRIBUTION_KEYS)
    impressions = hot.route(
        valid_events,
        lambda regular_events: attribute_events(hot.gather(regular_events), look_back),
        lambda skewed_events: attribute_events(skewed_events, look_back_in_slices),
    )
    return impressions.select(
        "event_id",
        "ts",
        *ATTRIBUTION_KEYS,
        "slot",
        "click_count",
        "purchase_count",
        "revenue"
    )


def outcome_agg_exprs() -> list[Column]:
    """Return the ``impressions``, ``clicked``, ``converted`` and ``revenue`` aggregates for attributed impressions."""
    return [
        count("*").alias("impressions"),
        count_if(col("click_count") > 0).alias("clicked"),
        count_if(col("purchase_count") > 0).alias("converted"),
        sum_money("revenue").alias("revenue"),
    ]


def outcome_rollup_exprs() -> list[Column]:
    """Return aggregate expressions that roll up the totals produced by ``outcome_agg_exprs``."""
    counts = [
        sum_or_zero(name).alias(name)
        for name in ("impressions", "clicked", "converted")
    ]
    return [*counts, sum_money("revenue").alias("revenue")]


def with_rates(totals: DataFrame) -> DataFrame:
    """Add the three rate columns to aggregated totals. Rates are null when there are no impressions."""
    return totals.withColumns(
        {
            rate: safe_divide(numerator, "impressions")
            for rate, numerator in RATE_NUMERATORS.items()
        }
    )


def _with_overall_row(totals: DataFrame, scope: str) -> DataFrame:
    overall = totals.agg(lit("all").alias("scope"), *outcome_rollup_exprs())
    return with_rates(
        totals.withColumn("scope", lit(scope)).unionByName(
            overall, allowMissingColumns=True
        )
    )


def compute_rates_by_slot(impressions: DataFrame) -> DataFrame:
    """Compute totals and rates per recommendation slot, plus a grand total row."""
    return _with_overall_row(
        impressions.groupBy("slot").agg(*outcome_agg_exprs()), "slot"
    )


def compute_rates_by_day(impressions: DataFrame) -> DataFrame:
    """Compute totals and rates per impression date, plus a grand total row."""
    return _with_overall_row(
        impressions.groupBy(to_date("ts").alias("shown_on")).agg(*outcome_agg_exprs()),
        "day",
    )


def compute_rates_by_category(impressions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute totals and rates per product category, plus a grand total row."""
    per_product = (
        impressions.groupBy("product_id")
        .agg(*outcome_agg_exprs())
        .join(products, "product_id", "left")
    )
    return _with_overall_row(
        per_product.groupBy("category").agg(*outcome_rollup_exprs()), "category"
    )
