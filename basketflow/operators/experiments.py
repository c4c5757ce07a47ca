"""Compare recommender variants in an A/B test.

Events are aggregated per customer before joining to assignments, so high-volume customers do not skew the joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    sqrt,
    struct,
    to_date,
)

from basketflow.functions.metrics import safe_divide
from basketflow.operators.attribution import (
    ATTRIBUTION_KEYS,
    RATE_NUMERATORS,
    outcome_agg_exprs,
    outcome_rollup_exprs,
    with_rates,
)
from basketflow.operators.ordering import top_n_per_group
from basketflow.operators.skew import join_dimension
from basketflow.sources.scratch import materialize

CONTROL_VARIANT = "control"
Z_95 = 1.96
RATE_DIFF_COLUMNS = {
    "click_through_rate": "click_diff",
    "conversion_rate": "conversion_diff",
    "revenue_per_recommendation": "revenue_diff",
}


def resolve_customer_variants(assignments: DataFrame) -> DataFrame:
    """Return each customer's variant, excluding customers with missing or conflicting assignments."""
    variant_bounds = assignments.groupBy("customer_id").agg(
        F.min("variant_name").alias("variant_name"),
        F.max("variant_name").alias("last_name"),
    )
    return variant_bounds.filter(col("variant_name") == col("last_name")).drop(
        "last_name"
    )


def _build_participant_outcomes(
    impressions: DataFrame, assignments: DataFrame
) -> DataFrame:
    outcomes = impressions.groupBy("customer_id").agg(*outcome_agg_exprs())
    return materialize(
        resolve_customer_variants(assignments).join(outcomes, "customer_id", "left"),
        "participants",
    )


def _compute_variant_rates(participants: DataFrame) -> DataFrame:
    return with_rates(
        participants.groupBy("variant_name").agg(
            count("*").alias("customers"), *outcome_rollup_exprs()
        )
    )


def _with_control(variants: DataFrame, control: str) -> DataFrame:
    """Add the control variant's row as a ``control`` struct column, which is null if that variant does not exist."""
    control_row = variants.filter(col("variant_name") == control).select(struct("*"))
    return variants.withColumn("control", control_row.scalar())


def compare_variants(
    impressions: DataFrame, assignments: DataFrame, control: str = CONTROL_VARIANT
) -> DataFrame:
    """Return each variant's customer and impression counts, its three rates, and their absolute lift over control."""
    variants = _with_control(
        _compute_variant_rates(_build_participant_outcomes(impressions, assignments)),
        control,
    )
    lift_cols = [
        (col(rate) - col("control")[rate]).alias(name)
        for rate, name in RATE_DIFF_COLUMNS.items()
    ]
    return variants.select(
        "variant_name", "customers", "impressions", *RATE_NUMERATORS, *lift_cols
    )


def compute_significance(
    impressions: DataFrame, assignments: DataFrame, control: str = CONTROL_VARIANT
) -> DataFrame:
    """Compute a 95% confidence interval for each variant's absolute lift over control in each rate.

    The randomization unit is the customer, not the impression, so the variance of a rate is estimated from
    customer-level residuals (the delta method for ratio metrics; Deng et al., 2018).
    """
    participants = _build_participant_outcomes(impressions, assignments)
    with_variant_rates = join_dimension(
        participants,
        _compute_variant_rates(participants).select("variant_name", *RATE_NUMERATORS),
        "variant_name",
    )

    def estimate_rate(rate: str) -> Column:
        residual = col(RATE_NUMERATORS[rate]) - col(rate) * col("impressions")
        variance = safe_divide(F.sum(residual**2), F.sum("impressions") ** 2)
        return struct(F.max(rate).alias("rate"), variance.alias("variance")).alias(rate)

    def compute_lift(rate: str) -> Column:
        treatment = col(rate)
        baseline = col("control")[rate]
        return struct(
            lit(rate).alias("metric"),
            (treatment["rate"] - baseline["rate"]).alias("difference"),
            sqrt(treatment["variance"] + baseline["variance"]).alias("std_error"),
        )

    estimates = _with_control(
        with_variant_rates.groupBy("variant_name").agg(
            *map(estimate_rate, RATE_NUMERATORS)
        ),
        control,
    )
    treatments = estimates.filter(col("variant_name") != control)
    lifts = treatments.select(
        "variant_name", inline(array(*map(compute_lift, RATE_NUMERATORS)))
    )
    margin = Z_95 * col("std_error")
    intervals = lifts.withColumns(
        {"ci_low": col("difference") - margin, "ci_high": col("difference") + margin}
    )
    return intervals.withColumn(
        "significant", (col("ci_low") > 0) | (col("ci_high") < 0)
    )


def compute_satisfaction(events: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate each customer's latest valid rating of each product by variant. 4 and 5 stars count as satisfied."""
    valid_ratings = events.filter(
        (col("kind") == "rating") & col("rating").between(1, 5)
    ).dropna(subset=["ts", *ATTRIBUTION_KEYS])
    latest_ratings = top_n_per_group(
        valid_ratings, ATTRIBUTION_KEYS, [desc("ts"), desc("event_id")], 1
    )
    customer_totals = latest_ratings.groupBy("customer_id").agg(
        count("*").alias("ratings"),
        F.sum("rating").alias("stars"),
        count_if(col("rating") >= 4).alias("satisfied"),
    )
    participant_totals = customer_totals.join(
        resolve_customer_variants(assignments), "customer_id"
    )
    return participant_totals.groupBy("variant_name").agg(
        F.sum("ratings").alias("ratings"),
        count("*").alias("raters"),
        safe_divide(F.sum("stars"), F.sum("ratings")).alias("mean_rating"),
        safe_divide(F.sum("satisfied"), F.sum("ratings")).alias("satisfied_share"),
    )


def compute_daily_totals(impressions: DataFrame, variants: DataFrame) -> DataFrame:
    """Sum outcomes by variant and impression date. ``variants`` is the output of ``resolve_customer_variants``."""
    customer_totals = impressions.groupBy(
        "customer_id", to_date("ts").alias("shown_on")
    ).agg(*outcome_agg_exprs())
    return (
        customer_totals.join(variants, "customer_id")
        .groupBy("variant_name", "shown_on")
        .agg(*outcome_rollup_exprs())
    )
