"""Jobs that measure customer engagement with recommendations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import attribution, experiments
from basketflow.sources.tables import read_table, read_tables


def feedback_attribution(
    spark: SparkSession, data_dir: str, window_hours: int = 24
) -> DataFrame:
    """Attribute each click and purchase to the latest impression for that customer and product within the window."""
    return attribution.attribute(
        read_table(spark, data_dir, "feedback_events"), timedelta(hours=window_hours)
    )


def click_through_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of impressions that were clicked, overall and by slot."""
    rates = attribution.compute_rates_by_slot(feedback_attribution(spark, data_dir))
    return rates.select("scope", "slot", "impressions", "clicked", "click_through_rate")


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of impressions that led to a purchase, overall and by product category."""
    products = read_table(spark, data_dir, "products")
    rates = attribution.compute_rates_by_category(
        feedback_attribution(spark, data_dir), products
    )
    return rates.select(
        "scope", "category", "impressions", "converted", "conversion_rate"
    )


def revenue_per_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average revenue per impression, overall and by impression date."""
    rates = attribution.compute_rates_by_day(feedback_attribution(spark, data_dir))
    return rates.select(
        "scope", "shown_on", "impressions", "revenue", "revenue_per_recommendation"
    )


def ab_comparison(
    spark: SparkSession, data_dir: str, control: str = experiments.CONTROL_VARIANT
) -> DataFrame:
    """Compare each recommender variant with the control on clicks, conversion and revenue."""
    assignments = read_table(spark, data_dir, "ab_assignments")
    return experiments.compare_variants(
        feedback_attribution(spark, data_dir), assignments, control
    )


def ab_significance(
    spark: SparkSession, data_dir: str, control: str = experiments.CONTROL_VARIANT
) -> DataFrame:
    """Test whether each variant differs significantly from the control, with customers as the unit of analysis."""
    assignments = read_table(spark, data_dir, "ab_assignments")
    return experiments.compute_significance(
        feedback_attribution(spark, data_dir), assignments, control
    )


def satisfaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers' star ratings of recommended products by variant."""
    return experiments.compute_satisfaction(
        *read_tables(spark, data_dir, "feedback_events", "ab_assignments")
    )
