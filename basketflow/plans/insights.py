"""Business analytics jobs: seasonality, outfit bundles, price sensitivity and audience sizes."""

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import audience, bundles, popularity, pricing
from basketflow.operators.dimensions import build_current_demographics
from basketflow.sources.tables import read_tables


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index and best seller for each subcategory and calendar month."""
    return popularity.compute_seasonal_trends(
        *read_tables(spark, data_dir, "transaction_lines", "products")
    )


def outfit_bundles(
    spark: SparkSession, data_dir: str, min_support: float = 0.002
) -> DataFrame:
    """Mine frequent itemsets of two to four subcategories bought on the same invoice."""
    return bundles.mine_outfit_bundles(
        *read_tables(spark, data_dir, "transaction_lines", "products"), min_support
    )


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's typical price level and reliance on discount campaigns."""
    return pricing.compute_price_sensitivity(
        *read_tables(spark, data_dir, "transaction_lines", "products", "discounts")
    )


def approx_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders by month, store country and category, with subtotals."""
    return audience.estimate_audience_counts(
        *read_tables(spark, data_dir, "transaction_lines", "products", "stores")
    )


def approx_spending_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer spending percentiles, which are robust to outliers, by country and age group."""
    lines, customers = read_tables(spark, data_dir, "transaction_lines", "customers")
    return audience.estimate_spending_quantiles(
        lines, build_current_demographics(customers, lines)
    )
