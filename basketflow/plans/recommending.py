"""Jobs that build and evaluate product recommendations from sales data alone."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import (
    baselines,
    cooccurrence,
    lookalikes,
    popularity,
    recommenders,
    walk_rank,
)
from basketflow.plans.inputs import load_profile_inputs
from basketflow.sources.tables import read_table, read_tables


def cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five best sellers to each non-buyer by country and age group, falling back to broader segments."""
    return popularity.recommend_cold_start(*load_profile_inputs(spark, data_dir))


def cold_start_backtest(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Backtest the cold-start hit rate for new customers against a global list, with a cutoff ``days`` days back."""
    return popularity.backtest_cold_start(
        *load_profile_inputs(spark, data_dir), timedelta(days=days)
    )


def baseline_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the popularity and repeat-purchase baselines on held-out purchases, as a benchmark for models."""
    return baselines.evaluate_baselines(
        baselines.materialize_split(read_table(spark, data_dir, "transaction_lines"))
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five products that co-occur most often with each product on an invoice, for bundle offers."""
    return cooccurrence.find_bought_together(
        read_table(spark, data_dir, "transaction_lines")
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's ten nearest neighbours by Jaccard similarity of their buyer sets."""
    return cooccurrence.similar_products(
        read_table(spark, data_dir, "transaction_lines")
    )


def explained_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per buyer by item similarity, each with the purchase that explains it."""
    lines = read_table(spark, data_dir, "transaction_lines")
    return recommenders.explained_recommendations(
        lines, cooccurrence.similar_products(lines)
    )


def diverse_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per buyer by item similarity, at most one per category/subcategory pair."""
    lines, products = read_tables(spark, data_dir, "transaction_lines", "products")
    return recommenders.diverse_recommendations(
        lines, products, cooccurrence.similar_products(lines)
    )


def budget_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased best sellers from each buyer's most frequent category and price tier pair."""
    return recommenders.recommend_within_budget(
        *read_tables(spark, data_dir, "transaction_lines", "products")
    )


def product_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over purchase sequences, as a sequence-aware alternative to popularity."""
    return walk_rank.compute_product_pagerank(
        *read_tables(spark, data_dir, "transaction_lines", "products")
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five customers with similar preferences for each buyer with at least five purchase lines."""
    return lookalikes.find_similar_customers(
        *read_tables(spark, data_dir, "transaction_lines", "products")
    )
