"""Build final recommendation lists from LLM responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit

from basketflow.operators.answers import match_recommendations_to_catalog
from basketflow.operators.dimensions import SEGMENT_COLUMNS
from basketflow.operators.ordering import collect_in_order, top_n_per_group
from basketflow.operators.popularity import (
    BestSellers,
    take_distinct_picks,
    explode_picks,
    build_pick_struct,
    with_popular_picks,
)
from basketflow.operators.sequences import LIST_LENGTH


def extract_model_picks(answers: DataFrame, products: DataFrame) -> DataFrame:
    """Return the first five distinct catalog products in each customer's model response as ``picks``."""
    matched = match_recommendations_to_catalog(
        answers, ["customer_id"], products
    ).filter(isnotnull("product_id"))
    mentions = matched.groupBy("customer_id", "product_id").agg(
        F.min("rank").alias("first_mention")
    )
    top_mentions = top_n_per_group(
        mentions, ["customer_id"], ["first_mention"], LIST_LENGTH
    )
    return top_mentions.groupBy("customer_id").agg(
        collect_in_order(build_pick_struct("model", lit(None)), "rank").alias("picks")
    )


def backfill_recommendations(
    recipients: DataFrame,
    answers: DataFrame,
    products: DataFrame,
    top_sellers: BestSellers,
) -> DataFrame:
    """Return each recipient's ``picks``: the model's recommendations, backfilled with their segment's best sellers.

    This keeps lists full when the model hallucinates products, runs out of tokens, or has no purchase history to use.
    """
    popular = with_popular_picks(
        recipients.select("customer_id", *SEGMENT_COLUMNS), top_sellers
    )
    joined = popular.join(
        extract_model_picks(answers, products).withColumnRenamed("picks", "named"),
        "customer_id",
        "left",
    )
    combined = joined.withColumn("picks", coalesce(concat("named", "picks"), "picks"))
    return combined.select(
        "customer_id", take_distinct_picks(col("picks")).alias("picks")
    )


def build_recommendation_table(recommendations: DataFrame) -> DataFrame:
    """Explode ``picks`` into (customer_id, rank, product_id, source) rows. The source is model, segment, country or global."""
    return explode_picks(recommendations).select(
        "customer_id", "rank", "product_id", col("level").alias("source")
    )
