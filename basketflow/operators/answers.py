"""Parse logged model outputs into product recommendations."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnotnull, lit, posexplode

from basketflow.functions.answers import (
    BLOCK_FIELDS,
    ITEM_FIELDS,
    extract_block_field,
    blocks,
    extract_response,
    count_response_markers,
)
from basketflow.operators.ordering import top_n_per_group
from basketflow.operators.skew import HotKeys, join_dimension, repartition_if_small

CASE_KEYS = ["model_name", "example_id"]


def extract_predictions(outputs: DataFrame) -> DataFrame:
    """Extract each logged output's response as ``prediction`` and count its response ``markers``."""
    decoded = col("decoded")
    return repartition_if_small(outputs, "output_id").select(
        "output_id",
        "example_id",
        "model_name",
        count_response_markers(decoded).alias("markers"),
        extract_response(decoded).alias("prediction"),
    )


def get_latest_per_case(outputs: DataFrame) -> DataFrame:
    """Return the latest output for each model and example."""
    return top_n_per_group(outputs, CASE_KEYS, [desc("output_id")], 1).drop("rank")


def join_ground_truth(
    answers: DataFrame, examples: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each example to its answers (at most one per model), renaming ``response`` to ``ground_truth``."""
    return examples.withColumnRenamed("response", "ground_truth").join(
        answers, "example_id", how
    )


def recommendation_rows(answers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each ``prediction`` into its complete blocks. ``rank`` is the position in the text, not the printed number."""
    exploded = answers.select(
        *keys, posexplode(blocks(col("prediction"))).alias("place", "block")
    )
    fields = [extract_block_field(col("block"), name) for name in BLOCK_FIELDS]
    return exploded.select(*keys, (col("place") + 1).alias("rank"), *fields)


def match_recommendations_to_catalog(
    answers: DataFrame, keys: Sequence[str], products: DataFrame
) -> DataFrame:
    """Return ``recommendation_rows`` with the matched ``product_id``, the number of ``candidates`` and ``color_matches``.

    Candidates match exactly on category, sub-category and description. The lowest id with a matching colour is selected,
    falling back to the lowest id overall. The catalog is first aggregated to one row per join key, so duplicate
    descriptions cannot cause join fan-out.
    """
    parse = partial(recommendation_rows, keys=keys)
    color_keys = [*ITEM_FIELDS, "color"]
    recommendations = parse(answers)
    catalog = products.withColumnRenamed("description_en", "description")
    item_lookup = catalog.groupBy(ITEM_FIELDS).agg(
        F.min("product_id").alias("lowest_id"), count("*").alias("products")
    )
    color_lookup = catalog.groupBy(color_keys).agg(
        F.min("product_id").alias("lowest_in_color")
    )
    joined = join_dimension(
        recommendations,
        item_lookup,
        ITEM_FIELDS,
        hot=HotKeys(answers, *ITEM_FIELDS, expand=parse),
    )
    joined = join_dimension(
        joined,
        color_lookup,
        color_keys,
        hot=HotKeys(answers, *color_keys, expand=parse),
    )
    return joined.select(
        *recommendations.columns,
        coalesce("lowest_in_color", "lowest_id").alias("product_id"),
        coalesce("products", lit(0)).alias("candidates"),
        isnotnull("lowest_in_color").alias("color_matches"),
    )
