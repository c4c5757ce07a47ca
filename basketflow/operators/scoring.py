"""Evaluate logged model predictions against customers' subsequent purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_min,
    array_position,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from basketflow.functions.answers import BLOCK_PATTERN, ITEM_FIELDS, blocks, items
from basketflow.functions.metrics import (
    discounted_gain,
    ideal_dcg,
    safe_divide,
    sum_or_zero,
)
from basketflow.operators.answers import (
    CASE_KEYS,
    get_latest_per_case,
    match_recommendations_to_catalog,
    extract_predictions,
)
from basketflow.operators.dimensions import KIND_COLUMNS
from basketflow.operators.sequences import LIST_LENGTH
from basketflow.operators.skew import repartition_if_small
from basketflow.sources.scratch import materialize

SCORE_COLUMNS = [
    *CASE_KEYS,
    "true_items",
    "recommended",
    "first_hit_rank",
    "ndcg",
    "category_matches",
]


def _ndcg(k: Column) -> Column:
    """Return a case's NDCG@k: its DCG over the first ``k`` ranks divided by the ideal DCG."""
    top_k_hits = F.filter("hit_ranks", lambda rank: rank <= k)
    dcg = aggregate(top_k_hits, lit(0.0), lambda acc, rank: acc + discounted_gain(rank))
    return dcg / ideal_dcg(least("true_items", k), LIST_LENGTH)


def score_cases(outputs: DataFrame, examples: DataFrame) -> DataFrame:
    """Score the top five items of each model's latest prediction for each example whose response contains a block.

    ``hit_ranks`` holds the rank at which each ground-truth item first appears; duplicates occupy a rank but add no
    gain. Predictions without blocks are kept and score 0. Texts are parsed into items before the join.
    """
    predicted_items = items(F.slice(blocks(col("prediction")), 1, LIST_LENGTH))
    predictions = get_latest_per_case(
        extract_predictions(outputs).select(
            *CASE_KEYS, "output_id", predicted_items.alias("listed")
        )
    )
    valid_examples = repartition_if_small(
        examples.filter(col("response").rlike(BLOCK_PATTERN)), "example_id"
    )
    ground_truth = array_distinct(items(blocks(col("response"))))
    cases = predictions.join(
        valid_examples.select("example_id", "customer_id", ground_truth.alias("truth")),
        "example_id",
    )
    hit_ranks = array_remove(
        transform("truth", lambda item: array_position("listed", item)), 0
    )
    matched_categories = F.filter(
        "listed.category", lambda category: array_contains("truth.category", category)
    )
    return cases.withColumns(
        {"hit_ranks": hit_ranks, "true_items": array_size("truth")}
    ).withColumns(
        {
            "recommended": array_size("listed"),
            "first_hit_rank": array_min("hit_ranks").cast("int"),
            "ndcg": _ndcg(lit(LIST_LENGTH)),
            "category_matches": array_size(matched_categories),
        }
    )


def _group_by_model_and_k(scores: DataFrame) -> GroupedData:
    return scores.withColumn(
        "k", explode(lit(list(range(1, LIST_LENGTH + 1))))
    ).groupBy("model_name", "k")


def hit_rate_at_k(scores: DataFrame) -> DataFrame:
    """Compute the fraction of cases with a ground-truth item in the top k, per model and k."""
    hits = count_if(col("first_hit_rank") <= col("k"))
    counts = _group_by_model_and_k(scores).agg(
        count("*").alias("cases"), hits.alias("hits")
    )
    return counts.withColumn("hit_rate", safe_divide("hits", "cases"))


def ndcg_at_k(scores: DataFrame) -> DataFrame:
    """Compute the mean normalized discounted cumulative gain per model and k."""
    return _group_by_model_and_k(scores).agg(
        count("*").alias("cases"), avg(_ndcg(col("k"))).alias("ndcg")
    )


def category_accuracy(scores: DataFrame) -> DataFrame:
    """Compute the fraction of each model's recommendations whose category appears in the ground truth."""
    counts = scores.groupBy("model_name").agg(
        F.sum("recommended").alias("recommendations"),
        F.sum("category_matches").alias("correct"),
    )
    return counts.withColumn("accuracy", safe_divide("correct", "recommendations"))


def compute_metrics_by(
    scores: DataFrame, customers: DataFrame, segment_columns: Sequence[str]
) -> DataFrame:
    """Compute hit rate, NDCG and category accuracy, grouped by model and the customers' ``segment_columns``.

    Cases are pre-aggregated per customer so that a customer with many examples does not skew the join.
    """
    sums = [
        F.sum(column).alias(column)
        for column in ("ndcg", "recommended", "category_matches")
    ]
    per_customer = scores.groupBy("model_name", "customer_id").agg(
        count("*").alias("cases"), count("first_hit_rank").alias("hits"), *sums
    )
    enriched = per_customer.join(customers, "customer_id", "left")
    return enriched.groupBy("model_name", *segment_columns).agg(
        F.sum("cases").alias("cases"),
        safe_divide(F.sum("hits"), F.sum("cases")).alias("hit_rate"),
        safe_divide(F.sum("ndcg"), F.sum("cases")).alias("ndcg"),
        safe_divide(F.sum("category_matches"), F.sum("recommended")).alias(
            "category_accuracy"
        ),
    )


def compare_models(scores: DataFrame) -> DataFrame:
    """Compute wins, ties and mean NDCG for each pair of models, over the examples that both answered.

    A case has only a few dozen possible outcomes, so examples with identical results are aggregated first. Models are
    then compared once per combination of results instead of once per example.
    """
    rank = coalesce("first_hit_rank", lit(LIST_LENGTH + 1)).alias("rank")
    results = sort_array(collect_list(struct("model_name", rank, "ndcg"))).alias(
        "results"
    )
    combinations = (
        scores.groupBy("example_id")
        .agg(results)
        .groupBy("results")
        .agg(count("*").alias("examples"))
    )
    other_result = explode(F.slice("results", col("place") + 2, array_size("results")))
    model_pairs = combinations.select(
        "*", posexplode("results").alias("place", "a")
    ).withColumn("b", other_result)
    a = col("a")
    b = col("b")
    example_count = col("examples")
    return model_pairs.groupBy(
        a.model_name.alias("model_a"), b.model_name.alias("model_b")
    ).agg(
        F.sum(example_count).alias("cases"),
        sum_or_zero(when(a.rank < b.rank, example_count)).alias("wins_a"),
        sum_or_zero(when(a.rank > b.rank, example_count)).alias("wins_b"),
        sum_or_zero(when(a.rank == b.rank, example_count)).alias("ties"),
        safe_divide(F.sum(a.ndcg * example_count), F.sum(example_count)).alias(
            "ndcg_a"
        ),
        safe_divide(F.sum(b.ndcg * example_count), F.sum(example_count)).alias(
            "ndcg_b"
        ),
    )


def compute_list_diversity(outputs: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the diversity, catalog match rate and distinct product count of each model's top-five lists."""
    matched = match_recommendations_to_catalog(
        extract_predictions(outputs), ["model_name", "output_id"], products
    )
    list_stats = (
        matched.filter(col("rank") <= LIST_LENGTH)
        .groupBy("model_name", "output_id")
        .agg(
            count("*").alias("blocks"),
            array_size(collect_set(struct(*KIND_COLUMNS))).alias("kinds"),
            array_size(collect_set(struct(*ITEM_FIELDS))).alias("items"),
            collect_list("product_id").alias("products"),
        )
    )
    latest_outputs = outputs.groupBy(CASE_KEYS).agg(
        F.max("output_id").alias("output_id")
    )
    list_stats = materialize(
        list_stats.join(latest_outputs, ["model_name", "output_id"], "left_semi"),
        "lists",
    )
    model_stats = list_stats.groupBy("model_name").agg(
        count("*").alias("lists"),
        avg("kinds").alias("mean_kinds"),
        safe_divide(F.sum("blocks") - F.sum("items"), F.sum("blocks")).alias(
            "repeat_share"
        ),
        safe_divide(F.sum(array_size("products")), F.sum("blocks")).alias(
            "catalog_share"
        ),
    )
    recommended_products = list_stats.select(
        "model_name", explode_outer("products").alias("product_id")
    )
    coverage = recommended_products.groupBy("model_name").agg(
        count_distinct("product_id").alias("products_reached")
    )
    return model_stats.join(coverage, "model_name")
