"""Evaluate product recommendations against each customer's first held-out purchases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    isnotnull,
    lit,
    nullifzero,
)

from basketflow.functions.metrics import discounted_gain, ideal_dcg, sum_or_zero
from basketflow.operators.ordering import collect_in_order, top_n_per_group
from basketflow.operators.popularity import best_seller_order
from basketflow.operators.sequences import (
    LIST_LENGTH,
    SEQUENCE_COLUMNS,
    filter_history,
    get_next_targets,
    split_history,
)
from basketflow.operators.skew import HotKeys
from basketflow.sources.scratch import materialize

PURCHASE_KEYS = ["customer_id", "product_id"]


def materialize_split(lines: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Materialize the history/target split of purchases for reuse in training and evaluation."""
    return materialize(
        split_history(lines.select(*SEQUENCE_COLUMNS, "product_id"), hot),
        "history-split",
    )


def get_history_purchases(split: DataFrame) -> DataFrame:
    """Return the history lines with a non-null product id."""
    return filter_history(split).filter(isnotnull("product_id"))


def get_ground_truth_products(split: DataFrame) -> DataFrame:
    """Return the distinct products in each customer's first five held-out lines."""
    return get_next_targets(split).select(PURCHASE_KEYS).dropna().distinct()


def get_global_best_sellers(lines: DataFrame) -> DataFrame:
    """Return the top five products by line count."""
    counts = lines.groupBy("product_id").agg(count("*").alias("line_count"))
    return counts.orderBy(*best_seller_order()).limit(LIST_LENGTH)


def _aggregate_ranking_metrics(ranked_ground_truth: DataFrame) -> DataFrame:
    """Compute one (customers, hit_rate, ndcg) row from each ground-truth product's ``rank`` (null if not recommended)."""
    per_customer = ranked_ground_truth.groupBy("customer_id").agg(
        (count("rank") > 0).cast("int").alias("hit"),
        (
            sum_or_zero(discounted_gain(col("rank")))
            / ideal_dcg(count("*"), LIST_LENGTH)
        ).alias("ndcg"),
    )
    return per_customer.agg(
        count("*").alias("customers"),
        avg("hit").alias("hit_rate"),
        avg("ndcg").alias("ndcg"),
    )


def evaluate_recommendations(
    recommendations: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Compute hit rate and NDCG@5 for (customer_id, rank, product_id) rows. Customers with no recommendations are misses."""
    return _aggregate_ranking_metrics(
        ground_truth.join(
            recommendations.select(*PURCHASE_KEYS, "rank"), PURCHASE_KEYS, "left"
        )
    )


def evaluate_baselines(split: DataFrame) -> DataFrame:
    """Evaluate two baselines: global best sellers (popular) and each customer's most purchased products (repeat)."""
    history = get_history_purchases(split)
    ground_truth = get_ground_truth_products(split)
    best_sellers = (
        get_global_best_sellers(history)
        .agg(collect_in_order("product_id", -col("line_count")))
        .scalar()
    )
    popular_metrics = _aggregate_ranking_metrics(
        ground_truth.withColumn(
            "rank", nullifzero(array_position(best_sellers, col("product_id")))
        )
    )
    purchase_counts = history.groupBy(PURCHASE_KEYS).agg(count("*").alias("line_count"))
    repeat_metrics = evaluate_recommendations(
        top_n_per_group(
            purchase_counts, ["customer_id"], best_seller_order(), LIST_LENGTH
        ),
        ground_truth,
    )
    metrics = popular_metrics.withColumn("baseline", lit("popular")).union(
        repeat_metrics.withColumn("baseline", lit("repeat"))
    )
    return metrics.select("baseline", *popular_metrics.columns)
