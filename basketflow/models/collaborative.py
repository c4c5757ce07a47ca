"""An item-to-item collaborative filtering recommender.

Product similarity is based on how often customers buy one product directly before or after another. Training sorts the
history once, and scoring considers only the neighbors of a customer's purchases. Neither step generates all pairs of a
customer's products or scores the whole catalog per customer, as matrix factorization would.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lit,
    stack,
    struct,
)

from basketflow.operators.baselines import get_global_best_sellers
from basketflow.operators.ordering import collect_in_order, top_n_per_group
from basketflow.operators.popularity import take_distinct_picks, explode_picks
from basketflow.operators.sequences import LIST_LENGTH, count_product_transitions
from basketflow.operators.skew import HotKeys, aggregate_per_key, join_dimension
from basketflow.sources.sinks import write_table

# Each order line contributes integer votes, so sums are exact and rankings are deterministic.
VOTES_PER_LINE = 1_000_000
REPEAT_SHARE = 0.25
PRIOR_STEPS = 5


class ItemModel(NamedTuple):
    """Each product's weighted neighbors (``relatives``), and the best sellers used to pad short recommendation lists."""

    relatives: DataFrame
    best_sellers: DataFrame

    def save(self, path: str) -> "ItemModel":
        """Write the model's tables and return the stored model."""
        return ItemModel(
            *(
                write_table(table, f"{path}/{name}")
                for name, table in self._asdict().items()
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ItemModel":
        """Read a saved model."""
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))


def _vote_struct(product_id: Column, votes: Column) -> Column:
    return struct(product_id.alias("product_id"), votes.cast("bigint").alias("votes"))


def fit(
    history: DataFrame, hot_keys: HotKeys | None = None, num_neighbors: int = 10
) -> ItemModel:
    """Find each product's ``num_neighbors`` nearest neighbors. Smoothing down-weights those of rarely sold products."""
    both_directions = stack(lit(2), "source", "target", "target", "source").alias(
        "product_id", "relative"
    )
    transitions = count_product_transitions(history, hot_keys).select(
        both_directions, "weight"
    )
    edges = transitions.groupBy("product_id", "relative").agg(
        F.sum("weight").alias("weight")
    )
    totals = edges.groupBy("product_id").agg(F.sum("weight").alias("all_weight"))
    top_edges = top_n_per_group(
        edges, ["product_id"], [desc("weight"), "relative"], num_neighbors
    ).join(totals, "product_id")
    votes = (
        (1 - REPEAT_SHARE)
        * VOTES_PER_LINE
        * col("weight")
        / (col("all_weight") + PRIOR_STEPS)
    )
    neighbors = top_edges.groupBy("product_id").agg(
        collect_list(_vote_struct(col("relative"), votes)).alias("relatives")
    )
    return ItemModel(neighbors, get_global_best_sellers(history))


def recommend(
    model: ItemModel, history: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Recommend five products per customer. Each order line adds to the scores of its product and its neighbors.

    Short lists are padded with best sellers, which get a score of 0.
    """
    self_votes = array(
        _vote_struct(col("product_id"), lit(REPEAT_SHARE * VOTES_PER_LINE))
    )
    entry = struct("product_id", "score")

    def rank_candidates(purchases: DataFrame) -> DataFrame:
        candidates = purchases.select(
            "customer_id",
            "count",
            inline(coalesce(concat(self_votes, "relatives"), self_votes)),
        )
        score = (F.sum(col("count") * col("votes")) / VOTES_PER_LINE).alias("score")
        scored = candidates.groupBy("customer_id", "product_id").agg(score)
        top_products = top_n_per_group(
            scored, ["customer_id"], [desc("score"), "product_id"], LIST_LENGTH
        )
        return top_products.groupBy("customer_id").agg(
            collect_in_order(entry, "rank").alias("picks")
        )

    purchase_counts = history.groupBy("customer_id", "product_id").count()
    purchases = join_dimension(
        purchase_counts,
        model.relatives,
        "product_id",
        hot=HotKeys(history, "product_id"),
    )
    recommendations = aggregate_per_key(
        purchases, hot_keys or HotKeys(history, "customer_id"), rank_candidates
    )
    fallback = model.best_sellers.withColumn("score", lit(0.0)).agg(
        collect_in_order(entry, -col("line_count"))
    )
    padded = recommendations.withColumn("picks", concat("picks", fallback.scalar()))
    return explode_picks(padded.withColumn("picks", take_distinct_picks(col("picks"))))
