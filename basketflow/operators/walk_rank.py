"""PageRank (Page et al., 1999) over the graph of customers' product-to-product transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, stack, when

from basketflow.operators.sequences import count_product_transitions
from basketflow.operators.skew import SALT_COLUMN, HotKeys, join_dimension
from basketflow.session import estimate_partition_count
from basketflow.sources.scratch import materialize

STEPS_PER_CHECK = 8
MAX_CHECKS = 100


def _build_nodes(products: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return every product with its ``incoming_weight`` and ``outgoing_weight``."""
    zero = lit(0).cast("bigint")
    endpoints = stack(lit(2), "target", "weight", zero, "source", zero, "weight").alias(
        "product_id", "into", "out_of"
    )
    weights = transitions.select(endpoints).union(
        products.select("product_id", zero, zero)
    )
    return weights.groupBy("product_id").agg(
        F.sum("into").alias("incoming_weight"), F.sum("out_of").alias("outgoing_weight")
    )


def _build_edges(
    nodes: DataFrame, transitions: DataFrame, damping: float, hot: HotKeys
) -> DataFrame:
    """Build the edges, each with the ``share`` of its source's visits that it propagates.

    Every product also gets a zero-weight self-loop, with its teleport probability as ``leak``. This keeps isolated
    products in the table and carries the previous visits forward, so each iteration needs only one join.
    """
    sources = nodes.withColumnRenamed("product_id", "source")
    share = damping * col("weight") / col("outgoing_weight")
    teleport_prob = when(col("outgoing_weight") > 0, 1 - damping).otherwise(1.0)
    edges = join_dimension(transitions, sources, "source", hot=hot).select(
        "source", "target", share.alias("share")
    )
    self_loops = sources.select(
        "source",
        col("source").alias("target"),
        lit(0.0).alias("share"),
        teleport_prob.alias("leak"),
    )
    return edges.unionByName(self_loops, allowMissingColumns=True)


def compute_product_pagerank(
    lines: DataFrame,
    products: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute each product's ``incoming_weight`` and PageRank ``score``, with relative error at most ``tolerance``.

    The scores are proportional to the solution of ``visits = 1 + inflow(visits)``. If an iteration changes no product's
    visits by more than epsilon, then each has a relative error of at most epsilon, so the convergence check guarantees
    the error bound. At each check the visits are rescaled to balance teleport outflow and inflow; otherwise their total
    would be the slowest component to converge.
    """
    catalog_lines = join_dimension(
        lines, products.select("product_id"), "product_id", "left_semi"
    )
    transitions = materialize(
        count_product_transitions(catalog_lines, HotKeys(lines, "customer_id")),
        "product-steps",
    )
    nodes = materialize(_build_nodes(products, transitions), "walk-nodes")
    hot = HotKeys(transitions, "source")
    # Partition the edges once, so each iteration shuffles only the much smaller visits table. Always use a shuffle
    # join: a broadcast would collect the whole visits table on the driver in every iteration.
    edges = hot.scatter(_build_edges(nodes, transitions, damping, hot))
    edges = edges.repartition(
        estimate_partition_count(transitions), "source", SALT_COLUMN
    ).persist()

    def run_iteration(state: DataFrame) -> DataFrame:
        source_visits = hot.replicate(
            state.select(col("product_id").alias("source"), "visits")
        )
        contributions = edges.join(
            source_visits.hint("shuffle_hash"), ["source", SALT_COLUMN]
        )
        return contributions.groupBy(col("target").alias("product_id")).agg(
            (1 + F.sum(col("visits") * col("share"))).alias("visits"),
            F.max(when(isnotnull("leak"), col("visits"))).alias("before"),
            F.max("leak").alias("leak"),
        )

    visits = col("visits")
    convergence_aggs = [
        F.max(F.abs(visits - col("before"))),
        F.sum(visits),
        avg(visits * col("leak")),
    ]
    try:
        edges.count()
        state = nodes.withColumn("visits", lit(1 / (1 - damping)))
        for _ in range(MAX_CHECKS):
            for _ in range(STEPS_PER_CHECK):
                state = run_iteration(state)
            state = materialize(state, "walk")
            max_delta, total_visits, mean_teleport_mass = state.agg(
                *convergence_aggs
            ).first()
            # Normalizing by the total can double the relative error.
            if max_delta is None or max_delta <= tolerance / (2 + tolerance):
                score = (visits / lit(total_visits)).alias("score")
                return nodes.join(state, "product_id").select(
                    "product_id", "incoming_weight", score
                )
            state = state.withColumn("visits", visits / mean_teleport_mass)
    finally:
        edges.unpersist()
    raise RuntimeError(
        f"The walk did not settle within {MAX_CHECKS * STEPS_PER_CHECK} steps; lower the damping."
    )
