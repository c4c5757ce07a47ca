"""Approximate nearest neighbor search for customers with similar preferences, without an all-pairs comparison.

Customers are sorted by their ranking of product kinds, which places similar preferences close together, and then split
into equal-sized blocks. Nearest neighbors within each block are found with one matrix product. Several passes, each
with slightly perturbed kind weights, recover neighbors that a single sort order separates. The cost is linear in the
number of customers, and a preference shared by millions is split into blocks like any other, so it causes no skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from basketflow.operators.dimensions import filter_lines_with_customer, assign_kind_ids
from basketflow.operators.ordering import number_all_rows, top_n_per_group
from basketflow.operators.sequences import LIST_LENGTH
from basketflow.operators.skew import join_dimension
from basketflow.session import estimate_partition_count
from basketflow.sources.scratch import materialize

KINDS_PER_BATCH = 1024


def build_preference_vectors(
    lines: DataFrame, products: DataFrame, min_lines: int
) -> DataFrame:
    """Build a sparse ``taste`` vector of (kind, lines) per customer with at least ``min_lines`` lines of known kind."""
    purchases = join_dimension(
        filter_lines_with_customer(lines),
        assign_kind_ids(products),
        "product_id",
        "inner",
    )
    kind_counts = purchases.groupBy("customer_id", "kind").agg(
        count("*").alias("lines")
    )
    preferences = kind_counts.groupBy("customer_id").agg(
        collect_list(struct("kind", "lines")).alias("taste"),
        F.sum("lines").alias("lines"),
    )
    return preferences.filter(col("lines") >= min_lines).drop("lines")


def _find_neighbors_in_block(block: pa.Table) -> pa.Table:
    sorted_block = block.sort_by("customer_id")
    customer_ids = sorted_block["customer_id"].to_numpy()
    preferences = sorted_block["taste"].combine_chunks()
    row_idx = preferences.value_parent_indices().to_numpy()
    entries = preferences.flatten()
    kinds, col_idx = np.unique(entries.field("kind").to_numpy(), return_inverse=True)
    counts = entries.field("lines").to_numpy()
    dot_products = np.zeros((len(customer_ids), len(customer_ids)))
    for start in range(0, len(kinds), KINDS_PER_BATCH):
        matrix = np.zeros((len(customer_ids), min(KINDS_PER_BATCH, len(kinds) - start)))
        in_batch = (col_idx >= start) & (col_idx < start + KINDS_PER_BATCH)
        matrix[row_idx[in_batch], col_idx[in_batch] - start] = counts[in_batch]
        dot_products += matrix @ matrix.T
    similarities = dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
    np.fill_diagonal(similarities, -1)
    num_neighbors = min(LIST_LENGTH, len(customer_ids) - 1)
    neighbor_idx = np.argpartition(-similarities, num_neighbors, axis=1)[
        :, :num_neighbors
    ]
    return pa.table(
        {
            "customer_id": np.repeat(customer_ids, num_neighbors),
            "neighbor_id": customer_ids[neighbor_idx].ravel(),
            "similarity": np.take_along_axis(
                similarities, neighbor_idx, axis=1
            ).ravel(),
        }
    )


def find_similar_customers(
    lines: DataFrame,
    products: DataFrame,
    min_lines: int = 5,
    num_passes: int = 4,
    block_size: int = 512,
) -> DataFrame:
    """Find five approximate nearest neighbors, with exact cosine similarity, per customer meeting ``min_lines``."""
    preferences = materialize(
        build_preference_vectors(lines, products, min_lines), "tastes"
    )

    def perturb_weight(entry):
        factor = 1 + pmod(xxhash64("pass", entry.kind), lit(1000)) / 1000
        return struct((-entry.lines * factor).alias("weight"), entry.kind.alias("kind"))

    keyed = preferences.withColumn("pass", explode(lit(list(range(num_passes)))))
    keyed = keyed.withColumn(
        "ranking", sort_array(transform("taste", perturb_weight)).kind
    )
    numbered = number_all_rows(keyed, ["ranking", "customer_id"], ["pass"])
    block_id = ceil(
        col("position") / col("group_size") * ceil(col("group_size") / block_size)
    )
    candidates = (
        numbered.select("customer_id", "taste", "pass", block_id.alias("block"))
        .repartition(estimate_partition_count(preferences), "pass", "block")
        .groupBy("pass", "block")
        .applyInArrow(
            _find_neighbors_in_block,
            "customer_id bigint, neighbor_id bigint, similarity double",
        )
    )
    grouped_pairs = candidates.repartition("customer_id").groupBy(
        "customer_id", "neighbor_id"
    )
    distinct_pairs = grouped_pairs.agg(F.max("similarity").alias("similarity"))
    ranked = top_n_per_group(
        distinct_pairs,
        ["customer_id"],
        [desc("similarity"), "neighbor_id"],
        LIST_LENGTH,
    )
    return ranked.select("customer_id", "rank", "neighbor_id", "similarity")
