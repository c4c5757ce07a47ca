"""Each product's closest partners by the groups, baskets or buyers, that they share.

Results are exact, without listing every pair of products in a group:

* The largest groups, such as the walk-in account that has bought most of the catalog, become one bit each in a mask
  per product. Their part of any count is the number of bits that two masks have in common, and partners that owe their
  whole count to them are found between distinct masks, by ``mask_overlap``.
* The other groups make a sparse matrix product, which is cut into square blocks of a bounded amount of work. Each pair
  is formed and counted in one block, which gets its products by ``pair_parcels`` and returns only the best.
* Two best sellers are in too many groups for one block. Their groups are shared out, and the partial counts added up.
"""

from collections.abc import Callable, Sequence
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_position,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    count_distinct,
    desc,
    isnull,
    lit,
    sort_array,
    when,
    xxhash64,
)

from basketflow.operators.mask_overlap import find_top_k_by_bitmask
from basketflow.operators.ordering import top_n_per_group
from basketflow.operators.pair_parcels import BlockGrid, count_pairs
from basketflow.operators.parcels import (
    cumcount_sorted_keys,
    shuffle_payloads,
    unpack_arrays,
)
from basketflow.operators.skew import HotKeys, join_dimension
from basketflow.session import estimate_partition_count, get_shuffle_partitions
from basketflow.sources.scratch import (
    materialize,
    materialize_if_large,
    materialize_concurrently,
)

MASK_BITS = 1024
WORD_BITS = 64
# Beyond a mask's first word, a group is worth a bit only if it has this share of the products.
DENSE_SHARE = 1 / 32
TILE_PRODUCTS = 256
STEPS_PER_BLOCK = 16_000_000
BLOCKS_PER_CORE = 2
GROUPS_PER_SHARE = 16_000
# Further best sellers are counted like any other product.
SHARED_PRODUCTS = 256
PAIR = ["product_id", "support", "partner_id", "partner_support"]
COUNTS = [*PAIR, "in_masked", "in_others"]


def jaccard(shared, support, partner_support):
    """The groups with both products as a share of those with either. Works on columns and on arrays alike."""
    return shared / (support + partner_support - shared)


class RankingConfig(NamedTuple):
    """The first ``count`` partners with at least ``min_shared`` groups in common, by highest score, then lowest id.

    ``score(shared, support, partner_support)`` must rise with the shared groups and not rise with a partner's own.
    """

    min_shared: int
    count: int
    score: Callable

    def best(self, partners: DataFrame) -> DataFrame:
        """Rank rows of ``PAIR`` and ``shared``."""
        score = self.score(col("shared"), col("support"), col("partner_support"))
        enough = partners.filter(col("shared") >= self.min_shared)
        return top_n_per_group(
            enough, ["product_id"], [score.desc(), "partner_id"], self.count
        )


def _build_memberships(lines: DataFrame, group: str) -> DataFrame:
    """Distinct (group, product_id) rows. Those of an ordinary group are stored together, so they combine when read."""
    bought = lines.select(col(group).alias("group"), "product_id").dropna()
    dealt = bought.withColumn(
        "lot", when(HotKeys(bought, "group").matches, col("product_id")).otherwise(0)
    )
    members = (
        dealt.repartition(estimate_partition_count(bought), "group", "lot")
        .distinct()
        .drop("lot")
    )
    return materialize(
        members.sortWithinPartitions("group", "product_id"), "memberships"
    )


def _compute_group_sizes(members: DataFrame, tile_products: int) -> DataFrame:
    """The ``size`` and counting ``steps`` of each group larger than a tile. One row with no group sums up the rest."""
    size = col("count")
    pooled = (
        members.groupBy("group")
        .count()
        .groupBy(when(size > tile_products, col("group")).alias("group"))
    )
    return pooled.agg(F.max(size).alias("size"), F.sum(size**2 / 2).alias("steps"))


def _select_bitmask_groups(members: DataFrame, sizes: DataFrame) -> list:
    largest = sizes.dropna().orderBy(desc("size"), "group").take(MASK_BITS)
    # The estimate only chooses which groups are masked. Counts are exact either way.
    catalog = members.agg(approx_count_distinct("product_id"))
    dense = DENSE_SHARE * catalog.first()[0] if len(largest) > WORD_BITS else 0
    return [
        row.group
        for place, row in enumerate(largest)
        if place < WORD_BITS or row.size >= dense
    ]


def _build_product_bitmasks(members: DataFrame, masked: Sequence) -> DataFrame:
    """Each product's ``support``, its number of groups, and the ``mask`` of the masked groups among them, as words."""
    group = col("group")
    place = when(
        group.isin(masked), array_position(lit(list(masked)), group).cast("int") - 1
    )
    bit = call_function("shiftleft", lit(1).cast("bigint"), col("place") % WORD_BITS)
    words = [
        bit_or(
            when(col("place").between(first, first + WORD_BITS - 1), bit).otherwise(0)
        )
        for first in range(0, max(1, len(masked)), WORD_BITS)
    ]
    placed = members.withColumn("place", place).groupBy("product_id")
    return placed.agg(F.count("*").alias("support"), array(*words).alias("mask"))


def _plan_block_grid(products: DataFrame, steps: float) -> BlockGrid:
    """As few stripes as keep the blocks bounded and the cores busy, since a product may be sent to meet each stripe."""
    blocks = max(
        steps / STEPS_PER_BLOCK,
        BLOCKS_PER_CORE * products.sparkSession.sparkContext.defaultParallelism,
    )
    popular = products.filter(col("support") > GROUPS_PER_SHARE).select(
        "product_id", "support"
    )
    supports = dict(
        popular.orderBy(desc("support"), "product_id").take(SHARED_PRODUCTS)
    )
    return BlockGrid(
        ceil(sqrt(2 * blocks)),
        list(supports),
        ceil(max(supports.values(), default=0) / GROUPS_PER_SHARE),
    )


def _count_block_pairs(
    products: pa.Table, groups: pa.Table, ranking: RankingConfig, is_partial: bool
) -> pa.Table:
    """Each product's best partners among the block's pairs, or all counts if the block holds only a share of them."""
    if not len(products) or not len(groups):
        return pa.table({})
    ids, supports, *words = unpack_arrays(products)

    def best(counts: np.ndarray) -> np.ndarray:
        if is_partial:
            return counts
        own, partner, in_masked, in_others = counts
        score = ranking.score(in_masked + in_others, supports[own], supports[partner])
        order = np.lexsort((ids[partner], -score, own))
        return counts[:, order[cumcount_sorted_keys(own[order]) < ranking.count]]

    found = np.empty((4, 0), np.int64)
    for one, other, in_others in count_pairs(ids, groups):
        in_masked = np.zeros_like(in_others)
        for word in words:
            in_masked += np.bitwise_count((word[one] & word[other]).view(np.uint64))
        enough = np.flatnonzero(
            (in_masked + in_others >= ranking.min_shared) | is_partial
        )
        counts = np.array(
            [values[enough] for values in (one, other, in_masked, in_others)]
        )
        found = np.hstack([found, counts, counts[[1, 0, 2, 3]]])
        if found.shape[1] > 2 * ranking.count * len(ids):
            found = best(found)
    own, partner, *shared = best(found)
    return pa.table(
        [ids[own], supports[own], ids[partner], supports[partner], *shared], COUNTS
    )


def _find_partners_by_block(
    members: DataFrame, products: DataFrame, grid: BlockGrid, ranking: RankingConfig
) -> DataFrame:
    """``COUNTS`` of the pairs that share one of the groups of ``members`` and may be among a product's best."""
    listed = members.groupBy("group").agg(
        sort_array(collect_list("product_id")).alias("products")
    )
    groups = listed.select(xxhash64("group").alias("lot"), "products")
    partitions = min(len(grid.blocks), get_shuffle_partitions(members.sparkSession))

    def count(key: tuple, of_products: pa.Table, of_groups: pa.Table) -> pa.Table:
        return _count_block_pairs(
            of_products, of_groups, ranking, is_partial=key[0].as_py() < grid.shares
        )

    blocks = shuffle_payloads(products, grid.pack_products, partitions).cogroup(
        shuffle_payloads(groups, grid.pack_groups, partitions)
    )
    return blocks.applyInArrow(count, ", ".join(f"{name} bigint" for name in COUNTS))


def _find_partners_by_bitmask(products: DataFrame, ranking: RankingConfig) -> DataFrame:
    """The best partners of each product if only the masked groups counted.

    Other groups can only lift a partner, so whoever is not among a product's first ``count`` + 1 here cannot make its
    list on masked groups alone. Partners with equal masks rank in the same order for everyone, so only the leading ones
    are offered, and products that agree in mask and support search as one.
    """
    score, count = ranking.score, ranking.count + 1
    bits = aggregate("mask", lit(0), lambda so_far, word: so_far + bit_count(word))
    eligible = products.filter(bits >= ranking.min_shared)
    offered = eligible.toDF("id", "support", "mask")
    order = [score(lit(1.0), lit(1.0), col("support")).desc(), "id"]
    leaders, seekers = materialize_concurrently(
        leaders=top_n_per_group(offered, ["mask"], order, count).drop("rank"),
        seekers=offered.groupBy("support", "mask").agg(F.min("id").alias("id")),
    )
    found = find_top_k_by_bitmask(
        seekers, leaders, score, ranking.min_shared, count
    ).join(seekers, "id")
    order = [
        score(col("shared"), col("support"), col("partner_support")).desc(),
        "partner_id",
    ]
    best = materialize(top_n_per_group(found, ["id"], order, count), "mask-partners")
    paired = join_dimension(eligible, best, ["support", "mask"], "inner")
    return paired.filter(col("product_id") != col("partner_id")).select(*PAIR, "shared")


def rank_cooccurring_products(
    members: DataFrame, ranking: RankingConfig, tile_products: int = TILE_PRODUCTS
) -> DataFrame:
    """Rank each product's partners, given distinct (group, product_id) rows. Returns ``PAIR``, shared and rank."""
    sizes = materialize(_compute_group_sizes(members, tile_products), "group-sizes")
    masked = _select_bitmask_groups(members, sizes)
    unmasked = isnull("group") | ~col("group").isin(masked)
    steps = sizes.filter(unmasked).agg(F.sum("steps")).first()[0] or 0
    frequent = _build_product_bitmasks(members, masked).filter(
        col("support") >= ranking.min_shared
    )
    products = materialize_if_large(frequent, "product-masks")

    counted = _find_partners_by_block(
        members.filter(unmasked), products, _plan_block_grid(products, steps), ranking
    )
    if len(masked) >= ranking.min_shared:
        counted = counted.union(
            _find_partners_by_bitmask(products, ranking).withColumn("in_others", lit(0))
        )
    pairs = counted.repartition(
        estimate_partition_count(members), "product_id"
    ).groupBy(PAIR)
    return ranking.best(
        pairs.agg((F.max("in_masked") + F.sum("in_others")).alias("shared"))
    )


def find_bought_together(
    lines: DataFrame,
    min_baskets: int = 2,
    count: int = 5,
    tile_products: int = TILE_PRODUCTS,
) -> DataFrame:
    """Each product's most frequent companions on an invoice, with the confidence and lift of the rule."""
    members = _build_memberships(lines, "invoice_id")
    confidence = col("shared") / col("support")
    partner_share = (
        col("partner_support") / members.agg(count_distinct("group")).scalar()
    )
    return rank_cooccurring_products(
        members,
        RankingConfig(min_baskets, count, lambda shared, *_: shared),
        tile_products,
    ).select(
        "product_id",
        "rank",
        "partner_id",
        col("shared").alias("baskets"),
        confidence.alias("confidence"),
        (confidence / partner_share).alias("lift"),
    )


def similar_products(
    lines: DataFrame,
    min_buyers: int = 3,
    count: int = 10,
    tile_products: int = TILE_PRODUCTS,
) -> DataFrame:
    """Each product's nearest neighbors by the Jaccard index of their sets of buyers."""
    return rank_cooccurring_products(
        _build_memberships(lines, "customer_id"),
        RankingConfig(min_buyers, count, jaccard),
        tile_products,
    ).select(
        "product_id",
        "rank",
        col("partner_id").alias("neighbor_id"),
        col("shared").alias("common_buyers"),
        jaccard(col("shared"), col("support"), col("partner_support")).alias(
            "similarity"
        ),
    )
