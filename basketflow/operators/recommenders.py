"""Rule-based product recommenders: item-to-item, diversity-aware and budget-aware."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    inline_outer,
    isnull,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from basketflow.operators.dimensions import (
    KIND_COLUMNS,
    LineKeys,
    filter_lines_with_customer,
    assign_kind_ids,
    with_price_tier,
    with_product_columns,
)
from basketflow.operators.ordering import number_rows, top_n_per_group
from basketflow.operators.parcels import shuffle_payloads
from basketflow.operators.popularity import best_seller_order
from basketflow.operators.sequences import LIST_LENGTH
from basketflow.operators.skew import HotKeys, SingleRouteKeys, join_dimension
from basketflow.operators.vote_parcels import (
    CHOSEN,
    select_top_candidates_in_block,
    pack_votes,
)
from basketflow.session import get_shuffle_partitions
from basketflow.sources.scratch import materialize, materialize_if_large

NEIGHBOR_LINK_COLUMNS = ["product_id", "neighbor_id", "common_buyers"]
NICHE_COLUMNS = ["category", "price_tier"]
LINES_PER_BLOCK = 2_000_000


def _build_neighbor_lists(neighbors: DataFrame) -> DataFrame:
    """Collect each product's neighbors into a ``neighbors`` array, bounded in size by the input's per-product limit."""
    neighbor_array = collect_list(struct(*neighbors.drop("product_id").columns)).alias(
        "neighbors"
    )
    return materialize_if_large(
        neighbors.groupBy("product_id").agg(neighbor_array), "neighbor-lists"
    )


def _select_top_candidates(
    candidates: DataFrame, keys: list[str], count: int
) -> DataFrame:
    return top_n_per_group(candidates, keys, [desc("score"), "product_id"], count)


def _recommend_for_regular_keys(
    purchases: DataFrame, neighbor_lists: DataFrame, hot_products: HotKeys
) -> DataFrame:
    """Return recommendations (``CHOSEN`` schema) for non-hot customers, hashed into blocks of bounded line count."""
    spark = purchases.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_blocks = num_cores * max(
        1, ceil(purchases.count() / LINES_PER_BLOCK / num_cores)
    )
    block_id = pmod(xxhash64("customer_id"), lit(num_blocks)).alias("block")

    def collect_buyers(df: DataFrame) -> DataFrame:
        return df.groupBy("product_id", block_id).agg(
            collect_set("customer_id").alias("owners")
        )

    votes = hot_products.route(
        purchases,
        lambda regular_rows: join_dimension(
            collect_buyers(hot_products.gather(regular_rows)),
            neighbor_lists,
            "product_id",
            hot=SingleRouteKeys(hot_products, is_hot=False),
        ),
        lambda hot_rows: join_dimension(
            collect_buyers(hot_rows),
            neighbor_lists.filter(hot_products.matches),
            "product_id",
            hot=hot_products,
        ),
    )
    filled_votes = votes.withColumn("neighbors", coalesce("neighbors", array()))
    grouped_payloads = shuffle_payloads(
        filled_votes, pack_votes, min(num_blocks, get_shuffle_partitions(spark))
    )
    return grouped_payloads.applyInArrow(
        lambda payloads: select_top_candidates_in_block(payloads, LIST_LENGTH), CHOSEN
    )


def _recommend_for_hot_keys(
    purchases: DataFrame,
    neighbor_lists: DataFrame,
    hot_products: HotKeys,
    by_kind: bool,
) -> DataFrame:
    """Skew-safe variant of ``_recommend_for_regular_keys`` that avoids collecting a customer's votes in one partition.

    Each purchased product emits a null-neighbor row for itself, so the scoring aggregation also flags it for exclusion.
    """
    # There are few hot customers, so the join on product_id is not skewed.
    votes = join_dimension(
        purchases.distinct(),
        neighbor_lists,
        "product_id",
        hot=SingleRouteKeys(hot_products, is_hot=False),
    )
    top_contributor = min_by(
        "voter_id", struct(-col("common_buyers"), "voter_id")
    ).alias("because_product_id")
    extra_aggs = (
        [top_contributor, F.max("kind").alias("kind")] if by_kind else [top_contributor]
    )
    candidates = (
        votes.withColumnRenamed("product_id", "voter_id")
        .select("*", inline_outer(array_append("neighbors", lit(None))))
        .groupBy("customer_id", coalesce("neighbor_id", "voter_id").alias("product_id"))
        .agg(
            F.sum("common_buyers").alias("score"),
            *extra_aggs,
            bool_or(isnull("neighbor_id")).alias("owned"),
        )
        .filter(~col("owned"))
    )
    eligible = (
        _select_top_candidates(candidates, ["customer_id", "kind"], 1)
        if by_kind
        else candidates
    )
    return _select_top_candidates(eligible, ["customer_id"], LIST_LENGTH).drop(
        "kind", "owned"
    )


def _recommend(lines: DataFrame, neighbors: DataFrame, hot: LineKeys) -> DataFrame:
    """Return the top unpurchased neighbors of each customer's products, in the ``CHOSEN`` schema.

    If ``neighbors`` has a ``kind`` column, keep at most one product per customer and kind.
    """
    neighbor_lists = _build_neighbor_lists(neighbors)
    return hot.customers.route(
        lines.select("customer_id", "product_id").dropna(),
        lambda regular_rows: _recommend_for_regular_keys(
            regular_rows, neighbor_lists, hot.products
        ),
        lambda hot_rows: _recommend_for_hot_keys(
            hot_rows, neighbor_lists, hot.products, by_kind="kind" in neighbors.columns
        ),
    )


def explained_recommendations(lines: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Recommend five unpurchased products per customer, scored by buyers in common with their purchased products.

    Each recommendation includes the purchased product that contributed most to its score.
    """
    return _recommend(
        lines,
        materialize(neighbors.select(NEIGHBOR_LINK_COLUMNS), "neighbors"),
        LineKeys.of(lines),
    )


def diverse_recommendations(
    lines: DataFrame, products: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Recommend products as in ``explained_recommendations``, keeping only the top candidate of each kind."""
    kinds = assign_kind_ids(products).withColumnRenamed("product_id", "neighbor_id")
    hot = LineKeys.of(lines)
    neighbors_with_kind = join_dimension(
        materialize(neighbors.select(NEIGHBOR_LINK_COLUMNS), "neighbors"),
        kinds,
        "neighbor_id",
        "inner",
    )
    enriched = with_product_columns(
        _recommend(lines, neighbors_with_kind, hot),
        products,
        *KIND_COLUMNS,
        hot=hot.products,
    )
    return enriched.select("customer_id", "rank", "product_id", *KIND_COLUMNS, "score")


def _rank_products_by_niche(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's ``line_count`` and sales rank (``position``) within its niche (category and price tier).

    Products without a niche are dropped.
    """
    sales = lines.groupBy("product_id").agg(F.count("*").alias("line_count"))
    product_niches = (
        with_price_tier(products).select("product_id", *NICHE_COLUMNS).dropna()
    )
    product_sales = product_niches.join(sales, "product_id", "left").fillna(
        {"line_count": 0}
    )
    ranked = number_rows(
        product_sales,
        NICHE_COLUMNS,
        best_seller_order(),
        HotKeys(product_niches, *NICHE_COLUMNS),
    )
    return materialize(ranked.drop("group_size"), "niche-rankings")


def _find_top_niches(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the niche with the most ``lines`` for each customer, with ``extra_aggs`` computed over those lines."""
    niche_counts = purchases.groupBy("customer_id", *NICHE_COLUMNS).agg(
        F.count("*").alias("lines"), *extra_aggs
    )
    return top_n_per_group(
        niche_counts, ["customer_id"], [desc("lines"), *NICHE_COLUMNS], 1
    )


def _find_unpurchased_positions(
    purchases: DataFrame, hot_customers: HotKeys
) -> DataFrame:
    """Return the first five unpurchased positions in each non-hot customer's top niche, using a single shuffle."""
    top_niches = _find_top_niches(
        hot_customers.gather(purchases), collect_set("position").alias("taken")
    )
    candidate_positions = sequence(
        lit(1), array_size("taken").cast("bigint") + LIST_LENGTH
    )
    unpurchased = F.slice(array_except(candidate_positions, "taken"), 1, LIST_LENGTH)
    exploded = top_niches.select(
        "customer_id", *NICHE_COLUMNS, posexplode(unpurchased).alias("rank", "position")
    )
    return exploded.withColumn("rank", col("rank") + 1)


def _find_unpurchased_positions_for_hot_keys(
    purchases: DataFrame, hot_customers: HotKeys
) -> DataFrame:
    """Skew-safe variant of ``_find_unpurchased_positions`` that avoids collecting a customer's lines in one partition.

    Each of the first five unpurchased positions is at most five past the start or past a purchased position, so only
    those positions are checked.
    """
    top_niches = materialize(_find_top_niches(purchases), "niches")
    niche_lookup = top_niches.select(
        "customer_id", struct(*NICHE_COLUMNS).alias("niche"), "lines"
    )
    in_candidate_range = (struct(*NICHE_COLUMNS) == col("niche")) & (
        col("position") < col("lines") + LIST_LENGTH
    )
    purchased = join_dimension(
        purchases, niche_lookup, "customer_id", "inner", hot_customers
    ).filter(in_candidate_range)
    start_positions = top_niches.select(
        "customer_id", *NICHE_COLUMNS, lit(0).alias("position")
    )
    base_positions = purchased.select(start_positions.columns).union(start_positions)
    unpurchased = (
        base_positions.withColumn("step", explode(lit(list(range(LIST_LENGTH + 1)))))
        .groupBy(
            "customer_id",
            *NICHE_COLUMNS,
            (col("position") + col("step")).alias("position"),
        )
        .agg(F.min("step").alias("step"))
        .filter(col("step") > 0)
    )
    return top_n_per_group(
        unpurchased, ["customer_id"], ["position"], LIST_LENGTH
    ).drop("step")


def recommend_within_budget(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Recommend five unpurchased best sellers from the category and price tier where each customer has the most lines.

    Customers are joined only to their first unpurchased positions, never to every product in the niche.
    """
    rankings = _rank_products_by_niche(lines, products)
    hot = LineKeys.of(lines)

    def join_rankings(purchases: DataFrame) -> DataFrame:
        return join_dimension(purchases, rankings, "product_id", "inner", hot.products)

    unpurchased = hot.customers.route(
        filter_lines_with_customer(lines).select("customer_id", "product_id"),
        lambda regular_rows: _find_unpurchased_positions(
            join_rankings(regular_rows), hot.customers
        ),
        lambda hot_rows: _find_unpurchased_positions_for_hot_keys(
            join_rankings(hot_rows), hot.customers
        ),
    )
    recommendations = join_dimension(
        materialize(unpurchased, "free-positions"),
        rankings,
        [*NICHE_COLUMNS, "position"],
        "inner",
    )
    return recommendations.select(
        "customer_id", "rank", "product_id", *NICHE_COLUMNS, "line_count"
    )
