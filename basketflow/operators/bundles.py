"""Frequent itemset mining for kinds of clothing that are often bought together."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    product,
    sort_array,
)

from basketflow.operators.dimensions import KIND_COLUMNS, get_product_kinds
from basketflow.operators.skew import join_dimension, repartition_if_small
from basketflow.sources.scratch import materialize

MAX_ITEMS_PER_TASK = 1_000_000


def mine_outfit_bundles(
    lines: DataFrame,
    products: DataFrame,
    min_support: float = 0.002,
    min_baskets: int = 5,
    max_kinds: int = 4,
) -> DataFrame:
    """Return frequent itemsets of two to ``max_kinds`` product kinds across invoices, with their support and lift.

    Baskets are deduplicated by kind, so the number of kinds in the catalog bounds their size. Each basket is mined as a
    single-itemset sequence: PrefixSpan extends only frequent itemsets and supports a maximum pattern length, whereas
    FP-growth would enumerate every subset of the bulk orders.
    """
    kinds = get_product_kinds(products).select(
        "product_id", concat_ws(" > ", *KIND_COLUMNS).alias("kind")
    )
    invoice_kinds = join_dimension(
        lines.select("invoice_id", "product_id").dropna(), kinds, "product_id", "inner"
    )
    baskets = materialize(
        invoice_kinds.groupBy("invoice_id").agg(
            array(collect_set("kind")).alias("sequence")
        ),
        "baskets",
    )
    num_baskets = max(baskets.count(), 1)
    min_count = max(min_baskets, ceil(Fraction(str(min_support)) * num_baskets))
    # PrefixSpan uses ceil(minSupport * basket count). Subtract 0.5 so floating-point error cannot shift the threshold.
    support_threshold = min(1.0, (min_count - 0.5) / num_baskets)
    prefix_span = PrefixSpan(
        minSupport=support_threshold,
        maxPatternLength=max_kinds,
        maxLocalProjDBSize=MAX_ITEMS_PER_TASK,
    )
    patterns = prefix_span.findFrequentSequentialPatterns(
        repartition_if_small(baskets, "invoice_id")
    ).filter(col("freq") >= min_count)
    items = sort_array(flatten("sequence")).alias("members")
    itemsets = materialize(
        patterns.select(items, col("freq").alias("baskets")), "frequent-kinds"
    )

    support = col("baskets") / num_baskets
    size = array_size("members")
    item_support = itemsets.filter(size == 1).select(
        col("members")[0].alias("kind"), support.alias("alone")
    )
    bundle_items = join_dimension(
        itemsets.filter(size > 1).withColumn("kind", explode("members")),
        item_support,
        "kind",
    )
    bundles = bundle_items.groupBy("members", "baskets").agg(
        product("alone").alias("by_chance")
    )
    return bundles.select(
        array_join("members", " + ").alias("outfit"),
        size.alias("kinds"),
        "baskets",
        support.alias("support"),
        (support / col("by_chance")).alias("lift"),
    )
