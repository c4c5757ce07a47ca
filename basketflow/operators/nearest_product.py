"""Fuzzy-match descriptions to the catalog with an exact similarity search that avoids comparing all pairs.

Similarity is the Jaccard index of two texts' word sets. Product texts reuse a small vocabulary, so a join on single
words would pair each text with a fixed fraction of the whole catalog. The search instead works in two steps:

1. Join on hashed word subsets, keeping only the shortest product for each subset. Short texts emit every subset large
   enough to reach the similarity threshold, so this resolves all pairs of short texts with no fan-out.
   Long texts emit only the subsets that omit at most one word.
2. Use a prefix filter (Chaudhuri et al., 2006) to find pairs with a long text that could still beat that result. The
   better the initial match, the fewer and rarer the words that must be looked up.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_size,
    array_union,
    asc_nulls_first,
    ceil,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from basketflow.functions.text import distinct_words
from basketflow.operators.skew import (
    HotKeys,
    join_dimension,
    repartition_if_small,
    tiled_join,
)
from basketflow.sources.scratch import materialize, materialize_concurrently

MIN_SIMILARITY = 0.6
MAX_SHORT_TEXT_WORDS = 12
ROUNDING_TOLERANCE = 1e-9


def _min_required_overlap(size: Column) -> Column:
    """Return the minimum word overlap a text of this size needs to reach the similarity threshold in ``bar``."""
    return ceil(size * col("bar") - ROUNDING_TOLERANCE)


def _hash_word_subsets(texts: DataFrame, key: str) -> DataFrame:
    """Return (key, size, subset, shared) rows: ``subset`` is the XOR of a subset's word hashes, ``shared`` its word count."""

    def build_subset_struct(subset_hash: Column, word_count: Column) -> Column:
        return struct(subset_hash.alias("subset"), word_count.alias("shared"))

    def add_subsets_without_word(acc: Column, word_hash: Column) -> Column:
        reducible = F.filter(acc, lambda entry: entry.shared > col("smallest"))
        reduced = transform(
            reducible,
            lambda entry: build_subset_struct(
                entry.subset.bitwiseXOR(word_hash), entry.shared - 1
            ),
        )
        return concat(acc, reduced)

    size = col("size")
    helper_columns = {
        "smallest": when(
            size <= MAX_SHORT_TEXT_WORDS, _min_required_overlap(size)
        ).otherwise(size - 1),
        "hashes": transform("words", lambda word: xxhash64(word)),
    }
    full_set_hash = aggregate(
        "hashes",
        lit(0).cast("bigint"),
        lambda acc, word_hash: acc.bitwiseXOR(word_hash),
    )
    subsets = aggregate(
        "hashes",
        array(build_subset_struct(full_set_hash, size)),
        add_subsets_without_word,
    )
    return (
        repartition_if_small(texts, key)
        .withColumns(helper_columns)
        .select(key, "size", inline(subsets))
    )


def _select_best_match(scored: DataFrame) -> DataFrame:
    """Return the most similar product for each text, breaking ties by lowest product ID."""
    best_match = F.min(struct((-col("similarity")).alias("distance"), "product_id"))
    return scored.groupBy("text_id").agg(
        best_match.product_id.alias("product_id"),
        (-best_match.distance).alias("similarity"),
    )


def _match_by_subsets(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    shortest_product = F.min(struct("size", "product_id")).alias("product")
    subset_index = materialize(
        _hash_word_subsets(catalog, "product_id")
        .groupBy("subset")
        .agg(shortest_product),
        "subset-owners",
    )
    hot = HotKeys(queries, "subset", expand=partial(_hash_word_subsets, key="text_id"))
    # Spark's size estimate misses the many subsets per text; the hint keeps it from broadcasting them.
    joined = join_dimension(
        _hash_word_subsets(queries, "text_id").hint("merge"),
        subset_index,
        "subset",
        "inner",
        hot,
    )
    similarity = col("shared") / (col("size") + col("product.size") - col("shared"))
    return _select_best_match(
        joined.select("text_id", "product.product_id", similarity.alias("similarity"))
    )


def _select_prefix_filter_words(
    texts: DataFrame, key: str, word_frequencies: DataFrame
) -> DataFrame:
    """Return the prefix (rarest words) of each text that could match a long text.

    A match must share at least one prefix word to reach the similarity threshold in ``bar``.
    """
    eligible_texts = texts.filter(
        col("size") >= _min_required_overlap(lit(MAX_SHORT_TEXT_WORDS + 1))
    )
    words = join_dimension(
        eligible_texts.select(key, "size", "bar", explode("words").alias("word")),
        word_frequencies,
        "word",
    )
    position = row_number().over(
        Window.partitionBy(key).orderBy(asc_nulls_first("products"), "word")
    )
    ranked_words = words.withColumn("remaining", col("size") - position + 1).drop(
        "products"
    )
    return ranked_words.filter(col("remaining") >= _min_required_overlap(col("size")))


def _find_long_text_candidates(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the (text_id, product_id) pairs that include a long text and could reach the query's threshold in ``bar``."""
    is_long = col("size") > MAX_SHORT_TEXT_WORDS
    counts = (
        catalog.select(explode("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("products"))
    )
    word_frequencies = materialize(counts, "word-rarity")
    probes = _select_prefix_filter_words(
        queries, "text_id", word_frequencies
    ).withColumn("long_text", is_long)
    # Short product descriptions join only to long queries; long descriptions join to both short and long queries.
    postings = _select_prefix_filter_words(
        catalog, "product_id", word_frequencies
    ).select(
        "word",
        explode(when(is_long, lit([True, False])).otherwise(lit([True]))).alias(
            "long_text"
        ),
        struct("product_id", "size", "remaining").alias("product"),
    )
    joined = tiled_join(
        *materialize_concurrently(probes=probes, postings=postings),
        ["word", "long_text"]
    )
    max_overlap = least("remaining", "product.remaining")
    max_similarity = max_overlap / (col("size") + col("product.size") - max_overlap)
    return (
        joined.filter(max_similarity >= col("bar"))
        .select("text_id", "product.product_id")
        .distinct()
    )


def _compute_jaccard_similarities(
    candidates: DataFrame, queries: DataFrame, catalog: DataFrame
) -> DataFrame:
    pairs = join_dimension(
        candidates,
        catalog.select("product_id", col("words").alias("product_words")),
        "product_id",
    )
    pairs = join_dimension(
        pairs,
        queries.select("text_id", "words"),
        "text_id",
        hot=HotKeys(candidates, "text_id"),
    )
    intersection = array_intersect("words", "product_words")
    union = array_union("words", "product_words")
    return pairs.withColumn("similarity", array_size(intersection) / array_size(union))


def find_nearest_products(
    descriptions: DataFrame, products: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the most similar product and its similarity for each distinct ``description`` with no exact catalog match.

    Both are null where no product reaches ``min_similarity``.
    """
    product_texts = products.select(
        "product_id", col("description_en").alias("description")
    ).dropna()
    query_texts, catalog_texts = (
        df.select("description").distinct() for df in (descriptions, product_texts)
    )
    unmatched = query_texts.join(catalog_texts, "description", "left_anti")
    words = distinct_words(col("description"))
    search_columns = {"size": array_size("words"), "bar": lit(min_similarity)}
    word_sets = product_texts.groupBy(words.alias("words")).agg(
        F.min("product_id").alias("product_id")
    )
    queries, catalog = materialize_concurrently(
        wanted=unmatched.withColumns(
            {"text_id": monotonically_increasing_id(), "words": words}
        ).withColumns(search_columns),
        offered=word_sets.withColumns(search_columns).filter(col("size") > 0),
    )
    subset_matches = materialize(_match_by_subsets(queries, catalog), "subset-matches")
    tightened_queries = queries.join(subset_matches, "text_id", "left").withColumn(
        "bar", greatest("similarity", "bar")
    )
    candidates = materialize(
        _find_long_text_candidates(tightened_queries, catalog).unionByName(
            subset_matches.drop("similarity")
        ),
        "candidates",
    )
    matches = _select_best_match(
        _compute_jaccard_similarities(candidates, queries, catalog)
    ).filter(col("similarity") >= min_similarity)
    return queries.join(matches, "text_id", "left").select(
        "description", "product_id", "similarity"
    )
