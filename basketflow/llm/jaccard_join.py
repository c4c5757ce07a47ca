"""Exact Jaccard self-join on documents' word shingles, using the size-aware algorithm (Deng, Tao and Li, 2018).

1. Identical shingle sets are deduplicated. Sets with too many shingles that occur in no other set are pruned.
2. Shingles are ordered rarest first for prefix filtering. Two similar sets must share one shingle in their prefixes,
   and ``c`` shingles once each prefix is extended by ``c - 1``.
3. Light (small) sets enumerate the ``c``-subsets of their prefix and match on equal subsets. Heavy (large) sets would
   have too many subsets, so they scan the posting lists of single shingles. The size boundary is chosen to minimize
   the combined cost.
4. Posting lists are never expanded into pairs. Each is assigned to its most central member, the leader. A leader's
   lists are merged into one candidate group, which is verified in tiles of bounded size.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from basketflow.llm.arrays import (
    list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    struct_array,
)
from basketflow.llm.components import connected_components
from basketflow.llm.identity import (
    deduplicate_by_id,
    semi_join_ids,
    with_canonical_id,
    anti_join_ids,
)
from basketflow.llm.set_tiles import verify_tiles
from basketflow.llm.shared_hashes import find_duplicate_hash_positions
from basketflow.llm.steps import stored
from basketflow.llm.texts import HashLists, Texts, make_text_udf
from basketflow.operators.skew import HotKeys, join_dimension
from basketflow.session import get_shuffle_partitions
from basketflow.sources.scratch import materialize

SIZE_CLASSES_PER_DOUBLING = 4
# Costs, in index entries, of shuffling a set to one more candidate group and of comparing two sets within a tile.
VISIT_COST, COMPARISON_COST = 3, 0.005
SET_COLUMNS = ("doc_id", "size", "centrality")


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Each shingle has ``shingle_words`` words. The other settings affect only performance: light sets enumerate subsets
    of ``subset_size``; ``boundary`` overrides the cost-based minimum size of a heavy set; and each side of a tile is
    limited to roughly ``tile_sets`` sets or ``tile_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    subset_size: int = 2
    boundary: int | None = None
    tile_sets: int = 500
    tile_shingles: int = 300_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @property
    def fraction(self) -> Fraction:
        """The threshold as an exact fraction, so that ties are resolved with integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def reaches(self, part: Column, total: Column) -> Column:
        """Return whether ``part`` is at least ``threshold * total``."""
        return (
            part.cast("bigint") * self.fraction.denominator
            >= total.cast("bigint") * self.fraction.numerator
        )

    def sets(self, texts: Texts) -> HashLists:
        """Return the distinct shingles of each text, after lowercasing A-Z and splitting on ASCII whitespace."""
        return texts.lower().split().shingles(self.shingle_words).distinct()

    def witnesses(self, sets: HashLists) -> HashLists:
        """Sample the shingles in a fixed hash range that is wide enough to rule out most dissimilar sets."""
        mask = sets.hashes.astype(np.uint16) < min(
            2**16, round(2**17 * (1 - self.threshold)) + 2**10
        )
        return HashLists(
            sets.hashes[mask],
            np.bincount(
                sizes_to_parent_indices(sets.sizes)[mask], minlength=len(sets.sizes)
            ),
        )


class JaccardJoinResult(NamedTuple):
    """The result of the join.

    ``members`` has one row per document: doc_id, n_shingles, and the canonical id ``original``, which is the smallest
    id with an identical, non-empty set. ``links`` has the (larger, smaller) canonical ids of similar sets.
    """

    members: DataFrame
    links: DataFrame


@stored
def _members(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    def summarize(texts: Texts) -> pa.Array:
        sets = join.sets(texts)
        digests = [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(sets.hashes, sizes_to_offsets(sets.sizes)[1:-1])
        ]
        digest = pa.array(digests, pa.binary(), mask=sets.sizes == 0)
        return struct_array(
            n_shingles=sets.sizes, witnesses=join.witnesses(sets).sizes, digest=digest
        )

    summary = make_text_udf(
        summarize, "n_shingles bigint, witnesses bigint, digest binary"
    )("text")
    return with_canonical_id(
        materialize(
            docs.select("doc_id", summary.alias("set")).select("doc_id", "set.*"),
            "digests",
        )
    )


@stored
def _linkable_ids(docs: DataFrame, members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return canonical ids whose sets can still reach the threshold without the sampled shingles unique to them."""
    canonical = members.filter(
        (col("doc_id") == col("original")) & (col("n_shingles") > 0)
    )
    texts = anti_join_ids(docs, members.filter(col("doc_id") != col("original")))
    n_hashes = canonical.agg(F.sum("witnesses")).first()[0] or 0
    shared_counts = (
        find_duplicate_hash_positions(
            texts, lambda batch: join.witnesses(join.sets(batch)), n_hashes
        )
        .groupBy("doc_id")
        .count()
    )
    n_unshared = col("witnesses") - coalesce("count", lit(0))
    with_counts = canonical.join(shared_counts, "doc_id", "left")
    return with_counts.filter(
        join.reaches(col("n_shingles") - n_unshared, col("n_shingles"))
    ).select("doc_id")


@stored
def _shingle_sets(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    def hash_shingles(texts: Texts) -> pa.Array:
        sets = join.sets(texts)
        return list_array(sets.hashes.view(np.int64), sets.sizes)

    return docs.select(
        "doc_id",
        make_text_udf(hash_shingles, "array<bigint>")("text").alias("shingles"),
    )


@stored
def _prefixes(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each set's prefix: the shingles that may be among the first ``subset_size`` it shares with a similar set.

    ``opens`` flags those that may be the first shared shingle, and ``holders`` is the number of sets containing the
    shingle. A set's ``centrality`` increases with its total overlap with other sets.
    """

    def explode_shingles(df: DataFrame) -> DataFrame:
        with_size = df.select("doc_id", size("shingles").alias("size"), "shingles")
        return with_size.select("doc_id", "size", explode("shingles").alias("shingle"))

    doc_freqs = (
        explode_shingles(sets)
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    hot_keys = HotKeys(sets, "shingle", expand=explode_shingles)
    shared = join_dimension(
        explode_shingles(sets),
        materialize(doc_freqs, "holders"),
        "shingle",
        "inner",
        hot_keys,
    )
    freq_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    overlap = F.sum("holders").over(
        freq_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = shared.withColumns(
        {
            "remaining": row_number().over(freq_window),
            "centrality": overlap / sqrt("size"),
        }
    )
    prefixes = ranked.filter(
        join.reaches(col("remaining") + join.subset_size - 1, col("size"))
    )
    return prefixes.withColumn("opens", join.reaches(col("remaining"), col("size")))


def find_min_cost_boundary(size_classes: Sequence[tuple[int, float, float]]) -> int:
    """Return the cost-optimal minimum size of a heavy set, given (max size, light cost, heavy cost) per size class."""
    boundary, savings, best_savings = 0, 0.0, 0.0
    for max_size, enumeration_cost, scan_cost in sorted(size_classes):
        savings += scan_cost - enumeration_cost
        if savings > best_savings:
            boundary, best_savings = max_size + 1, savings
    return boundary


def _estimate_heavy_boundary(prefixes: DataFrame, join: JaccardJoin) -> int:
    """Estimate the size boundary between light and heavy sets from a cost model.

    A light set costs one index entry per subset. A heavy set has fewer, but each may yield false-positive candidates.
    """
    set_stats = prefixes.groupBy("doc_id", "size").agg(
        F.count("*").alias("length"),
        count_if("opens").alias("lists"),
        F.max(when(col("opens"), col("holders"))).alias("partners"),
    )
    n_subsets = lit(1.0)
    for i in range(join.subset_size):
        n_subsets = n_subsets * greatest(col("length") - i, lit(0)) / (i + 1)
    size_classes = set_stats.filter(col("lists") > 0).groupBy(
        ceil(log2("size") * SIZE_CLASSES_PER_DOUBLING)
    )
    scan_cost = col("lists") * (1 + VISIT_COST) + col("partners") * COMPARISON_COST
    costs = size_classes.agg(F.max("size"), F.sum(n_subsets), F.sum(scan_cost))
    return find_min_cost_boundary([tuple(row[1:]) for row in costs.collect()])


def _build_subset_entries(prefixes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Build one index entry per prefix subset, padding with shared placeholders so even the smallest sets have one."""
    ranked = sort_array(collect_list(struct("remaining", "shingle")), asc=False)
    sets = prefixes.groupBy(*SET_COLUMNS).agg(
        F.max("remaining").alias("remaining"), ranked["shingle"].alias("rest")
    )
    padding = F.filter(
        lit(list(range(join.subset_size))),
        lambda count: join.reaches(count, col("size")),
    )
    subsets = sets.withColumns(
        {"rest": concat("rest", array_repeat(lit(0), size(padding))), "list": lit(0)}
    )
    for _ in range(join.subset_size):
        exploded = subsets.select("*", posexplode("rest").alias("place", "shingle"))
        rest = F.slice("rest", col("place") + 2, size("rest")).alias("rest")
        subsets = exploded.select(
            *SET_COLUMNS, "remaining", xxhash64("list", "shingle").alias("list"), rest
        )
    return subsets.select(*SET_COLUMNS, "remaining", "list", lit(True).alias("seeks"))


@stored
def _list_entries(prefixes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Build each set's posting list entries. ``seeks`` is true if the set probes the list, false if it is only indexed.

    A set shares at most ``remaining`` shingles with any candidate that it first matches on that list.
    """
    boundary = lit(
        _estimate_heavy_boundary(prefixes, join)
        if join.boundary is None
        else join.boundary
    )
    is_heavy = col("size") >= boundary
    indexed = prefixes.filter(col("opens") & join.reaches(col("size"), boundary))
    postings = indexed.select(
        *SET_COLUMNS, "remaining", col("shingle").alias("list"), is_heavy.alias("seeks")
    )
    return postings.unionByName(_build_subset_entries(prefixes.filter(~is_heavy), join))


@stored
def _neighbourhoods(entries: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return distinct (leader, doc_id, size) rows such that any two similar sets share at least one leader.

    Near-duplicates share many posting lists. Those lists have the same leader, so they merge into one candidate group.
    """
    list_stats = entries.groupBy("list").agg(
        max_by("doc_id", struct("centrality", "doc_id")).alias("leader"),
        F.min("size").alias("smallest"),
        (F.max("seeks") & (F.count("*") > 1)).alias("scanned"),
    )
    candidates = join_dimension(
        entries, materialize(list_stats.filter("scanned"), "lists"), "list", "inner"
    )
    can_reach_threshold = join.reaches(
        col("remaining"), col("size") + col("smallest") - col("remaining")
    )
    return (
        candidates.filter(can_reach_threshold)
        .select("leader", "doc_id", "size")
        .distinct()
    )


def _count_stripes(join: JaccardJoin, condition: Column) -> Column:
    """Return the number of stripes (tile sides) needed for the sets in a candidate group that match ``condition``."""
    n_sets = count_if(condition)
    n_shingles = F.sum(when(condition, col("size")).otherwise(0))
    return least(
        n_sets, ceil(greatest(n_sets / join.tile_sets, n_shingles / join.tile_shingles))
    ).cast("int")


@stored
def _links_to_leaders(
    neighbours: DataFrame, sets: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return (leader, doc_id) for the sets similar to their leader, in candidate groups too large for one tile."""
    stripe_counts = neighbours.groupBy("leader").agg(
        _count_stripes(join, lit(True)).alias("stripes")
    )
    large_groups = materialize(
        stripe_counts.filter(col("stripes") > 1).select("leader"), "crowded"
    )
    candidates = materialize(
        join_dimension(neighbours, large_groups, "leader", "inner").select(
            "leader", "doc_id"
        ),
        "followers",
    )
    leaders = materialize(
        semi_join_ids(sets, large_groups.toDF("doc_id")).toDF(
            "leader", "leader_shingles"
        ),
        "leaders",
    )
    pairs = join_dimension(
        join_dimension(candidates, semi_join_ids(sets, candidates), "doc_id"),
        leaders,
        "leader",
        hot=HotKeys(candidates, "leader"),
    )
    overlap = size(array_intersect("shingles", "leader_shingles"))
    is_similar = join.reaches(
        overlap, size("shingles") + size("leader_shingles") - overlap
    )
    return pairs.filter(is_similar).select("leader", "doc_id")


@stored
def _verified_links(
    neighbours: DataFrame,
    settled: DataFrame,
    sets: DataFrame,
    join: JaccardJoin,
    every_link: bool,
) -> DataFrame:
    """Compare the stripes of each candidate group pairwise and return the verified links.

    Sets in ``settled`` are already linked to their leader, so they are not compared with each other. This keeps the
    cost linear for very large groups of near-duplicates.
    """
    flagged = neighbours.join(
        settled.withColumn("settled", lit(True)), ["leader", "doc_id"], "left"
    )
    flagged = materialize(flagged, "neighbours")
    is_pending = col("settled").isNull()
    grids = flagged.groupBy("leader").agg(
        _count_stripes(join, is_pending).alias("open"),
        _count_stripes(join, ~is_pending).alias("closed"),
        F.count("*").alias("sets"),
    )
    candidates = join_dimension(
        flagged,
        materialize(grids.filter("sets > 1 AND open > 0"), "grids"),
        "leader",
        "inner",
    )
    id_hash = xxhash64("doc_id")
    stripe = col("stripe")
    other = col("other")
    stripe_id = (
        when(is_pending, pmod(id_hash, "open"))
        .otherwise(col("open") + pmod(id_hash, "closed"))
        .cast("int")
    )
    other_stripes = sequence(
        lit(0), col("open") + when(is_pending, col("closed")).otherwise(0) - 1
    )
    assignments = materialize(
        candidates.select(
            "leader", "doc_id", stripe_id.alias("stripe"), other_stripes.alias("others")
        ),
        "places",
    )

    replicated = join_dimension(
        assignments, semi_join_ids(sets, assignments), "doc_id", "inner"
    ).withColumn("other", explode("others"))
    tile_coords = least(stripe, other).alias("row"), greatest(stripe, other).alias(
        "column"
    )
    tiles = replicated.select(
        "leader", *tile_coords, (stripe <= other).alias("probes"), "doc_id", "shingles"
    )
    partitioned = tiles.repartition(
        get_shuffle_partitions(sets.sparkSession), "leader", "row", "column"
    )
    tile_links = partitioned.sortWithinPartitions(
        "leader", "row", "column", desc("probes"), "doc_id"
    ).mapInArrow(
        partial(verify_tiles, join.fraction, every_link),
        "larger bigint, smaller bigint",
    )
    leader_links = settled.filter("leader != doc_id").select(
        greatest("leader", "doc_id"), least("leader", "doc_id")
    )
    return tile_links.union(leader_links).distinct()


def find_similar_sets(
    docs: DataFrame, join: JaccardJoin = JaccardJoin(), every_link: bool = False
) -> JaccardJoinResult:
    """Self-join the documents on the Jaccard similarity of their shingle sets.

    By default, the links are a subset of the similar pairs with the same connected components. With ``every_link``,
    all pairs are returned, which can be quadratic in the size of a near-duplicate group. A text shorter than a shingle
    yields one shingle of all its words. A null text or one without words has an empty set and no links. Rows with a
    null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    members = _members(texts, join)
    sets = _shingle_sets(
        semi_join_ids(texts, _linkable_ids(texts, members, join)), join
    )
    neighbours = _neighbourhoods(_list_entries(_prefixes(sets, join), join), join)
    settled = (
        neighbours.drop("size").limit(0)
        if every_link
        else _links_to_leaders(neighbours, sets, join)
    )
    return JaccardJoinResult(
        members.drop("witnesses"),
        _verified_links(neighbours, settled, sets, join, every_link),
    )


def find_duplicate_groups(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return doc_id, n_shingles and component_id for each document from ``find_similar_sets``.

    ``component_id`` is the smallest id in the document's connected component.
    """
    members, links = find_similar_sets(docs, join)
    grouped = join_dimension(
        members,
        connected_components(links).toDF("original", "component_id"),
        "original",
    )
    return grouped.select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "original").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_duplicate_groups``, preserving all columns."""
    duplicates = find_duplicate_groups(docs, join).filter(
        col("doc_id") != col("component_id")
    )
    return anti_join_ids(
        deduplicate_by_id(docs), materialize(duplicates.select("doc_id"), "duplicates")
    )
