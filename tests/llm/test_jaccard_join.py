"""Tests for the Jaccard join and near-duplicate clustering against a brute-force reference."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from basketflow.llm import jobs
from basketflow.llm.components import connected_components
from basketflow.llm.jaccard_join import (
    JaccardJoin,
    find_min_cost_boundary,
    drop_near_duplicates,
    find_duplicate_groups,
    find_similar_sets,
)
from basketflow.llm.set_tiles import find_tile_links
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    create_documents_df,
    make_near_duplicate,
    lower_ascii,
    generate_text,
    read_sample_rows,
)
from tests.support import sample_dir


def build_shingle_sets(rows, width):
    words_by_id = {
        doc_id: WORD_PATTERN.findall(lower_ascii(text)) for doc_id, text in rows
    }
    return {
        doc_id: frozenset(
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, min(len(words), 1)))
        )
        for doc_id, words in words_by_id.items()
    }


def compute_expected_pairs(shingle_sets, threshold):
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets, reverse=True):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    min_similarity = Fraction(str(threshold))
    return {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap
        >= min_similarity * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def compute_expected_clusters(rows, width, threshold):
    shingle_sets = build_shingle_sets(rows, width)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in compute_expected_pairs(shingle_sets, threshold):
        if right not in clusters[left]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        (doc_id, len(shingle_sets[doc_id]), min(cluster))
        for doc_id, cluster in clusters.items()
    }


@pytest.fixture(scope="module")
def rows():
    """Return near-duplicates of varying length, a similarity chain, a passage shared by a third of the texts, and edge cases."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c a b c",
        "a b c d",
        generate_text("long", 20_000),
        generate_text("long", 19_000),
    ]
    for length in (5, 8, 12, 20, 40, 90, 300):
        texts += [
            make_near_duplicate(
                generate_text(length, length), seed, seed % 4 * (1 + length // 60)
            )
            for seed in range(9)
        ]
    texts += [
        make_near_duplicate(generate_text("crowd", 80), seed, 1 + seed % 5)
        for seed in range(70)
    ]
    texts += [
        f"{generate_text(('own', seed), seed % 30)} {generate_text('passage', 45)}"
        for seed in range(70)
    ]
    texts += [
        " ".join(generate_text("chain", 200).split()[start : start + 60])
        for start in range(0, 100, 4)
    ]
    return list(zip(random.Random(3).sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.5, subset_size=2, boundary=25, tile_sets=16),
        JaccardJoin(4, 0.85, subset_size=3, boundary=100),
        JaccardJoin(5, 0.8, boundary=0),
    ],
)
def test_finds_all_similar_pairs_for_any_size_boundary(spark, rows, join):
    shingle_sets = build_shingle_sets(rows, join.shingle_words)
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    members, links = find_similar_sets(
        create_documents_df(spark, rows), join, every_link=True
    )
    assert {tuple(row) for row in members.collect()} == {
        (doc_id, len(shingles), canonical_ids.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    }
    distinct_sets = {doc_id: shingles for shingles, doc_id in canonical_ids.items()}
    assert sorted(map(tuple, links.collect())) == sorted(
        compute_expected_pairs(distinct_sets, join.threshold)
    )


def test_keeps_one_row_per_cluster_when_clusters_exceed_tile_size(
    spark, as_if_huge, rows
):
    docs = create_documents_df(
        spark, [*rows, rows[40], rows[0], (None, "no id"), (rows[41][0], None)]
    )
    deduplicated_docs = drop_near_duplicates(docs, JaccardJoin(4, 0.8, tile_sets=8))
    assert deduplicated_docs.columns == docs.columns
    canonical_ids = {
        canonical_id for _, _, canonical_id in compute_expected_clusters(rows, 4, 0.8)
    }
    assert sorted(
        (row.doc_id, row.text) for row in deduplicated_docs.collect()
    ) == sorted(row for row in rows if row[0] in canonical_ids)


def test_empty_table_returns_no_rows(spark):
    assert find_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_similarity_threshold_is_inclusive():
    sets = [np.arange(20), np.arange(17), np.arange(4, 20)]
    links = {
        (probe, match)
        for probe, matches in find_tile_links(sets, 3, Fraction(85, 100), True)
        for match in matches
    }
    assert links == {(0, 1)}


def test_tile_of_duplicates_yields_spanning_tree_instead_of_all_pairs():
    assert (
        sum(
            len(matches)
            for _, matches in find_tile_links(
                [np.arange(9)] * 50, 50, Fraction(4, 5), False
            )
        )
        == 49
    )


def test_size_boundary_minimizes_total_cost():
    assert (
        find_min_cost_boundary([(10, 3, 9), (20, 10, 8), (40, 20, 30), (80, 500, 40)])
        == 41
    )
    assert find_min_cost_boundary([(10, 9, 3)]) == find_min_cost_boundary([]) == 0


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)] + [
        (999, leaf) for leaf in range(100, 130)
    ]
    components = dict(
        connected_components(
            spark.createDataFrame(edges, "larger bigint, smaller bigint")
        ).collect()
    )
    assert components == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 999], 100
    )


def test_job_matches_brute_force(spark):
    expected = compute_expected_clusters(
        [
            (row["doc_id"], row["text"])
            for row in read_sample_rows("sf0.01", "documents")
        ],
        4,
        0.85,
    )
    assert sorted(
        map(tuple, jobs.near_duplicate_groups(spark, sample_dir("sf0.01")).collect())
    ) == sorted(expected)
