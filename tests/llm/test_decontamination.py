"""Tests for the containment search against a brute-force comparison of all document-item pairs."""

import re
import tracemalloc

import pytest

from basketflow.llm import jobs
from basketflow.llm.decontamination import (
    BenchmarkIndex,
    ContainmentSearchConfig,
    decontaminate,
    find_contamination,
    min_matching_hashes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    lower_ascii,
    generate_text,
    read_sample_rows,
    make_texts,
)
from tests.support import sample_dir

BENCHMARK_ITEMS = [
    *enumerate(generate_text(("item", size), size) for size in (3, 5, 9, 21, 60, 300)),
    (None, None),
    (8, ""),
]


def tokenize_words(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", lower_ascii(text))


def shingles(text, width):
    words = tokenize_words(text)
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def compute_expected_contamination(rows, items, threshold):
    widths = {
        (item_id, text): min(5, len(tokenize_words(text)))
        for item_id, text in items
        if tokenize_words(text)
    }
    item_sets = [
        (item_id, shingles(text, width)) for (item_id, text), width in widths.items()
    ]
    doc_sets = [
        (
            doc_id,
            set().union(*(shingles(text, width) for width in set(widths.values()))),
        )
        for doc_id, text in rows
    ]
    overlaps = [
        (doc_id, item_id, len(item_set & doc_set), len(item_set))
        for doc_id, doc_set in doc_sets
        for item_id, item_set in item_sets
    ]
    return sorted(
        (*row, row[2] / row[3]) for row in overlaps if row[2] / row[3] >= threshold
    )


@pytest.fixture(scope="module")
def rows():
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text('long', 150_000)} {BENCHMARK_ITEMS[1][1]}",
    ]
    for item_id, item in BENCHMARK_ITEMS[:6]:
        midpoint = len(item) // 2
        texts += [
            item,
            f"{generate_text(item_id, 900)} ({item.upper().replace(' ', ' - ')}) {generate_text(-item_id - 1, 70)}",
        ]
        texts += [
            f"{item[:midpoint]} {generate_text(item_id, 2000)} {item[midpoint:]}",
            f"{item[:midpoint]} {generate_text(item_id, 50)}",
        ]
        texts += [
            f"{generate_text(seed, 13 * seed)} {make_near_duplicate(item, seed, seed * len(item) // 900)} end"
            for seed in range(20)
        ]
    return [*enumerate(texts), (11, texts[11])]


@pytest.mark.parametrize(
    "search",
    [ContainmentSearchConfig(), ContainmentSearchConfig(threshold=0.4, block_items=3)],
)
def test_detects_exact_edited_and_split_items(spark, rows, search):
    matches = find_contamination(
        create_documents_df(spark, rows),
        create_documents_df(spark, BENCHMARK_ITEMS * 2, "item_id"),
        search,
    ).collect()
    assert sorted(map(tuple, matches)) == compute_expected_contamination(
        rows, BENCHMARK_ITEMS, search.threshold
    )
    assert any(row.containment < 1 for row in matches)


def test_removes_only_contaminated_and_null_id_rows(spark, rows):
    docs = create_documents_df(spark, [*rows, (None, "no id")])
    contaminated_ids = {
        row[0] for row in compute_expected_contamination(rows, BENCHMARK_ITEMS, 0.8)
    }
    clean_docs = decontaminate(
        docs, create_documents_df(spark, BENCHMARK_ITEMS, "item_id")
    )
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == sorted(
        doc_id for doc_id, _ in rows if doc_id not in contaminated_ids
    )


def test_empty_tables_and_texts_match_nothing(spark):
    items = create_documents_df(spark, BENCHMARK_ITEMS, "item_id")
    empty_items = create_documents_df(spark, [], "item_id")
    assert find_contamination(create_documents_df(spark, []), items).isEmpty()
    assert find_contamination(
        create_documents_df(spark, [(1, None), (2, "")]), items
    ).isEmpty()
    assert (
        decontaminate(
            create_documents_df(spark, BENCHMARK_ITEMS[:3]), empty_items
        ).count()
        == 3
    )


@pytest.mark.parametrize("longest", [4, 6])
def test_detects_items_shorter_than_shingle_width(longest):
    words = "red green blue black white grey".split()
    items = [" ".join(words[:length]) for length in range(longest + 1)]
    index = BenchmarkIndex(list(range(len(items))), items, ContainmentSearchConfig())
    texts = [
        f"{generate_text(0, 30)} {item.upper()}, {generate_text(1, 30)} {item}"
        for item in items
    ] + ["red", "green red", None]
    matches = index.matches(make_texts(texts)).to_pylist()
    expected = [list(range(1, length + 1)) for length in range(longest + 1)] + [
        [1],
        [1],
        [],
    ]
    assert [
        sorted(match["item_id"] for match in doc_matches) for doc_matches in matches
    ] == expected
    assert all(
        match["containment"] == 1 for doc_matches in matches for match in doc_matches
    )


def test_min_matching_hashes_increases_with_match_probability():
    assert [
        min_matching_hashes(64, match_probability, 1e-7)
        for match_probability in (0.1, 0.3, 0.4)
    ] == [1, 3, 7]


def test_job_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows("sf0.01", "documents")
    ]
    expected = compute_expected_contamination(
        rows,
        [
            (row["item_id"], row["text"])
            for row in read_sample_rows("sf0.01", "benchmark")
        ],
        0.8,
    )
    assert (
        expected
        == sorted(
            map(
                tuple,
                jobs.benchmark_contamination(spark, sample_dir("sf0.01")).collect(),
            )
        )
        != []
    )


def test_memory_is_bounded_when_all_items_and_documents_share_a_prompt():
    prompt = generate_text("prompt", 24)
    items = [f"{prompt} {generate_text(('question', i), 12)}" for i in range(1000)]
    texts = [f"{generate_text(i, 5)} {prompt}" for i in range(400)] + [
        f"{prompt} " * 400 + items[7],
        items[999],
    ]
    index = BenchmarkIndex(list(range(len(items))), items, ContainmentSearchConfig())
    tracemalloc.start()
    matches = index.matches(make_texts(texts)).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [[match["item_id"] for match in doc_matches] for doc_matches in matches] == [
        []
    ] * 400 + [[7], [999]]
    assert peak_bytes < 64 * 2**20
