"""Tests for base quality metrics (against a pure-Python reference) and divergence-based quality filters."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketflow.llm import jobs
from basketflow.llm.quality_rules import (
    QualityRules,
    assess,
    assess_texts,
    jensen_shannon,
    learn_references,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_sample_rows,
    make_texts,
)
from tests.support import sample_dir

FRAGMENTS = ["a ", "a\n", "A ", "é|", "\r\n", "\xa0", "\t", "🙂"]


def base_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40), min_size=1))
def test_base_counts_match_python_reference(fragment_lists):
    texts = [*map("".join, fragment_lists), *EDGE_CASE_TEXTS]
    actual = assess_texts(make_texts(texts), [], QualityRules()).to_pylist()
    assert [tuple(row.values())[:6] for row in actual] == list(map(base_counts, texts))
    assert all(
        row["kept"] != row["base_failed"] and row["word_distance"] is None
        for row in actual
    )


def test_jensen_shannon_distance_matches_known_values():
    assert jensen_shannon(
        np.array([[3, 0], [0, 5], [2, 2]]), np.array([1, 0])
    ) == pytest.approx([0, 1, 0.5579230])


def test_rejects_texts_diverging_from_all_languages_unless_too_short(spark):
    def generate_german_text(seed):
        return generate_text(seed, 200, "zu ä sch ein keit ber", "der die und")

    rows = [(generate_text(seed, 200), "en") for seed in range(20)] + [
        (generate_german_text(seed), "de") for seed in range(20)
    ]
    rows += [
        ("spam " * 9000, "en"),
        (generate_text(0, 50), "rare"),
        (generate_text(0, 5000), None),
    ]
    rows += [(text, "de") for text in EDGE_CASE_TEXTS]
    references = learn_references(
        spark.createDataFrame(rows, "text string, lang string")
    )
    assert [reference.language for reference in references] == ["de", "en"]
    assert (
        references[1].words["the"] == pytest.approx(1 / 9, abs=0.02)
        and "spam" not in references[1].words
    )

    unseen_text = generate_text("fresh", 200)
    expected_kept = {
        unseen_text: True,
        generate_german_text("fresh"): True,
        generate_text("long", 100_000): True,
        unseen_text.upper(): False,
        unseen_text.replace(" ", "### "): False,
        " ".join(word for word in unseen_text.split() if len(word) > 4)
        + " "
        + generate_text(1, 200, common="keyword"): False,
        generate_text("fresh", 15).upper(): True,
        None: False,
    }
    actual = (
        create_documents_df(spark, enumerate(expected_kept))
        .select("text", assess("text", references))
        .collect()
    )
    assert {text: metrics.kept for text, metrics in actual} == expected_kept
    assert dict(actual)[generate_german_text("fresh")].nearest_language == "de"


def test_low_resource_languages_are_not_filtered_by_dominant_language_vocabulary(
    spark, tmp_path
):
    german_vocab = ("zu ä sch ein keit ber", "der die und")
    rare_vocab = ("pa qi xo", "ng wa ko")
    rows = [(generate_text(seed, 200), "en", True) for seed in range(30)]
    rows += [
        (generate_text(seed, 200, *german_vocab), "de", True) for seed in range(20)
    ]
    rows += [
        (generate_text(20, 200, *german_vocab).upper(), "de", False),
        (generate_text(30, 200), "de", True),
    ]
    rows += [
        (generate_text(0, 200, *rare_vocab), "rare", True),
        ("spam " * 200, "rare", False),
    ]
    rows += [
        (generate_text(31, 200), None, True),
        (generate_text(32, 200).upper(), None, False),
    ]
    texts, languages, expected_kept = zip(*rows)
    table = pa.table({"doc_id": range(len(rows)), "text": texts, "lang": languages})
    pq.write_table(table, tmp_path / "documents.parquet")
    actual = collect_by_id(
        jobs.quality_verdicts(spark, str(tmp_path), QualityRules(max_languages=1))
    )
    assert tuple(actual[doc_id].kept for doc_id in range(len(rows))) == expected_kept
    assert [actual[doc_id].nearest_language for doc_id in (0, 30, 51)] == [
        "en",
        "de",
        "en",
    ]


def test_empty_table_returns_no_references_or_assessments(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        learn_references(empty_df, "label")
        == empty_df.select(assess("text", [])).collect()
        == []
    )


def test_quality_job_matches_reference_counts_and_labels(spark):
    rows = collect_by_id(jobs.quality_verdicts(spark, sample_dir("sf0.1")))
    expected = {
        row["doc_id"]: base_counts(row["text"])
        for row in read_sample_rows("sf0.1", "documents")
    }
    assert {doc_id: row[1:7] for doc_id, row in rows.items()} == expected
    labeled_rows = [
        (label["quality"], rows[label["doc_id"]])
        for label in read_sample_rows("sf0.1", "labels")
    ]
    keep_rates = [
        np.mean(
            [
                row.kept
                for quality, row in labeled_rows
                if quality == level and not row.base_failed
            ]
        )
        for level in (0, 1)
    ]
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.99
