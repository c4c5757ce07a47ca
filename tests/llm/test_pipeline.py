"""End-to-end pipeline tests: each stage is applied to the output of the previous stage."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, min_by, struct, when

import corpus_pipeline
from basketflow.llm.tables import read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.llm.test_decontamination import compute_expected_contamination
from tests.llm.test_jaccard_join import compute_expected_clusters
from tests.support import collect_rows, sample_dir

BENCHMARK_ITEM = generate_text("item", 30)
EDGE_CASE_ROWS = list(enumerate(EDGE_CASE_TEXTS))
REGULAR_ROWS = [(100 + seed, generate_text(seed, 80)) for seed in range(20)] + [
    (200, generate_text("long", 20_000))
]
LEAK = (201, f"{generate_text('host', 60)} {BENCHMARK_ITEM}")
COPY = (202, REGULAR_ROWS[0][1])
UNNAMED = (None, REGULAR_ROWS[1][1])
DUPLICATE_ROW = REGULAR_ROWS[2]
ROWS = [*EDGE_CASE_ROWS, *REGULAR_ROWS, LEAK, COPY, UNNAMED, DUPLICATE_ROW]


@pytest.fixture(scope="module")
def side_tables(tmp_path_factory):
    """Write label and benchmark tables for ``ROWS``, including nulls and duplicates, and return their directory."""
    data_dir = tmp_path_factory.mktemp("side-tables")
    labels = [
        {"doc_id": row[0], "quality": int(row not in EDGE_CASE_ROWS)} for row in ROWS
    ] + [{"doc_id": 100, "quality": None}]
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")
    pq.write_table(
        pa.table(
            {
                "item_id": [1, 1, None, 2],
                "text": [BENCHMARK_ITEM, BENCHMARK_ITEM, "", None],
            }
        ),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def create_untagged_documents_df(spark, rows):
    return create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["lang", "source"], lit(None).cast("string"))
    )


def test_each_stage_outputs_expected_rows(spark, tmp_path):
    token_rows = (
        corpus_pipeline.run(spark, sample_dir("sf0.01"), str(tmp_path))
        .orderBy("start")
        .collect()
    )
    source_docs = {
        row["doc_id"]: row for row in read_sample_rows("sf0.01", "documents")
    }
    stage_outputs = [
        collect_rows(spark.read.parquet(f"{tmp_path}/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        row == source_docs[row["doc_id"]] for rows in stage_outputs for row in rows
    )
    high_quality, deduplicated, decontaminated, mixed = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stage_outputs
    )

    assert (
        np.mean(
            [
                (row["doc_id"] in high_quality) == row["quality"]
                for row in read_sample_rows("sf0.01", "labels")
            ]
        )
        > 0.99
    )
    assert deduplicated.keys() == {
        canonical_id
        for _, _, canonical_id in compute_expected_clusters(
            high_quality.items(), 5, 0.8
        )
    }
    items = [
        (row["item_id"], row["text"]) for row in read_sample_rows("sf0.01", "benchmark")
    ]
    assert deduplicated.keys() - decontaminated.keys() == {
        row[0]
        for row in compute_expected_contamination(deduplicated.items(), items, 0.8)
    }
    assert (
        mixed.keys()
        < decontaminated.keys()
        < deduplicated.keys()
        < high_quality.keys()
        < source_docs.keys()
    )
    english_shares = [
        np.mean([source_docs[doc_id]["lang"] == "en" for doc_id in output])
        for output in (decontaminated, mixed)
    ]
    assert english_shares[1] < english_shares[0] - 0.1
    assert [row.doc_id for row in token_rows] == sorted(mixed) and any(
        tmp_path.glob("tokens/*.arrows")
    )


def test_single_incorrect_language_tag_does_not_shrink_mixture(spark):
    data_dir = sample_dir("sf0.01")
    docs = read_documents(spark, data_dir)
    shortest_doc_id = docs.agg(min_by("doc_id", struct("n_chars", "doc_id"))).first()[0]
    mistagged_docs = docs.withColumn(
        "lang", when(col("doc_id") == shortest_doc_id, "xx").otherwise(col("lang"))
    )
    baseline_count, mistagged_count = (
        corpus_pipeline.mix_languages(spark, df, data_dir).count()
        for df in (docs, mistagged_docs)
    )
    assert mistagged_count == pytest.approx(baseline_count, rel=0.02)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality", EDGE_CASE_ROWS),
        (
            "near_duplicates",
            [
                EDGE_CASE_ROWS[EDGE_CASE_TEXTS.index("two words")],
                COPY,
                UNNAMED,
                DUPLICATE_ROW,
            ],
        ),
        ("decontamination", [LEAK, UNNAMED]),
        ("mixing", []),
    ],
)
def test_filter_stages_drop_expected_edge_case_rows(spark, side_tables, stage, dropped):
    docs = create_untagged_documents_df(spark, ROWS)
    filtered_docs = dict(corpus_pipeline.STAGES)[stage](spark, docs, side_tables)
    assert filtered_docs.dtypes == docs.dtypes
    assert Counter(
        (row.doc_id, row.text) for row in filtered_docs.collect()
    ) == Counter(ROWS) - Counter(dropped)


def test_write_tokens_includes_all_edge_case_rows(spark, side_tables):
    token_rows = (
        corpus_pipeline.write_tokens(
            spark, create_untagged_documents_df(spark, ROWS), side_tables
        )
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in token_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.n_tokens for row in token_rows[1:3]] == [1, 1]


def test_every_stage_handles_empty_input(spark, side_tables):
    assert [
        stage(spark, create_untagged_documents_df(spark, []), side_tables).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
