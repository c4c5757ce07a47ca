"""Tests for the trained models: holdout accuracy, data leakage, and behaviour on edge-case and empty tables."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from basketflow.models import collaborative, embeddings, segments
from basketflow.plans import learning
from basketflow.plans.preparation_sql import NEXT_TARGETS, SPLIT_LINES
from basketflow.plans.recommending_sql import (
    BASELINE_QUALITY,
    BUDGET_RECOMMENDATIONS,
    COLD_START,
    EXPLAINED_RECOMMENDATIONS,
)
from basketflow.sources.tables import read_table
from tests.made_up import generate_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    group_rows,
    collect_rows,
    run_sql,
    sample_dir,
    read_table_rows,
)


@pytest.mark.parametrize(
    "job",
    [
        learning.click_model,
        learning.collaborative_recommendations,
        learning.next_category_model,
        learning.product_embeddings,
        learning.customer_segments,
        learning.predict_next_categories,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_click_model_meets_auc_and_calibration_thresholds(spark):
    scored = pd.DataFrame(
        collect_rows(learning.click_model(spark, sample_dir("sf0.1")))
    )
    click_count = scored.clicked.sum()
    u_statistic = (
        scored.click_probability.rank()[scored.clicked].sum()
        - click_count * (click_count + 1) / 2
    )
    assert u_statistic / click_count / (len(scored) - click_count) >= 0.61
    assert scored.click_probability.mean() == pytest.approx(
        scored.clicked.mean(), abs=0.02
    )


def test_holdout_clicks_do_not_leak_into_probabilities(
    spark, awkward_dir, as_if_huge, tmp_path
):
    tables = generate_edge_case_tables()
    events = [
        row
        for row in tables["feedback_events"]
        if row["ts"] and row["customer_id"] and row["product_id"]
    ]
    impressions = [event for event in events if event["kind"] == "impression"]
    cutoff = max(event["ts"] for event in impressions) - timedelta(days=2)
    tables["feedback_events"] = [
        event for event in events if event["kind"] != "click" or event["ts"] <= cutoff
    ]
    before = learning.click_model(spark, awkward_dir, holdout_days=2)
    after = learning.click_model(
        spark, write_tables(tmp_path, **tables), holdout_days=2
    )
    holdout_ids = {event["event_id"] for event in impressions if event["ts"] > cutoff}
    assert sorted(row.event_id for row in before.collect()) == sorted(holdout_ids)
    assert sorted(before.drop("clicked").collect()) == sorted(
        after.drop("clicked").collect()
    )
    assert not before.where("clicked").isEmpty() and after.where("clicked").isEmpty()


def test_saved_click_model_reranks_pooled_candidates(spark, awkward_dir, tmp_path):
    scores = dict(
        learning.click_model(spark, awkward_dir, tmp_path, holdout_days=2)
        .drop("clicked")
        .collect()
    )
    model_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "click_model").rglob("*")
    }
    rows = collect_rows(
        learning.rerank_recommendations(
            spark, awkward_dir, model_path=f"{tmp_path}/click_model"
        )
    )
    queries = EXPLAINED_RECOMMENDATIONS, BUDGET_RECOMMENDATIONS, COLD_START
    candidates = {
        (row["customer_id"], row["product_id"])
        for sql in queries
        for row in run_sql(sql, awkward_dir)
    }
    assert sorted((row["customer_id"], row["product_id"]) for row in rows) == sorted(
        candidates
    )
    for customer_rows in group_rows(rows, "customer_id").values():
        customer_rows.sort(
            key=lambda row: (-row["click_probability"], row["product_id"])
        )
        assert [row["rank"] for row in customer_rows] == list(
            range(1, len(customer_rows) + 1)
        )

    log_path = f"{awkward_dir}/feedback_events.parquet"
    reranked = learning.rerank_recommendations(
        spark, awkward_dir, None, f"{tmp_path}/click_model", log_path
    ).collect()
    probs = {
        (row.customer_id, row.product_id): row.click_probability for row in reranked
    }
    slot_1 = [
        row
        for row in run_sql("FROM feedback_events WHERE slot = 1", awkward_dir)
        if row["event_id"] in scores
    ]
    assert slot_1 and all(
        probs[row["customer_id"], row["product_id"]] == scores[row["event_id"]]
        for row in slot_1
    )
    assert model_mtimes == {
        path: path.stat().st_mtime_ns for path in (tmp_path / "click_model").rglob("*")
    }


def test_collaborative_recommendations_outperform_both_baselines(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    recommendations = learning.collaborative_recommendations(spark, data_dir, tmp_path)
    recommended = set(recommendations.select("customer_id", "product_id").collect())
    targets = group_rows(
        run_sql(f"FROM ({NEXT_TARGETS}) WHERE product_id IS NOT NULL", data_dir),
        "customer_id",
    )
    hit_rate = np.mean(
        [
            any((key, row["product_id"]) in recommended for row in rows)
            for key, rows in targets.items()
        ]
    )
    baselines = {
        row["baseline"]: row["hit_rate"] for row in run_sql(BASELINE_QUALITY, data_dir)
    }
    assert hit_rate >= max(1.5 * baselines["popular"], baselines["repeat"])
    assert spark.read.parquet(
        f"{tmp_path}/collaborative_report"
    ).first().hit_rate == pytest.approx(hit_rate)
    assert (
        collaborative.ItemModel.load(
            spark, f"{tmp_path}/collaborative_model"
        ).best_sellers.count()
        == 5
    )


def test_collaborative_model_returns_top_five_without_target_leakage(
    spark, awkward_dir, other_targets_dir, as_if_huge
):
    rows = collect_rows(
        learning.collaborative_recommendations(spark, awkward_dir).orderBy("rank")
    )
    history = run_sql(
        f"FROM ({SPLIT_LINES}) WHERE side = 'history' AND product_id IS NOT NULL",
        awkward_dir,
    )
    assert (
        group_rows(rows, "customer_id").keys()
        == group_rows(history, "customer_id").keys()
    )
    assert (
        group_rows(rows, "product_id").keys()
        <= group_rows(history, "product_id").keys()
    )
    for customer_rows in group_rows(rows, "customer_id").values():
        scores = [row["score"] for row in customer_rows]
        assert len(group_rows(customer_rows, "product_id")) == 5 and scores == sorted(
            scores, reverse=True
        )
    assert_same_rows(
        learning.collaborative_recommendations(spark, other_targets_dir), rows
    )


def test_next_category_model_outperforms_majority_class_baseline(spark, tmp_path):
    rows = learning.next_category_model(spark, sample_dir("sf0.01"), tmp_path).collect()
    accuracy = np.mean([row.actual_category == row.predicted_category for row in rows])
    assert (
        accuracy
        >= max(Counter(row.actual_category for row in rows).values()) / len(rows) + 0.1
    )
    assert np.mean([row.confidence for row in rows]) == pytest.approx(accuracy, abs=0.1)
    assert spark.read.parquet(
        f"{tmp_path}/next_category_report"
    ).first().accuracy == pytest.approx(accuracy)


def test_next_category_predictions_have_no_target_leakage(
    spark, awkward_dir, other_targets_dir, as_if_huge
):
    before, after = (
        learning.next_category_model(spark, data_dir)
        for data_dir in (awkward_dir, other_targets_dir)
    )
    first_targets_sql = f"FROM ({NEXT_TARGETS}) WHERE rank = 1 AND category IS NOT NULL"
    expected = run_sql(
        f"SELECT customer_id, category AS actual_category {first_targets_sql}",
        awkward_dir,
    )
    assert_same_rows(before.select("customer_id", "actual_category"), expected)
    assert set(before.drop("actual_category").collect()) <= set(
        after.drop("actual_category").collect()
    )
    assert all(
        row.predicted_category is not None and 0 <= row.confidence <= 1
        for row in after.collect()
    )


def test_saved_category_model_reproduces_predictions_and_scores_new_customers(
    spark, awkward_dir, tmp_path
):
    holdout_predictions = learning.next_category_model(
        spark, awkward_dir, tmp_path
    ).drop("actual_category")
    tables = generate_edge_case_tables()
    as_of = max(
        line["ts"] for line in tables["transaction_lines"] if line.get("ts")
    ).date()
    tables["transaction_lines"] = run_sql(
        f"FROM ({SPLIT_LINES}) WHERE side = 'history'", awkward_dir
    )
    history_dir = write_tables(tmp_path / "history", **tables)
    predictions = learning.predict_next_categories(
        spark, history_dir, None, f"{tmp_path}/next_category_model", as_of
    )
    assert (
        set()
        < set(holdout_predictions.collect())
        < set(predictions.drop("line_count").collect())
    )
    line_counts = Counter(line["customer_id"] for line in tables["transaction_lines"])
    expected = {customer["customer_id"]: 0 for customer in tables["customers"]} | dict(
        line_counts
    )
    assert sorted(predictions.select("customer_id", "line_count").collect()) == sorted(
        expected.items()
    )
    categories = {product["category"] for product in tables["products"]} - {None}
    assert {row.predicted_category for row in predictions.collect()} <= categories


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_embedding_has_same_sub_category(spark, scale):
    rows = learning.product_embeddings(spark, sample_dir(scale)).collect()
    label_by_id = {
        row["product_id"]: row["sub_category"]
        for row in read_table_rows(sample_dir(scale), "products")
    }
    vectors = np.array([r.embedding for r in rows], np.float32)
    labels = [label_by_id[r.product_id] for r in rows]
    assert vectors.shape == (len(label_by_id), 32) and np.linalg.norm(
        vectors, axis=1
    ) == pytest.approx(1, abs=1e-3)
    assert len(np.unique(vectors, axis=0)) >= len(rows) / 2
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -1)
    assert (
        np.mean(
            [
                label == labels[idx]
                for label, idx in zip(labels, similarities.argmax(axis=1))
                if label
            ]
        )
        >= 0.8
    )


def test_embeddings_use_every_term_of_large_vocabulary(spark, tmp_path):
    products = [
        {
            "product_id": n,
            "category": f"c{n // 500}",
            "sub_category": f"s{n // 2}",
            "description_en": f"soft a{n} b{n}",
        }
        for n in range(6000)
    ]
    rows = sorted(
        learning.product_embeddings(
            spark, write_tables(tmp_path, products=products), tmp_path
        ).collect()
    )
    vectors = np.array([row.embedding for row in rows], np.float32)
    assert (
        spark.read.parquet(f"{tmp_path}/word_vectors").count() == 15_013
        and len(np.unique(vectors, axis=0)) == 6000
    )
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -1)
    assert np.mean(similarities.argmax(axis=1) // 2 == np.arange(6000) // 2) >= 0.8


def test_saved_word_vectors_embed_new_products(spark, awkward_dir, tmp_path):
    learning.product_embeddings(spark, awkward_dir, tmp_path)
    texts = [
        ("Menswear", "linen shirt"),
        (" MENSWEAR\t", "Linen Shirt\n"),
        ("unheard", "of"),
        (None, None),
    ]
    new_products = [
        {"product_id": i, "category": text[0], "description_en": text[1]}
        for i, text in enumerate(texts)
    ]
    products = read_table(
        spark, write_tables(tmp_path / "new", products=new_products), "products"
    )
    vectors = dict(
        embeddings.embed(
            products, spark.read.parquet(f"{tmp_path}/word_vectors")
        ).collect()
    )
    assert vectors[0] == vectors[1] and np.linalg.norm(vectors[0]) == pytest.approx(1)
    assert vectors[2] == vectors[3] == [0] * 32


def check_segments(rows, data_dir):
    """Check the reported centroid distances and cluster convergence. Return the fraction of variance unexplained."""
    lines = pd.DataFrame(
        run_sql("FROM transaction_lines JOIN products USING (product_id)", data_dir)
    )
    counts = pd.crosstab(lines.customer_id, lines.category)
    members = pd.DataFrame(rows).set_index("customer_id").sort_index()
    assert members.line_count.to_dict() == counts.sum(axis=1).to_dict()
    shares = counts.div(counts.sum(axis=1), axis=0)
    centroids = shares.groupby(members.segment).mean()
    assert list(centroids.index) == list(range(min(8, len(shares.drop_duplicates()))))
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert members.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(shares)), members.segment], abs=1e-9
    )
    assert np.mean(members.distance <= distances.min(axis=1) + 1e-9) >= 0.99
    return (members.distance**2).sum() / (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_segments_explain_most_of_the_variance(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    assert (
        check_segments(
            collect_rows(learning.customer_segments(spark, data_dir, tmp_path)),
            data_dir,
        )
        <= 0.4
    )
    centroids = group_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/segment_centres")), "segment"
    )
    assert [
        sum(row["share"] for row in centroid) for centroid in centroids.values()
    ] == pytest.approx([1] * 8)


def test_empty_segments_are_filled(spark, awkward_dir, monkeypatch):
    original_kmeans = segments.KMeans
    monkeypatch.setattr(
        segments, "KMeans", lambda **kwargs: original_kmeans(**kwargs | {"k": 5})
    )
    check_segments(
        collect_rows(learning.customer_segments(spark, awkward_dir)), awkward_dir
    )


def test_segments_converge_with_high_cardinality_categories(spark, tmp_path):
    products = [{"product_id": i, "category": f"c{i}"} for i in range(12_000)]
    purchases = [(i % 60, i) for i in range(12_000)] + [
        (customer, customer % 9) for customer in range(60)
    ] * 20
    lines = [
        {"customer_id": customer, "product_id": product}
        for customer, product in purchases
    ]
    data_dir = write_tables(tmp_path, products=products, transaction_lines=lines)
    check_segments(collect_rows(learning.customer_segments(spark, data_dir)), data_dir)


def test_few_distinct_category_distributions_get_one_segment_each(spark, tmp_path):
    products = [
        {"product_id": i, "category": category} for i, category in enumerate("AB")
    ]
    lines = [
        {"customer_id": i // 2, "product_id": product}
        for i, product in enumerate([0, 0, 0, 1, 1, 0, 1])
    ]
    data_dir = write_tables(tmp_path, products=products, transaction_lines=lines)
    assert (
        check_segments(
            collect_rows(learning.customer_segments(spark, data_dir)), data_dir
        )
        == 0
    )
