"""Tests for the quality and toxicity classifiers: gradients, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketflow.llm import jobs, quality_model
from basketflow.llm.quality_model import QualityTrainingConfig, fit_quality_model
from basketflow.llm.toxicity import (
    estimate_class_prior,
    fit_toxicity_model,
    risk_gradient,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    make_near_duplicate,
    generate_text,
    read_sample_rows,
    make_texts,
)
from tests.support import sample_dir

SCORING_CASES = {
    "quality": (jobs.quality_scores, 3, 1, 0.5),
    "toxic": (jobs.toxicity_scores, 4, 2, 0.3),
}


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def scores(docs, model):
    return {
        row.text: row.scored
        for row in docs.withColumn("scored", model.score("text")).collect()
    }


@pytest.mark.parametrize("label, least_accuracy", [("quality", 0.99), ("toxic", 0.96)])
def test_held_out_accuracy_meets_minimum(spark, label, least_accuracy):
    job, num_folds, held_out_fold, threshold = SCORING_CASES[label]
    rows = collect_by_id(job(spark, sample_dir("sf0.1")))
    assert rows.keys() == {
        row["doc_id"] for row in read_sample_rows("sf0.1", "documents")
    }
    for doc_id, row in rows.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % num_folds == held_out_fold
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    held_out = [
        row
        for row in read_sample_rows("sf0.1", "labels")
        if rows[row["doc_id"]].held_out
    ]
    assert (
        np.mean([rows[row["doc_id"]].predicted == row[label] for row in held_out])
        >= least_accuracy
    )


@pytest.mark.parametrize("label", SCORING_CASES)
def test_scores_ignore_held_out_labels_other_columns_and_row_order(
    spark, tmp_path, label
):
    job = SCORING_CASES[label][0]
    baseline = collect_by_id(job(spark, sample_dir("sf0.001")))
    flipped_labels = [
        row | {label: row[label] ^ baseline[row["doc_id"]].held_out}
        for row in read_sample_rows("sf0.001", "labels")
    ]
    retagged_docs = [
        row | {"lang": "xx", "source": "other"}
        for row in reversed(read_sample_rows("sf0.001", "documents"))
    ]
    for name, rows in {"labels": flipped_labels, "documents": retagged_docs}.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert collect_by_id(job(spark, str(tmp_path))) == baseline


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bag_sizes = np.array([1, 4, 2])
    labels = np.array([1, 0, 1])
    features = rng.normal(size=(7, quality_model.FEATURES))
    weights = quality_model.initialize_weights(QualityTrainingConfig())
    weights["output"] = rng.normal(size=weights["output"].shape)

    def compute_loss(overrides):
        predicted = quality_model.forward(
            weights | overrides, features, bag_sizes
        ).scores
        return -np.log(np.where(labels, predicted, 1 - predicted)).mean()

    for name, gradient in quality_model.compute_gradients(
        weights, features, bag_sizes, labels
    ).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + perturbation}) - compute_loss(
            {name: weights[name] - perturbation}
        )
        assert loss_delta == pytest.approx(
            2 * (gradient * perturbation).sum(), rel=1e-4
        )


def test_passage_features_are_independent_of_other_texts_in_batch():
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 64),
        generate_text(2, 65),
        None,
        generate_text(3, 1000),
    ]
    features, bag_sizes = quality_model.extract_passage_features(make_texts(texts))
    assert bag_sizes.tolist() == [1] * len(EDGE_CASE_TEXTS) + [1, 2, 1, 16]
    assert (
        features
        == np.vstack(
            [
                quality_model.extract_passage_features(make_texts([text]))[0]
                for text in texts
            ]
        )
    ).all()


def test_attention_identifies_single_bad_passage_in_long_document(spark):
    def make_document(seed, bad_passage_index):
        passages = [generate_text((seed, i), 64) for i in range(12)]
        if bad_passage_index is not None:
            passages[bad_passage_index] = (
                passages[bad_passage_index].upper().replace(" ", "$$ ")
            )
        return " ".join(passages)

    docs = create_documents_df(
        spark,
        (
            (seed, make_document(seed, seed % 11 if seed % 2 else None))
            for seed in range(120)
        ),
    )
    model = fit_quality_model(
        docs,
        create_labels_df(spark, ((seed, 1 - seed % 2) for seed in range(120))),
        "label",
    )
    unseen_docs = create_documents_df(
        spark, [(0, make_document("new", None)), (1, make_document("new", 11))]
    )
    clean, corrupted = (
        unseen_docs.select("doc_id", model.score("text"), model.attention("text"))
        .orderBy("doc_id")
        .collect()
    )
    assert clean[1] > 0.9 and corrupted[1] < 0.1
    assert sum(corrupted[2]) == pytest.approx(1) and corrupted[2][11] > 0.5


def test_quality_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        quality_model, "fit_bags", lambda features, bag_sizes, *_: bag_sizes.tolist()
    )
    docs = create_documents_df(
        spark,
        [
            (0, generate_text(0, 9000)),
            *((seed, generate_text(seed, 100)) for seed in range(1, 40)),
        ],
    )
    labels = create_labels_df(spark, ((seed, seed % 2) for seed in range(40)))
    assert (
        fit_quality_model(
            docs, labels, "label", QualityTrainingConfig(sample_passages=21)
        )
        == [2] * 10
    )
    assert (
        len(
            fit_quality_model(
                docs, labels, "label", QualityTrainingConfig(sample_documents=7)
            )
        )
        == 7
    )


def test_risk_gradient_matches_finite_differences_with_non_negative_correction():
    is_labeled_positive = np.array([True, True, False, False, False])
    prior = 0.4

    def compute_risk_terms(logits):
        toxic_loss = np.logaddexp(0, -logits)
        clean_loss = np.logaddexp(0, logits)
        return np.array(
            [
                prior * toxic_loss[:2].mean(),
                clean_loss[2:].mean() - prior * clean_loss[:2].mean(),
            ]
        )

    for logits, signs in [([0.5, -1, 2, 0, -2], [1, 1]), ([9, 8, -3, -4, -5], [0, -1])]:
        numerical_gradient = [
            (compute_risk_terms(logits + step) - compute_risk_terms(logits - step))
            @ signs
            / 2e-6
            for step in 1e-6 * np.eye(5)
        ]
        assert risk_gradient(
            np.array(logits), is_labeled_positive, prior
        ) == pytest.approx(numerical_gradient, abs=1e-7)


def test_detects_unlabeled_toxic_documents(spark):
    # "grawlix" and "jarns" are placeholders for insults.
    texts = [
        f"{generate_text(seed, 60)} {'grawlix jarns' * (seed % 5 == 0)} {generate_text(-seed - 1, 20)}"
        for seed in range(600)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    scores_by_text = scores(
        docs, fit_toxicity_model(docs, docs.filter("doc_id % 20 = 0"), prior=0.2)
    )
    assert [scores_by_text[text] >= 0.3 for text in texts] == [
        "grawlix" in text for text in texts
    ]


@pytest.mark.parametrize("toxic", [0, 1])
def test_large_near_duplicate_cluster_does_not_skew_other_scores(
    spark, tmp_path, toxic
):
    def score_rows(rows):
        data_dir, (texts, labels), ids = (
            tmp_path / str(len(rows)),
            zip(*rows),
            np.arange(len(rows)),
        )
        data_dir.mkdir()
        pq.write_table(
            pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
        )
        pq.write_table(
            pa.table({"doc_id": ids, "toxic": labels}), data_dir / "labels.parquet"
        )
        results = collect_by_id(jobs.toxicity_scores(spark, str(data_dir)))
        return np.array([results[doc_id].score for doc_id in range(600)])

    # The texts are synthetic: "grawlix" and "jarns" are placeholders for insults.
    texts = [
        f"{generate_text(seed, 60)} {'grawlix jarns' * (seed % 5 == 0)} {generate_text(-seed - 1, 20)}"
        for seed in range(600)
    ]
    rows = [(text, int("grawlix" in text)) for text in texts]
    near_duplicates = [
        (
            f"{make_near_duplicate(generate_text('copied', 80), seed, 1)} {'grawlix jarns' * toxic}",
            toxic,
        )
        for seed in range(300)
    ]
    baseline = score_rows(rows)
    skewed = score_rows(rows + near_duplicates)
    assert (
        (skewed >= 0.3).tolist()
        == (baseline >= 0.3).tolist()
        == ["grawlix" in text for text in texts]
    )
    assert np.abs(skewed - baseline).max() < 0.05


def test_scoring_handles_edge_case_rows_and_labels(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)]),
        (3, "one"),
        (4, "another text"),
        (None, "no id"),
    ]
    docs = create_documents_df(spark, rows)
    labels = create_labels_df(
        spark,
        [
            (0, 1),
            (1, 0),
            (3, 1),
            (3, 1),
            (4, 0),
            (5, 0),
            (5, 1),
            (6, None),
            (None, 1),
            (7, 9),
        ],
    )
    assert estimate_class_prior(labels, "label") == 0.5
    for model in fit_quality_model(docs, labels, "label"), fit_toxicity_model(
        docs, labels.filter("label = 1"), 0.5
    ):
        scores_by_text = scores(docs, model)
        assert (
            scores_by_text.keys() == {text for _, text in rows}
            and scores_by_text[None] == scores_by_text[""]
        )
        assert all(0 <= score <= 1 for score in scores_by_text.values())


def test_empty_training_data_yields_neutral_scores(spark):
    empty_docs = create_documents_df(spark, [])
    docs = create_documents_df(spark, [(1, "text")])
    labels = create_labels_df(spark, [])
    quality = fit_quality_model(empty_docs, labels, "label")
    toxicity = fit_toxicity_model(empty_docs, labels, prior=0.1)
    assert scores(docs, quality) == {"text": 0.5} and scores(docs, toxicity) == {
        "text": pytest.approx(0.1)
    }
    assert (
        scores(empty_docs, quality) == scores(empty_docs, toxicity) == {}
        and estimate_class_prior(labels, "label") == 0
    )
