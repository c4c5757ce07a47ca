"""Tests for domain posteriors, fitted sampling rates and mixture resampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from basketflow.llm import jobs
from basketflow.llm.mixing import (
    DomainTrainingConfig,
    MixingGoal,
    fit_domain_classifier,
    fit_mixture,
    resample,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_sample_rows,
    make_texts,
)
from tests.support import sample_dir

DOMAIN_VOCABULARIES = {
    "code": ("x y _ 0", "def if return"),
    "news": ("ka lo mi", "the of and"),
    "talk": ("ha eh oh", "you me hey"),
}
SINGLE_DOMAIN_LABELS = ["news"] * 600 + ["talk"] * 200 + ["code"] * 100


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        generate_text(seed, 20 + seed % 50, *DOMAIN_VOCABULARIES[domain])
        for seed, domain in enumerate(SINGLE_DOMAIN_LABELS)
    ]
    texts += [
        f"{generate_text(size, 30, *DOMAIN_VOCABULARIES['news'])} {generate_text(size, size, *DOMAIN_VOCABULARIES['code'])}"
        for size in range(10, 90)
    ]
    return create_documents_df(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, texts[1])]
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [
        *list(enumerate(SINGLE_DOMAIN_LABELS))[::2],
        (None, "lost"),
        (1, None),
        (10**6, "unknown"),
    ]
    return fit_domain_classifier(
        docs, spark.createDataFrame(labels, "doc_id bigint, kind string"), "kind"
    )


def test_expected_token_totals_match_targets_with_soft_assignments(docs, classifier):
    mixture = fit_mixture(
        docs,
        classifier,
        MixingGoal({"news": 1, "talk": 2, "code": 2}, budget_share=0.8),
    )
    rows = (
        docs.select("doc_id", mixture.assign("text").alias("own"))
        .select("doc_id", "own.*")
        .collect()
    )
    assert all(
        row.domain == SINGLE_DOMAIN_LABELS[row.doc_id]
        for row in rows
        if row.doc_id in range(len(SINGLE_DOMAIN_LABELS))
    )
    assert sum(max(row.posteriors) < 0.9 for row in rows) > 10 and all(
        0 <= row.rate <= 4 for row in rows
    )
    expected = sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)
    assert expected == pytest.approx(
        np.array([0.4, 0.2, 0.4]) * 0.8 * sum(row.n_tokens for row in rows), rel=1e-3
    )
    assert mixture.expected == pytest.approx(expected)

    sampled_docs = resample(docs, mixture)
    sample_counts = Counter(row.doc_id for row in sampled_docs.collect())
    assert sampled_docs.columns == docs.columns
    assert sample_counts == Counter(
        row.doc_id for row in resample(docs.repartition(3), mixture).collect()
    )
    sampled_tokens = sum(
        sample_counts[row.doc_id] * row.n_tokens * np.array(row.posteriors)
        for row in rows
    )
    assert sampled_tokens == pytest.approx(expected, rel=0.15)


def test_rates_are_bounded_and_scarcest_domain_limits_budget(docs, classifier):
    mixture = fit_mixture(
        docs,
        classifier,
        MixingGoal({"news": 1, "code": 1}, max_rate=1.0, max_iterations=8),
    )
    assert mixture.targets == pytest.approx(mixture.supply[0] * np.array([1, 1, 0]))
    rates = dict(docs.select("doc_id", mixture.assign("text")["rate"]).collect())
    assert (rates[700], rates[850]) == (pytest.approx(0, abs=0.01), 1) and 0 < rates[
        100
    ] < 0.5


def test_flattened_mixture_redistributes_minor_domain_shortfall(docs, classifier):
    config = MixingGoal(
        flattening=0, minor_share=0.25, budget_share=0.7, max_rate=1.0, max_iterations=8
    )
    mixture = fit_mixture(docs, classifier, config)
    code_tokens, _, talk_tokens = mixture.supply
    assert mixture.targets == pytest.approx(
        [
            code_tokens,
            0.7 * mixture.supply.sum() - code_tokens - talk_tokens,
            talk_tokens,
        ]
    )
    assert mixture.expected == pytest.approx(mixture.targets, rel=0.1)


def test_domain_too_rare_for_uniform_sampling_is_learned_and_retained(spark):
    domains = ["news"] * 2400 + ["talk"] * 598 + ["code"] * 2
    rows = [
        (seed, generate_text(seed, 40, *DOMAIN_VOCABULARIES[domain]), domain)
        for seed, domain in enumerate(domains)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kind string")
    classifier = fit_domain_classifier(
        docs, docs, "kind", DomainTrainingConfig(sample_documents=60)
    )
    assert classifier.domains == ["code", "news", "talk"]
    assert (
        fit_domain_classifier(
            docs, docs, "kind", DomainTrainingConfig(sample_documents=2)
        ).domains
        == classifier.domains
    )
    mixture = fit_mixture(docs, classifier, MixingGoal(max_rate=1.0, max_iterations=3))
    domain_counts = Counter(row.kind for row in resample(docs, mixture).collect())
    assert mixture.supply == pytest.approx([80, 96_000, 23_920], rel=0.1)
    assert domain_counts["code"] == 2 and domain_counts["news"] < 1400


def test_posteriors_match_domain_priors_for_uninformative_text(spark):
    docs = create_documents_df(spark, enumerate(["same words"] * 500)).withColumn(
        "kind", col("doc_id") < 50
    )
    classifier = fit_domain_classifier(
        docs, docs, "kind", DomainTrainingConfig(sample_documents=20)
    )
    assert classifier.memberships(make_texts(["same words"]))[0][0] == pytest.approx(
        [0.9, 0.1], abs=0.01
    )


def test_rejects_weights_for_unknown_domains(docs, classifier):
    with pytest.raises(ValueError, match="known domains"):
        fit_mixture(docs, classifier, MixingGoal({"poetry": 1}))


@pytest.mark.parametrize(
    "texts", [[], [None, ""], ["some words", generate_text(0, 200_000)]]
)
def test_resample_preserves_row_count_without_domains(spark, texts):
    docs = create_documents_df(spark, enumerate(texts)).withColumn(
        "lang", lit(None).cast("string")
    )
    assert resample(
        docs, fit_mixture(docs, fit_domain_classifier(docs, docs, "lang"))
    ).count() == len(texts)


def test_job_flattens_language_distribution(spark):
    rows = collect_by_id(jobs.mixing_rates(spark, sample_dir("sf0.01")))
    source_rows = read_sample_rows("sf0.01", "documents")
    assert (
        np.mean([rows[row["doc_id"]].domain == row["lang"] for row in source_rows])
        > 0.97
    )
    tokens = np.array(
        [row.n_tokens * np.array(row.posteriors) for row in rows.values()]
    )
    target_tokens = np.sqrt(tokens.sum(0)) / np.sqrt(tokens.sum(0)).sum() * tokens.sum()
    assert [row.rate for row in rows.values()] @ tokens == pytest.approx(
        target_tokens, rel=1e-3
    )
