"""Resample a corpus to target domain weights using soft domain membership.

A classifier assigns each document a posterior over the domains, so a document of ``n`` tokens sampled at rate ``r``
contributes ``r * n * posterior`` expected tokens to each. Finding rates that meet the targets is a least-squares problem
with one bounded variable per document, solved by accelerated projected gradient (Beck and Teboulle, 2009).

A document's gradient depends only on its own posterior and the per-domain residuals. Each iteration is therefore one
aggregation over the posteriors table, and the only state is the short residual history, which any task can replay.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    floor,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from basketflow.llm.arrays import crosstab, flatten_lists, list_array, struct_array
from basketflow.llm.texts import Texts, make_text_udf
from basketflow.llm.training import (
    Adam,
    get_consistent_labels,
    sampling_order,
    sample_minibatches,
    with_texts,
)
from basketflow.operators.ordering import top_n_per_group
from basketflow.sources.scratch import materialize

WORD_BUCKETS = 1024
# Features are quantized to one byte each before the training sample is collected.
QUANTIZATION_STEPS = 127


@dataclass(frozen=True)
class DomainTrainingConfig:
    """Classifier training settings. ``sample_documents`` is split evenly across domains, with at least one each."""

    sample_documents: int = 8_000
    steps: int = 300
    batch_documents: int = 256
    learning_rate: float = 0.2
    weight_decay: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class MixingGoal:
    """Target mixture and solver settings.

    ``weights`` are relative token shares per domain; omitted domains get a target of zero. The mixture is
    ``budget_share`` times the corpus size, or smaller if a domain cannot fill its share even with every document
    sampled at ``max_rate``.

    Without weights, the corpus shares are raised to the power ``flattening``. A domain below ``minor_share`` of the
    corpus is then capped at its capacity and never shrinks the mixture; otherwise one rare domain could force most of
    the other data to be dropped.

    Fitting stops when every total is within ``tolerance`` of its target (as a fraction of the budget), when the totals
    plateau, or after ``max_iterations``.
    """

    weights: Mapping[str, float] | None = None
    flattening: float = 0.5
    minor_share: float = 0.05
    budget_share: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_iterations: int = 40


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _extract_word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's features (square roots of hashed word frequencies, then a bias term) and word count."""
    words = texts.lower().split()
    counts = crosstab(
        words.owners,
        (words.hashes >> 32) % WORD_BUCKETS,
        (len(texts), WORD_BUCKETS + 1),
    )
    features = np.sqrt(counts / np.maximum(1, words.counts)[:, None], dtype=np.float32)
    features[:, -1] = 1
    return features, words.counts


def _extract_quantized_features(texts: Texts) -> pa.Array:
    return _matrix_to_list_array(
        np.rint(_extract_word_features(texts)[0] * QUANTIZATION_STEPS).astype(np.int8)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return exp_logits / exp_logits.sum(1, keepdims=True)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression with one column of weights per domain."""

    domains: list[str]
    weights: np.ndarray

    def memberships(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's posterior over the domains and its token count, splitting on ASCII whitespace."""
        features, token_counts = _extract_word_features(texts)
        return _softmax(features @ self.weights).round(12), token_counts


def _sample_per_domain(
    labels_df: DataFrame,
    domain_sizes: Mapping[str, int],
    training: DomainTrainingConfig,
) -> DataFrame:
    """Sample an equal number of rows per domain. Small domains are taken in full and their unused quota is redistributed."""
    sorted_sizes = np.sort(list(domain_sizes.values()))
    remaining_budget = training.sample_documents - (
        np.cumsum(sorted_sizes) - sorted_sizes
    )
    quota = max(1, int((remaining_budget // np.arange(len(sorted_sizes), 0, -1)).max()))

    # Prefilter to rows early enough in the sampling order to plausibly be selected, so no task sorts a large domain.
    sort_keys = sampling_order(training.seed)
    n_candidates = quota + 8 * quota**0.5 + 32
    sizes_df = labels_df.sparkSession.createDataFrame(
        pa.table({"label": list(domain_sizes), "size": list(domain_sizes.values())})
    )
    candidates_df = labels_df.join(broadcast(sizes_df), "label").filter(
        (sort_keys[0] / 2.0**64 + 0.5) * col("size") <= n_candidates
    )
    return top_n_per_group(candidates_df, ["label"], sort_keys, quota).select(
        "doc_id", "label"
    )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domain_column: str,
    training: DomainTrainingConfig = DomainTrainingConfig(),
) -> DomainClassifier:
    """Train a classifier from a table of ``doc_id`` and domain labels.

    Every domain with a labelled document in ``docs`` is included, however rare. If there are no usable labels, all
    documents are assigned to the domain ``all``.
    """
    valid_labels_df = get_consistent_labels(labels, domain_column).withColumn(
        "label", col("label").cast("string")
    )
    valid_labels_df = materialize(
        valid_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi"), "domains"
    )
    domain_sizes = dict(valid_labels_df.groupBy("label").count().collect())
    if not domain_sizes:
        return DomainClassifier(["all"], np.zeros((WORD_BUCKETS + 1, 1)))

    sample_df = with_texts(
        _sample_per_domain(valid_labels_df, domain_sizes, training), docs
    )
    features_udf = make_text_udf(_extract_quantized_features, "array<tinyint>")
    table = (
        sample_df.select("doc_id", "label", features_udf("text").alias("profile"))
        .toArrow()
        .sort_by("doc_id")
    )
    domains, label_indices = np.unique(table["label"].to_numpy(), return_inverse=True)
    quantized_features = flatten_lists(table["profile"])[0].reshape(len(table), -1)
    weights = np.zeros((WORD_BUCKETS + 1, len(domains)))
    optimizer = Adam(
        {"weights": weights}, training.learning_rate, training.weight_decay
    )
    for batch in sample_minibatches(
        len(table),
        training.batch_documents,
        training.steps,
        np.random.default_rng(training.seed),
    ):
        features = quantized_features[batch] / QUANTIZATION_STEPS
        errors = _softmax(features @ weights)
        errors[np.arange(len(batch)), label_indices[batch]] -= 1
        optimizer.step({"weights": features.T @ errors / len(batch)})

    # Balanced sampling overrepresents small domains. By Bayes' rule, shifting the bias restores their true priors.
    weights[-1] += np.log(
        np.array([domain_sizes[domain] for domain in domains])
        / np.bincount(label_indices)
    )
    return DomainClassifier(domains.tolist(), weights)


@dataclass(frozen=True)
class RateSchedule:
    """Optimization history: the initial sampling rate for all documents and each iteration's scaled residuals."""

    start: float
    max_rate: float
    residuals: tuple[np.ndarray, ...] = ()

    def replay(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sampling rates after the last iteration and the extrapolated lookahead rates for the next one."""
        rates = lookahead_rates = np.full(len(posteriors), self.start)
        for iteration, residual in enumerate(self.residuals):
            prev_rates = rates
            rates = np.clip(lookahead_rates - posteriors @ residual, 0, self.max_rate)
            lookahead_rates = rates + iteration / (iteration + 3) * (rates - prev_rates)
        return rates, lookahead_rates


def _expected_tokens(
    memberships_df: DataFrame, schedule: RateSchedule, n_domains: int
) -> np.ndarray:
    """Return expected tokens per domain, one row for each result of ``replay``. Tasks emit only partial sums."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, n_domains))
        for batch in batches:
            posteriors = flatten_lists(batch["posteriors"])[0].reshape(-1, n_domains)
            totals += (
                np.stack(schedule.replay(posteriors))
                * batch["n_tokens"].to_numpy()
                @ posteriors
            )
        yield pa.record_batch(
            {"cell": np.arange(totals.size), "tokens": totals.ravel()}
        )

    cell_totals = dict(
        memberships_df.mapInArrow(sum_partition, "cell bigint, tokens double")
        .groupBy("cell")
        .sum("tokens")
        .collect()
    )
    return np.array(
        [cell_totals.get(cell, 0.0) for cell in range(2 * n_domains)]
    ).reshape(2, n_domains)


def _water_fill_targets(supply: np.ndarray, config: MixingGoal) -> np.ndarray:
    """Allocate token targets by weighted water-filling until the budget is spent or a major domain reaches capacity."""
    weights = np.maximum(supply, 1e-9) ** config.flattening
    capacity = config.max_rate * supply
    order = np.argsort(capacity / weights)
    allocated = np.cumsum(capacity[order]) - capacity[order]
    remaining_weight = np.cumsum(weights[order][::-1])[::-1]
    budget_level = (
        (config.budget_share * supply.sum() - allocated) / remaining_weight
    ).max()
    level = (capacity / weights)[supply >= config.minor_share * supply.sum()].min(
        initial=budget_level
    )
    return np.minimum(capacity, level * weights)


def _compute_token_targets(
    domains: list[str], supply: np.ndarray, config: MixingGoal
) -> np.ndarray:
    if config.weights is None:
        return _water_fill_targets(supply, config)
    weights = np.array([config.weights.get(domain, 0.0) for domain in domains], float)
    if (
        not config.weights.keys() <= set(domains)
        or weights.min() < 0
        or not weights.any()
    ):
        raise ValueError(
            f"Weights must be non-negative, not all zero, and for the known domains {domains}."
        )
    shares = weights / weights.sum()
    return shares * min(
        config.budget_share * supply.sum(),
        *(config.max_rate * supply[shares > 0] / shares[shares > 0]),
    )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available, target and expected token counts per domain."""

    classifier: DomainClassifier
    schedule: RateSchedule
    supply: np.ndarray
    targets: np.ndarray
    expected: np.ndarray

    def assign(self, text: Column | str) -> Column:
        """Return a struct of n_tokens, most likely domain, posteriors and sampling rate. Null text is treated as empty."""

        def assign_batch(texts: Texts) -> pa.Array:
            posteriors, token_counts = self.classifier.memberships(texts)
            return struct_array(
                n_tokens=token_counts,
                domain=pa.array(self.classifier.domains).take(posteriors.argmax(1)),
                posteriors=_matrix_to_list_array(posteriors),
                rate=self.schedule.replay(posteriors)[0].round(9),
            )

        return make_text_udf(
            assign_batch,
            "n_tokens bigint, domain string, posteriors array<double>, rate double",
        )(text)


def fit_mixture(
    docs: DataFrame, classifier: DomainClassifier, config: MixingGoal = MixingGoal()
) -> Mixture:
    """Fit a sampling rate between 0 and ``max_rate`` for each row of ``docs``. Infeasible targets are approximated."""

    def classify(texts: Texts) -> pa.Array:
        posteriors, token_counts = classifier.memberships(texts)
        return struct_array(
            posteriors=_matrix_to_list_array(posteriors), n_tokens=token_counts
        )

    membership = make_text_udf(classify, "posteriors array<double>, n_tokens bigint")(
        "text"
    )
    memberships_df = materialize(
        docs.select(membership.alias("of")).select("of.*"), "memberships"
    )
    n_domains = len(classifier.domains)
    supply, _ = _expected_tokens(
        memberships_df, RateSchedule(1.0, config.max_rate), n_domains
    )
    targets = _compute_token_targets(classifier.domains, supply, config)

    # Dividing each residual by the domain's token supply bounds the curvature by 1, so a step size of 1 is safe.
    schedule = RateSchedule(
        targets.sum() / supply.sum() if supply.any() else min(1.0, config.max_rate),
        config.max_rate,
    )
    prev_expected = np.inf
    expected = schedule.start * supply
    lookahead = schedule.start * supply
    for _ in range(config.max_iterations):
        max_error = np.abs(expected - targets).max()
        max_change = np.abs(expected - prev_expected).max()
        if min(max_error, 10 * max_change) <= config.tolerance * targets.sum():
            break
        schedule = replace(
            schedule,
            residuals=(
                *schedule.residuals,
                (lookahead - targets) / np.maximum(supply, 1e-9),
            ),
        )
        prev_expected, (expected, lookahead) = expected, _expected_tokens(
            memberships_df, schedule, n_domains
        )
    return Mixture(classifier, schedule, supply, targets, expected)


def sample_copy_count(rate: Column, seed: int = 0) -> Column:
    """Stochastically round ``rate`` to an unbiased copy count. For a given seed, the draw depends only on ``doc_id``."""
    return floor(
        rate + pmod(xxhash64("doc_id", lit(seed), lit("copies")), 2**40) / 2**40
    ).cast("int")


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Repeat each row of ``docs`` the number of times given by ``sample_copy_count``, without a shuffle."""
    copy_counts_df = docs.select(
        struct("*").alias("row"),
        sample_copy_count(mixture.assign("text")["rate"], seed).alias("copies"),
    )
    return copy_counts_df.select(inline(array_repeat("row", "copies")))
