"""A toxicity classifier trained on positive and unlabelled examples only.

Moderation confirms toxic documents, but the rest are not verified as clean. Non-negative positive-unlabelled (nnPU)
learning (Kiryo, Niu, du Plessis and Sugiyama, 2017) estimates the loss on clean text as the loss on unlabelled text
minus the part that the class prior attributes to toxic text. A negative estimate indicates overfitting, so training
corrects for it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, explode, lit, sqrt, struct, xxhash64

from basketflow.llm.arrays import (
    HashIndex,
    flatten_lists,
    list_array,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    struct_array,
)
from basketflow.llm.texts import (
    LOW_BYTE_MASKS,
    NOT_ALPHANUMERIC,
    HashLists,
    Texts,
    Words,
    make_text_udf,
    iter_text_slices,
)
from basketflow.llm.training import (
    Adam,
    get_consistent_labels,
    draw,
    sigmoid,
    with_texts,
)
from basketflow.sources.scratch import materialize

STEM_BYTES = (3, 4, 5, 6, 7)
LENGTH_OFFSET, LENGTH_POWER = 50, 0.75
FULL_EVIDENCE = 6
BANDS, BAND_VALUES = 8, 4


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training the toxicity model.

    Training samples at most ``sample_positives`` confirmed toxic and ``sample_unlabelled`` unlabelled documents. The
    vocabulary holds up to ``max_terms`` words, word prefixes and bigrams that are at least ``min_lift`` times as
    frequent in the positive sample as in the unlabelled one, by a margin of ``min_evidence`` standard deviations.
    Term weights are non-negative, and ``penalty`` is the L1 regularization strength.
    """

    sample_positives: int = 4_000
    sample_unlabelled: int = 16_000
    max_terms: int = 2_000
    min_lift: float = 2.0
    min_evidence: float = 1.5
    penalty: float = 4e-5
    steps: int = 250
    learning_rate: float = 0.2
    seed: int = 0


def _iter_term_hashes(words: Words) -> Iterator[HashLists]:
    """Yield the hashes for each term type: words, bigrams, then word prefixes of each length."""
    yield HashLists(words.hashes, words.counts)
    yield words.shingles(2)
    prefixes = words.texts.eights()[words.starts]
    lengths = words.ends - words.starts
    for length in STEM_BYTES:
        eligible = np.flatnonzero(lengths >= length)
        yield HashLists(
            mix64(prefixes[eligible] & LOW_BYTE_MASKS[length]),
            np.diff(np.searchsorted(eligible, words.offsets)),
        )


class TermMatrix(NamedTuple):
    """A sparse document-term matrix, stored as the entry count per row and each entry's term index and value."""

    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: Texts, vocabulary: np.ndarray) -> "TermMatrix":
        """Build length-normalized term counts, so that an isolated match in a long text carries little weight."""
        words = texts.lower().split(NOT_ALPHANUMERIC)
        index = HashIndex(vocabulary)
        num_columns = max(1, len(vocabulary))
        matches = []
        for term_hashes in _iter_term_hashes(words):
            positions, terms = index.find(term_hashes.hashes)
            matches.append(
                np.searchsorted(np.cumsum(term_hashes.sizes), positions, "right")
                * num_columns
                + terms
            )
        flat_indices, counts = np.unique(np.concatenate(matches), return_counts=True)
        rows, terms = np.divmod(flat_indices, num_columns)
        values = (
            counts
            * (LENGTH_OFFSET / (LENGTH_OFFSET + words.counts[rows])) ** LENGTH_POWER
        )
        return cls(
            np.bincount(rows, minlength=len(texts)),
            terms.astype(np.int32),
            values.astype(np.float32),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of term weights."""
        return np.bincount(
            sizes_to_parent_indices(self.sizes),
            self.values * weights[self.terms],
            len(self.sizes),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over hashed terms."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return toxicity probabilities for in-memory texts. See ``score``."""
        return sigmoid(
            TermMatrix.of(texts, self.vocabulary).times(self.weights) + self.bias
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null text is scored as empty, so this is never null."""
        return make_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double"
        )(text)


def risk_gradient(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative risk with respect to each logit, under the logistic loss.

    If the estimated risk on clean text is negative, return its negated gradient so that the next step increases it.
    """
    toxic_weights = prior * is_positive / is_positive.sum()
    clean_weights = ~is_positive / (~is_positive).sum() - toxic_weights
    scores = sigmoid(logits)
    if clean_weights @ np.logaddexp(0, logits) < 0:
        return -clean_weights * scores
    return toxic_weights * (scores - 1) + clean_weights * scores


def fit_weights(
    matrix: TermMatrix,
    is_positive: np.ndarray,
    z_scores: np.ndarray,
    prior: float,
    training: ToxicityTrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by minimizing the risk in memory. A text with no known terms never scores above the prior.

    Terms with low z-scores are scaled down, so they gain weight only where stronger terms leave residual error.
    """
    prior_logit = np.log((prior + 1e-9) / (1 - prior + 1e-9))
    term_scale = np.minimum(1, z_scores / FULL_EVIDENCE) ** 2
    weights = np.zeros(len(term_scale))
    bias = np.array([prior_logit])
    optimizer = Adam({"weights": weights, "bias": bias}, training.learning_rate)
    for step in range(
        training.steps if 0 < is_positive.sum() < len(is_positive) else 0
    ):
        logit_grads = risk_gradient(
            matrix.times(term_scale * weights) + bias, is_positive, prior
        )
        term_grads = np.bincount(
            matrix.terms,
            matrix.values * np.repeat(logit_grads, matrix.sizes),
            len(term_scale),
        )
        optimizer.rate = training.learning_rate * (1 - step / training.steps)
        optimizer.step(
            {
                "weights": term_scale * term_grads + training.penalty,
                "bias": logit_grads.sum(keepdims=True),
            }
        )
        weights.clip(min=0, out=weights)
        bias.clip(max=prior_logit, out=bias)
    return term_scale * weights, float(bias[0])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slices = (
            texts.lower().split(NOT_ALPHANUMERIC)
            for texts in iter_text_slices(batch["text"])
        )
        hashes = np.concatenate(
            [
                term_hashes.distinct().hashes
                for words in slices
                for term_hashes in _iter_term_hashes(words)
            ]
        )
        terms, doc_counts = np.unique(hashes, return_counts=True)
        yield pa.record_batch({"term": terms.view(np.int64), "documents": doc_counts})


def _select_vocabulary(
    positives: DataFrame, unlabelled: DataFrame, training: ToxicityTrainingConfig
) -> dict[int, float]:
    """Select the terms most overrepresented in the positives, as a mapping from term hash to z-score."""

    def count_frequencies(docs: DataFrame, label: int) -> DataFrame:
        frequencies = docs.mapInArrow(
            _count_document_frequencies, "term bigint, documents bigint"
        )
        return frequencies.withColumn("confirmed", col("documents") * label)

    scaled_positive_count = training.min_lift * positives.count()
    unlabelled_count = unlabelled.count()
    if not scaled_positive_count or not unlabelled_count:
        return {}
    expected_share = scaled_positive_count / (scaled_positive_count + unlabelled_count)
    total = F.sum("documents")
    z_score = (
        (F.sum("confirmed") - expected_share * total)
        / sqrt(total * expected_share * (1 - expected_share))
    ).alias("evidence")
    scored_terms = (
        count_frequencies(positives, 1)
        .union(count_frequencies(unlabelled, 0))
        .groupBy("term")
        .agg(z_score)
    )
    ranked_terms = scored_terms.filter(
        col("evidence") >= training.min_evidence
    ).orderBy(desc("evidence"), "term")
    return dict(ranked_terms.take(training.max_terms))


def _compute_lsh_band_keys(texts: Texts) -> pa.Array:
    """Compute ``BANDS`` MinHash LSH band keys per text.

    Each key combines several MinHash values, so near-duplicates share a key but a common phrase is not enough to match.
    """
    shingles = texts.lower().split().shingles(3)
    keys = np.tile(mix64(np.arange(BANDS)), (len(texts), 1))
    non_empty = np.flatnonzero(shingles.sizes)
    hashes = shingles.hashes.astype(np.uint32)
    offsets = sizes_to_offsets(shingles.sizes)[non_empty]
    for hash_index, multiplier in enumerate(
        mix64(np.arange(1, BANDS * BAND_VALUES + 1)).astype(np.uint32) | 1
    ):
        band = hash_index % BANDS
        keys[non_empty, band] = mix64(
            keys[non_empty, band] + np.minimum.reduceat(hashes * multiplier, offsets)
        )
    return list_array(keys.view(np.int64).ravel(), np.full(len(texts), BANDS))


def _select_representatives(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents that sort before all their near-duplicates, labelled ones first.

    ``labels`` must have at most one row per id. No text is shuffled, and each task emits only one row per band key,
    even for a large cluster of duplicates.
    """
    band_keys = docs.dropna(subset="doc_id").select(
        "doc_id",
        make_text_udf(_compute_lsh_band_keys, "array<bigint>")("text").alias("bands"),
    )
    member = struct(col("label").isNull().alias("unlabelled"), "doc_id", "label").alias(
        "member"
    )
    bucket_members = band_keys.join(labels, "doc_id", "left").select(
        explode("bands").alias("band"), member
    )
    first_per_bucket = (
        bucket_members.groupBy("band")
        .agg(F.min("member").alias("first"))
        .select("first.doc_id", "first.label")
    )
    representatives = (
        first_per_bucket.groupBy("doc_id", "label")
        .count()
        .filter(col("count") >= BANDS)
    )
    return materialize(representatives.drop("count"), "representatives")


def estimate_class_prior(labels: DataFrame, label_column: str = "toxic") -> float:
    """Return the toxic fraction of labelled documents, or 0 if there are none. They must be an unbiased sample."""
    valid_labels = get_consistent_labels(labels, label_column).filter(
        col("label").isin(0, 1)
    )
    return valid_labels.agg(avg("label")).first()[0] or 0.0


def _fit(
    docs: DataFrame,
    representatives: DataFrame,
    prior: float,
    training: ToxicityTrainingConfig,
) -> ToxicityModel:
    def sample_texts(ids: DataFrame, sample_size: int, name: str) -> DataFrame:
        return materialize(
            with_texts(
                draw(ids.select("doc_id"), sample_size, training.seed), docs
            ).select("text"),
            name,
        )

    positives = sample_texts(
        representatives.filter(col("label") == 1),
        training.sample_positives,
        "positives",
    )
    unlabelled = sample_texts(representatives, training.sample_unlabelled, "unlabelled")
    term_scores = _select_vocabulary(positives, unlabelled, training)
    vocabulary = np.array(list(term_scores), np.int64).view(np.uint64)
    z_scores = np.array(list(term_scores.values()))

    def vectorize(texts: Texts) -> pa.Array:
        sizes, terms, values = TermMatrix.of(texts, vocabulary)
        return struct_array(
            terms=list_array(terms, sizes), values=list_array(values, sizes)
        )

    vectorize_udf = make_text_udf(vectorize, "terms array<int>, values array<float>")
    examples = positives.withColumn("confirmed", lit(True)).union(
        unlabelled.withColumn("confirmed", lit(False))
    )
    rows = examples.select(
        "confirmed",
        xxhash64("text").alias("place"),
        vectorize_udf("text").alias("cells"),
    ).toArrow()
    rows = rows.flatten().sort_by([("confirmed", "ascending"), ("place", "ascending")])
    (terms, sizes), (values, _) = flatten_lists(rows["cells.terms"]), flatten_lists(
        rows["cells.values"]
    )
    matrix = TermMatrix(sizes, terms, values)
    is_positive = rows["confirmed"].to_numpy()
    return ToxicityModel(
        vocabulary, *fit_weights(matrix, is_positive, z_scores, prior, training)
    )


def fit_toxicity_model(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model from the confirmed toxic ``doc_id`` values in ``positives``.

    ``prior`` is the toxic fraction of ``docs``. Duplicate ids count once; null and unknown ids are ignored.
    Near-duplicates also count once, and must do so in ``prior``, or harmless words in a heavily duplicated toxic text
    would look toxic. Without usable training data, every score equals the prior.
    """
    labels = positives.select("doc_id", lit(1).alias("label")).distinct()
    return _fit(docs, _select_representatives(docs, labels), prior, training)


def fit_toxicity_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model like ``fit_toxicity_model``, estimating the prior from 0/1 labels on an unbiased sample.

    The risk estimate is valid only if the prior and both samples describe the same population, so all three come from
    the same representatives of the near-duplicate clusters.
    """
    representatives = _select_representatives(
        docs,
        get_consistent_labels(labels, label_column).filter(col("label").isin(0, 1)),
    )
    return _fit(
        docs, representatives, estimate_class_prior(representatives, "label"), training
    )
