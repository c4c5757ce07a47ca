"""A quality classifier that learns passage-level attention from document-level labels.

Uses attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018), where a document is a bag of passages.
Each passage is encoded, a gated attention unit weights the passages, and the weighted mean of their encodings is
scored. Passage labels are not required, and one low-quality section can determine the score of a long document.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from basketflow.llm.arrays import (
    crosstab,
    flatten_lists,
    is_duplicated,
    list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from basketflow.llm.texts import BYTE_TO_CLASS, CONTINUATION, Texts, make_text_udf
from basketflow.llm.training import (
    Adam,
    Parameters,
    get_consistent_labels,
    draw,
    sampling_order,
    sample_minibatches,
    sigmoid,
    with_texts,
)
from basketflow.sources.scratch import materialize

PASSAGE_WORDS = 64
WORD_LENGTHS = 12
WORD_BUCKETS = 32
FEATURES = CONTINUATION + WORD_LENGTHS + WORD_BUCKETS + 6


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Quality model training settings.

    Training uses at most ``sample_documents`` labelled documents, or fewer if their total passage count exceeds
    ``sample_passages``. Documents are never truncated.
    """

    sample_documents: int = 8_000
    sample_passages: int = 100_000
    hidden_units: int = 24
    attention_units: int = 12
    steps: int = 600
    batch_documents: int = 96
    learning_rate: float = 0.01
    weight_decay: float = 0.3
    seed: int = 0


def extract_passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. A text without words has one passage.
    """
    words = texts.lower().split()
    bag_sizes = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    bag_offsets = sizes_to_offsets(bag_sizes)[:-1]
    n_passages = int(bag_sizes.sum())
    passage_ids = (
        bag_offsets[words.owners]
        + concat_ranges(0, words.counts)
        * bag_sizes[words.owners]
        // words.counts[words.owners]
    )
    passage_lengths = np.bincount(passage_ids, minlength=n_passages)

    passage_starts = np.zeros(n_passages, np.int64)
    is_first_word = mark_run_starts(passage_ids)
    passage_starts[passage_ids[is_first_word]] = words.starts[is_first_word]
    passage_starts[bag_offsets] = texts.offsets[:-1]
    byte_passage_ids = np.repeat(
        np.arange(n_passages), np.diff(passage_starts, append=len(texts.content))
    )
    char_counts = crosstab(
        byte_passage_ids, texts.codes(BYTE_TO_CLASS), (n_passages, CONTINUATION + 1)
    )[:, :CONTINUATION]

    trigrams = words.shingles(3)
    trigram_starts = concat_ranges(words.offsets[:-1], trigrams.sizes)
    event_passage_ids = [
        passage_ids[~mark_run_starts(words.hashes, words.owners)],
        passage_ids[is_duplicated(words.hashes + mix64(passage_ids))],
        passage_ids[
            trigram_starts[
                is_duplicated(trigrams.hashes + mix64(words.owners[trigram_starts]))
            ]
        ],
        byte_passage_ids[texts.codes() == ord("\n")],
    ]
    count_features = [
        crosstab(
            passage_ids,
            np.minimum((words.ends - words.starts) // 2, WORD_LENGTHS - 1),
            (n_passages, WORD_LENGTHS),
        ),
        crosstab(
            passage_ids, (words.hashes >> 32) % WORD_BUCKETS, (n_passages, WORD_BUCKETS)
        ),
        *(np.bincount(ids, minlength=n_passages) for ids in event_passage_ids),
    ]
    features = [
        np.sqrt(char_counts / np.maximum(1, char_counts.sum(1, keepdims=True))),
        np.sqrt(
            np.minimum(
                1,
                np.column_stack(count_features)
                / np.maximum(1, passage_lengths)[:, None],
            )
        ),
        np.log1p(passage_lengths) / np.log1p(PASSAGE_WORDS),
        np.repeat(1 / np.sqrt(1 + words.counts), bag_sizes),
    ]
    return np.column_stack(features).astype(np.float32), bag_sizes


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per passage and the last two are per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(
    weights: Parameters, features: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Encode the passages, apply attention pooling within each document and score the pooled encodings."""
    bag_offsets = sizes_to_offsets(bag_sizes)[:-1]
    encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, bag_offsets), bag_sizes)
    )
    attention = exp_logits / np.repeat(
        np.add.reduceat(exp_logits, bag_offsets), bag_sizes
    )
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets)
    return Activations(
        encoded,
        content,
        gate,
        attention,
        pooled,
        sigmoid(pooled @ weights["output"] + weights["bias"]),
    )


def compute_gradients(
    weights: Parameters, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute the gradients of the mean cross-entropy loss over documents."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, features, bag_sizes
    )
    errors = (scores - labels) / len(labels)
    weighted_errors = np.repeat(errors, bag_sizes) * attention
    grad_logits = weighted_errors * (
        (encoded - np.repeat(pooled, bag_sizes, axis=0)) @ weights["output"]
    )
    grad_gated = np.outer(grad_logits, weights["attention"])
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = (
        np.outer(weighted_errors, weights["output"])
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return {
        "encoder": features.T @ grad_preactivation,
        "encoder_bias": grad_preactivation.sum(0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": (content * gate).T @ grad_logits,
        "output": pooled.T @ errors,
        "bias": errors.sum(keepdims=True),
    }


def initialize_weights(training: QualityTrainingConfig) -> Parameters:
    """Initialize hidden layers randomly and the output layer to zero, so an untrained model scores every text 0.5."""
    rng = np.random.default_rng(training.seed)
    n_hidden = training.hidden_units
    n_attention = training.attention_units
    shapes = {
        "encoder": (FEATURES, n_hidden),
        "content": (n_hidden, n_attention),
        "gate": (n_hidden, n_attention),
        "attention": (n_attention,),
    }
    layers = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return layers | {
        "encoder_bias": np.zeros(n_hidden),
        "output": np.zeros(n_hidden),
        "bias": np.zeros(1),
    }


@dataclass(frozen=True)
class QualityModel:
    """Trained network weights and the mean feature vector used to centre the inputs."""

    weights: Parameters
    centre: np.ndarray

    def _run(self, texts: Texts) -> tuple[Activations, np.ndarray]:
        features, bag_sizes = extract_passage_features(texts)
        return forward(self.weights, features - self.centre, bag_sizes), bag_sizes

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality; never null. Null text is treated as empty."""
        return make_text_udf(
            lambda texts: pa.array(self._run(texts)[0].scores.round(12)), "double"
        )(text)

    def attention(self, text: Column | str) -> Column:
        """Return each passage's attention weight, in document order. The weights sum to 1."""

        def compute_attention(texts: Texts) -> pa.Array:
            activations, bag_sizes = self._run(texts)
            return list_array(activations.attention, bag_sizes)

        return make_text_udf(compute_attention, "array<double>")(text)


def fit_bags(
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    training: QualityTrainingConfig,
) -> QualityModel:
    """Fit the network to in-memory bags of passages."""
    weights = initialize_weights(training)
    bag_offsets = sizes_to_offsets(bag_sizes)
    if not len(labels):
        return QualityModel(weights, np.zeros(FEATURES))
    feature_mean = features.mean(0, dtype=np.float64)
    rng = np.random.default_rng(training.seed)
    optimizer = Adam(weights, training.learning_rate, training.weight_decay)
    for batch in sample_minibatches(
        len(labels), training.batch_documents, training.steps, rng
    ):
        batch_features = (
            features[concat_ranges(bag_offsets[batch], bag_sizes[batch])] - feature_mean
        )
        optimizer.step(
            compute_gradients(weights, batch_features, bag_sizes[batch], labels[batch])
        )
    return QualityModel(weights, feature_mean)


def _extract_flat_features(texts: Texts) -> pa.Array:
    features, bag_sizes = extract_passage_features(texts)
    return list_array(features.ravel(), bag_sizes * FEATURES)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train on documents labelled 1 (high quality) or 0 (low quality). With none, the model scores every text 0.5."""
    valid_labels_df = get_consistent_labels(labels, label_column).filter(
        col("label").isin(0, 1)
    )
    sample_df = with_texts(
        draw(valid_labels_df, training.sample_documents, training.seed), docs
    )
    features_udf = make_text_udf(_extract_flat_features, "array<float>")
    bags_df = materialize(
        sample_df.select("doc_id", "label", features_udf("text").alias("features")),
        "passages",
    )

    remaining_budget = training.sample_passages * FEATURES
    selected_ids = []
    for doc_id, size in (
        bags_df.select("doc_id", F.size("features"))
        .orderBy(*sampling_order(training.seed))
        .collect()
    ):
        if size <= remaining_budget:
            remaining_budget -= size
            selected_ids.append(doc_id)
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    table = bags_df.join(broadcast(selected_df), "doc_id").toArrow().sort_by("doc_id")
    features, sizes = flatten_lists(table["features"])
    return fit_bags(
        features.reshape(-1, FEATURES),
        sizes // FEATURES,
        table["label"].to_numpy(),
        training,
    )
