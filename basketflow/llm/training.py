"""Shared classifier training utilities: bounded, deterministic sampling and a gradient optimizer."""

from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, xxhash64

Parameters = dict[str, np.ndarray]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_consistent_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one (doc_id, label) per document, dropping null ids, null labels and documents with conflicting labels."""
    non_null_labels = labels.select("doc_id", col(label_column).alias("label")).dropna()
    label_ranges = non_null_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("largest")
    )
    return label_ranges.filter(col("label") == col("largest")).drop("largest")


def sampling_order(seed: int) -> list[Column]:
    """Return sort keys for a pseudo-random order that depends only on ``doc_id`` and the seed."""
    return [xxhash64("doc_id", lit(seed)), col("doc_id")]


def draw(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Deterministically sample at most ``sample_size`` rows by ``doc_id``."""
    return df.orderBy(*sampling_order(seed)).limit(sample_size)


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to a bounded sample, using a broadcast join to avoid shuffling the corpus.

    If an id has several texts, the lexicographically smallest is kept.
    """
    joined = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def sample_minibatches(
    num_rows: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``steps`` minibatches of at most ``batch_size`` row indices, each sampled without replacement."""
    return (
        rng.choice(num_rows, min(batch_size, num_rows), replace=False)
        for _ in range(steps)
    )


class Adam:
    """Adam with decoupled weight decay (AdamW). Updates the given parameters in place."""

    def __init__(self, parameters: Parameters, rate: float, weight_decay: float = 0.0):
        self.parameters = parameters
        self.rate = rate
        self.decay = weight_decay
        self.steps = 0
        self.means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self.squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Perform one optimization step with the given gradients."""
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient**2 - self.squares[name])
            m_hat = self.means[name] / (1 - 0.9**self.steps)
            v_hat = self.squares[name] / (1 - 0.999**self.steps)
            self.parameters[name] -= self.rate * (
                m_hat / (np.sqrt(v_hat) + 1e-8) + self.decay * self.parameters[name]
            )
