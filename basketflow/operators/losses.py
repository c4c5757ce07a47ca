"""Evaluate saved checkpoints by their token loss on held-out examples. This module does no training."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exp,
    expm1,
    inline,
    isnull,
    lit,
    log,
    log1p,
    size,
)

from basketflow.functions.metrics import safe_divide, sum_or_zero
from basketflow.operators.skew import join_dimension
from basketflow.session import estimate_partition_count
from basketflow.sources.scratch import materialize

SEQUENCES_PER_CALL = 32


class CheckpointModel(Protocol):
    """Interface that a network must implement for checkpoint evaluation."""

    def loss(self, sequences: Sequence[list[int]]) -> float:
        """Return the summed negative log-likelihood of each token given its prefix, skipping each sequence's first."""


CheckpointLoader = Callable[[int], CheckpointModel]


def compute_weight_table_losses(
    sequences: DataFrame,
    checkpoints: DataFrame,
    weights: DataFrame,
    vocabulary_size: int,
) -> DataFrame:
    """Return (checkpoint_id, loss) rows that sum to each checkpoint's loss, for checkpoints stored as weight tables.

    A token's logit is the sum of its unigram weights (null ``previous_token``) and its bigram weights for the preceding
    token, so the loss depends only on bigram counts. It is computed as the unigram loss plus a correction for each
    previous token that has bigram weights, without ever materializing a logit vector.
    """
    token_ids = col("token_ids")
    num_targets = size("token_ids") - 1
    token_pairs = arrays_zip(
        F.slice(token_ids, 1, num_targets), F.slice(token_ids, 2, num_targets)
    )
    bigrams = sequences.select(inline(token_pairs).alias("previous_token", "token"))
    bigrams = materialize(
        bigrams.groupBy("previous_token", "token").count(), "token-steps"
    )
    valid_weights = weights.dropna(subset="weight").filter(
        col("token").between(0, vocabulary_size - 1)
    )
    grouped_weights = valid_weights.groupBy("checkpoint_id", "previous_token", "token")
    logits = materialize(
        grouped_weights.agg(F.sum("weight").cast("double").alias("logit")), "logits"
    )
    logit = col("logit")
    unigram_logits = logits.filter(isnull("previous_token")).drop("previous_token")
    bigram_logits = logits.dropna()

    unigrams_by_checkpoint = checkpoints.join(
        unigram_logits, "checkpoint_id", "left"
    ).groupBy("checkpoint_id")
    normalizers = unigrams_by_checkpoint.agg(
        (vocabulary_size + sum_or_zero(expm1(logit))).alias("mass")
    )
    with_base_logits = join_dimension(
        bigram_logits,
        unigram_logits.withColumnRenamed("logit", "base"),
        ["checkpoint_id", "token"],
    ).fillna({"base": 0})
    normalizer_deltas = with_base_logits.groupBy("checkpoint_id", "previous_token").agg(
        F.sum(exp("base") * expm1(logit)).alias("added")
    )
    corrections = join_dimension(
        normalizer_deltas, normalizers, "checkpoint_id", "inner"
    )

    def with_occurrence_count(df: DataFrame, *keys: str) -> DataFrame:
        return df.join(
            bigrams.groupBy(*keys).agg(F.sum("count").alias("count")), list(keys)
        )

    loss_terms = [
        (
            normalizers.withColumn("count", bigrams.agg(sum_or_zero("count")).scalar()),
            log("mass"),
        ),
        (
            with_occurrence_count(corrections, "previous_token"),
            log1p(safe_divide("added", "mass")),
        ),
        (with_occurrence_count(unigram_logits, "token"), -logit),
        (with_occurrence_count(bigram_logits, "previous_token", "token"), -logit),
    ]
    losses = (
        df.select("checkpoint_id", (col("count") * token_loss).alias("loss"))
        for df, token_loss in loss_terms
    )
    return reduce(DataFrame.union, losses)


def compute_network_losses(
    sequences: DataFrame, checkpoints: DataFrame, load_checkpoint: CheckpointLoader
) -> DataFrame:
    """Like ``compute_weight_table_losses``, but for a caller-supplied network.

    Each task loads one checkpoint and scores one partition.
    """
    repartitioned = materialize(
        sequences.repartition(estimate_partition_count(sequences), "example_id"),
        "sequences",
    )

    def score_partition(
        checkpoint_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        model = load_checkpoint(checkpoint_id)
        token_sequences = (
            ids for batch in batches for ids in batch["token_ids"].to_pylist()
        )
        loss = sum(map(model.loss, batched(token_sequences, SEQUENCES_PER_CALL)), 0.0)
        yield pa.record_batch({"checkpoint_id": [checkpoint_id], "loss": [loss]})

    zero_losses = checkpoints.select("checkpoint_id", lit(0.0).alias("loss"))
    losses = (
        repartitioned.mapInArrow(
            partial(score_partition, row.checkpoint_id), zero_losses.schema
        )
        for row in zero_losses.toLocalIterator()
    )
    return reduce(DataFrame.union, losses, zero_losses)


def build_loss_report(
    sequences: DataFrame, checkpoints: DataFrame, losses: DataFrame
) -> DataFrame:
    """Report each checkpoint's mean loss and perplexity per predicted token.

    ``is_best`` flags the lowest mean loss, with ties going to the earliest checkpoint.
    """
    num_examples, num_tokens = sequences.agg(
        F.count("*"), sum_or_zero(size("token_ids") - 1)
    ).first()
    total_losses = checkpoints.join(
        losses.groupBy("checkpoint_id").agg(F.sum("loss").alias("loss")),
        "checkpoint_id",
    )
    count_cols = [
        lit(count).cast("bigint").alias(name)
        for name, count in {"examples": num_examples, "tokens": num_tokens}.items()
    ]
    mean_loss = F.round(safe_divide("loss", lit(num_tokens)), 10)
    report = total_losses.select(
        *checkpoints.columns,
        *count_cols,
        mean_loss.alias("mean_loss"),
        exp(mean_loss).alias("perplexity")
    )
    report = materialize(report, "losses")
    best_checkpoint = (
        report.dropna(subset="mean_loss")
        .orderBy("mean_loss", "checkpoint_id")
        .limit(1)
        .select("checkpoint_id")
    )
    return report.withColumn(
        "is_best", col("checkpoint_id").eqNullSafe(best_checkpoint.scalar())
    )
