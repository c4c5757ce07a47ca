"""Jobs that convert examples into trainer input and select the best training checkpoint.

``examples_path`` may point to a Parquet table or a JSON Lines export; it defaults to the ``tuning_examples`` table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketflow.operators import losses, tokens
from basketflow.operators.losses import CheckpointLoader
from basketflow.operators.splits import holdout_split
from basketflow.plans.inputs import load_example_set
from basketflow.session import run_concurrently
from basketflow.sources.scratch import materialize, resolve_output_folder
from basketflow.sources.sinks import write_table
from basketflow.sources.tables import read_table, read_tables
from basketflow.sources.vocabulary import VocabularyFile


def tokenize_corpus(
    spark: SparkSession,
    data_dir: str,
    examples_path: str | None = None,
    vocabulary: VocabularyFile = VocabularyFile(),
) -> DataFrame:
    """Tokenize prompts and training texts without truncation and flag those over the training and generation limits."""
    return tokens.measure_token_lengths(
        load_example_set(spark, data_dir, examples_path), vocabulary.load(spark)
    )


def train_validation_split(
    spark: SparkSession,
    data_dir: str,
    examples_path: str | None = None,
    validation_share: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Create a reproducible random train/validation split with exact sizes (90/10 by default)."""
    examples = load_example_set(spark, data_dir, examples_path).select(
        "example_id", "customer_id"
    )
    return holdout_split(examples, "example_id", validation_share, seed)


def tokenized_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    examples_path: str | None = None,
    vocabulary: VocabularyFile = VocabularyFile(),
    length: int = tokens.TRAINING_LENGTH,
) -> DataFrame:
    """Build fixed-length input ids, attention masks and labels for any causal LM trainer, split 90/10.

    Writes ``trainer_input/split=train``, ``trainer_input/split=validation``, ``incomplete_examples`` (those missing an
    instruction or response), and a copy of the ``vocabulary``.
    """
    folder = resolve_output_folder(spark, output_dir)
    loaded_vocab = vocabulary.load(spark)
    examples = load_example_set(spark, data_dir, examples_path)
    padded = tokens.build_trainer_input(
        holdout_split(examples.filter(tokens.has_both_texts()), "example_id"),
        loaded_vocab,
        length,
    )
    trainer_input = padded.select(
        "example_id", "split", "input_ids", "attention_mask", "labels"
    )
    stored_input, *_ = run_concurrently(
        spark,
        partial(write_table, trainer_input, f"{folder}/trainer_input", ["split"]),
        partial(
            write_table,
            examples.filter(~tokens.has_both_texts()),
            f"{folder}/incomplete_examples",
        ),
        partial(loaded_vocab.save, spark, f"{folder}/vocabulary"),
    )
    return stored_input


def causal_labels(
    spark: SparkSession,
    data_dir: str,
    examples_path: str | None = None,
    vocabulary: VocabularyFile = VocabularyFile(),
) -> DataFrame:
    """Build the labels used to compute the training loss, with padding masked out."""
    loaded_vocab = vocabulary.load(spark)
    return tokens.build_loss_labels(
        tokens.build_trainer_input(
            load_example_set(spark, data_dir, examples_path), loaded_vocab
        ),
        loaded_vocab.end_id,
    )


def decode_tokens(
    spark: SparkSession,
    data_dir: str,
    examples_path: str | None = None,
    vocabulary: VocabularyFile = VocabularyFile(),
) -> DataFrame:
    """Decode the truncated and padded trainer input to inspect the text the model actually receives."""
    loaded_vocab = vocabulary.load(spark)
    return tokens.decode_input(
        tokens.build_trainer_input(
            load_example_set(spark, data_dir, examples_path), loaded_vocab
        ),
        loaded_vocab,
    )


def validation_loss(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    examples_path: str | None = None,
    vocabulary: VocabularyFile = VocabularyFile(),
    model: CheckpointLoader | None = None,
    context_length: int = 0,
) -> DataFrame:
    """Evaluate each saved checkpoint on ``held_out_examples`` and flag the one with the lowest mean token loss.

    The loss covers every token after the first, including the end token; a positive ``context_length`` truncates
    sequences as in training. Checkpoints are listed in ``model_checkpoints``. Weights come from ``checkpoint_weights``
    unless ``model`` is given to load a network by checkpoint id. Writes ``validation_loss``.
    """
    held_out, checkpoints = read_tables(
        spark, data_dir, "held_out_examples", "model_checkpoints"
    )
    examples = load_example_set(spark, data_dir, examples_path)
    loaded_vocab = vocabulary.load(spark)
    validation_examples = examples.filter(tokens.has_both_texts()).join(
        held_out.select("example_id").distinct(), "example_id"
    )
    token_ids = (
        F.slice("token_ids", 1, context_length) if context_length else col("token_ids")
    )
    sequences = materialize(
        tokens.with_token_ids(validation_examples, loaded_vocab).select(
            "example_id", token_ids.alias("token_ids")
        ),
        "ids",
    )
    if model:
        losses_df = losses.compute_network_losses(sequences, checkpoints, model)
    else:
        weights = read_table(spark, data_dir, "checkpoint_weights")
        losses_df = losses.compute_weight_table_losses(
            sequences, checkpoints, weights, loaded_vocab.tokenizer().size
        )
    report = losses.build_loss_report(sequences, checkpoints, losses_df)
    return write_table(
        report, f"{resolve_output_folder(spark, output_dir)}/validation_loss"
    )
