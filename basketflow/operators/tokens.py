"""Encode examples and decode token ids. Only the tokenizer runs in Python; padding and masking stay in the JVM."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, array_size, arrow_udf, col

from basketflow.functions import prompts, tokens
from basketflow.operators.skew import repartition_if_small
from basketflow.sources.vocabulary import Tokenizer, Vocabulary

TRAINING_LENGTH = 1024
GENERATION_LENGTH = 500
# Keep batches small: a token id takes ten times as much memory in a Python list as in an Arrow array.
ROWS_PER_BATCH = 128


def _make_tokenizer_udf(
    vocabulary: Vocabulary, convert: Callable, spark_type: str, arrow_type: pa.DataType
) -> Callable:
    """Create an Arrow UDF that applies ``convert(tokenizer, value)`` to each value and preserves nulls."""

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer: Tokenizer = vocabulary.tokenizer()
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                values = batch.slice(start, ROWS_PER_BATCH).to_numpy(
                    zero_copy_only=False
                )
                yield pa.array(
                    [
                        None if value is None else convert(tokenizer, value)
                        for value in values
                    ],
                    arrow_type,
                )

    return arrow_udf(convert_batches, spark_type)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids, without truncation."""
    return _make_tokenizer_udf(
        vocabulary,
        lambda tokenizer, value: tokenizer.encode(value),
        "array<int>",
        pa.list_(pa.int32()),
    )(text)


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, skipping special tokens."""
    return _make_tokenizer_udf(
        vocabulary,
        lambda tokenizer, value: tokenizer.decode(value.tolist()),
        "string",
        pa.string(),
    )(token_ids)


def has_both_texts() -> Column:
    """Return a predicate for trainable examples: those with a non-null instruction and response."""
    return col("instruction").isNotNull() & col("response").isNotNull()


def with_token_ids(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``training_text``, its untruncated and unpadded ``token_ids``, and the ``prompt_tokens`` count."""
    text = prompts.training_text(
        col("instruction"), col("response"), vocabulary.end_token
    )
    prompt_ids = encode(prompts.prompt(col("instruction")), vocabulary)
    token_columns = {
        "token_ids": encode(col("training_text"), vocabulary),
        "prompt_tokens": array_size(prompt_ids),
    }
    return (
        repartition_if_small(examples, "example_id")
        .withColumn("training_text", text)
        .withColumns(token_columns)
    )


def measure_token_lengths(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode examples in full, flagging those that training would truncate and prompts that hit the generation limit."""
    return with_token_ids(examples, vocabulary).select(
        "example_id",
        "training_text",
        "token_ids",
        array_size("token_ids").alias("token_count"),
        (array_size("token_ids") > TRAINING_LENGTH).alias("too_long"),
        "prompt_tokens",
        (col("prompt_tokens") >= GENERATION_LENGTH).alias("no_room"),
    )


def build_trainer_input(
    examples: DataFrame, vocabulary: Vocabulary, max_length: int = TRAINING_LENGTH
) -> DataFrame:
    """Return the trainable examples with fixed-length ``input_ids``, ``attention_mask`` and ``labels``.

    The EOS token is appended before truncation, so long examples lose it. Labels are unshifted and include the prompt.
    """
    token_ids = col("token_ids")
    return (
        with_token_ids(examples.filter(has_both_texts()), vocabulary)
        .withColumn(
            "input_ids",
            tokens.truncate_and_pad(token_ids, max_length, vocabulary.end_id),
        )
        .withColumns(
            {
                "attention_mask": tokens.attention_mask(token_ids, max_length),
                "labels": col("input_ids"),
            }
        )
    )


def build_loss_labels(padded_examples: DataFrame, pad_id: int) -> DataFrame:
    """Build the loss labels: ``labels`` is masked by pad id and ``labels_keep_end`` by the attention mask."""
    input_ids = col("input_ids")
    return padded_examples.select(
        "example_id",
        tokens.mask_pad_id(input_ids, pad_id).alias("labels"),
        tokens.mask_padding(input_ids, col("attention_mask")).alias("labels_keep_end"),
        array_size(array_remove(input_ids, pad_id)).alias("label_count"),
    )


def decode_input(padded_examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``input_ids`` to the text the model receives. Padding is removed before the ids are sent to Python."""
    unpadded_ids = array_remove("input_ids", vocabulary.end_id)
    decoded = decode(unpadded_ids, vocabulary).alias("decoded")
    return padded_examples.select(
        "example_id", decoded, array_size(unpadded_ids).alias("kept_tokens")
    )
