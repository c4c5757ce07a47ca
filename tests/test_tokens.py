"""Tests for tokenization jobs, checked against an independent tokenizer library, and the train/validation split."""

import os
from math import ceil

import pytest
from tokenizers import Tokenizer

from basketflow.operators import splits
from basketflow.plans import tuning
from basketflow.sources.vocabulary import VocabularyFile
from tests.made_up import generate_edge_case_tables, write_tables
from tests.support import assert_same_rows, collect_rows, sample_dir, read_table_rows

END, END_ID, LENGTH = "<|endoftext|>", 50256, 1024
BPE_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(BPE_TOKENIZER_PATH)


def encoded(example):
    """Return the expected ``tokenize_corpus`` output row for one example."""
    instruction = example["instruction"]
    response = example["response"]
    prompt = (
        None
        if instruction is None
        else f"### Instruction:\n{instruction}\n\n### Response:\n"
    )
    text = None if prompt is None or response is None else prompt + response + END
    token_ids, prompt_ids = (
        value and TOKENIZER.encode(value).ids for value in (text, prompt)
    )
    return {
        "example_id": example["example_id"],
        "training_text": text,
        "token_ids": token_ids,
        "token_count": token_ids and len(token_ids),
        "too_long": token_ids and len(token_ids) > LENGTH,
        "prompt_tokens": prompt_ids and len(prompt_ids),
        "no_room": prompt_ids and len(prompt_ids) >= 500,
    }


@pytest.fixture(scope="module")
def examples():
    texts = [
        ("a" + " a" * count, "") for count in [*range(487, 493), *range(1008, 1018)]
    ]
    texts += [("a " * count + "岚" * 600, "b") for count in range(1, 4)]
    boundary_examples = [
        {"instruction": instruction, "response": response}
        for instruction, response in texts
    ]
    rows = (
        read_table_rows(sample_dir("sf0.001"), "tuning_examples")
        + generate_edge_case_tables()["tuning_examples"]
        + boundary_examples
    )
    return [row | {"example_id": example_id} for example_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def complete(examples):
    return {
        row["example_id"]: row["token_ids"][:LENGTH]
        for row in map(encoded, examples)
        if row["token_ids"]
    }


@pytest.fixture(scope="module")
def examples_dir(spark, examples, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("examples"), tuning_examples=examples)


@pytest.mark.parametrize(
    "vocabulary", [VocabularyFile(), VocabularyFile(BPE_TOKENIZER_PATH)]
)
def test_tokenize_corpus_encodes_without_truncation(
    spark, examples, examples_dir, vocabulary
):
    expected = list(map(encoded, examples))
    assert {LENGTH - 1, LENGTH, LENGTH + 1} <= {row["token_count"] for row in expected}
    assert {499, 500} <= {row["prompt_tokens"] for row in expected}
    assert_same_rows(
        tuning.tokenize_corpus(spark, examples_dir, vocabulary=vocabulary), expected
    )


def test_trainer_input_is_truncated_padded_split_and_saved(
    spark, examples, complete, examples_dir, tmp_path
):
    rows = collect_rows(tuning.tokenized_training_set(spark, examples_dir, tmp_path))
    assert sorted(row["example_id"] for row in rows) == sorted(complete)
    for row in rows:
        token_ids = complete[row["example_id"]]
        assert (
            row["input_ids"]
            == row["labels"]
            == token_ids + [END_ID] * (LENGTH - len(token_ids))
        )
        assert row["attention_mask"] == [1] * len(token_ids) + [0] * (
            LENGTH - len(token_ids)
        )
    assert spark.read.parquet(
        f"{tmp_path}/trainer_input/split=validation"
    ).count() == ceil(len(complete) / 10)
    assert spark.read.parquet(f"{tmp_path}/incomplete_examples").count() == len(
        examples
    ) - len(complete)
    assert (
        VocabularyFile(f"{tmp_path}/vocabulary/byte_bpe_50k.tiktoken")
        .load(spark)
        .end_id
        == END_ID
    )


def test_causal_labels_mask_all_pad_ids_or_only_padding_positions(
    spark, complete, examples_dir
):
    expected = [
        {
            "example_id": example_id,
            "labels": [-100 if token == END_ID else token for token in token_ids]
            + [-100] * (LENGTH - len(token_ids)),
            "labels_keep_end": token_ids + [-100] * (LENGTH - len(token_ids)),
            "label_count": len(token_ids) - token_ids.count(END_ID),
        }
        for example_id, token_ids in complete.items()
    ]
    assert_same_rows(tuning.causal_labels(spark, examples_dir), expected)


@pytest.mark.parametrize(
    "vocabulary", [VocabularyFile(), VocabularyFile(BPE_TOKENIZER_PATH)]
)
def test_decode_tokens_round_trips_text(
    spark, examples, complete, examples_dir, vocabulary
):
    rows = collect_rows(
        tuning.decode_tokens(spark, examples_dir, vocabulary=vocabulary)
    )
    assert len(rows) == len(complete) and any(
        row["decoded"].endswith("岚\N{REPLACEMENT CHARACTER}") for row in rows
    )
    for row in rows:
        token_ids = complete[row["example_id"]]
        reference = encoded(examples[row["example_id"]])
        expected_text = (
            TOKENIZER.decode(token_ids)
            if reference["too_long"]
            else reference["training_text"].replace(END, "")
        )
        assert (row["decoded"], row["kept_tokens"]) == (
            expected_text,
            len(token_ids) - token_ids.count(END_ID),
        )


def held_out(df, **options):
    return {
        row.id
        for row in splits.holdout_split(df, "id", **options)
        .filter("split = 'validation'")
        .collect()
    }


@pytest.mark.parametrize(
    "count, share, size", [(0, 0.1, 0), (1, 0.1, 1), (30, 0.1, 3), (9, 0, 0), (9, 1, 9)]
)
def test_validation_split_has_exact_size(spark, count, share, size):
    assert len(held_out(spark.range(count), validation_share=share)) == size


def test_split_depends_on_seed_and_not_on_partitioning(spark):
    df = spark.range(500_001)
    validation_ids = held_out(df)
    assert (
        len(validation_ids) == 50_001
        and 0.45 < sum(validation_ids) / len(validation_ids) / 500_000 < 0.55
    )
    assert held_out(df.repartition(7)) == validation_ids
    reseeded_ids = held_out(df, seed=43)
    assert (
        len(reseeded_ids) == len(validation_ids)
        and len(reseeded_ids & validation_ids) < len(validation_ids) / 5
    )


def test_every_example_is_assigned_to_a_split(spark, examples, examples_dir):
    split_labels = [
        row.split
        for row in tuning.train_validation_split(spark, examples_dir).collect()
    ]
    assert (len(split_labels), split_labels.count("validation")) == (
        len(examples),
        ceil(len(examples) / 10),
    )
