"""Check the validation loss of saved checkpoints against hand-computed values and a full-vocabulary softmax."""

from collections import defaultdict
from decimal import Decimal
from itertools import pairwise
from math import exp, log

import numpy as np
import pytest

from basketflow.plans import tuning
from tests.made_up import write_tables
from tests.support import group_rows, sample_dir, read_table_rows
from tests.test_tokens import END_ID, encoded

VOCAB_SIZE = END_ID + 1
EXAMPLE = {"example_id": 1, "instruction": "a", "response": "b"}
EXAMPLE_TOKEN_IDS = encoded(EXAMPLE)["token_ids"]


@pytest.fixture(scope="module")
def run_dir(spark, tmp_path_factory):
    """Write a run where checkpoint 1 has no weights; 2 and 3 favour EOS, especially after the last response token."""
    weights = [
        (None, END_ID, "1.5"),
        (None, END_ID, "0.5"),
        (EXAMPLE_TOKEN_IDS[-2], END_ID, "7"),
        (EXAMPLE_TOKEN_IDS[-2], 5, None),
        (7, 5, "9"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("run"),
        tuning_examples=[
            EXAMPLE,
            {"example_id": 2, "instruction": "no response"},
            EXAMPLE | {"example_id": 3},
        ],
        held_out_examples=[
            {"example_id": example_id} for example_id in (1, 1, 2, 99, None)
        ],
        model_checkpoints=[
            {"checkpoint_id": checkpoint_id, "epoch": epoch}
            for checkpoint_id, epoch in {1: None, 2: 1, 3: 1.5}.items()
        ],
        checkpoint_weights=[
            {
                "checkpoint_id": checkpoint_id,
                "previous_token": previous_token,
                "token": token,
                "weight": weight and Decimal(weight),
            }
            for checkpoint_id in (2, 3, 44)
            for previous_token, token, weight in weights
        ],
    )


def test_validation_loss_matches_hand_computed_value(spark, run_dir):
    token_count = len(EXAMPLE_TOKEN_IDS) - 1
    tuned_loss = (
        (token_count - 1) * log(VOCAB_SIZE - 1 + exp(2))
        + log(VOCAB_SIZE - 1 + exp(9))
        - 9
    ) / token_count
    assert sorted(tuning.validation_loss(spark, run_dir).collect()) == [
        (
            1,
            None,
            1,
            token_count,
            pytest.approx(log(VOCAB_SIZE)),
            pytest.approx(VOCAB_SIZE),
            False,
        ),
        (
            2,
            1.0,
            1,
            token_count,
            pytest.approx(tuned_loss),
            pytest.approx(exp(tuned_loss)),
            True,
        ),
        (
            3,
            1.5,
            1,
            token_count,
            pytest.approx(tuned_loss),
            pytest.approx(exp(tuned_loss)),
            False,
        ),
    ]


def test_custom_model_is_loaded_for_each_checkpoint(spark, run_dir):
    class StubModel:
        def __init__(self, checkpoint_id):
            self.per_token = 6 / checkpoint_id

        def loss(self, sequences):
            return sum(len(token_ids) - 1 for token_ids in sequences) * self.per_token

    loss_df = tuning.validation_loss(spark, run_dir, model=StubModel, context_length=5)
    assert sorted(
        loss_df.select("checkpoint_id", "tokens", "mean_loss", "is_best").collect()
    ) == [
        (1, 4, 6.0, False),
        (2, 4, 3.0, False),
        (3, 4, 2.0, True),
    ]


def test_no_best_checkpoint_without_examples(spark, tmp_path):
    data_dir = write_tables(tmp_path, model_checkpoints=[{"checkpoint_id": 1}])
    assert tuning.validation_loss(spark, data_dir).collect() == [
        (1, None, 0, 0, None, None, False)
    ]


def test_best_sample_checkpoint_loss_matches_full_vocabulary_softmax(spark):
    data_dir = sample_dir("sf0.001")
    [best_checkpoint] = (
        tuning.validation_loss(spark, data_dir).filter("is_best").collect()
    )
    weights = defaultdict(list)
    for row in group_rows(
        read_table_rows(data_dir, "checkpoint_weights"), "checkpoint_id"
    )[best_checkpoint.checkpoint_id]:
        weights[row["previous_token"]].append((row["token"], float(row["weight"] or 0)))

    def compute_cross_entropy(previous_token, token):
        tokens, values = zip(*weights[None], *weights[previous_token])
        logits = np.bincount(tokens, values, VOCAB_SIZE)
        return log(np.exp(logits).sum()) - logits[token]

    held_out_by_id = group_rows(
        read_table_rows(data_dir, "held_out_examples"), "example_id"
    )
    examples = (
        encoded(row)
        for row in read_table_rows(data_dir, "tuning_examples")
        if row["example_id"] in held_out_by_id
    )
    losses = [
        compute_cross_entropy(*bigram)
        for example in examples
        for bigram in pairwise(example["token_ids"] or ())
    ]
    assert (best_checkpoint.tokens, best_checkpoint.mean_loss) == (
        len(losses),
        pytest.approx(np.mean(losses)),
    )
