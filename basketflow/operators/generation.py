"""Run batch language model inference over a table of prompts."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from inspect import ismethod
from itertools import batched
from math import ceil
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    pandas_udf,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from basketflow.functions import prompts
from basketflow.functions.answers import extract_response
from basketflow.operators.tokens import GENERATION_LENGTH
from basketflow.session import estimate_partition_count
from basketflow.sources.batch_table import BatchTable, register_run_settings
from basketflow.sources.scratch import new_scratch_path
from basketflow.sources.sinks import write_table
from basketflow.sources.vocabulary import Tokenizer, Vocabulary

PREDICTION_COLUMNS = [
    "example_id",
    "customer_id",
    "prompt",
    "prompt_tokens",
    "new_tokens",
    "prediction",
]
STORED_PREDICTIONS_SCHEMA = (
    "example_id bigint, customer_id bigint, prompt string, prompt_hash bigint, prompt_tokens int, new_tokens int, "
    "finished boolean, prediction string"
)


@dataclass(frozen=True)
class Sampling:
    """Sampling parameters for text generation.

    ``max_length`` includes the prompt tokens. A positive ``answer_tokens`` overrides it and gives every response
    that token budget regardless of prompt length.
    """

    temperature: float = 0.7
    top_p: float = 0.9
    max_length: int = GENERATION_LENGTH
    seed: int = 42
    answer_tokens: int = 0

    def room(self, prompt_tokens: int) -> int:
        """Return the maximum number of new tokens for a prompt of the given length."""
        return self.answer_tokens or self.max_length - prompt_tokens

    def draw(self, logits: np.ndarray, rng: np.random.Generator) -> int:
        """Sample an index from ``logits`` using nucleus (``top_p``) sampling (Holtzman et al., 2020)."""
        order = np.argsort(-logits, kind="stable")
        cumulative_mass = np.cumsum(
            np.exp((logits[order] - logits[order[0]]) / self.temperature)
        )
        nucleus_mass = cumulative_mass[
            np.searchsorted(cumulative_mass, self.top_p * cumulative_mass[-1])
        ]
        return int(order[np.searchsorted(cumulative_mass, rng.random() * nucleus_mass)])


# Fits five recommendation blocks even with descriptions of hundreds of words. Only guards against runaway generation.
FULL_ANSWER_SAMPLING = Sampling(answer_tokens=8192)


class GenerationRequest(NamedTuple):
    """A single prompt to complete. Models must use ``seed`` as their only source of randomness."""

    prompt: str
    prompt_ids: list[int]
    max_new_tokens: int
    seed: int


class LanguageModel(Protocol):
    """Interface that a model must implement for batch inference."""

    def generate(
        self, requests: Sequence[GenerationRequest], sampling: Sampling
    ) -> Sequence[Sequence[int]]:
        """Return the new token ids for each request, in order. Tokens past the end token or the limit are ignored."""


ModelLoader = Callable[[Tokenizer], LanguageModel]


@dataclass(frozen=True)
class TextGenerator:
    """A model with its vocabulary and sampling settings. ``load_model`` is called once per task."""

    name: str
    load_model: ModelLoader
    vocabulary: Vocabulary
    sampling: Sampling = Sampling()
    batch_size: int = 32

    @property
    def settings(self) -> dict[str, object]:
        """The settings that, together with the prompts and their keys, fully determine the predictions."""
        return {
            "model": self.name,
            "vocabulary": self.vocabulary.digest,
            **asdict(self.sampling),
        }


def get_loader_name(loader: ModelLoader) -> str | None:
    """Return a unique name for the loader, or None if one cannot be derived.

    The name is the import path of a class or function, followed by any literal arguments bound by ``partial``.
    """
    if not isinstance(loader, partial):
        qualname = getattr(loader, "__qualname__", "<unnamed>")
        return (
            None
            if "<" in qualname or ismethod(loader)
            else f"{loader.__module__}:{qualname}"
        )
    name = get_loader_name(loader.func)
    arguments = (loader.args, sorted(loader.keywords.items()))
    all_literals = all(
        isinstance(value, str | int | float | None)
        for value in (*loader.args, *loader.keywords.values())
    )
    return f"{name}{arguments}" if name and all_literals else None


def _generate_batch(
    model: LanguageModel, tokenizer: Tokenizer, sampling: Sampling, seeded_prompts
) -> Iterator[tuple]:
    """Yield (prompt_tokens, new_tokens, finished, decoded) per prompt. Prompts with no token budget skip the model."""
    requests = []
    for prompt, seed in seeded_prompts:
        prompt_ids = tokenizer.encode(prompt)
        requests.append(
            GenerationRequest(prompt, prompt_ids, sampling.room(len(prompt_ids)), seed)
        )
    eligible_requests = [request for request in requests if request.max_new_tokens > 0]
    continuations = iter(
        model.generate(eligible_requests, sampling) if eligible_requests else ()
    )
    for request in requests:
        new_ids = (
            list(next(continuations))[: request.max_new_tokens]
            if request.max_new_tokens > 0
            else []
        )
        if finished := tokenizer.end_id in new_ids:
            new_ids = new_ids[: new_ids.index(tokenizer.end_id) + 1]
        yield len(request.prompt_ids), len(new_ids), finished, tokenizer.decode(
            request.prompt_ids + new_ids
        )


def generate(df: DataFrame, key: str, generator: TextGenerator) -> DataFrame:
    """Complete each row's ``prompt``, adding ``prompt_tokens``, ``new_tokens`` and the response as ``prediction``.

    ``finished`` is false if the response has no end token. Each row's seed is derived from the sampling seed and its
    ``key``, so predictions are deterministic regardless of partitioning and retries.
    """

    @pandas_udf("prompt_tokens int, new_tokens int, finished boolean, decoded string")
    def complete_prompts(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        tokenizer = generator.vocabulary.tokenizer()
        model = generator.load_model(tokenizer)
        for texts, seeds in batches:
            model_batches = batched(zip(texts, seeds.tolist()), generator.batch_size)
            results = [
                row
                for batch in model_batches
                for row in _generate_batch(model, tokenizer, generator.sampling, batch)
            ]
            yield pd.DataFrame(
                results, columns=["prompt_tokens", "new_tokens", "finished", "decoded"]
            )

    seed = shiftrightunsigned(xxhash64(lit(generator.sampling.seed), key), 1)
    # Inference costs far more than the shuffle, and an explicit count stops Spark from coalescing small partitions.
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, estimate_partition_count(df)
    )
    completions = df.repartition(num_partitions, key).withColumn(
        "result", complete_prompts("prompt", seed)
    )
    prediction = extract_response(col("result.decoded")).alias("prediction")
    return completions.select(
        *df.columns,
        "result.prompt_tokens",
        "result.new_tokens",
        "result.finished",
        prediction,
    )


def _build_example_prompts(examples: DataFrame) -> DataFrame:
    prompt = prompts.prompt(col("instruction")).alias("prompt")
    return examples.where(col("instruction").isNotNull()).select(
        "example_id", "customer_id", prompt
    )


def predict_examples(examples: DataFrame, generator: TextGenerator) -> DataFrame:
    """Generate one prediction for each example with a non-null instruction."""
    return generate(_build_example_prompts(examples), "example_id", generator)


def predict_resumably(
    examples: DataFrame, generator: TextGenerator, path: str, rows_per_commit: int
) -> DataFrame:
    """Like ``predict_examples``, but commit to a table in batches so a rerun generates only missing predictions.

    A stored prediction is reused only if its id and prompt match, and only predictions for ``examples`` are returned.
    A table created with a different model or different settings is rejected.
    """
    spark = examples.sparkSession
    join_keys = ["example_id", "prompt_hash"]
    register_run_settings(spark, path, generator.settings)
    table = BatchTable(spark, path, STORED_PREDICTIONS_SCHEMA)
    example_prompts = _build_example_prompts(examples).withColumn(
        "prompt_hash", xxhash64("prompt")
    )
    is_resumed = table.next_batch() > 0
    pending = example_prompts.join(table.read(), join_keys, "left_anti")
    num_commits = ceil(pending.count() / rows_per_commit)
    pending = pending.withColumn("part", pmod(xxhash64("example_id"), lit(num_commits)))
    if num_commits > 1:
        pending = write_table(
            pending.hint("rebalance", "part"),
            new_scratch_path(spark, "pending-prompts"),
            ["part"],
        )
    for part in range(num_commits):
        table.append(
            generate(
                pending.where(col("part") == part).drop("part"), "example_id", generator
            )
        )
    predictions = (
        example_prompts.join(table.read().drop("customer_id", "prompt"), join_keys)
        if is_resumed
        else table.read()
    )
    return predictions.select(PREDICTION_COLUMNS)
