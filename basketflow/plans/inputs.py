"""Input loading and setup helpers shared by several jobs."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators.dimensions import (
    LineKeys,
    get_as_of_date,
    build_demographics,
    collect_line_stats,
)
from basketflow.operators.generation import (
    TextGenerator,
    ModelLoader,
    Sampling,
    get_loader_name,
)
from basketflow.sources.example_files import read_examples
from basketflow.sources.tables import read_retail, read_table
from basketflow.sources.vocabulary import VocabularyFile


def load_profile_inputs(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load purchase lines, products and customer demographics. ``as_of`` defaults to the latest purchase date."""
    lines, products, customers = read_retail(spark, data_dir)
    return (
        lines,
        products,
        build_demographics(customers, as_of or get_as_of_date(lines)),
    )


def load_inputs_with_hot_keys(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame, LineKeys]:
    """Like ``load_profile_inputs``, but also return the lines' hot keys, found in the same scan as the as-of date."""
    lines, products, customers = read_retail(spark, data_dir)
    as_of, hot_keys = collect_line_stats(lines)
    return lines, products, build_demographics(customers, as_of), hot_keys


def load_example_set(
    spark: SparkSession, data_dir: str, examples_path: str | None
) -> DataFrame:
    """Load examples from ``examples_path`` (Parquet or JSON Lines), defaulting to the ``tuning_examples`` table."""
    return (
        read_examples(spark, examples_path)
        if examples_path
        else read_table(spark, data_dir, "tuning_examples")
    )


def build_generator(
    spark: SparkSession,
    model: ModelLoader,
    sampling: Sampling,
    vocabulary: VocabularyFile,
    name: str | None = None,
) -> TextGenerator:
    """Build a text generator. An unnamed model gets a unique id so it is never mistaken for an earlier model."""
    model_id = (
        " = ".join(filter(None, [name, get_loader_name(model)]))
        or f"a model without a name, run {uuid4().hex}"
    )
    return TextGenerator(model_id, model, vocabulary.load(spark), sampling)
