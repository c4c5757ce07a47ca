"""Read example datasets from Parquet or JSON Lines."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    raise_error,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from basketflow.functions import json_cells
from basketflow.operators.skew import join_dimension
from basketflow.sources.scratch import materialize
from basketflow.sources.tables import SCHEMAS

CONTENT_COLUMNS = ["customer_id", "instruction", "response"]
FIELD_READERS = {
    "example_id": json_cells.as_whole_number,
    "customer_id": json_cells.as_whole_number,
    "instruction": json_cells.as_text,
    "response": json_cells.as_text,
}


def _parse_json_lines(spark: SparkSession, path: str) -> DataFrame:
    line = col("value")
    record = col("parsed.record")
    lines = spark.read.text(path).filter(line.rlike(r"\S"))
    values = {name: reader(record[name]) for name, reader in FIELD_READERS.items()}
    types_valid = reduce(
        and_,
        (
            json_cells.is_absent(record[name]) | value.isNotNull()
            for name, value in values.items()
        ),
    )
    example = struct(*(value.alias(name) for name, value in values.items()))
    error = raise_error(
        concat(lit(f"{path} has a line that is no example: "), left(line, lit(200)))
    )
    validated = when(
        json_cells.is_single_json_object(line, col("parsed")) & types_valid, example
    ).otherwise(error)
    return lines.withColumn(
        "parsed", json_cells.parse_object(line, list(values))
    ).select(inline(array(validated)))


def _with_content_ids(examples: DataFrame) -> DataFrame:
    """Assign ids by hashing each example's content and occurrence number. Only duplicate texts are shuffled."""
    duplicates = materialize(
        examples.groupBy("content").count().filter("count > 1").select("content"),
        "repeats",
    )
    unique = join_dimension(examples, duplicates, "content", "left_anti").withColumn(
        "count", lit(1)
    )
    counts = unique.unionByName(
        join_dimension(examples, duplicates, "content", "left_semi")
        .groupBy(examples.columns)
        .count()
    )
    numbered = counts.withColumn("repeat", explode(sequence(lit(1), "count")))
    return numbered.select(
        shiftrightunsigned(xxhash64("content", "repeat"), 1).alias("example_id"),
        *CONTENT_COLUMNS,
    )


def read_examples_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines examples, failing on any non-blank line that is not a single object with valid field types.

    An existing ``example_id`` is preserved. Missing ids are derived from the content, so that dataset splits and
    sampling seeds do not depend on line order or on how the lines are distributed across files.
    """
    content_hash = xxhash64(to_json(struct(*CONTENT_COLUMNS)))
    examples = materialize(
        _parse_json_lines(spark, path).withColumn("content", content_hash), "examples"
    )
    without_ids = examples.filter(isnull("example_id")).drop("example_id")
    return (
        examples.filter(isnotnull("example_id"))
        .drop("content")
        .unionByName(_with_content_ids(without_ids))
    )


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read (example_id, customer_id, instruction, response) from Parquet files if present, else from JSON Lines."""
    is_parquet = any(
        name.endswith(".parquet") for name in spark.read.text(path).inputFiles()
    )
    return (
        spark.read.schema(SCHEMAS["tuning_examples"]).parquet(path)
        if is_parquet
        else read_examples_jsonl(spark, path)
    )
