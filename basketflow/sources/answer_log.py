"""A log of model answers that uses the ``model_outputs`` schema, with one folder per model."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, monotonically_increasing_id, replace

from basketflow.sources.filesystem import list_names
from basketflow.sources.sinks import write_table
from basketflow.sources.tables import SCHEMAS, read_folders


def read_answer_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the answers of all models. The result is empty if nothing has been logged yet."""
    folders = [f"{path}/{name}" for name in list_names(spark, path, "[^._]*")]
    return read_folders(spark, SCHEMAS["model_outputs"], folders)


def log_answers(
    predictions: DataFrame, model_name: str, end_token: str, path: str
) -> DataFrame:
    """Replace one model's answers, assigning output ids above the current maximum, and return the full log."""
    max_output_id = (
        read_answer_log(predictions.sparkSession, path)
        .agg(F.max("output_id"))
        .first()[0]
        or 0
    )
    outputs = predictions.select(
        (max_output_id + 1 + monotonically_increasing_id()).alias("output_id"),
        "example_id",
        lit(model_name).alias("model_name"),
        concat(replace("prompt", lit(end_token)), "prediction").alias("decoded"),
    )
    write_table(outputs, f"{path}/model-{quote(model_name, safe='').replace('%', '+')}")
    return read_answer_log(predictions.sparkSession, path)
