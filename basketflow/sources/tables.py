"""Schemas and readers for the stored input tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "customers": "customer_id bigint, gender string, date_of_birth date, city string, country string",
    "products": (
        "product_id bigint, category string, sub_category string, description_en string, description_de string, "
        "description_es string, description_zh string, color string, sizes string, production_cost decimal(18,2)"
    ),
    "transaction_lines": (
        "line_id bigint, invoice_id string, customer_id bigint, product_id bigint, ts timestamp_ntz, size string, "
        "quantity bigint, unit_price decimal(18,2), line_total decimal(18,2), store_id bigint, employee_id bigint, "
        "loaded_on date"
    ),
    "stores": "store_id bigint, store_name string, city string, country string",
    "employees": "employee_id bigint, store_id bigint, job_title string",
    "discounts": "discount_id bigint, start_date date, end_date date, category string, discount decimal(4,2)",
    "file_records": "record_id bigint, file_name string, header_text string, record_text string",
    "tuning_examples": "example_id bigint, customer_id bigint, instruction string, response string",
    "model_outputs": "output_id bigint, example_id bigint, model_name string, decoded string",
    "feedback_events": (
        "event_id bigint, ts timestamp_ntz, customer_id bigint, product_id bigint, kind string, slot int, "
        "amount decimal(18,2), rating int, received_at timestamp_ntz"
    ),
    "ab_assignments": "customer_id bigint, variant_name string",
    "model_checkpoints": "checkpoint_id bigint, epoch double",
    "checkpoint_weights": (
        "weight_id bigint, checkpoint_id bigint, previous_token bigint, token bigint, weight decimal(4,2)"
    ),
    "held_out_examples": "entry_id bigint, example_id bigint",
}


class InputError(ValueError):
    """Raised when an input is missing, lacks a required column or contains invalid values."""


class RetailTables(NamedTuple):
    """The three input tables used by most jobs."""

    lines: DataFrame
    products: DataFrame
    customers: DataFrame


def read_folders(spark: SparkSession, schema: str, folders: Sequence[str]) -> DataFrame:
    """Read Parquet folders into one DataFrame, which is empty if no folders are given."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of part files, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_retail(spark: SparkSession, data_dir: str) -> RetailTables:
    """Read the transaction lines, products and customers tables."""
    return RetailTables(
        *read_tables(spark, data_dir, "transaction_lines", "products", "customers")
    )
