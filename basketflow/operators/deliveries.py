"""Assign delivered purchase lines the ids and load dates required by the stored history."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    md5,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from basketflow.operators import records
from basketflow.operators.dimensions import LINE_COLUMNS
from basketflow.operators.ordering import number_all_rows
from basketflow.sources.csv_files import read_csv_records
from basketflow.sources.layouts import LAYOUTS
from basketflow.sources.scratch import materialize, new_scratch_path
from basketflow.sources.sinks import write_table
from basketflow.sources.tables import SCHEMAS

TRANSACTIONS_FILE = "transactions.csv"
EARLIEST_LOAD_DATE = date(1970, 1, 1)


@dataclass(frozen=True)
class DeliveryMetadata:
    """What delivered files do not say themselves.

    ``name`` tells two deliveries of exactly the same lines apart. Lines without a load date get ``loaded_on``, by
    default the day of the delivery's latest purchase. ``date_formats`` are Spark datetime patterns, such as
    ``dd.MM.yyyy``, that dates may follow besides the ISO form.
    """

    name: str = ""
    loaded_on: date | None = None
    date_formats: Sequence[str] = ()


def assign_line_ids(lines: DataFrame, metadata: DeliveryMetadata) -> DataFrame:
    """Add missing ``transaction_lines`` columns to one materialized delivery and fill null ids and load dates.

    Lines without an id are numbered in content order, starting from a negative 62-bit offset hashed from the whole
    delivery and its name. Ids are therefore deterministic per delivery, and duplicate lines within it get distinct
    ids. The id ranges of two billion-line deliveries overlap with a probability of one in two billion.
    """
    schema = StructType.fromDDL(SCHEMAS["transaction_lines"])
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in lines.columns
    }
    content_cols = [
        name for name in schema.names if name not in ("line_id", "loaded_on")
    ]
    conformed = lines.withColumns(missing_cols)
    checksum = F.sum(
        when(
            isnull("line_id"),
            xxhash64(to_json(struct(*content_cols))).cast("decimal(38,0)"),
        )
    )
    offset_expr = (
        -shiftrightunsigned(xxhash64(lit(metadata.name), checksum), 2) - count("*") - 1
    )
    id_offset, null_id_count, latest_date = conformed.agg(
        offset_expr, count_if(isnull("line_id")), F.max("ts").cast("date")
    ).first()

    load_date = metadata.loaded_on or latest_date or EARLIEST_LOAD_DATE
    dated_lines = conformed.withColumn(
        "loaded_on", coalesce("loaded_on", lit(load_date))
    )
    if not null_id_count:
        return dated_lines
    numbered_lines = number_all_rows(
        dated_lines.filter(isnull("line_id")), content_cols
    )
    lines_with_new_ids = numbered_lines.withColumn(
        "line_id", id_offset + col("position")
    ).select(dated_lines.columns)
    return dated_lines.filter(isnotnull("line_id")).union(lines_with_new_ids)


def _get_accepted_lines(validated: DataFrame, metadata: DeliveryMetadata) -> DataFrame:
    return assign_line_ids(
        records.accepted(validated).select(LINE_COLUMNS[1:]), metadata
    )


def parse_deliveries(
    file_records: DataFrame, metadata: DeliveryMetadata
) -> tuple[list[DataFrame], DataFrame]:
    """Return each delivery's purchase lines and the quarantined records.

    Transaction records that share a header form one delivery.
    """
    transactions = file_records.filter(col("file_name") == TRANSACTIONS_FILE)
    validated = records.validate_csv_records(
        transactions, LAYOUTS["transactions"], metadata.date_formats
    )
    tagged = validated.withColumn(
        "delivery", concat(lit("header-"), md5("header_text"))
    )
    staged = write_table(
        tagged, new_scratch_path(file_records.sparkSession, "deliveries"), ["delivery"]
    )
    delivery_names = (
        records.accepted(staged)
        .select("delivery")
        .distinct()
        .orderBy("delivery")
        .toLocalIterator()
    )
    delivery_dfs = [
        _get_accepted_lines(
            staged.filter(col("delivery") == name),
            replace(metadata, name=f"{metadata.name} {name}"),
        )
        for (name,) in delivery_names
    ]
    return delivery_dfs, records.quarantined(staged)


def read_csv_deliveries(
    spark: SparkSession, path: str, metadata: DeliveryMetadata
) -> tuple[list[DataFrame], DataFrame]:
    """Like ``parse_deliveries``, but read a CSV file or directory as one delivery. Duplicate rejects share a record id."""
    record_id = xxhash64(lit(metadata.name), "header_text", "record_text")
    raw_records = read_csv_records(spark, path).withColumns(
        {"record_id": record_id, "file_name": lit(path)}
    )
    validated = records.validate_csv_records(
        raw_records, LAYOUTS["transactions"], metadata.date_formats
    )
    staged = materialize(validated, "delivery")
    return [_get_accepted_lines(staged, metadata)], records.quarantined(staged)
