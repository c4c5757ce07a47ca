"""Strict RFC 4180 parsing of individual CSV records, and type conversion of their cells.

Spark's ``from_csv`` maps columns by position and silently repairs broken quoting, so it cannot distinguish valid
records from malformed ones. The patterns here never backtrack, so they run in linear time on cells of any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    timestamp_add,
    transform,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

# Strings that spreadsheet and dataframe exports use for missing values.
NULL_MARKERS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"

# Required cell format for each data type.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+(?:\.0)?",
    "decimal": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": DATE_PATTERN,
    "timestamp_ntz": rf"{DATE_PATTERN}(?:{TIME_PATTERN})?",
}
FRACTIONAL_TIMESTAMP_PATTERN = rf"{DATE_PATTERN}(?:{TIME_PATTERN}(?:\.[0-9]{{1,6}})?)?"


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_record(text: Column) -> Column:
    """Split a record into fields. Return null if the text is null, empty or not valid CSV."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), text), lit(f",({FIELD_PATTERN})"), 1
    )
    return when(text.rlike(r'\A[^"\r\n]++\z'), split(text, ",")).when(
        text.rlike(rf"\A(?!\z){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"),
        transform(quoted_fields, _unquote),
    )


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~cell.isin(*NULL_MARKERS), cell)


def _parse_time(cell: Column, fmt: str) -> Column:
    """Parse a cell as ``timestamp_ntz``. Parsing uses UTC, so the session time zone and DST have no effect."""
    utc_ts = try_to_timestamp(concat(cell, lit(" Z")), lit(f"{fmt} X"))
    naive_ts = timestamp_add(
        "MICROSECOND", unix_micros(utc_ts), lit("1970-01-01").cast("timestamp_ntz")
    )
    return when(year(naive_ts).between(1, 9999), naive_ts)


def parse_cell(
    cell: Column,
    data_type: str,
    fractional_seconds: bool = False,
    date_formats: Sequence[str] = (),
) -> Column:
    """Parse a cell as ``data_type``. Return null if it is malformed, out of range or an invalid date or time.

    Whitespace is not trimmed. Decimals are rounded half away from zero. Dates and timestamps fall back to
    ``date_formats``.
    """
    if data_type == "string":
        return cell
    allow_fraction = fractional_seconds and data_type == "timestamp_ntz"
    pattern = (
        FRACTIONAL_TIMESTAMP_PATTERN
        if allow_fraction
        else TYPE_PATTERNS[data_type.partition("(")[0]]
    )
    normalized = substring_index(cell, ".", 1) if data_type == "bigint" else cell
    fallback_formats = date_formats if data_type in ("date", "timestamp_ntz") else ()
    fallbacks = (_parse_time(cell, fmt).cast(data_type) for fmt in fallback_formats)
    return coalesce(
        when(cell.rlike(rf"\A{pattern}\z"), normalized.try_cast(data_type)), *fallbacks
    )
