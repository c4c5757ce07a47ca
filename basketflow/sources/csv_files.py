"""Read a CSV file with a header row, or a folder of such files, into a typed DataFrame."""

import csv
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    from_csv,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from basketflow.functions.csv_cells import null_if_missing, parse_cell, split_record
from basketflow.operators.ordering import collect_in_order
from basketflow.sources.filesystem import exists
from basketflow.sources.layouts import CsvColumn
from basketflow.sources.scratch import materialize
from basketflow.sources.sinks import CSV_DIALECT
from basketflow.sources.tables import InputError

BAD_CELLS_COLUMN = "bad_cells"
WHOLE_RECORD_LABEL = "(whole record)"

# Matches any quote except a lone one in the middle of a field, such as an inch mark.
BOUNDARY_QUOTE_PATTERN = r'"(?:(?<![^,"]")|(?![^,"\r]))'


class CsvFileGroup(NamedTuple):
    """Files that can be read together, grouped by header line and by whether they contain multiline cells."""

    header_line: str
    spans_lines: bool
    files: list[str]

    @property
    def header(self) -> list[str]:
        """The column names."""
        return next(csv.reader([self.header_line.removeprefix("\N{BYTE ORDER MARK}")]))

    def place(self, column: CsvColumn) -> int | None:
        """Return the index of ``column``, matched by header name or stored name, or None if it is missing."""
        return next(
            (
                index
                for index, name in enumerate(self.header)
                if name in (column.header, column.name)
            ),
            None,
        )


def _read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw lines with their file, split offset and position, flagging those that open or close a quoted cell."""
    has_odd_quotes = col("value").contains('"') & (
        regexp_count("value", lit(BOUNDARY_QUOTE_PATTERN)) % 2 == 1
    )
    return spark.read.text(paths, lineSep="\n").select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        has_odd_quotes.alias("is_odd"),
    )


def _group_csv_files(spark: SparkSession, path: str) -> list[CsvFileGroup]:
    """Group the files in one parallel pass, raising if any file ends inside a quoted cell.

    A cell is multiline only if a line has an odd number of quotes at field boundaries. Spark would read an
    unclosed cell to the end of the file, silently consuming all later records.
    """
    if not exists(spark, path):
        raise InputError(f"{path} does not exist.")
    lines = _read_lines(spark, path)
    is_first_split = col("split") == 0
    first_line = min_by(
        when(is_first_split, col("value")), when(is_first_split, col("place"))
    )
    file_stats = lines.groupBy("file").agg(
        first_line.alias("header_line"), count_if("is_odd").alias("odd_lines")
    )
    grouped = file_stats.groupBy(
        col("odd_lines") % 2 == 1, "header_line", col("odd_lines") > 0
    )
    file_groups = []
    for has_unclosed_quote, *group_fields in grouped.agg(
        collect_list("file")
    ).collect():
        file_groups.append(CsvFileGroup(*group_fields))
        if has_unclosed_quote:
            raise InputError(
                f"{unquote(file_groups[-1].files[0])} has a quote that is never closed."
            )
    if not file_groups:
        raise InputError(f"{path} is empty: it has no header.")
    return sorted(file_groups)


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into CSV records, skipping the header and processing file splits in parallel.

    A record continues past a line if the file's running count of ``is_odd`` lines is odd. Each split offsets its count
    by the total of the preceding splits, and only the lines of multiline records are grouped.
    """
    split_counts = lines.groupBy("file", "split").agg(count_if("is_odd").alias("own"))
    offset = F.sum("own").over(Window.partitionBy("file").orderBy("split")) - col("own")
    split_window = Window.partitionBy("file", "split").orderBy("place")
    numbered = lines.join(
        split_counts.select("file", "split", offset.alias("earlier")), ["file", "split"]
    ).withColumns(
        {
            "odd": col("earlier") + count_if("is_odd").over(split_window),
            "line": row_number().over(split_window),
        }
    )
    body = materialize(numbered.filter("split > 0 OR line > 1"), "csv-lines")
    is_multiline = col("is_odd") | (col("odd") % 2 == 1)
    record_text = array_join(collect_in_order("value", "split", "line"), "\n").alias(
        "value"
    )
    multiline = (
        body.filter(is_multiline).groupBy("file", ceil(col("odd") / 2)).agg(record_text)
    )
    return (
        body.filter(~is_multiline & col("value").rlike(r"\S"))
        .select("value")
        .union(multiline.select("value"))
    )


def _read_raw_cells(spark: SparkSession, group: CsvFileGroup) -> DataFrame:
    """Read each field as a string column ``c<n>``, capturing records with the wrong field count in ``ragged``."""
    names = [f"c{index}" for index in range(len(group.header))]
    # Spark warns about every file whose header differs from the schema, but a schema cannot have duplicate names.
    schema_names = (
        group.header
        if len({"ragged", *map(str.lower, group.header)}) > len(names)
        else names
    )
    schema = StructType(
        [StructField(name, StringType()) for name in [*schema_names, "ragged"]]
    )
    files = sorted(map(unquote, group.files))
    options = CSV_DIALECT | {"columnNameOfCorruptRecord": "ragged"}
    # An explicit lineSep stops Spark from normalizing line breaks inside cells, but leaves the CR of a CRLF ending.
    if group.spans_lines:
        parsed = from_csv(
            "value", ", ".join(f"{name} string" for name in [*names, "ragged"]), options
        )
        cells = _assemble_multiline_records(_read_lines(spark, files)).select(
            inline(array(parsed))
        )
    else:
        cells = spark.read.schema(schema).options(**options).csv(files, lineSep="\n")
    cells = cells.toDF(*names, "ragged")
    if not group.header_line.endswith("\r"):
        return cells
    last_column = names[-1]
    return cells.filter(~col("c0").eqNullSafe("\r")).withColumn(
        last_column, regexp_replace(last_column, r"\r\z", "")
    )


def _build_bad_cell_struct(header: str, text: Column, is_bad: Column) -> Column:
    return when(is_bad, struct(lit(header).alias("column_name"), text.alias("text")))


def _read_file_group(
    spark: SparkSession,
    path: str,
    group: CsvFileGroup,
    layout: Sequence[CsvColumn],
    date_formats: Sequence[str],
) -> DataFrame:
    header = group.header
    has_fewer_fields = array_size(split_record(btrim("ragged", lit("\r\n")))) < len(
        header
    )
    is_malformed = isnotnull("ragged") & ~has_fewer_fields.eqNullSafe(True)
    values = []
    parse_errors = [
        _build_bad_cell_struct(WHOLE_RECORD_LABEL, col("ragged"), is_malformed)
    ]
    for column in layout:
        index = group.place(column)
        if column.needed and index is None:
            raise InputError(
                f"{path} lacks the column {column.header!r}; it has {header}."
            )
        text = (
            lit(None).cast("string")
            if index is None
            else null_if_missing(col(f"c{index}"))
        )
        values.append(
            parse_cell(text, column.data_type, True, date_formats).alias(column.name)
        )
        parse_errors.append(
            _build_bad_cell_struct(
                column.header, text, text.isNotNull() & isnull(column.name)
            )
        )
    bad_cells = when(coalesce(*parse_errors).isNotNull(), array(*parse_errors))
    known = {name for column in layout for name in (column.header, column.name)}
    extras = [
        expr
        for name in sorted(set(header) - known)
        for expr in (lit(name), col(f"c{header.index(name)}"))
    ]
    typed_df = _read_raw_cells(spark, group).select("*", *values)
    return typed_df.select(
        *(column.name for column in layout),
        create_map(*extras).cast("map<string,string>").alias("extra_columns"),
        bad_cells.alias(BAD_CELLS_COLUMN),
    )


def read_csv_table(
    spark: SparkSession,
    path: str,
    layout: Sequence[CsvColumn],
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Read the layout's columns by header name or stored name, regardless of the column order in each file.

    Missing-value markers become null and all other text is preserved. An unparseable date or number also becomes
    null and is recorded with its raw text in the row's ``bad_cells``. Every file is read in parallel splits, even
    if it contains multiline cells.
    """
    tables = (
        _read_file_group(spark, path, group, layout, date_formats)
        for group in _group_csv_files(spark, path)
    )
    return reduce(DataFrame.unionByName, tables)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read unparsed CSV records, pairing each ``record_text`` with the ``header_text`` of its file."""

    def read_group(group: CsvFileGroup) -> DataFrame:
        header = group.header_line.removeprefix("\N{BYTE ORDER MARK}").removesuffix(
            "\r"
        )
        records = _assemble_multiline_records(
            _read_lines(spark, sorted(map(unquote, group.files)))
        )
        return records.select(lit(header), regexp_replace("value", r"\r\z", "")).toDF(
            "header_text", "record_text"
        )

    return reduce(DataFrame.union, map(read_group, _group_csv_files(spark, path)))
