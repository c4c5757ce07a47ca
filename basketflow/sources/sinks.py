"""Export DataFrames as Parquet, JSON Lines or CSV, each as a folder of part files written in parallel.

A new export replaces the previous one, which is archived in a sibling ``_replaced`` folder. Nothing is deleted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from basketflow.sources.filesystem import archive_existing, list_names

# Follow RFC 4180. By default, Spark escapes quotes with a backslash and trims every cell.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Compressed text files are not splittable, so cap the number of rows that a single task has to read.
ROWS_PER_COMPRESSED_PART = 250_000


def _create_writer(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    export_prefixes = ("part-", *(f"{column}=" for column in partition_by))
    unexpected = [
        name
        for name in list_names(rows.sparkSession, path, "[^._]*")
        if not name.startswith(export_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier export: it holds {unexpected[0]!r}. Choose another folder."
        )
    archive_existing(rows.sparkSession, path)
    return rows.write.partitionBy(*partition_by)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
    _create_writer(rows, path, partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def _get_compression_options(codec: str | None) -> dict[str, object]:
    return (
        {"compression": codec, "maxRecordsPerFile": ROWS_PER_COMPRESSED_PART}
        if codec
        else {}
    )


def write_jsonl(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write UTF-8 JSON Lines with non-ASCII characters unescaped, and read the export back."""
    writer = _create_writer(rows, path, partition_by).options(
        **_get_compression_options(compression)
    )
    writer.json(path, encoding="UTF-8", ignoreNullFields=False)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .json(path, mode="FAILFAST")
        .select(rows.columns)
    )


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV with a header row. Nulls are written as empty cells and empty strings as a pair of quotes."""
    writer = _create_writer(rows, path).options(
        **CSV_DIALECT, **_get_compression_options(compression)
    )
    writer.options(lineSep="\n", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path
    )
