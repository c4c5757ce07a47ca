"""Stream incoming Parquet files, or replay a stored table as a file stream."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from basketflow.sources.batch_table import BatchTable, register_run_settings
from basketflow.sources.scratch import scratch_scope
from basketflow.sources.tables import SCHEMAS, InputError, read_table

# The row id and arrival time columns of each table.
ID_COLUMN_BY_TABLE = {"transaction_lines": "line_id", "feedback_events": "event_id"}
ARRIVAL_COLUMN_BY_TABLE = {
    "transaction_lines": "loaded_on",
    "feedback_events": "received_at",
}

Sink = Callable[[DataFrame], DataStreamWriter]


@dataclass(frozen=True)
class StreamSource:
    """Source configuration for a streaming job.

    With ``landing_dir``, the job reads incoming Parquet files in micro-batches of about ``batch_bytes``. It stops once
    all available files are processed, unless a trigger ``interval`` (such as ``"1 minute"``) is set.

    Without ``landing_dir``, the stored table is replayed in ``deliveries`` batches in arrival order. This is used to
    backfill new live tables.
    """

    landing_dir: str | None = None
    interval: str | None = None
    batch_bytes: int = 64 * 2**30
    deliveries: int = 3


def get_arrival_stats(
    df: DataFrame, table: str
) -> tuple[date | None, date | None, int]:
    """Return the first and last arrival dates and the row count. Raise ``InputError`` on a null id or arrival date."""
    id_column = ID_COLUMN_BY_TABLE[table]
    arrival_date = col(ARRIVAL_COLUMN_BY_TABLE[table]).cast("date")
    is_invalid = arrival_date.isNull() | isnull(id_column)
    *stats, invalid_count = df.agg(
        F.min(arrival_date), F.max(arrival_date), count("*"), count_if(is_invalid)
    ).first()
    if invalid_count:
        raise InputError(
            f"{invalid_count} rows of {table} lack {id_column} or {ARRIVAL_COLUMN_BY_TABLE[table]}; live tables need both."
        )
    return tuple(stats)


def foreach_batch_sink(merge: Callable[[DataFrame], object]) -> Sink:
    """Build a sink that calls ``merge`` on each micro-batch. ``merge`` must be idempotent, as a restart can rerun it."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            merge(batch_df)

    return lambda stream_df: stream_df.writeStream.foreachBatch(process_batch)


def _stream(
    spark: SparkSession,
    table: str,
    source: StreamSource,
    sink: Sink,
    checkpoint_dir: str,
) -> None:
    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", source.batch_bytes
    )
    stream_df = reader.parquet(source.landing_dir)
    sink(stream_df).option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    ).start().awaitTermination()


def _replay(
    df: DataFrame, table: str, num_batches: int, sink: Sink, state_dir: str
) -> None:
    """Replay ``df`` in equal arrival date ranges, restarting the stream from its checkpoint for each batch."""
    spark = df.sparkSession
    arrival_date = col(ARRIVAL_COLUMN_BY_TABLE[table]).cast("date")
    first_date, last_date, row_count = get_arrival_stats(df, table)
    if row_count == 0:
        return
    register_run_settings(
        spark,
        state_dir,
        {
            "replayed": f"{row_count} rows from {first_date} to {last_date}",
            "deliveries": num_batches,
        },
    )
    landing = BatchTable(spark, f"{state_dir}/landing", SCHEMAS[table])
    num_days = (last_date - first_date).days + 1
    boundaries = [
        date_add(lit(first_date), num_days * batch_id // num_batches)
        for batch_id in range(num_batches + 1)
    ]
    # A run interrupted after writing its last batch still has to finish streaming it.
    for batch_id in range(min(landing.next_batch(), num_batches - 1), num_batches):
        if batch_id == landing.next_batch():
            landing.append(
                df.filter(
                    (arrival_date >= boundaries[batch_id])
                    & (arrival_date < boundaries[batch_id + 1])
                )
            )
        _stream(
            spark,
            table,
            StreamSource(f"{landing.path}/batch-*"),
            sink,
            f"{state_dir}/checkpoint",
        )


def run_feed_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    source: StreamSource,
    state_dir: str,
    sink: Sink,
) -> None:
    """Stream ``table`` into ``sink``. Progress is checkpointed under ``state_dir``, so a later call resumes.

    The replay and the live feed use separate checkpoints, so a backfill can be followed by live data.
    """
    if source.landing_dir:
        _stream(spark, table, source, sink, f"{state_dir}/checkpoint")
    else:
        _replay(
            read_table(spark, data_dir, table),
            table,
            source.deliveries,
            sink,
            f"{state_dir}/replay",
        )
