"""Order each customer's purchases chronologically and split them into a history and a held-out target."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    call_function,
    col,
    desc,
    desc_nulls_first,
    least,
    lit,
    when,
)

from basketflow.operators.dimensions import filter_lines_with_customer
from basketflow.operators.ordering import (
    look_back,
    look_back_in_slices,
    number_rows,
    top_n_per_group,
)
from basketflow.operators.skew import HotKeys

HISTORY_PERCENT = 80
LIST_LENGTH = 5
SEQUENCE_COLUMNS = ["customer_id", "ts", "line_id"]


def purchase_order() -> list[Column]:
    """Return the chronological sort order: oldest first, null timestamps last, ties broken by line id."""
    return [asc_nulls_last("ts"), asc("line_id")]


def split_history(
    lines: DataFrame, hot: HotKeys | None = None, history_percent: int = HISTORY_PERCENT
) -> DataFrame:
    """Number each customer's lines and label the earlier ones as history and the rest as target.

    Adds ``seq_no``, ``line_count``, ``history_count`` and ``side``. The history size is rounded down, and customers
    with an empty history are dropped. The split point may fall inside an invoice.

    The lines of hot customers are materialized, so pass only the required columns.
    """
    if not 0 < history_percent < 100:
        raise ValueError(
            f"history_percent must lie between 0 and 100, not {history_percent}."
        )
    numbered = number_rows(
        filter_lines_with_customer(lines), ["customer_id"], purchase_order(), hot
    )
    history_count = call_function("div", col("line_count") * history_percent, lit(100))
    return (
        numbered.withColumnsRenamed({"position": "seq_no", "group_size": "line_count"})
        .withColumn("history_count", history_count)
        .filter(col("history_count") > 0)
        .withColumn(
            "side",
            when(col("seq_no") <= col("history_count"), "history").otherwise("target"),
        )
    )


def filter_history(split_lines: DataFrame) -> DataFrame:
    """Return the history lines, which a recommender may use for training."""
    return split_lines.filter(col("side") == "history")


def select_around_split(split_lines: DataFrame, count: int = LIST_LENGTH) -> DataFrame:
    """Return the last ``count`` history lines and first ``count`` target lines; ``rank`` starts at 1 on each side."""
    offset = col("seq_no") - col("history_count")
    rank = when(offset > 0, offset).otherwise(
        offset + least("history_count", lit(count))
    )
    return split_lines.filter(offset.between(1 - count, count)).withColumn(
        "rank", rank.cast("int")
    )


def get_recent_history(split_lines: DataFrame, count: int = LIST_LENGTH) -> DataFrame:
    """Return each customer's last ``count`` history lines, ranked oldest first."""
    return filter_history(select_around_split(split_lines, count))


def get_next_targets(split_lines: DataFrame, count: int = LIST_LENGTH) -> DataFrame:
    """Return each customer's first ``count`` held-out lines, ranked oldest first."""
    return select_around_split(split_lines, count).filter(col("side") == "target")


def get_latest_lines(lines: DataFrame, count: int = LIST_LENGTH) -> DataFrame:
    """Return each customer's latest ``count`` lines without a holdout; ``rank`` 1 is the most recent."""
    return top_n_per_group(
        filter_lines_with_customer(lines),
        ["customer_id"],
        [desc_nulls_first("ts"), desc("line_id")],
        count,
    )


def filter_first_customers(lines: DataFrame, count: int) -> DataFrame:
    """Return the lines of the ``count`` customers with the lowest ids. The id filter is pushed down to the scan."""
    lowest_ids = (
        filter_lines_with_customer(lines)
        .select("customer_id")
        .distinct()
        .orderBy("customer_id")
        .limit(count)
    )
    return lines.filter(
        col("customer_id") <= lit(lowest_ids.agg(F.max("customer_id")).first()[0])
    )


def count_product_transitions(
    lines: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Count ``source`` to ``target`` product transitions between a customer's consecutive lines, as ``weight``.

    Lines with a null customer or product are skipped, and self-transitions are excluded.
    """
    valid_lines = lines.select(*SEQUENCE_COLUMNS, "product_id").dropna(
        subset=["customer_id", "product_id"]
    )
    lag_args = (["customer_id"], purchase_order(), col("product_id"))
    lagged = (hot or HotKeys(valid_lines, "customer_id")).route(
        valid_lines,
        lambda regular_rows: look_back(regular_rows, *lag_args),
        lambda hot_rows: look_back_in_slices(hot_rows, *lag_args),
    )
    transitions = lagged.filter(col("earlier") != col("product_id"))
    edges = transitions.groupBy(
        col("earlier").alias("source"), col("product_id").alias("target")
    )
    return edges.agg(F.count("*").alias("weight"))


def get_lookback_cutoff(df: DataFrame, lookback: timedelta) -> Column:
    """Return the latest ``ts`` minus ``lookback`` as a literal for predicate pushdown; null if no timestamp exists."""
    cutoff = df.agg((F.max("ts") - lit(lookback)).cast("string")).first()[0]
    return lit(cutoff).cast("timestamp_ntz")
