"""Spark session builders, size estimation helpers and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Enable adaptive joins, keep streaming state off-heap, and reduce overhead for jobs that run many small queries.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": f"{STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
}

# Local mode handles small tables, so it uses smaller buffers.
LOCAL_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.streaming.stateStore.providerClass": f"{STATE_STORE_PACKAGE}.HDFSBackedStateStoreProvider",
}


def build_session(
    app_name: str = "basketflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. They do not affect results, so any other session also works."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def build_local_session(
    num_cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with one shuffle partition per core."""
    core_settings = {
        "spark.master": f"local[{num_cores}]",
        "spark.sql.shuffle.partitions": str(num_cores),
    }
    return build_session(
        settings={**LOCAL_SETTINGS, **core_settings, **(settings or {})}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is reliable for stored tables but far too high after most joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count for compute-heavy work on ``df``: one per MiB, and at least one per core.

    By default, Spark coalesces partitions by size alone. The count is capped at the session's shuffle partitions.
    """
    spark = df.sparkSession
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, estimate_size_bytes(df) // 2**20),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
