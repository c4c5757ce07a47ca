"""Utilities for limiting the memory usage and initialization cost of Python workers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MiB unless the session already sets a limit. This does not affect results."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


@contextmanager
def per_worker(
    spark: SparkSession, build: Callable, *arguments: object
) -> Iterator[Callable]:
    """Broadcast the arguments and yield a getter for tasks that computes ``build(*arguments)`` once per worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["arguments"])
        return cache["built"]

    try:
        yield get_or_build
    finally:
        broadcast.destroy()
