"""Steps of long jobs that store their result and give back all other disk space that they took."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from basketflow.sources.scratch import new_scratch_path, scratch_scope

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Cells may take megabytes, so sizes are checked often and row groups, which readers hold in memory, are kept small.
LARGE_CELL_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, before)


def materialize_step(
    spark: SparkSession, name: str, step: Callable[[], DataFrame]
) -> DataFrame:
    """Run a step, write its result to the shared folder and return the written table.

    The step's own shuffle files and intermediate tables are then released. Later steps start from the table, so a lost
    executor costs at most a part of the step that is running.
    """
    path = new_scratch_path(spark, name)
    with scratch_scope(spark), _shuffle_cleanup(spark):
        result = step()
        result.write.options(**LARGE_CELL_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function whose first argument is a DataFrame ``store`` its result."""

    @wraps(step)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        return materialize_step(
            rows.sparkSession,
            step.__name__.strip("_"),
            lambda: step(rows, *arguments, **options),
        )

    return run
