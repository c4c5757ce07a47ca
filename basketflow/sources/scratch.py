"""Intermediate tables stored in the cluster's shared checkpoint folder, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from basketflow.session import fits_broadcast, run_concurrently
from basketflow.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCOPE_PROPERTY = "basketflow.scratchFolder"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to the system temp folder only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_application_folder(spark: SparkSession) -> str:
    root = _get_scratch_root(spark)
    app_id = spark.sparkContext.applicationId
    if (root, app_id) not in _application_folders:
        _application_folders[root, app_id] = TemporaryFolder(spark, root)
    return _application_folders[root, app_id].path


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage, deleted when the application or the current ``scratch_scope`` exits."""
    folder = spark.sparkContext.getLocalProperty(
        SCOPE_PROPERTY
    ) or _get_application_folder(spark)
    return f"{folder}/{name}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate tables on exit, so that they do not accumulate in a long-running stream."""
    sc = spark.sparkContext
    folder = TemporaryFolder(spark, _get_application_folder(spark))
    outer_scope_path = sc.getLocalProperty(SCOPE_PROPERTY)
    sc.setLocalProperty(SCOPE_PROPERTY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(SCOPE_PROPERTY, outer_scope_path)
        folder.remove()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return str(output_dir) if output_dir else new_scratch_path(spark, "output")


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back, so that they are computed only once.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from column pruning,
    and the optimizer gets accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_concurrently(**tables: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *(partial(materialize, df, name) for name, df in tables.items())
    )


def materialize_if_large(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` only above the broadcast threshold; smaller inputs are cheaper to recompute than to write."""
    return rows if fits_broadcast(rows) else materialize(rows, name)
