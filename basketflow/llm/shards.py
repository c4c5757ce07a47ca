"""Write a table as sorted, deterministic shards in a custom file format and commit them safely.

Each task attempt writes to unique temporary file names. Spark keeps the file metadata from exactly one attempt per
task; only those files are renamed to their final names, and the manifest is written last. Readers rely on the manifest,
so they never see output from a failed or duplicate attempt. The directory must be on storage that pyarrow can access
from every executor, such as HDFS, S3, GCS or a shared mount.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrow_udf, col, explode, pmod, xxhash64

from basketflow.llm.arrays import mark_run_starts
from basketflow.llm.steps import stored
from basketflow.operators.ordering import number_all_rows
from basketflow.sources.filesystem import (
    TemporaryFolder,
    to_absolute_uri,
    exists,
    list_names,
)

MANIFEST_DIR = "manifest"
PREFERRED_SHARDS = 64
SHARD_BYTES_RANGE = (2**20, 2**30)
SAMPLES_PER_SHARD = 64


def compute_shard_bounds(
    sizes_df: DataFrame, shard_bytes: int | None = None
) -> np.ndarray:
    """Return the lower bound of every shard but the first, given a materialized table of ``key`` and ``bytes``.

    Rows are sampled in proportion to their size, with sample counts rounded using a hash of the key, and a new shard
    starts every ``SAMPLES_PER_SHARD`` samples. Unlike Spark's range partition bounds, these depend only on the data.
    The default shard size is 1/64 of the total bytes, clamped between 1 MiB and 1 GiB.
    """
    if shard_bytes is None:
        total_bytes = sizes_df.agg(F.sum("bytes")).first()[0] or 0
        shard_bytes = int(
            np.clip(math.ceil(total_bytes / PREFERRED_SHARDS), *SHARD_BYTES_RANGE)
        )
    num_samples = (
        col("bytes").cast("bigint") * SAMPLES_PER_SHARD
        + pmod(xxhash64("key"), shard_bytes)
    ) / shard_bytes
    samples = sizes_df.dropna().select(
        explode(array_repeat("key", num_samples.cast("int"))).alias("key")
    )
    numbered_samples = number_all_rows(samples, ["key"])
    bounds = numbered_samples.filter(col("position") % SAMPLES_PER_SHARD == 0).select(
        "key"
    )
    return np.unique(bounds.toArrow()["key"].to_numpy())


def partition_into_shards(
    df: DataFrame, bounds: np.ndarray, key: str, *tiebreakers: Column | str
) -> DataFrame:
    """Range-partition and sort by an integer key, nulls first, with one partition per ``shard``."""

    def get_shard_ids(keys: pa.Array) -> pa.Array:
        filled_keys = keys.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(np.searchsorted(bounds, filled_keys, "right"), pa.int32())

    sharded_df = df.withColumn("shard", arrow_udf(get_shard_ids, "int")(key))
    return sharded_df.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions(
        key, *tiebreakers
    )


def group_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a task's batches from ``partition_into_shards`` by shard."""
    batch_splits = (
        (batch, np.flatnonzero(mark_run_starts(batch["shard"].to_numpy())))
        for batch in batches
    )
    batch_slices = (
        batch[start:end]
        for batch, starts in batch_splits
        for start, end in pairwise([*starts, len(batch)])
    )
    return groupby(
        batch_slices, key=lambda batch_slice: batch_slice["shard"][0].as_py()
    )


def open_file(dir_uri: str, file_name: str) -> pa.NativeFile:
    """Open a file in the directory at ``dir_uri``. Local files are memory-mapped."""
    fs, root = FileSystem.from_uri(dir_uri)
    path = f"{root}/{file_name}"
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )


@dataclass(frozen=True)
class StagingArea:
    """A directory where tasks write uncommitted files."""

    folder: str

    def create(self) -> tuple[str, pa.NativeFile]:
        """Create a file with a unique temporary name and return its name and output stream."""
        fs, root = FileSystem.from_uri(self.folder)
        temporary_name = f"{uuid4().hex}.open"
        return temporary_name, fs.open_output_stream(
            f"{root}/{temporary_name}", compression=None, buffer_size=2**20
        )

    def publish(
        self, temporary_name: str, output_uri: str, file_name: str, expected_size: int
    ) -> None:
        """Move a staged file to its final path and verify its size. Idempotent, so tasks can be retried."""
        fs, root = FileSystem.from_uri(self.folder)
        source = f"{root}/{temporary_name}"
        target = f"{FileSystem.from_uri(output_uri)[1]}/{file_name}"
        if fs.get_file_info(source).type != FileType.NotFound:
            fs.move(source, target)
        if fs.get_file_info(target).size != expected_size:
            raise OSError(
                f"{target} does not have the {expected_size} bytes that were written."
            )


def commit_files(
    sharded_df: DataFrame,
    path: str,
    write_shard: Callable[[StagingArea, int, Iterator[pa.RecordBatch]], list[dict]],
    schema: str,
) -> DataFrame:
    """Write the result of ``partition_into_shards`` to a new or empty directory and return the manifest.

    ``write_shard`` writes one shard's files and returns a metadata record for each, containing ``temporary_name`` and
    the columns of ``schema``. The schema must include ``file_name`` and ``file_bytes``.
    """
    spark = sharded_df.sparkSession
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty. Choose another folder.")
    temp_dir = TemporaryFolder(spark, path)
    output_uri = to_absolute_uri(spark, path)
    staging = StagingArea(to_absolute_uri(spark, temp_dir.path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in group_batches_by_shard(batches):
            yield pa.RecordBatch.from_pylist(
                write_shard(staging, shard_id, shard_batches)
            )

    def publish_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_info in batch.to_pylist():
                staging.publish(
                    file_info["temporary_name"],
                    output_uri,
                    file_info["file_name"],
                    file_info["file_bytes"],
                )
            yield batch.drop_columns("temporary_name")

    @stored
    def reports(df: DataFrame) -> DataFrame:
        return df.mapInArrow(write_partition, f"temporary_name string, {schema}")

    try:
        reports(sharded_df).mapInArrow(publish_partition, schema).write.json(
            f"{path}/{MANIFEST_DIR}"
        )
    finally:
        temp_dir.remove()
    return read_manifest(spark, path, schema)


def read_manifest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the manifest, which has one row per committed file."""
    if not exists(spark, f"{path}/{MANIFEST_DIR}/_SUCCESS"):
        raise FileNotFoundError(
            f"{path} has no complete manifest: nothing was committed there."
        )
    return spark.read.schema(schema).json(f"{path}/{MANIFEST_DIR}")


def repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest by ``shard`` so that its files can be read in parallel."""
    num_shards = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    return manifest.repartitionById(num_shards, col("shard").cast("int"))
