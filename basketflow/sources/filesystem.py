"""File helpers built on the Hadoop FileSystem API, so that they work on any storage Spark can access."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, as required by non-Hadoop libraries."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of folder entries matching a glob, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a vocabulary or a run's settings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, archiving any existing version."""
    archive_existing(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def archive_existing(spark: SparkSession, path: str) -> None:
    """Move any file or folder at ``path`` into a sibling ``_replaced`` folder, adding a timestamp suffix."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    archive_name = f"{hadoop_path.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    _, archive_path = _get_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/_replaced/{archive_name}"
    )
    fs.mkdirs(archive_path.getParent())
    if not fs.rename(hadoop_path, archive_path):
        raise OSError(
            f"Could not move the earlier {path} to {archive_path.toString()}."
        )


class TemporaryFolder:
    """A uniquely named folder under ``parent``. Only this folder is deleted, on ``remove`` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/basketflow-{uuid4().hex}"
        self._storage, self._location = _get_fs_and_path(spark, self.path)
        self._storage.mkdirs(self._location)
        self._storage.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._storage.cancelDeleteOnExit(self._location)
        self._storage.delete(self._location, True)
