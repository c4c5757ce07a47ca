"""Test helpers for comparing Spark results with DuckDB, overriding Spark config and injecting job failures."""

import csv
import itertools
import math
import os
from collections import defaultdict
from collections.abc import Iterable
from contextlib import contextmanager
from operator import itemgetter
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from basketflow.operators.skew import HOT_KEY_SETTING
from basketflow.sources.tables import SCHEMAS

# Disable auto-broadcast joins and lower the hot-key threshold to 40 rows so small tables use large-table code paths.
LARGE_TABLE_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_SETTING: 40}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def _sort_key(row: dict) -> tuple:
    non_float_reprs = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_reprs, [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows and column order match, ignoring row order and floating-point rounding error."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert list(left) == list(right)
        assert all(
            map(_values_match, left.values(), right.values())
        ), f"\n{left}\n{right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_at(owner: object, name: str, call: int):
    """Simulate a killed job by failing the ``call``-th call to a function, and assert that the block raises."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, name, fail_on_nth_call), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def _get_stage_attempts(spark: SparkSession):
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    attempts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield attempts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo,
        sc.statusTracker().getJobIdsForGroup(job_group_id),
    )
    attempts += map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )


@contextmanager
def stages_run(spark: SparkSession):
    """Yield a list that is populated on exit with (input records, completed tasks) for each stage in the block."""
    stage_metrics = []
    with _get_stage_attempts(spark) as attempts:
        yield stage_metrics
    stage_metrics += [
        (attempt.inputRecords(), attempt.numCompleteTasks()) for attempt in attempts
    ]


@contextmanager
def shuffled(spark: SparkSession):
    """Yield a dict that is populated on exit with the block's total shuffle write ``rows`` and ``bytes``."""
    shuffle_metrics = {}
    with _get_stage_attempts(spark) as attempts:
        yield shuffle_metrics
    shuffle_metrics["rows"] = sum(attempt.shuffleWriteRecords() for attempt in attempts)
    shuffle_metrics["bytes"] = sum(attempt.shuffleWriteBytes() for attempt in attempts)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return run_sql(f"FROM {table}", data_dir)


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    """Group rows by the given columns. The group key is a scalar for one column and a tuple for several."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def read_exported_csv(export_dir: Path) -> list[dict]:
    """Read all part files of a CSV export with the standard library CSV reader."""
    records = []
    for part_path in sorted(export_dir.glob("part-*")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records
