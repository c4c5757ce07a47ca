"""Skew-aware operators match native Spark results and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, spark_partition_id, when

from basketflow.operators import ordering
from basketflow.operators.skew import HotKeys, join_dimension, tiled_join
from basketflow.plans import preparation
from tests.support import assert_same_rows, settings, stages_run, read_table_rows

ROW_COUNT = 3000
ORDER_COLUMNS = ["moment", "id"]


@pytest.fixture
def rows(spark, as_if_huge):
    """Yield a skewed DataFrame: key 0 has half the rows, all tied on ``moment``, and the null key has a quarter."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 4 == 1, col("id") % 200)
    columns = {
        "key": key,
        "moment": key * col("id") % 3,
        "value": when(col("id") % 700 == 0, col("id")),
    }
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16}
    ):
        yield spark.range(ROW_COUNT, numPartitions=16).withColumns(columns)


def get_max_partition_size(df):
    return (
        df.withColumn("part", spark_partition_id())
        .groupBy("part")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_detects_only_high_frequency_keys_as_hot(rows):
    hot_keys_df = rows.filter(HotKeys(rows, "key").matches).select("key").distinct()
    assert {row.key for row in hot_keys_df.collect()} == {0, None}


def test_uniformly_distributed_keys_are_not_hot(spark, as_if_huge):
    assert (
        HotKeys(spark.range(5000).select((col("id") % 50).alias("key")), "key").hashes
        == []
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_dimension_matches_native_join(spark, rows, how):
    dimension_df = spark.range(100).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    assert_same_rows(
        join_dimension(rows, dimension_df, "key", how),
        rows.join(dimension_df, "key", how),
    )


def test_join_dimension_distributes_hot_key(spark, rows):
    dimension_df = spark.range(100).select(col("id").alias("key"))
    assert (
        get_max_partition_size(rows.join(dimension_df, "key", "left")) >= ROW_COUNT / 2
    )
    assert (
        get_max_partition_size(join_dimension(rows, dimension_df, "key"))
        < ROW_COUNT / 5
    )


def test_join_dimension_distributes_hot_key_from_single_partition(spark, rows):
    fact_df = rows.withColumnRenamed("id", "line_id").coalesce(1)
    assert (
        get_max_partition_size(
            join_dimension(fact_df, spark.range(100).toDF("key"), "key")
        )
        < ROW_COUNT / 5
    )


def test_with_maximum_returns_max_value_and_hot_keys_per_column(rows):
    max_value, (hot_keys, hot_ids) = HotKeys.with_maximum(
        rows, col("value"), "key", "id"
    )
    assert (max_value, sorted(hot_keys.hashes), hot_ids.hashes) == (
        2800,
        sorted(HotKeys(rows, "key").hashes),
        [],
    )


def test_training_examples_scans_transaction_lines_at_most_four_times(
    spark, awkward_dir, as_if_huge
):
    with stages_run(spark) as stages:
        preparation.training_examples(spark, awkward_dir)
    assert (
        0
        < [rows_read for rows_read, _ in stages].count(
            len(read_table_rows(awkward_dir, "transaction_lines"))
        )
        <= 4
    )


def test_tiled_join_matches_native_join_and_distributes_hot_key(spark, rows):
    left_df = spark.range(90).select(lit("same").alias("word"), "id")
    right_df = spark.range(70).select(
        lit("same").alias("word"), col("id").alias("other")
    )
    joined_df = tiled_join(left_df, right_df, ["word"], tile_rows=10)
    assert_same_rows(joined_df, left_df.join(right_df, "word"))
    assert get_max_partition_size(joined_df) < 90 * 70 / 5


def test_number_rows_matches_native_window(rows):
    window = Window.partitionBy("key")
    expected_columns = {
        "position": row_number().over(window.orderBy(ORDER_COLUMNS)),
        "group_size": count("*").over(window),
    }
    numbered_df = ordering.number_rows(rows, ["key"], ORDER_COLUMNS)
    assert_same_rows(numbered_df, rows.withColumns(expected_columns))
    assert len(numbered_df.inputFiles()) > 10


def test_look_back_carries_values_across_all_null_slices(rows):
    args = (rows, ["key"], ORDER_COLUMNS, col("value"))
    assert_same_rows(ordering.look_back_in_slices(*args), ordering.look_back(*args))


def test_top_n_per_group_applies_limit_before_shuffle(rows, capsys):
    ordering.top_n_per_group(rows, ["key"], ORDER_COLUMNS, 3).explain()
    assert "WindowGroupLimit" in capsys.readouterr().out.partition("Exchange")[2]
