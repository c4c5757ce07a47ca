"""Tests for sinks, scratch storage and batch tables."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketflow.plans import evaluation, preparation, serving, tuning
from basketflow.sources import batch_table, scratch, sinks
from basketflow.sources.batch_table import BatchTable, register_run_settings
from basketflow.sources.example_files import read_examples
from basketflow.sources.filesystem import exists
from tests.support import assert_same_rows, read_exported_csv, collect_rows, settings


def test_sink_overwrites_only_previous_exports_and_keeps_backup(spark, tmp_path):
    sinks.write_table(spark.range(5), str(tmp_path / "numbers"))
    assert sinks.write_table(spark.range(3), str(tmp_path / "numbers")).count() == 3
    with pytest.raises(FileExistsError, match="not an earlier export"):
        sinks.write_table(spark.range(3), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3
    assert [
        spark.read.parquet(str(backup_dir)).count()
        for backup_dir in tmp_path.glob("_replaced/numbers-*")
    ] == [5]


def test_evaluation_export_is_standard_csv(spark, awkward_dir, tmp_path):
    rows = collect_rows(evaluation.evaluation_table(spark, awkward_dir, tmp_path))
    expected = [
        {name: "" if value is None else str(value) for name, value in row.items()}
        for row in rows
    ]
    assert_same_rows(read_exported_csv(tmp_path / "evaluation_table"), expected)


def test_multilingual_export_is_partitioned_by_language(spark, awkward_dir, tmp_path):
    preparation.multilingual_examples(
        spark, awkward_dir, tmp_path, languages=["de", "zh"]
    )
    assert sorted(
        path.name for path in tmp_path.glob("multilingual_examples/lang=*")
    ) == ["lang=de", "lang=zh"]


def write_jsonl(path, examples):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(map(json.dumps, examples)))


def test_split_and_predictions_are_independent_of_jsonl_order(spark, tmp_path):
    instruction = "".join(
        f"- Kind > Part: item {i} (Ink, Size: M) - $1\n" for i in range(5)
    )
    examples = [
        {"instruction": instruction, "response": "answer", "customer_id": i % 140}
        for i in range(150)
    ]
    write_jsonl(tmp_path / "forward" / "all.jsonl", examples)
    for shard in range(3):
        write_jsonl(tmp_path / "backward" / f"{shard}.jsonl", examples[::-1][shard::3])

    def run_job(job, subdir):
        return sorted(
            job(spark, "unused", examples_path=f"{tmp_path}/{subdir}").collect()
        )

    split_rows = run_job(tuning.train_validation_split, "forward")
    assert (
        len({row.example_id for row in split_rows}) == 150
        and sum(row.split == "validation" for row in split_rows) == 15
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        assert run_job(tuning.train_validation_split, "backward") == split_rows
        assert run_job(serving.evaluate_first_examples, "backward") == run_job(
            serving.evaluate_first_examples, "forward"
        )


def test_read_examples_preserves_ids_accepts_integral_floats_and_rejects_invalid_types(
    spark, tmp_path
):
    write_jsonl(
        tmp_path / "a.jsonl",
        [{"example_id": 5, "customer_id": 7.0, "instruction": "ask", "other": [1]}],
    )
    assert read_examples(spark, str(tmp_path)).collect() == [(5, 7, "ask", None)]
    write_jsonl(
        tmp_path / "b.jsonl",
        [{"customer_id": "seven", "instruction": "ask", "response": "answer"}],
    )
    with pytest.raises(Exception, match="a line that is no example"):
        read_examples(spark, str(tmp_path))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get(scratch.CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope(spark):
        [scoped_df] = scratch.materialize_concurrently(passing=spark.range(3))
    assert outer_df.count() == 3 and not any(
        exists(spark, path) for path in scoped_df.inputFiles()
    )
    assert scratch.materialize(spark.range(2), "later").count() == 2


def test_scratch_path_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.basketflow.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch.new_scratch_path(spark, "numbers")


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2))
    spark.range(50).write.option(batch_table.MARK_SUCCESS, False).parquet(
        f"{tmp_path}/batch-1"
    )
    assert (table.next_batch(), table.read().count()) == (1, 2)
    table.append(spark.range(3))
    assert (table.next_batch(), table.read().count()) == (2, 5)


def test_compaction_preserves_data_and_reduces_files_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "COMPACT_EVERY", 2)
    table = BatchTable(
        spark, str(tmp_path), "id bigint", lambda df: df.agg(F.sum("id").alias("id"))
    )
    for batch_id in range(7):
        table.append(spark.range(2**batch_id, 2**batch_id + 1))
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batches-0-3",
        "batches-4-5",
        "batch-6",
    }
    for end_batch in range(8):
        assert (
            sum(row.id for row in table.read(before=end_batch).collect())
            == 2**end_batch - 1
        )
    assert table.read_batch(2).collect() == [(4,)]


def test_clustered_batch_is_computed_once(spark, tmp_path):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    table = BatchTable(spark, str(tmp_path), "id bigint", cluster_by=["id"])
    table.append(spark.range(500).mapInArrow(count_rows, "id bigint"))
    assert rows_processed.value == table.read().count() == 500


def test_deduplication_compares_full_rows_only_when_keys_are_duplicated(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(0, 6, 2))
    new_df = spark.range(1, 6, 2)
    assert table.unseen(new_df, "id", repeats_are_rare=True) is new_df
    for with_duplicates_df in (new_df.union(new_df), spark.range(6)):
        assert_same_rows(
            table.unseen(with_duplicates_df, "id", repeats_are_rare=True), new_df
        )


def test_run_directory_rejects_conflicting_settings(spark, tmp_path):
    register_run_settings(spark, str(tmp_path), {"seed": 1})
    register_run_settings(spark, str(tmp_path), {"seed": 1})
    with pytest.raises(ValueError, match="Choose another folder"):
        register_run_settings(spark, str(tmp_path), {"seed": 2})
