"""Tests that live tables reach the same state regardless of batching, arrival order, duplicates and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql.functions import col, floor, lit

from basketflow.operators.deliveries import DeliveryMetadata, assign_line_ids
from basketflow.plans import live, live_sql, preparation_sql, serving
from basketflow.plans.inputs import load_profile_inputs
from basketflow.sources import batch_table
from basketflow.sources.batch_table import BatchTable
from basketflow.streaming.feeds import StreamSource
from basketflow.streaming.purchases import LiveProfiles, PurchaseHistory
from basketflow.streaming.upserts import IdRanges
from tests.made_up import generate_edge_case_tables, write_rows, write_tables
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    settings,
    stages_run,
    stop_at,
)


def split_into_random_thirds(table):
    rows = generate_edge_case_tables()[table]
    random.Random(2).shuffle(rows)
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize("failing_write", [6, 9, 11])
def test_prompts_resume_after_failure_between_table_writes(
    spark, awkward_dir, tmp_path, failing_write
):
    with stop_at(BatchTable, "append", failing_write):
        live.streaming_prompts(spark, awkward_dir, tmp_path, StreamSource(deliveries=2))
    resumed = live.streaming_prompts(
        spark, awkward_dir, tmp_path, StreamSource(deliveries=2)
    )
    assert_same_rows(resumed, run_sql(live_sql.STREAMING_PROMPTS, awkward_dir))


def test_out_of_order_and_duplicate_lines_are_counted_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "COMPACT_EVERY", 2)
    first, second, third = split_into_random_thirds("transaction_lines")
    for batch_id, rows in enumerate(
        [first + first[:5], second + first[:90], third + second]
    ):
        write_rows(
            tmp_path / "landing" / f"{batch_id}.parquet", "transaction_lines", rows
        )
        profiles = live.streaming_profiles(
            spark, awkward_dir, tmp_path, StreamSource(f"{tmp_path}/landing")
        )
    assert_same_rows(profiles, run_sql(preparation_sql.CUSTOMER_PROFILES, awkward_dir))
    anonymous = spark.read.parquet(
        f"{tmp_path}/streaming_profiles/unassigned_lines/batch-*"
    ).select("line_id")
    assert_same_rows(
        anonymous,
        run_sql(
            "SELECT line_id FROM transaction_lines WHERE customer_id IS NULL",
            awkward_dir,
        ),
    )


def test_nightly_merge_handles_missed_days_failure_and_rerun(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    tables["transaction_lines"] = [
        row
        for row in tables["transaction_lines"]
        if row["loaded_on"] < date(2024, 10, 1)
    ]
    live.profile_upsert(
        spark, write_tables(tmp_path / "autumn", **tables), tmp_path, days=1
    )
    with stop_at(BatchTable, "append", call=4):
        live.profile_upsert(spark, awkward_dir, tmp_path, days=1)
    merged = collect_rows(live.profile_upsert(spark, awkward_dir, tmp_path, days=1))
    rerun_result = live.profile_upsert(spark, awkward_dir, tmp_path, days=1)
    assert_same_rows(rerun_result, merged)
    assert_same_rows(
        rerun_result.drop("change_type"),
        run_sql(preparation_sql.CUSTOMER_PROFILES, awkward_dir),
    )


def test_small_batch_reads_similar_row_count_with_10x_history(
    spark, awkward_dir, tmp_path
):
    _, products, customers = load_profile_inputs(spark, awkward_dir)

    def make_purchases(first_id, count):
        offset = col("line_id") - first_id
        columns = {
            "customer_id": floor(offset / 2),
            "invoice_id": offset.cast("string"),
            "size": lit("M"),
        }
        return assign_line_ids(
            spark.range(first_id, first_id + count)
            .toDF("line_id")
            .withColumns(columns),
            DeliveryMetadata(),
        )

    def count_rows_read(history_size):
        profiles = LiveProfiles(
            PurchaseHistory(f"{tmp_path}/{history_size}", products), customers
        )
        profiles.merge(make_purchases(0, history_size))
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": 10_000}
        ), stages_run(spark) as stages:
            profiles.merge(make_purchases(10**7, 21))
        updated = (
            profiles.current()
            .filter("batch = 1")
            .select("customer_id", "total_orders", "line_count")
        )
        assert sorted(updated.collect()) == [
            *((customer, 2, 4) for customer in range(10)),
            (10, 2, 3),
        ]
        return sum(rows_read for rows_read, _ in stages)

    assert count_rows_read(300_000) <= 1.2 * count_rows_read(30_000) < 30_000


def test_id_filter_uses_many_ranges_only_when_selective(spark, as_if_huge):
    stored = spark.range(50_000)
    filtered = IdRanges(spark.range(0, 50_000, 25), "id").narrow(stored)
    assert filtered._jdf.queryExecution().analyzed().toString().count(" OR ") < 16
    assert filtered.filter("id % 25 = 0").count() == 2000
    assert IdRanges(spark.range(0, 50_000, 500), "id").narrow(stored).count() == 100


def test_streaming_recommendations_match_batch_results(spark, awkward_dir, tmp_path):
    with stop_at(BatchTable, "append", call=7):
        live.streaming_recommendations(
            spark, awkward_dir, tmp_path, StreamSource(deliveries=2)
        )
    streamed = live.streaming_recommendations(
        spark, awkward_dir, tmp_path, StreamSource(deliveries=2)
    )
    buyer_ids = {
        line["customer_id"] for line in generate_edge_case_tables()["transaction_lines"]
    }
    batch_rows = collect_rows(serving.recommend_for_customers(spark, awkward_dir))
    assert_same_rows(
        streamed, [row for row in batch_rows if row["customer_id"] in buyer_ids]
    )


def test_popular_products_resume_after_failure(spark, awkward_dir, tmp_path):
    with stop_at(BatchTable, "append", call=4):
        live.streaming_popular_products(spark, awkward_dir, tmp_path)
    for _ in range(2):
        resumed = live.streaming_popular_products(spark, awkward_dir, tmp_path)
        assert_same_rows(
            resumed, run_sql(live_sql.STREAMING_POPULAR_PRODUCTS, awkward_dir)
        )


def test_ab_metrics_handle_out_of_order_feedback_and_replayed_batch(
    spark, awkward_dir, tmp_path
):
    source = StreamSource(f"{tmp_path}/landing")
    for batch_id, rows in enumerate(split_into_random_thirds("feedback_events")):
        write_rows(
            tmp_path / "landing" / f"{batch_id}.parquet", "feedback_events", rows
        )
        if batch_id == 1:
            with stop_at(BatchTable, "append", call=4):
                live.streaming_ab_metrics(spark, awkward_dir, tmp_path, source)
        metrics = live.streaming_ab_metrics(spark, awkward_dir, tmp_path, source)
    assert_same_rows(metrics, run_sql(live_sql.STREAMING_AB_METRICS, awkward_dir))
    late_events = spark.read.parquet(
        f"{tmp_path}/streaming_ab_metrics/late_events/batch-*"
    ).select("event_id")
    late_events_sql = "SELECT DISTINCT event_id FROM feedback_events WHERE received_at > ts + INTERVAL 72 HOURS"
    assert_same_rows(late_events, run_sql(late_events_sql, awkward_dir))


def test_backfill_can_be_followed_by_stream_with_batch_size_limit(
    spark, awkward_dir, tmp_path
):
    first, second, third = split_into_random_thirds("transaction_lines")
    backfill_dir = write_tables(
        tmp_path / "stored",
        **generate_edge_case_tables() | {"transaction_lines": first},
    )
    live.streaming_purchase_history(
        spark, backfill_dir, tmp_path, StreamSource(deliveries=1)
    )
    for batch_id, rows in enumerate([second, third + first]):
        write_rows(
            tmp_path / "landing" / f"{batch_id}.parquet", "transaction_lines", rows
        )
    history = live.streaming_purchase_history(
        spark,
        backfill_dir,
        tmp_path,
        StreamSource(f"{tmp_path}/landing", batch_bytes=1),
    )
    assert_same_rows(history, run_sql(live_sql.STREAMING_PURCHASE_HISTORY, awkward_dir))
    assert len(list(tmp_path.glob("streaming_purchase_history/history/batch-*"))) == 3


def test_stream_with_trigger_interval_runs_until_stopped(spark, awkward_dir, tmp_path):
    write_rows(
        tmp_path / "landing" / "all.parquet",
        "feedback_events",
        generate_edge_case_tables()["feedback_events"],
    )
    source = StreamSource(f"{tmp_path}/landing", interval="1 second")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            live.streaming_attribution, spark, awkward_dir, tmp_path, source
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        query.processAllAvailable()
        still_running = not future.done()
        query.stop()
    assert still_running
    assert_same_rows(
        future.result(), run_sql(live_sql.STREAMING_ATTRIBUTION, awkward_dir)
    )
