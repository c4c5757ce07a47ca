"""Tests for how often live tables scan incoming and stored data. All purchase data is synthetic."""

import random
from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import isnull

from basketflow.operators.profiles import PROFILE_COLUMNS
from basketflow.plans import live, live_sql
from basketflow.plans.inputs import load_profile_inputs
from basketflow.sources import batch_table
from basketflow.sources.scratch import scratch_scope
from basketflow.streaming import nightly
from basketflow.streaming.feeds import StreamSource
from basketflow.streaming.purchases import LiveProfiles, LivePrompts, PurchaseHistory
from tests.made_up import generate_edge_case_tables, write_rows, write_tables
from tests.support import assert_same_rows, run_sql, settings, stages_run, stop_at

# Each table has a distinct row count, so a stage's input size identifies the table it scanned.
STORED_INVOICES, NEW_INVOICES = 110, 200
NEW_LINES = 3 * NEW_INVOICES
ARRIVING_LINES = NEW_LINES + 13
PAST_CUSTOMERS = 10_000


def make_purchase_line(line_id, customer_id, invoice_id, day):
    return {
        "line_id": line_id,
        "customer_id": customer_id,
        "invoice_id": invoice_id,
        "loaded_on": date(2024, 1, day),
    }


@pytest.fixture(scope="module")
def passes(spark, tmp_path_factory):
    """Count stages by number of rows read while merging a second batch into the live prompts."""
    base_dir = tmp_path_factory.mktemp("passes")
    rows = [make_purchase_line(i, i % 50, str(i), 1) for i in range(STORED_INVOICES)]
    rows += [
        make_purchase_line(1000 + i, i % 50, str(i % NEW_INVOICES), 2)
        for i in range(NEW_LINES)
    ]
    rows += [
        make_purchase_line(1000 + i, None, None, 2)
        for i in range(NEW_LINES, ARRIVING_LINES)
    ]
    data_dir = write_tables(
        base_dir / "shop", transaction_lines=rows, customers=[{"customer_id": 1}]
    )
    lines, products, customers = load_profile_inputs(spark, data_dir)
    prompts = LivePrompts(
        LiveProfiles(PurchaseHistory(f"{base_dir}/live", products), customers)
    )
    prompts.merge(lines.filter("line_id < 1000"))
    lines.filter("line_id >= 1000").write.parquet(f"{base_dir}/arriving")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), stages_run(
        spark
    ) as stages:
        prompts.merge(spark.read.parquet(f"{base_dir}/arriving"))
    actual = prompts.current().select("customer_id", "line_count", "prompt")
    assert_same_rows(actual, run_sql(live_sql.STREAMING_PROMPTS, data_dir))
    return Counter(rows_read for rows_read, _ in stages)


def test_buyers_and_hot_keys_are_computed_once_per_batch(passes):
    assert 0 < passes[NEW_LINES] <= 7
    assert 0 < passes[NEW_INVOICES] <= 6
    assert passes[STORED_INVOICES] == 1


def test_large_batch_invoices_are_not_scanned_to_list_buyers(passes):
    # One scan computes their key range; the other joins them to the stored invoices.
    assert passes[NEW_INVOICES] == 2


def test_batch_with_nulls_and_duplicates_can_be_retried_in_same_job(
    spark, awkward_dir, tmp_path, as_if_huge
):
    lines, products, customers = load_profile_inputs(spark, awkward_dir)
    prompts = LivePrompts(
        LiveProfiles(PurchaseHistory(f"{tmp_path}/live", products), customers)
    )
    with stop_at(LiveProfiles, "_totals", call=1), scratch_scope(spark):
        prompts.merge(lines.union(lines))
    prompts.merge(lines)
    actual = prompts.current().select("customer_id", "line_count", "prompt")
    assert_same_rows(actual, run_sql(live_sql.STREAMING_PROMPTS, awkward_dir))


def test_buyers_are_recomputed_for_empty_duplicate_and_anonymous_batches(
    spark, awkward_dir, tmp_path, as_if_huge
):
    lines, products, customers = load_profile_inputs(spark, awkward_dir)
    prompts = LivePrompts(
        LiveProfiles(PurchaseHistory(f"{tmp_path}/live", products), customers)
    )
    for batch in (
        lines.filter("customer_id % 2 = 0 AND line_id % 3 > 0"),
        lines.filter(isnull("customer_id")),
        lines,
    ):
        prompts.merge(batch)
    prompts.merge(lines.limit(0))
    actual = prompts.current().select("customer_id", "line_count", "prompt")
    assert_same_rows(actual, run_sql(live_sql.STREAMING_PROMPTS, awkward_dir))


def test_incoming_batch_ids_are_checked_once_for_both_tables(passes):
    # One scan each for validation, the duplicate ID check, hot product detection, and the two table writes.
    assert passes[ARRIVING_LINES] == 5


def test_each_table_is_deduplicated_independently(spark, awkward_dir, tmp_path):
    def ingest_batch(batch_id, *lines):
        rows = [
            make_purchase_line(line_id, customer_id, None, 1)
            for line_id, customer_id in lines
        ]
        write_rows(
            tmp_path / "landing" / f"{batch_id}.parquet", "transaction_lines", rows
        )
        live.streaming_purchase_history(
            spark, awkward_dir, tmp_path, StreamSource(f"{tmp_path}/landing")
        )

    def read_rows(table, *columns):
        df = spark.read.parquet(
            f"{tmp_path}/streaming_purchase_history/{table}/batch-*"
        )
        return sorted(df.select(*columns).collect())

    ingest_batch(0, (1, 7), (2, None), (2, None), (3, 7), (3, None), (4, 7), (4, 8))
    ingest_batch(1)
    ingest_batch(2, (1, None), (2, 7))
    ingest_batch(3, (5, 7), (9, None))
    ingest_batch(4, (8, 7), (9, None))
    ingest_batch(5, (5, 7), (6, None))
    with pytest.raises(Exception, match="1 rows of transaction_lines lack line_id"):
        ingest_batch(6, (10, 7), (None, 7))
    assert read_rows("history", "line_id", "customer_id") == [
        (1, 7),
        (2, 7),
        (3, 7),
        (4, 7),
        (4, 8),
        (5, 7),
        (8, 7),
    ]
    assert read_rows("unassigned_lines", "line_id") == [(1,), (2,), (3,), (6,), (9,)]


def test_nightly_merge_checks_id_uniqueness_once_for_all_days(spark, tmp_path):
    rows = [
        make_purchase_line(day, customer, "A", day)
        for day, customer in [(1, 7), (8, 7), (9, None), (10, 8)]
    ]
    data_dir = write_tables(
        tmp_path / "shop", transaction_lines=rows, customers=[{"customer_id": 7}]
    )
    with patch.object(
        batch_table, "_no_key_repeats", wraps=batch_table._no_key_repeats
    ) as uniqueness_check:
        merged = live.profile_upsert(spark, data_dir, tmp_path)
    assert uniqueness_check.call_count == 1
    assert_same_rows(merged, run_sql(live_sql.PROFILE_UPSERT, data_dir))


def test_nightly_merge_deduplicates_ids_across_days(spark, tmp_path):
    line_specs = [
        (1, 7, 1),
        (1, 7, 1),
        (1, 8, 9),
        (2, 7, 9),
        (2, 8, 10),
        (3, None, 9),
        (3, None, 10),
        (4, 9, 10),
    ]
    rows = [
        make_purchase_line(line_id, customer, None, day)
        for line_id, customer, day in line_specs
    ]
    merged = live.profile_upsert(
        spark, write_tables(tmp_path / "shop", transaction_lines=rows), tmp_path
    )
    assert sorted(merged.select("customer_id", "change_type").collect()) == [
        (7, "updated"),
        (9, "inserted"),
    ]
    for table, expected_ids in {"history": [1, 2, 4], "unassigned_lines": [3]}.items():
        stored = spark.read.parquet(f"{tmp_path}/profile_upsert/{table}/batch-*")
        assert sorted(row.line_id for row in stored.collect()) == expected_ids


@pytest.fixture(scope="module")
def busy_week_dir(spark, tmp_path_factory):
    """Write the edge-case tables plus many existing customers and 300 buyers (some new) on each of four recent days."""
    tables = generate_edge_case_tables()
    rng = random.Random(3)
    lines = tables["transaction_lines"]
    existing_ids = range(1000, 1000 + PAST_CUSTOMERS)
    purchases = [(customer, 1) for customer in existing_ids]
    purchases += [
        (customer, day)
        for day in (25, 28, 30, 31)
        for customer in rng.sample(range(900, 1400), 300)
    ]
    tables["customers"] += [
        {"customer_id": customer, "city": f"Town {customer}"}
        for customer in existing_ids
    ]
    tables["transaction_lines"] = lines + [
        rng.choice(lines)
        | {
            "line_id": 10_000 + i,
            "customer_id": customer,
            "loaded_on": date(2024, 12, day),
        }
        for i, (customer, day) in enumerate(purchases)
    ]
    return write_tables(tmp_path_factory.mktemp("busy-week"), **tables)


def test_nightly_merge_scans_stored_summaries_once_for_all_days(
    spark, busy_week_dir, tmp_path
):
    lines, products, customers = load_profile_inputs(spark, busy_week_dir)
    profiles = LiveProfiles(
        PurchaseHistory(f"{tmp_path}/profile_upsert", products), customers
    )
    profiles.merge(lines.filter("loaded_on < '2024-12-25'"))
    lines.filter("loaded_on >= '2024-12-25'").write.parquet(f"{tmp_path}/week")
    summary_row_count = profiles.tastes.read().count()
    with stages_run(spark) as stages:
        nightly.merge_recent_days(
            profiles, spark.read.parquet(f"{tmp_path}/week"), days=8
        )
    assert sum(rows_read >= summary_row_count for rows_read, _ in stages) == 1
    merged = nightly.get_profile_changes_since_first_batch(profiles).select(
        *PROFILE_COLUMNS, "change_type"
    )
    assert_same_rows(merged, run_sql(live_sql.PROFILE_UPSERT, busy_week_dir))


def test_multi_day_merge_preserves_all_customers_after_failure_and_compaction(
    spark, busy_week_dir, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr(batch_table, "COMPACT_EVERY", 4)
    # Fail after the first new day is written to the history but before the profiles are updated.
    with stop_at(LiveProfiles, "_refreshed", call=2):
        live.profile_upsert(spark, busy_week_dir, tmp_path)
    resumed = live.profile_upsert(spark, busy_week_dir, tmp_path)
    assert_same_rows(resumed, run_sql(live_sql.PROFILE_UPSERT, busy_week_dir))


def test_summaries_are_not_copied_for_single_day_or_most_customers(
    spark, busy_week_dir, tmp_path
):
    lines, products, customers = load_profile_inputs(spark, busy_week_dir)
    profiles = LiveProfiles(PurchaseHistory(str(tmp_path), products), customers)
    assert (
        nightly._filter_to_buyers_if_cheaper(
            profiles, lines, buyer_count=300, wide_days=1
        )
        is profiles
    )
    assert (
        nightly._filter_to_buyers_if_cheaper(
            profiles, lines, buyer_count=PAST_CUSTOMERS, wide_days=7
        )
        is profiles
    )
