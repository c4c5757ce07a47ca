"""Tests for job shuffle volume, output size and memory usage. The purchase data is synthetic."""

import gzip
import json
import random
import tracemalloc
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from basketflow.operators import cooccurrence, recommenders, tokens, walk_rank
from basketflow.operators.answers import recommendation_rows
from basketflow.operators.dimensions import filter_lines_with_customer
from basketflow.operators.profiles import build_customer_profiles, purchase_totals
from basketflow.operators.summary import compute_summary_statistics
from basketflow.plans import (
    preparation,
    preparation_sql,
    recommending,
    recommending_sql,
)
from basketflow.plans.inputs import load_profile_inputs
from basketflow.sources.scratch import materialize, new_scratch_path
from basketflow.sources.tables import read_retail, read_table
from basketflow.sources.vocabulary import VocabularyFile
from basketflow.streaming.purchases import LiveProfiles, LivePrompts, PurchaseHistory
from tests.made_up import write_tables
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    sample_dir,
    settings,
    shuffled,
    read_table_rows,
)


def test_encode_limits_peak_python_memory_on_large_batches(spark, monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: func)
    encoded_batches = tokens.encode(
        iter([pa.array([""]), pa.array([" word" * 400] * 3000)]),
        VocabularyFile().load(spark),
    )
    next(encoded_batches)
    tracemalloc.start()
    try:
        assert sum(len(batch.flatten()) for batch in encoded_batches) == 400 * 3000
        assert tracemalloc.get_traced_memory()[1] < 8 * 2**20
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write a dataset where 100 customers each buy 200 of 6,000 products, giving about two million product pairs."""
    rng = random.Random(1)
    purchases = [
        (customer_id, product_id)
        for customer_id in range(100)
        for product_id in rng.sample(range(-3000, 3000), 200)
    ]
    lines = [
        {
            "line_id": line_id,
            "customer_id": customer_id,
            "product_id": product_id,
            "loaded_on": date(2024, 1, 1),
        }
        for line_id, (customer_id, product_id) in enumerate(purchases)
    ]
    common_fields = {"category": "Coats", "production_cost": Decimal(10)}
    products = [
        {
            "product_id": product_id,
            "sub_category": str(product_id % 90),
            **common_fields,
        }
        for product_id in range(-3000, 3000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"), transaction_lines=lines, products=products
    )


def check_in_many_blocks(spark, shop_dir, monkeypatch, job_name):
    monkeypatch.setattr(cooccurrence, "STEPS_PER_BLOCK", 50_000)
    with shuffled(spark) as shuffle_metrics:
        actual = collect_rows(getattr(recommending, job_name)(spark, shop_dir))
    assert_same_rows(
        actual, run_sql(getattr(recommending_sql, job_name.upper()), shop_dir)
    )
    assert shuffle_metrics["bytes"] < 4_000_000


def test_similar_products_limits_shuffle_bytes_per_pair(spark, shop_dir, monkeypatch):
    check_in_many_blocks(spark, shop_dir, monkeypatch, "similar_products")


def test_explained_recommendations_limit_shuffle_bytes(spark, shop_dir, monkeypatch):
    check_in_many_blocks(spark, shop_dir, monkeypatch, "explained_recommendations")


def test_diverse_recommendations_limit_shuffle_bytes(spark, shop_dir, monkeypatch):
    check_in_many_blocks(spark, shop_dir, monkeypatch, "diverse_recommendations")


def test_diverse_recommendations_shuffle_under_one_byte_per_pair(spark, shop_dir):
    with shuffled(spark) as shuffle_metrics:
        actual = collect_rows(recommending.diverse_recommendations(spark, shop_dir))
    assert_same_rows(
        actual, run_sql(recommending_sql.DIVERSE_RECOMMENDATIONS, shop_dir)
    )
    assert shuffle_metrics["bytes"] < 1_200_000


def test_neighbor_lists_are_not_shuffled_with_every_purchase(spark):
    def hash_to_product_id(*columns):
        return pmod(xxhash64(*columns), lit(2000))

    row_id = col("id")
    lines_df = spark.range(100_000).select(
        (row_id % 5000).alias("customer_id"),
        hash_to_product_id("id").alias("product_id"),
    )
    products_df = spark.range(2000).selectExpr(
        "id AS product_id", "'Coats' AS category", "string(id % 90) sub_category"
    )
    neighbors_df = (
        spark.range(20_000)
        .select(row_id % 2000, hash_to_product_id("id", "id"), row_id % 7 + 3)
        .toDF(*recommenders.NEIGHBOR_LINK_COLUMNS)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), shuffled(
        spark
    ) as shuffle_metrics:
        assert (
            len(
                recommenders.diverse_recommendations(
                    lines_df, products_df, neighbors_df
                ).collect()
            )
            == 5 * 5000
        )
    assert shuffle_metrics["rows"] < 2 * 100_000


def test_budget_recommendations_shuffle_non_skewed_customer_lines_once(spark):
    data_dir = sample_dir("sf0.01")
    with shuffled(spark) as shuffle_metrics:
        actual = collect_rows(recommending.budget_recommendations(spark, data_dir))
    assert_same_rows(actual, run_sql(recommending_sql.BUDGET_RECOMMENDATIONS, data_dir))
    assert shuffle_metrics["rows"] < 1.2 * len(
        read_table_rows(data_dir, "transaction_lines")
    )


def merge_in_two_batches(spark, data_dir, table_factory):
    lines_df, products_df, customers_df = load_profile_inputs(spark, data_dir)
    table = table_factory(
        LiveProfiles(
            PurchaseHistory(new_scratch_path(spark, "live"), products_df), customers_df
        )
    )
    [(mean_line_id,)] = lines_df.agg(avg("line_id")).collect()
    for batch_filter in (col("line_id") < mean_line_id, col("line_id") >= mean_line_id):
        table.merge(lines_df.filter(batch_filter))


def test_live_profiles_limit_shuffle_bytes_per_line(spark):
    data_dir = sample_dir("sf0.01")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), shuffled(
        spark
    ) as shuffle_metrics:
        merge_in_two_batches(spark, data_dir, lambda profiles: profiles)
    assert shuffle_metrics["bytes"] < 200 * len(
        read_table_rows(data_dir, "transaction_lines")
    )


def test_live_prompts_limit_shuffle_bytes_per_line(spark):
    data_dir = sample_dir("sf0.01")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), shuffled(
        spark
    ) as shuffle_metrics:
        merge_in_two_batches(spark, data_dir, LivePrompts)
    assert shuffle_metrics["bytes"] < 270 * len(
        read_table_rows(data_dir, "transaction_lines")
    )


def test_block_fields_are_extracted_with_single_regex_match(spark, capsys):
    # Synthetic model response.
    block = "1. Coats - Long\nDescription: a $1 \\ coat\nColor: , Available Sizes: M\nPrice: $\nWhy: warm"
    parsed_df = recommendation_rows(
        spark.createDataFrame([(block,)], "prediction string"), []
    )
    assert parsed_df.collect() == [
        (1, "Coats", "Long", "a $1 \\ coat", "", "M", None, "warm")
    ]
    parsed_df.explain("codegen")
    # One regex finds the blocks, one extracts a block's fields, and one validates the price.
    assert capsys.readouterr().out.count(".matcher(") == 3


def test_multilingual_export_is_gzipped_jsonl(spark, awkward_dir, tmp_path):
    examples_df = preparation.multilingual_examples(spark, awkward_dir, tmp_path)
    compressed_parts = [
        path.read_bytes()
        for path in tmp_path.glob("multilingual_examples/lang=zh/part-*")
    ]
    jsonl_bytes = b"".join(map(gzip.decompress, compressed_parts))
    assert_same_rows(
        list(map(json.loads, jsonl_bytes.splitlines())),
        examples_df.filter("lang = 'zh'").drop("lang"),
    )
    assert sum(map(len, compressed_parts)) < len(jsonl_bytes) / 3


def test_pagerank_iterations_do_not_broadcast_scores(
    spark, awkward_dir, monkeypatch, capsys
):
    def explain_and_materialize(df, name):
        if name == "walk":
            df.explain()
        return materialize(df, name)

    monkeypatch.setattr(walk_rank, "materialize", explain_and_materialize)
    recommending.product_walk_rank(spark, awkward_dir)
    joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join [source" in line and "Inner" in line
    ]
    assert joins and not any("Broadcast" in line for line in joins)


def test_profiles_and_summary_from_shared_totals_match_sql(
    spark, awkward_dir, as_if_huge
):
    lines_df, products_df, customers_df = load_profile_inputs(spark, awkward_dir)
    totals_df = purchase_totals(filter_lines_with_customer(lines_df))
    stores_df = read_table(spark, awkward_dir, "stores")
    profiles_df = build_customer_profiles(
        lines_df, products_df, customers_df, totals=totals_df
    )
    assert_same_rows(
        profiles_df, run_sql(preparation_sql.CUSTOMER_PROFILES, awkward_dir)
    )
    summary_df = compute_summary_statistics(
        read_retail(spark, awkward_dir), stores_df, totals_df
    )
    assert_same_rows(
        summary_df, run_sql(preparation_sql.SUMMARY_STATISTICS, awkward_dir)
    )
