"""Tests that compare the optimized similarity searches with brute-force all-pairs results."""

import random

import numpy as np
import pandas as pd
import pytest

from basketflow.operators import cooccurrence, lookalikes, mask_overlap
from basketflow.operators.nearest_product import find_nearest_products
from basketflow.plans import evaluation, evaluation_sql, recommending, recommending_sql
from basketflow.sources.tables import read_table, read_tables
from tests.made_up import write_tables
from tests.support import (
    assert_same_rows,
    group_rows,
    collect_rows,
    run_sql,
    sample_dir,
)


@pytest.fixture(scope="module")
def bulk_dir(spark, tmp_path_factory):
    """Write skewed purchase data: five baskets that each cover much of an 80-product catalog, and 60 small ones."""
    rng = random.Random(3)
    sizes = [70, 60, 50, 45, 30, *(rng.randint(1, 9) for _ in range(60))]
    purchases = [
        (group, product)
        for group, size in enumerate(sizes)
        for product in rng.sample(range(80), size)
    ]
    lines = [
        {"invoice_id": str(group), "customer_id": group, "product_id": product}
        for group, product in purchases
    ]
    return write_tables(tmp_path_factory.mktemp("bulk"), transaction_lines=lines)


@pytest.mark.parametrize(
    "tile_products, mask_bits", [(55, 12), (10, 12), (4, 3), (1, 63)]
)
def test_cooccurrence_counts_are_exact_across_bitmask_and_tile_sizes(
    spark, bulk_dir, monkeypatch, tile_products, mask_bits
):
    monkeypatch.setattr(cooccurrence, "MASK_BITS", mask_bits)
    lines = read_table(spark, bulk_dir, "transaction_lines")
    bought_together = cooccurrence.find_bought_together(
        lines, tile_products=tile_products
    )
    similar_products = cooccurrence.similar_products(lines, tile_products=tile_products)
    assert_same_rows(
        bought_together, run_sql(recommending_sql.BOUGHT_TOGETHER, bulk_dir)
    )
    assert_same_rows(
        similar_products, run_sql(recommending_sql.SIMILAR_PRODUCTS, bulk_dir)
    )


@pytest.mark.parametrize("bulk_buyers", [63, 200])
def test_cooccurrence_counts_are_exact_with_many_overlapping_bulk_buyers(
    spark, tmp_path, monkeypatch, bulk_buyers
):
    for name, size in {
        "TILE_SEEKERS": 40,
        "TILE_PARTNERS": 70,
        "PARTNERS_AT_ONCE": 16,
    }.items():
        monkeypatch.setattr(mask_overlap, name, size)
    rng = random.Random(bulk_buyers)
    weights = [1 + product % 7 for product in range(150)]
    baskets = [
        rng.choices(range(150), weights, k=size)
        for size in [110] * bulk_buyers + [5] * 100
    ]
    rows = [
        {"invoice_id": str(buyer), "customer_id": buyer, "product_id": product}
        for buyer, basket in enumerate(baskets)
        for product in basket
    ]
    data_dir = write_tables(tmp_path, transaction_lines=rows)
    lines = read_table(spark, data_dir, "transaction_lines")
    similar_products = cooccurrence.similar_products(lines, tile_products=20)
    bought_together = cooccurrence.find_bought_together(lines, tile_products=20)
    assert_same_rows(
        similar_products, run_sql(recommending_sql.SIMILAR_PRODUCTS, data_dir)
    )
    assert_same_rows(
        bought_together, run_sql(recommending_sql.BOUGHT_TOGETHER, data_dir)
    )


def test_best_seller_counts_are_exact_when_sharded(spark, bulk_dir, monkeypatch):
    monkeypatch.setattr(cooccurrence, "GROUPS_PER_SHARE", 6)
    monkeypatch.setattr(cooccurrence, "STEPS_PER_BLOCK", 200)
    actual = cooccurrence.similar_products(
        read_table(spark, bulk_dir, "transaction_lines"), tile_products=55
    )
    assert_same_rows(actual, run_sql(recommending_sql.SIMILAR_PRODUCTS, bulk_dir))


def jaccard(left_text, right_text):
    left_tokens = set(left_text.lower().split())
    right_tokens = set(right_text.lower().split())
    return len(left_tokens & right_tokens) / max(len(left_tokens | right_tokens), 1)


def check_nearest_matches(result, descriptions, catalog):
    rows = collect_rows(result)
    assert sorted(row["description"] for row in rows) == sorted(
        set(descriptions) - set(catalog.values())
    )
    for row in rows:
        max_similarity = max(
            jaccard(row["description"], text) for text in catalog.values()
        )
        if max_similarity >= 0.6:
            assert (
                row["similarity"]
                == max_similarity
                == jaccard(row["description"], catalog[row["product_id"]])
            )
        else:
            assert row["product_id"] is row["similarity"] is None


def test_noisy_descriptions_match_nearest_product(spark):
    data_dir = sample_dir("sf0.01")
    catalog = dict(
        read_table(spark, data_dir, "products")
        .select("product_id", "description_en")
        .dropna()
        .collect()
    )
    descriptions = [
        row["description"]
        for row in run_sql(evaluation_sql.RECOMMENDATION_ROWS, data_dir)
    ]
    check_nearest_matches(
        evaluation.nearest_catalog_product(spark, data_dir), descriptions, catalog
    )


def test_nearest_product_search_is_exact_for_any_text_length(spark, as_if_huge):
    # Generate synthetic texts from numbered tokens, then add noise to them.
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(45)]
    texts = [
        " ".join(rng.sample(vocabulary, rng.randint(0, 30))) for _ in range(150)
    ] + ["same"] * 60

    def add_noise(text):
        retained_tokens = [token for token in text.split() if rng.random() < 0.85]
        noise_tokens = rng.sample([*vocabulary, "zz"], rng.randint(0, 4))
        return (
            rng.choice([" ", "\t", "\N{NO-BREAK SPACE}"])
            .join(retained_tokens + noise_tokens)
            .upper()
        )

    descriptions = [add_noise(text) for text in texts * 4] + [" ", "same"]
    products = spark.createDataFrame(
        enumerate([*texts, None]), "product_id bigint, description_en string"
    )
    result = find_nearest_products(
        spark.createDataFrame(zip(descriptions), "description string"), products
    )
    check_nearest_matches(result, descriptions, dict(enumerate(texts)))


def check_cosine_neighbors(result, data_dir):
    lines = pd.DataFrame(
        run_sql("FROM transaction_lines JOIN products USING (product_id)", data_dir)
    )
    purchase_counts = (
        lines.groupby(["customer_id", "category", "sub_category"])
        .size()
        .unstack([1, 2], fill_value=0)
    )
    purchase_counts = purchase_counts[purchase_counts.sum(axis=1) >= 5]
    vectors = purchase_counts.div(np.linalg.norm(purchase_counts, axis=1), axis=0)
    similarities = vectors @ vectors.T - 2 * np.eye(len(vectors))

    rows = collect_rows(result.orderBy("rank"))
    k = min(5, len(purchase_counts) - 1)
    neighbors_by_customer = group_rows(rows, "customer_id")
    assert neighbors_by_customer.keys() == set(purchase_counts.index)
    for customer, neighbors in neighbors_by_customer.items():
        scores = [row["similarity"] for row in neighbors]
        assert len(group_rows(neighbors, "neighbor_id")) == k and scores == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(
            [similarities.at[customer, row["neighbor_id"]] for row in neighbors]
        )
    assert (
        np.mean([row["similarity"] for row in rows])
        >= 0.97 * np.sort(similarities)[:, -k:].mean()
    )


def test_similar_customers_approximate_nearest_neighbors_with_small_blocks(spark):
    data_dir = sample_dir("sf0.01")
    tables = read_tables(spark, data_dir, "transaction_lines", "products")
    check_cosine_neighbors(
        lookalikes.find_similar_customers(*tables, block_size=100), data_dir
    )


def test_similar_customers_handles_small_and_empty_inputs(
    spark, awkward_dir, empty_dir, as_if_huge
):
    check_cosine_neighbors(
        recommending.similar_customers(spark, awkward_dir), awkward_dir
    )
    assert recommending.similar_customers(spark, empty_dir).isEmpty()
