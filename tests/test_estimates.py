"""Tests that approximate jobs stay within their error bounds relative to exact results."""

from itertools import pairwise

import numpy as np
import pytest

from basketflow.plans import insights, insights_sql, preparation_sql, recommending
from tests.made_up import write_tables
from tests.support import group_rows, collect_rows, run_sql, sample_dir, read_table_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return (
        sample_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def test_audience_counts_are_within_five_percent(spark, data_dir):
    group_cols = ("level", "month_start", "country", "category")
    exact = group_rows(
        run_sql(insights_sql.EXACT_AUDIENCE_COUNTS, data_dir), *group_cols
    )
    estimated = group_rows(
        collect_rows(insights.approx_audience_counts(spark, data_dir)), *group_cols
    )
    assert estimated.keys() == exact.keys()
    for group_key, [row] in estimated.items():
        [expected] = exact[group_key]
        assert row["line_count"] == expected["line_count"]
        assert [row["buyers"], row["invoices"]] == pytest.approx(
            [expected["buyers"], expected["invoices"]], rel=0.05, abs=2
        )


def test_spending_quantile_rank_error_is_within_one_percent(spark, data_dir):
    profiles = group_rows(
        run_sql(preparation_sql.CUSTOMER_PROFILES, data_dir), "country", "age_group"
    )
    rows = collect_rows(insights.approx_spending_quantiles(spark, data_dir))
    assert len(rows) == 6 * len(profiles)
    for row in rows:
        totals = [
            profile["total_spending"]
            for profile in profiles[row["country"], row["age_group"]]
        ]
        assert row["customers"] == len(totals) and row["spending"] in totals
        assert 100 * sum(total < row["spending"] for total in totals) <= (
            row["percentile"] + 1
        ) * len(totals)
        assert 100 * sum(total <= row["spending"] for total in totals) >= (
            row["percentile"] - 1
        ) * len(totals)


def check_random_walk_scores(spark, data_dir):
    product_index = {
        row["product_id"]: i
        for i, row in enumerate(read_table_rows(data_dir, "products"))
    }
    valid_lines_sql = "FROM transaction_lines SEMI JOIN products USING (product_id) WHERE customer_id IS NOT NULL"
    adjacency = np.zeros((len(product_index), len(product_index)))
    for lines in group_rows(
        run_sql(f"{valid_lines_sql} ORDER BY ts NULLS LAST, line_id", data_dir),
        "customer_id",
    ).values():
        for edge in pairwise(product_index[line["product_id"]] for line in lines):
            adjacency[edge] += 1
    np.fill_diagonal(adjacency, 0)
    transition_matrix = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    exact_scores = np.linalg.solve(
        np.eye(len(product_index)) - 0.85 * transition_matrix.T,
        np.full(len(product_index), 0.15) / len(product_index),
    )

    rows = sorted(
        collect_rows(recommending.product_walk_rank(spark, data_dir)),
        key=lambda row: product_index[row["product_id"]],
    )
    assert [row["incoming_weight"] for row in rows] == adjacency.sum(axis=0).tolist()
    assert [row["score"] for row in rows] == pytest.approx(
        exact_scores.tolist(), rel=1e-3
    )


def test_pagerank_scores_are_within_relative_tolerance(spark, data_dir):
    check_random_walk_scores(spark, data_dir)


def test_pagerank_converges_with_path_into_cycle_and_dangling_node(spark, tmp_path):
    histories = {1: [0, 1, 2, 3, 4, 3, 4], 2: [5, 6]}
    purchases = [
        (customer_id, product_id)
        for customer_id, history in histories.items()
        for product_id in history
    ]
    lines = [
        {"line_id": i, "customer_id": purchase[0], "product_id": purchase[1]}
        for i, purchase in enumerate(purchases)
    ]
    products = [{"product_id": product_id} for product_id in range(8)]
    check_random_walk_scores(
        spark, write_tables(tmp_path, transaction_lines=lines, products=products)
    )
