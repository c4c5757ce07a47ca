"""Tests for model inference over tables, using stub models."""

from collections import Counter
from datetime import date
from functools import partial
from math import log2

import numpy as np
import pytest
from pyspark import TaskContext

from basketflow.models.stand_in import BuyAgainModel
from basketflow.operators.generation import Sampling, get_loader_name
from basketflow.plans import (
    evaluation_sql,
    live,
    preparation_sql,
    recommending,
    serving,
)
from basketflow.sources.batch_table import BatchTable
from basketflow.streaming.feeds import StreamSource
from tests.made_up import generate_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    read_exported_csv,
    group_rows,
    collect_rows,
    run_sql,
    sample_dir,
    settings,
    stop_at,
    read_table_rows,
)


def make_constant_model(text, end=True):
    """Return a stub model class that generates the same response for every prompt."""

    class ConstantModel:
        def __init__(self, tokenizer):
            self.ids = tokenizer.encode(text) + [tokenizer.end_id, 0, 0] * end

        def generate(self, requests, sampling):
            assert all(request.max_new_tokens > 0 for request in requests)
            return [self.ids for _ in requests]

    return ConstantModel


def block(product):
    return (
        f"1. {product['category']} - {product['sub_category']}\nDescription: {product['description_en']}\n"
        f"Color: {product['color']}, Available Sizes: M\nPrice: $1\nWhy: fits\n"
    )


def test_nucleus_sampling_draws_only_top_p_tokens():
    rng = np.random.default_rng(0)
    logits = np.log([0.05, 0.6, 0.03, 0.32])
    token_counts = Counter(
        Sampling(temperature=1, top_p=0.9).draw(logits, rng) for _ in range(4000)
    )
    assert token_counts.keys() == {1, 3} and token_counts[1] / 4000 == pytest.approx(
        0.6 / 0.92, abs=0.03
    )


def test_generation_stops_at_eos_or_token_limit(spark, awkward_dir):
    valid_examples = [
        row
        for row in read_table_rows(awkward_dir, "tuning_examples")
        if row["instruction"] is not None
    ]
    truncated_rows = collect_rows(
        serving.batch_generate(
            spark, awkward_dir, model=make_constant_model(" on" * 900, end=False)
        )
    )
    assert len(truncated_rows) == len(valid_examples) and any(
        row["new_tokens"] == 0 for row in truncated_rows
    )
    assert all(
        row["new_tokens"] == max(0, 500 - row["prompt_tokens"])
        for row in truncated_rows
    )

    for row in serving.batch_generate(
        spark, awkward_dir, model=make_constant_model(" one two\n")
    ).collect():
        if "before ### Response:" in row.prompt:
            assert row.prediction == "after"
        else:
            assert (row.new_tokens, row.prediction) == (
                (4, "one two") if row.prompt_tokens < 500 else (0, "")
            )


def test_interrupted_run_resumes_with_identical_results(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    with stop_at(BatchTable, "append", call=3):
        serving.batch_generate(spark, data_dir, tmp_path, rows_per_commit=12)
    committed_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("predictions/batch-*/part-*")
    }
    with settings(spark, {"spark.sql.shuffle.partitions": 7}):
        resumed_df = serving.batch_generate(spark, data_dir, tmp_path)
    assert committed_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in committed_mtimes.items()
    )
    assert_same_rows(resumed_df, serving.batch_generate(spark, data_dir))

    assert set(
        serving.batch_generate(spark, data_dir, sampling=Sampling(seed=1)).collect()
    ) != set(resumed_df.collect())
    with pytest.raises(ValueError, match="Choose another folder"):
        serving.batch_generate(spark, data_dir, tmp_path, sampling=Sampling(seed=1))


def test_task_retries_produce_identical_results(spark):
    class FlakyModel(BuyAgainModel):
        calls = 0

        def generate(self, requests, sampling):
            self.calls += 1
            if self.calls == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")
            return super().generate(requests, sampling)

    data_dir = sample_dir("sf0.01")
    retried_df = serving.batch_generate(spark, data_dir, model=FlakyModel)
    assert_same_rows(retried_df, serving.batch_generate(spark, data_dir))


def test_first_example_predictions_match_full_run(spark, awkward_dir, tmp_path):
    predictions = {
        row.example_id: row.prediction
        for row in serving.batch_generate(spark, awkward_dir).collect()
    }
    first_examples = run_sql(
        "SELECT * RENAME (response AS ground_truth) FROM tuning_examples ORDER BY 1 LIMIT 50",
        awkward_dir,
    )
    expected = [
        example | {"prediction": predictions.get(example["example_id"])}
        for example in first_examples
    ]
    assert_same_rows(
        serving.evaluate_first_examples(spark, awkward_dir, tmp_path), expected
    )
    exported_rows = read_exported_csv(tmp_path / "evaluation_results")
    assert list(exported_rows[0]) == [
        "customer_id",
        "instruction",
        "ground_truth",
        "prediction",
    ]
    assert [row["instruction"] for row in exported_rows] == [
        example["instruction"] or "" for example in first_examples
    ]


def test_recommends_five_catalog_products_per_customer(spark, awkward_dir, as_if_huge):
    buyer_ids = {
        line["customer_id"]
        for line in read_table_rows(awkward_dir, "transaction_lines")
    } - {None}
    rows = collect_rows(serving.recommend_for_customers(spark, awkward_dir))
    rows_by_customer = group_rows(rows, "customer_id")
    assert rows_by_customer.keys() == buyer_ids | {
        row["customer_id"] for row in read_table_rows(awkward_dir, "customers")
    }
    assert (
        group_rows(rows, "product_id").keys()
        <= group_rows(read_table_rows(awkward_dir, "products"), "product_id").keys()
    )
    for recommendations in rows_by_customer.values():
        assert (
            sorted(row["rank"] for row in recommendations) == [1, 2, 3, 4, 5]
            and len(group_rows(recommendations, "product_id")) == 5
        )

    cold_start_df = (
        recommending.cold_start(spark, awkward_dir)
        .drop("line_count")
        .withColumnRenamed("level", "source")
    )
    assert_same_rows(
        cold_start_df, [row for row in rows if row["customer_id"] not in buyer_ids]
    )
    assert any(row["source"] == "model" for row in rows)


def test_drops_hallucinated_and_duplicate_products(spark, tmp_path):
    tables = generate_edge_case_tables()
    catalog_product = tables["products"][0]
    catalog_product.update(
        category="Footwear", sub_category="Boots", description_en="one of a kind"
    )
    data_dir = write_tables(tmp_path, **tables)
    model = make_constant_model(
        block(catalog_product | {"description_en": "no such thing"})
        + block(catalog_product) * 2
    )
    recommendations_df = serving.recommend_for_customers(
        spark, data_dir, model=model
    ).filter("source = 'model'")
    assert {(row.rank, row.product_id) for row in recommendations_df.collect()} == {
        (1, catalog_product["product_id"])
    }

    hit_rate_sql = f"""SELECT count(*) AS customers, avg(hit::INT) AS hit_rate FROM (
        SELECT bool_or(product_id = {catalog_product["product_id"]}) AS hit FROM ({preparation_sql.NEXT_TARGETS})
        WHERE product_id IS NOT NULL GROUP BY customer_id)"""
    metrics_df = serving.model_backtest(spark, data_dir, model)
    assert_same_rows(
        metrics_df.select("customers", "hit_rate"), run_sql(hit_rate_sql, data_dir)
    )


def test_long_prompts_and_responses_fit_default_token_budget(spark, tmp_path):
    product_attrs = {"category": "Coats", "sub_category": "Long", "color": "Ink"}
    products = [
        product_attrs | {"product_id": i, "description_en": f"{i}" + " warm" * 300}
        for i in range(8)
    ]
    # The last 20% of each history is held out: products 1 and 4, product 0, and product 7, respectively.
    histories = {1: [6] * 8 + [1, 4], 2: [6] * 4 + [0], 3: [6, 7]}
    purchases = [
        (customer_id, product_id)
        for customer_id, history in histories.items()
        for product_id in history
    ]
    lines = [
        {
            "line_id": i,
            "customer_id": customer_id,
            "product_id": product_id,
            "loaded_on": date(2024, 1, 1),
        }
        for i, (customer_id, product_id) in enumerate(purchases)
    ]
    data_dir = write_tables(tmp_path, products=products, transaction_lines=lines)
    model = make_constant_model("".join(map(block, products[:5])))

    expected = [
        (customer_id, product_id + 1, product_id, "model")
        for customer_id in histories
        for product_id in range(5)
    ]
    assert (
        sorted(serving.recommend_for_customers(spark, data_dir, model=model).collect())
        == expected
    )
    streamed_df = live.streaming_recommendations(
        spark, data_dir, feed=StreamSource(deliveries=1), model=model
    )
    assert sorted(streamed_df.collect()) == expected

    ndcg_ranks_2_and_5 = (1 / log2(3) + 1 / log2(6)) / (1 + 1 / log2(3))
    metrics = serving.model_backtest(spark, data_dir, model).first()
    assert metrics == pytest.approx((3, 2 / 3, (ndcg_ranks_2_and_5 + 1) / 3, 0))
    assert (
        serving.model_backtest(spark, data_dir, model, Sampling(answer_tokens=400))
        .first()
        .unfinished_answers
        == 3
    )


def test_reused_output_dir_returns_only_current_examples_and_rejects_other_models(
    spark, tmp_path
):
    def run_generation(instructions, **kwargs):
        rows = [
            {"example_id": example_id, "customer_id": len(text), "instruction": text}
            for example_id, text in instructions.items()
        ]
        data_dir = write_tables(
            tmp_path / "".join(instructions.values()), tuning_examples=rows
        )
        predictions_df = serving.batch_generate(spark, data_dir, tmp_path, **kwargs)
        return sorted(
            predictions_df.select("example_id", "customer_id", "prediction").collect()
        )

    assert (
        len(
            run_generation(
                {1: "a", 2: "b", 3: "c"},
                model=make_constant_model("old"),
                model_name="mine",
            )
        )
        == 3
    )
    rerun_rows = run_generation(
        {1: "a", 2: "changed", 4: "d"},
        model=make_constant_model("new"),
        model_name="mine",
    )
    assert rerun_rows == [(1, 1, "old"), (2, 7, "new"), (4, 1, "new")]
    for name in ("other", None):
        with pytest.raises(ValueError, match="Choose another folder"):
            run_generation({1: "a"}, model=make_constant_model("new"), model_name=name)


def test_only_uniquely_identifiable_loaders_have_a_name():
    assert get_loader_name(BuyAgainModel) == "basketflow.models.stand_in:BuyAgainModel"
    assert (
        len(
            {
                get_loader_name(partial(BuyAgainModel, path=path))
                for path in ("a", "a", "b")
            }
            - {None}
        )
        == 2
    )
    assert (
        get_loader_name(make_constant_model("a"))
        is get_loader_name(lambda _: None)
        is get_loader_name(partial(print, object()))
        is None
    )


def test_evaluation_overwrites_own_outputs_and_preserves_other_models(
    spark, awkward_dir, tmp_path
):
    examples = read_table_rows(awkward_dir, "tuning_examples")
    longest_response = max((example["response"] or "" for example in examples), key=len)
    for name, model in [
        ("a/b", make_constant_model("replaced")),
        ("stand-in", BuyAgainModel),
        ("a/b", make_constant_model(longest_response)),
    ]:
        scores_df = serving.evaluate_model(spark, awkward_dir, tmp_path, model, name)
    output_rows = collect_rows(spark.read.parquet(f"{tmp_path}/model_outputs/model-*"))
    prompt_count = sum(example["instruction"] is not None for example in examples)
    assert Counter(row["model_name"] for row in output_rows) == {
        "a/b": prompt_count,
        "stand-in": prompt_count,
    }
    assert len(group_rows(output_rows, "output_id")) == len(output_rows)

    logged_dir = write_tables(
        tmp_path / "logged", tuning_examples=examples, model_outputs=output_rows
    )
    model_scores_sql = f"SELECT * EXCLUDE (model_name) FROM ({evaluation_sql.PREDICTION_SCORES}) WHERE model_name = 'a/b'"
    assert_same_rows(
        scores_df.drop("prediction"), run_sql(model_scores_sql, logged_dir)
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/ndcg_at_k"),
        run_sql(evaluation_sql.NDCG_AT_K, logged_dir),
    )
    predictions_df = serving.batch_generate(spark, awkward_dir, model=model).select(
        "example_id", "prediction"
    )
    assert (
        set()
        < set(scores_df.select(predictions_df.columns).collect())
        <= set(predictions_df.collect())
    )
