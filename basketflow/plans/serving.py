"""Batch inference jobs that run a language model over examples or customers.

``model`` is a factory that takes the tokenizer and returns a ``LanguageModel``; each task calls it once. The default
is an untrained stub model.
"""

from functools import partial
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from basketflow.models.stand_in import BuyAgainModel
from basketflow.operators import baselines, examples, generation, model_lists, scoring
from basketflow.operators.answers import join_ground_truth
from basketflow.operators.dimensions import LINE_COLUMNS
from basketflow.operators.generation import FULL_ANSWER_SAMPLING, ModelLoader, Sampling
from basketflow.operators.popularity import best_sellers
from basketflow.operators.sequences import filter_history, split_history
from basketflow.plans.evaluation import EVALUATION_COLUMNS
from basketflow.plans.inputs import (
    build_generator,
    load_example_set,
    load_profile_inputs,
)
from basketflow.session import run_concurrently
from basketflow.sources.answer_log import log_answers
from basketflow.sources.scratch import materialize, resolve_output_folder
from basketflow.sources.sinks import write_csv, write_table
from basketflow.sources.vocabulary import VocabularyFile


def batch_generate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelLoader = BuyAgainModel,
    sampling: Sampling = Sampling(),
    vocabulary: VocabularyFile = VocabularyFile(),
    examples_path: str | None = None,
    rows_per_commit: int = 1_000_000,
    model_name: str | None = None,
) -> DataFrame:
    """Generate one recommendation text per instruction.

    Writes ``predictions`` in commits of about ``rows_per_commit`` rows. A resumed run generates only the missing rows
    and rejects a different model. Models are identified by import path and ``model_name``, so use a new name when the
    weights change, and always name a model that has no import path.
    """
    generator = build_generator(spark, model, sampling, vocabulary, model_name)
    path = f"{resolve_output_folder(spark, output_dir)}/predictions"
    return generation.predict_resumably(
        load_example_set(spark, data_dir, examples_path),
        generator,
        path,
        rows_per_commit,
    )


def evaluate_first_examples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelLoader = BuyAgainModel,
    sampling: Sampling = Sampling(),
    vocabulary: VocabularyFile = VocabularyFile(),
    examples_path: str | None = None,
    count: int = 50,
) -> DataFrame:
    """Run the model on the first ``count`` examples and pair predictions with ground truth for manual review.

    Exports ``evaluation_results`` as CSV.
    """
    first_examples = (
        load_example_set(spark, data_dir, examples_path)
        .orderBy("example_id")
        .limit(count)
    )
    predictions = generation.predict_examples(
        first_examples, build_generator(spark, model, sampling, vocabulary)
    )
    joined = join_ground_truth(
        predictions.select("example_id", "prediction"), first_examples, "left"
    )
    results = materialize(
        joined.select("example_id", *EVALUATION_COLUMNS), "evaluation"
    )
    sorted_results = results.orderBy("example_id").select(EVALUATION_COLUMNS)
    write_csv(
        sorted_results, f"{resolve_output_folder(spark, output_dir)}/evaluation_results"
    )
    return results


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelLoader = BuyAgainModel,
    model_name: str = "candidate",
    sampling: Sampling = Sampling(),
    vocabulary: VocabularyFile = VocabularyFile(),
    examples_path: str | None = None,
    rows_per_commit: int = 1_000_000,
) -> DataFrame:
    """Generate predictions for all examples as in ``batch_generate`` and score them against the reference responses.

    Logs the answers under ``model_name`` in ``model_outputs``, overwriting that model's previous answers and keeping
    those of other models. Writes ``hit_rate_at_k``, ``ndcg_at_k`` and ``category_accuracy`` for the whole log.
    """
    folder = resolve_output_folder(spark, output_dir)
    generator = build_generator(spark, model, sampling, vocabulary)
    examples_df = load_example_set(spark, data_dir, examples_path)
    run_id = uuid5(NAMESPACE_URL, f"{model_name} {generator.settings}")
    predictions = generation.predict_resumably(
        examples_df, generator, f"{folder}/model_runs/{run_id}", rows_per_commit
    )
    answer_log = log_answers(
        predictions, model_name, vocabulary.end_token, f"{folder}/model_outputs"
    )
    scores = materialize(
        scoring.score_cases(answer_log, examples_df).select(
            *scoring.SCORE_COLUMNS, "hit_ranks"
        ),
        "scores",
    )
    metric_fns = (scoring.hit_rate_at_k, scoring.ndcg_at_k, scoring.category_accuracy)
    run_concurrently(
        spark,
        *(
            partial(write_table, metric_fn(scores), f"{folder}/{metric_fn.__name__}")
            for metric_fn in metric_fns
        ),
    )
    model_scores = scores.filter(col("model_name") == model_name).drop(
        "model_name", "hit_ranks"
    )
    return predictions.select("example_id", "prediction").join(
        model_scores, "example_id"
    )


def recommend_for_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelLoader = BuyAgainModel,
    sampling: Sampling = FULL_ANSWER_SAMPLING,
    vocabulary: VocabularyFile = VocabularyFile(),
) -> DataFrame:
    """Recommend five catalog products per customer, using the model for buyers and a cold-start fallback otherwise.

    Writes the raw ``model_answers``, where ``finished`` is false for answers truncated at the token limit, and
    publishes ``recommendations``.
    """
    folder = resolve_output_folder(spark, output_dir)
    generator = build_generator(spark, model, sampling, vocabulary)
    lines, products, customers = load_profile_inputs(spark, data_dir)
    generated = generation.generate(
        examples.build_serving_prompts(lines, products, customers),
        "customer_id",
        generator,
    )
    answers, best_sellers_df = run_concurrently(
        spark,
        partial(write_table, generated, f"{folder}/model_answers"),
        partial(best_sellers, lines, products, customers),
    )
    all_customers = customers.join(answers.select("customer_id"), "customer_id", "full")
    recommendations = model_lists.backfill_recommendations(
        all_customers, answers, products, best_sellers_df
    )
    return write_table(
        model_lists.build_recommendation_table(recommendations),
        f"{folder}/recommendations",
    )


def model_backtest(
    spark: SparkSession,
    data_dir: str,
    model: ModelLoader = BuyAgainModel,
    sampling: Sampling = FULL_ANSWER_SAMPLING,
    vocabulary: VocabularyFile = VocabularyFile(),
) -> DataFrame:
    """Measure a model's hit rate and NDCG on held-out purchases, using the same protocol as ``baseline_quality``.

    Prompts are built from history lines only, and recommendations are not backfilled with best sellers.
    ``unfinished_answers`` counts the answers truncated at the token limit.
    """
    lines, products, customers = load_profile_inputs(spark, data_dir)
    split = materialize(split_history(lines.select(LINE_COLUMNS)), "history-split")
    prompts = examples.build_serving_prompts(filter_history(split), products, customers)
    generated = generation.generate(
        prompts, "customer_id", build_generator(spark, model, sampling, vocabulary)
    )
    answers = materialize(generated.drop("prompt"), "answers")
    recommendations = model_lists.build_recommendation_table(
        model_lists.extract_model_picks(answers, products)
    )
    metrics = baselines.evaluate_recommendations(
        recommendations, baselines.get_ground_truth_products(split)
    )
    return metrics.withColumn(
        "unfinished_answers", answers.agg(count_if(~col("finished"))).scalar()
    )
