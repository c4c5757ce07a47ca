"""Jobs that parse logged model answers and score them against customers' subsequent purchases."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import answers, nearest_product, scoring
from basketflow.operators.dimensions import SEGMENT_COLUMNS
from basketflow.plans.inputs import load_example_set
from basketflow.plans.preparation import customer_demographics
from basketflow.sources.answer_log import read_answer_log
from basketflow.sources.scratch import materialize, resolve_output_folder
from basketflow.sources.sinks import write_csv
from basketflow.sources.tables import read_table, read_tables

EVALUATION_COLUMNS = ["customer_id", "instruction", "ground_truth", "prediction"]


@dataclass(frozen=True)
class EvaluationInputs:
    """Paths to a log written by ``evaluate_model`` and an example set. Each defaults to its stored table."""

    log_path: str | None = None
    examples_path: str | None = None


def _load_and_score_cases(
    spark: SparkSession, data_dir: str, cases: EvaluationInputs
) -> DataFrame:
    answer_log = (
        read_answer_log(spark, cases.log_path)
        if cases.log_path
        else read_table(spark, data_dir, "model_outputs")
    )
    return scoring.score_cases(
        answer_log, load_example_set(spark, data_dir, cases.examples_path)
    )


def extract_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the answer from each raw model output."""
    return answers.extract_predictions(read_table(spark, data_dir, "model_outputs"))


def evaluation_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each model's latest answer per example to the ground truth. Exports ``evaluation_table`` as CSV."""
    latest = answers.get_latest_per_case(extract_response(spark, data_dir))
    joined = answers.join_ground_truth(
        latest, read_table(spark, data_dir, "tuning_examples")
    )
    table = materialize(
        joined.select(*answers.CASE_KEYS, *EVALUATION_COLUMNS), "evaluation"
    )
    write_csv(table, f"{resolve_output_folder(spark, output_dir)}/evaluation_table")
    return table


def recommendation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every model answer into one row per recommended product."""
    return answers.recommendation_rows(extract_response(spark, data_dir), ["output_id"])


def catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each recommended product to a catalog id; unmatched products are malformed or hallucinated."""
    products = read_table(spark, data_dir, "products")
    matches = answers.match_recommendations_to_catalog(
        extract_response(spark, data_dir), ["output_id"], products
    )
    return matches.select(
        "output_id", "rank", "product_id", "candidates", "color_matches"
    )


def nearest_catalog_product(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = nearest_product.MIN_SIMILARITY,
) -> DataFrame:
    """Fuzzy-match malformed descriptions in the model answers to catalog products by word overlap."""
    products = read_table(spark, data_dir, "products")
    return nearest_product.find_nearest_products(
        recommendation_rows(spark, data_dir), products, min_similarity
    )


def prediction_scores(
    spark: SparkSession, data_dir: str, cases: EvaluationInputs = EvaluationInputs()
) -> DataFrame:
    """Score each model's latest answer to each example: first hit, NDCG and category matches."""
    return _load_and_score_cases(spark, data_dir, cases).select(scoring.SCORE_COLUMNS)


def hit_rate_at_k(
    spark: SparkSession, data_dir: str, cases: EvaluationInputs = EvaluationInputs()
) -> DataFrame:
    """Compute each model's share of cases with a ground-truth product in its top k, for k from 1 to 5."""
    return scoring.hit_rate_at_k(_load_and_score_cases(spark, data_dir, cases))


def ndcg_at_k(
    spark: SparkSession, data_dir: str, cases: EvaluationInputs = EvaluationInputs()
) -> DataFrame:
    """Compute each model's mean NDCG for k from 1 to 5, measuring how highly it ranks ground-truth products."""
    return scoring.ndcg_at_k(_load_and_score_cases(spark, data_dir, cases))


def category_accuracy(
    spark: SparkSession, data_dir: str, cases: EvaluationInputs = EvaluationInputs()
) -> DataFrame:
    """Compute each model's share of recommendations that match a ground-truth category."""
    return scoring.category_accuracy(_load_and_score_cases(spark, data_dir, cases))


def quality_by_segment(
    spark: SparkSession, data_dir: str, cases: EvaluationInputs = EvaluationInputs()
) -> DataFrame:
    """Compute each model's evaluation metrics by country and age group."""
    return scoring.compute_metrics_by(
        _load_and_score_cases(spark, data_dir, cases),
        customer_demographics(spark, data_dir),
        SEGMENT_COLUMNS,
    )


def model_comparison(
    spark: SparkSession, data_dir: str, cases: EvaluationInputs = EvaluationInputs()
) -> DataFrame:
    """Compare each pair of models on the examples that both answered."""
    return scoring.compare_models(_load_and_score_cases(spark, data_dir, cases))


def recommendation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's list diversity, catalog match rate and number of distinct products recommended."""
    return scoring.compute_list_diversity(
        *read_tables(spark, data_dir, "model_outputs", "products")
    )
