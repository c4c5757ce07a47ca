"""Jobs that train, save and apply classical ML models."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from basketflow.models import clicks, collaborative, embeddings, next_category, segments
from basketflow.operators import baselines
from basketflow.operators.ordering import number_rows
from basketflow.operators.skew import HotKeys
from basketflow.plans import recommending
from basketflow.plans.inputs import load_profile_inputs
from basketflow.session import run_concurrently
from basketflow.sources.scratch import materialize, resolve_output_folder
from basketflow.sources.sinks import write_table
from basketflow.sources.tables import read_table, read_tables


def click_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_days: int = 14,
) -> DataFrame:
    """Train a click probability model on past clicks and score the impressions in the holdout period.

    Saves ``click_model`` and ``click_probabilities``.
    """
    tables = read_tables(
        spark, data_dir, "feedback_events", "transaction_lines", "products"
    )
    folder = resolve_output_folder(spark, output_dir)
    scored = clicks.predict_clicks(
        *tables, timedelta(days=holdout_days), f"{folder}/click_model"
    )
    return write_table(scored, f"{folder}/click_probabilities")


def _build_default_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = (
        recommending.explained_recommendations,
        recommending.budget_recommendations,
        recommending.cold_start,
    )
    candidate_dfs = run_concurrently(
        spark, *(partial(job, spark, data_dir) for job in jobs)
    )
    return reduce(
        DataFrame.union, (df.select(baselines.PURCHASE_KEYS) for df in candidate_dfs)
    )


def rerank_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    candidates_path: str | None = None,
    slot: int = 1,
) -> DataFrame:
    """Rank each customer's candidate products by predicted click probability in ``slot``, using a saved click model.

    Candidates are the (customer_id, product_id) rows of the Parquet table at ``candidates_path``, or by default the
    union of ``explained_recommendations``, ``budget_recommendations`` and ``cold_start``. ``model_path`` is a
    ``click_model`` directory and is not modified; if omitted, that job runs first. Writes ``reranked_recommendations``.
    """
    folder = resolve_output_folder(spark, output_dir)
    products = read_table(spark, data_dir, "products")
    if model_path is None:
        click_model(spark, data_dir, folder)
    raw_candidates = (
        spark.read.parquet(candidates_path)
        if candidates_path
        else _build_default_candidates(spark, data_dir)
    )
    candidates = materialize(
        raw_candidates.select(baselines.PURCHASE_KEYS).distinct(), "candidates"
    ).withColumn("slot", lit(slot))
    scored = clicks.with_click_probability(
        candidates, products, model_path or f"{folder}/click_model"
    )
    order_by = [desc("click_probability"), "product_id"]
    hot_keys = HotKeys(candidates, "customer_id")
    ranked = number_rows(scored, ["customer_id"], order_by, hot_keys).withColumn(
        "rank", col("position").cast("int")
    )
    recommendations = ranked.select(
        *baselines.PURCHASE_KEYS, "rank", "click_probability"
    )
    return write_table(recommendations, f"{folder}/reranked_recommendations")


def collaborative_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    neighborhood: int = 10,
) -> DataFrame:
    """Train an item-to-item recommender on the history lines, as a baseline for the language model.

    Saves ``collaborative_model``, five products per customer as ``collaborative_lists``, and their hit rate and NDCG on
    the held-out lines as ``collaborative_report``. The model keeps the ``neighborhood`` nearest neighbors per product.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines = read_table(spark, data_dir, "transaction_lines")
    hot_keys = HotKeys(lines, "customer_id")
    split = baselines.materialize_split(lines, hot_keys)
    history = baselines.get_history_purchases(split)
    model = collaborative.fit(history, hot_keys, neighborhood).save(
        f"{folder}/collaborative_model"
    )
    recommendations = write_table(
        collaborative.recommend(model, history, hot_keys),
        f"{folder}/collaborative_lists",
    )
    write_table(
        baselines.evaluate_recommendations(
            recommendations, baselines.get_ground_truth_products(split)
        ),
        f"{folder}/collaborative_report",
    )
    return recommendations


def next_category_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict a customer's next purchase category, and evaluate it on their first held-out line.

    Saves ``next_category_model``, predictions as ``next_category_guesses`` and accuracy as ``next_category_report``.
    """
    folder = resolve_output_folder(spark, output_dir)
    predictions = next_category.predict_next_category(
        *load_profile_inputs(spark, data_dir), f"{folder}/next_category_model"
    )
    saved_predictions = write_table(predictions, f"{folder}/next_category_guesses")
    write_table(
        next_category.accuracy_report(saved_predictions),
        f"{folder}/next_category_report",
    )
    return saved_predictions


def predict_next_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Predict the next category for every customer, including new ones, from their full history and a saved model.

    ``model_path`` is a ``next_category_model`` directory and is not modified; if omitted, that job runs first. Ages are
    computed at ``as_of``, which defaults to the latest purchase date. Writes ``next_categories``.
    """
    folder = resolve_output_folder(spark, output_dir)
    if model_path is None:
        next_category_model(spark, data_dir, folder)
    inputs = load_profile_inputs(spark, data_dir, as_of)
    predictions = next_category.apply_next_category(
        *inputs, model_path or f"{folder}/next_category_model"
    )
    return write_table(predictions, f"{folder}/next_categories")


def product_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn a text embedding for each product, so that even unsold products can be recommended by similarity.

    Writes ``product_embeddings`` and the ``word_vectors`` that ``models.embeddings.embed`` uses to embed new products.
    """
    folder = resolve_output_folder(spark, output_dir)
    products = read_table(spark, data_dir, "products")
    word_vectors = write_table(
        embeddings.fit_word_vectors(products), f"{folder}/word_vectors"
    )
    return write_table(
        embeddings.embed(products, word_vectors), f"{folder}/product_embeddings"
    )


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 8
) -> DataFrame:
    """Cluster buyers into segments by the category distribution of their purchases.

    Writes ``customer_segments`` and ``segment_centres``.
    """
    folder = resolve_output_folder(spark, output_dir)
    segmentation = segments.segment_customers(
        *read_tables(spark, data_dir, "transaction_lines", "products"), count
    )
    write_table(segmentation.centres, f"{folder}/segment_centres")
    return write_table(segmentation.members, f"{folder}/customer_segments")
