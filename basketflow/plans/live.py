"""Jobs that incrementally update tables as purchases and feedback arrive.

Each job stores its tables and checkpoints in a subdirectory of ``output_dir`` named after the job, and resumes from
there without data loss or duplicates. ``feed`` configures the stream source; by default the stored table is replayed.
``as_of`` is the reference date for computing ages and defaults to the latest stored purchase date.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from basketflow.models.stand_in import BuyAgainModel
from basketflow.operators.deliveries import (
    DeliveryMetadata,
    read_csv_deliveries,
    parse_deliveries,
)
from basketflow.operators.dimensions import (
    DEMOGRAPHIC_COLUMNS,
    PRODUCT_DETAIL_COLUMNS,
    get_as_of_date,
    build_demographics,
)
from basketflow.operators.experiments import resolve_customer_variants
from basketflow.operators.generation import FULL_ANSWER_SAMPLING, ModelLoader, Sampling
from basketflow.operators.model_lists import build_recommendation_table
from basketflow.operators.popularity import best_sellers
from basketflow.operators.profiles import PROFILE_COLUMNS
from basketflow.operators.skew import HotKeys
from basketflow.plans.inputs import build_generator, load_profile_inputs
from basketflow.sources.batch_table import BatchTable, register_run_settings
from basketflow.sources.scratch import materialize, resolve_output_folder
from basketflow.sources.tables import read_retail, read_table
from basketflow.sources.vocabulary import VocabularyFile
from basketflow.streaming.best_sellers import StreamingBestSellers
from basketflow.streaming.feedback import StreamingAttribution, StreamingExperiment
from basketflow.streaming.feeds import StreamSource, run_feed_stream, foreach_batch_sink
from basketflow.streaming.nightly import (
    merge_recent_days,
    get_profile_changes_since_first_batch,
)
from basketflow.streaming.purchases import (
    LiveProfiles,
    LivePrompts,
    LiveRecommendations,
    PurchaseHistory,
)


def streaming_purchase_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Append incoming purchases, enriched with product details, to the stored history exactly once."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streaming_purchase_history"
    history = PurchaseHistory(folder, read_table(spark, data_dir, "products"))
    run_feed_stream(
        spark,
        data_dir,
        "transaction_lines",
        feed,
        folder,
        foreach_batch_sink(history.merge),
    )
    purchase_columns = [
        "invoice_id",
        "product_id",
        "ts",
        "size",
        "quantity",
        "unit_price",
        "line_total",
    ]
    return history.lines.read().select(
        "line_id", "customer_id", *purchase_columns, *PRODUCT_DETAIL_COLUMNS
    )


def streaming_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
    as_of: date | None = None,
) -> DataFrame:
    """Update customer profiles from the purchase stream, with no cutoff for late-arriving data."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streaming_profiles"
    _, products, demographics = load_profile_inputs(spark, data_dir, as_of)
    profiles = LiveProfiles(PurchaseHistory(folder, products), demographics)
    run_feed_stream(
        spark,
        data_dir,
        "transaction_lines",
        feed,
        folder,
        foreach_batch_sink(profiles.merge),
    )
    return profiles.current().select(PROFILE_COLUMNS)


def profile_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = 7,
    as_of: date | None = None,
) -> DataFrame:
    """Merge the lines of the last ``days`` load days into the stored history and profiles, one day at a time.

    The first run backfills both tables from all older lines; ``change_type`` compares each profile with that state.
    """
    lines, products, demographics = load_profile_inputs(spark, data_dir, as_of)
    profiles = LiveProfiles(
        PurchaseHistory(
            f"{resolve_output_folder(spark, output_dir)}/profile_upsert", products
        ),
        demographics,
    )
    merge_recent_days(profiles, lines, days)
    return get_profile_changes_since_first_batch(profiles).select(
        *PROFILE_COLUMNS, "change_type"
    )


def import_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    delivery: DeliveryMetadata = DeliveryMetadata(
        date_formats=("dd.MM.yyyy", "yyyy-MM-dd HH:mm")
    ),
) -> DataFrame:
    """Ingest purchase data deliveries into the stored history and profiles; line ids and load dates are optional.

    ``csv_path`` is a CSV file or directory with header rows; if omitted, the transaction records in ``file_records``
    are grouped into one delivery per header. Rejected records go to ``quarantine``. The first run backfills the
    tables from ``transaction_lines``, and ``new_lines`` counts the lines added since. Imports are idempotent.
    Ages are computed as of the latest purchase across stored and incoming data.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/import_deliveries"
    stored_lines, products, customers = read_retail(spark, data_dir)
    if csv_path:
        deliveries, rejected = read_csv_deliveries(spark, csv_path, delivery)
    else:
        deliveries, rejected = parse_deliveries(
            read_table(spark, data_dir, "file_records"), delivery
        )
    quarantine = BatchTable(spark, f"{folder}/quarantine", rejected.schema.toDDL())
    quarantine.append(quarantine.unseen(rejected, "record_id"))

    history = PurchaseHistory(folder, products)
    batches = deliveries if history.has_begun() else [stored_lines, *deliveries]
    timestamp_dfs = (
        lines.select("ts")
        for lines in [history.lines.read(), history.unassigned.read(), *batches]
    )
    demographics = build_demographics(
        customers, get_as_of_date(reduce(DataFrame.union, timestamp_dfs))
    )
    profiles = LiveProfiles(history, demographics)
    for lines in batches:
        profiles.merge(lines)
    profiles.refresh()
    updated_profiles = (
        get_profile_changes_since_first_batch(profiles)
        .drop(*DEMOGRAPHIC_COLUMNS)
        .join(demographics, "customer_id", "left")
    )
    return updated_profiles.select(*PROFILE_COLUMNS, "new_lines")


def streaming_prompts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
    as_of: date | None = None,
) -> DataFrame:
    """Refresh a customer's model prompt on each purchase, and emit each batch's prompts for generation."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streaming_prompts"
    _, products, demographics = load_profile_inputs(spark, data_dir, as_of)
    prompts = LivePrompts(LiveProfiles(PurchaseHistory(folder, products), demographics))
    run_feed_stream(
        spark,
        data_dir,
        "transaction_lines",
        feed,
        folder,
        foreach_batch_sink(prompts.merge),
    )
    return prompts.current().select("customer_id", "line_count", "prompt")


def streaming_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
    as_of: date | None = None,
    model: ModelLoader = BuyAgainModel,
    sampling: Sampling = FULL_ANSWER_SAMPLING,
    vocabulary: VocabularyFile = VocabularyFile(),
) -> DataFrame:
    """Rerun inference for each customer with new purchases, and upsert their five recommendations.

    Short lists are padded with best sellers computed from the stored lines at job startup.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streaming_recommendations"
    lines, products, demographics = load_profile_inputs(spark, data_dir, as_of)
    prompts = LivePrompts(LiveProfiles(PurchaseHistory(folder, products), demographics))
    generator = build_generator(spark, model, sampling, vocabulary)
    recommendations = LiveRecommendations(
        prompts, generator, best_sellers(lines, products, demographics)
    )
    run_feed_stream(
        spark,
        data_dir,
        "transaction_lines",
        feed,
        folder,
        foreach_batch_sink(recommendations.merge),
    )
    return build_recommendation_table(recommendations.current())


def streaming_popular_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
    as_of: date | None = None,
) -> DataFrame:
    """Update the five best sellers per country and age group as purchases arrive.

    The counts are tied to one stream, so the feed cannot change between runs; backfill history through the same feed.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streaming_popular_products"
    register_run_settings(spark, folder, {"landing_dir": feed.landing_dir})
    lines, products, demographics = load_profile_inputs(spark, data_dir, as_of)
    popular_products = StreamingBestSellers(
        folder, products, demographics, HotKeys(lines, "customer_id")
    )
    run_feed_stream(
        spark, data_dir, "transaction_lines", feed, folder, popular_products.sink
    )
    return popular_products.current()


def streaming_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
    lateness_hours: int = 72,
) -> DataFrame:
    """Attribute streaming clicks and purchases to impressions, handling duplicate and out-of-order events."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streaming_attribution"
    attribution = StreamingAttribution(spark, folder, timedelta(hours=lateness_hours))
    run_feed_stream(
        spark,
        data_dir,
        "feedback_events",
        feed,
        folder,
        foreach_batch_sink(attribution.merge),
    )
    return attribution.current().drop("batch")


def streaming_ab_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
    lateness_hours: int = 72,
) -> DataFrame:
    """Track a running experiment: clicks, conversion and revenue per variant and day, from the feedback stream.

    A customer's assignment must not change after their first impression.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streaming_ab_metrics"
    variants = materialize(
        resolve_customer_variants(read_table(spark, data_dir, "ab_assignments")),
        "variants",
    )
    experiment = StreamingExperiment(
        StreamingAttribution(spark, folder, timedelta(hours=lateness_hours)), variants
    )
    run_feed_stream(
        spark,
        data_dir,
        "feedback_events",
        feed,
        folder,
        foreach_batch_sink(experiment.merge),
    )
    return experiment.current().drop("batch")
