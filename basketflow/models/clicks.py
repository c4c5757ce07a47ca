"""Predict an impression's click probability from its slot, product click-through rate (CTR) and category affinity."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from basketflow.models.logistic import (
    quantize,
    fit_logistic,
    log_odds,
    predict_probability,
)
from basketflow.operators.attribution import filter_attributable_events, attribute
from basketflow.operators.dimensions import with_product_columns
from basketflow.operators.sequences import LIST_LENGTH, get_lookback_cutoff
from basketflow.operators.skew import HotKeys, join_dimension
from basketflow.session import run_concurrently
from basketflow.sources.scratch import materialize
from basketflow.sources.sinks import write_table

FOLDS = 5
PRIOR_IMPRESSIONS = 30
SLOTS = {f"slot_{slot}": slot for slot in range(1, LIST_LENGTH + 1)}
FEATURES = [*SLOTS, "appeal", "category_share", "is_favorite"]


def _assign_fold() -> Column:
    return pmod(xxhash64("customer_id"), lit(FOLDS)).cast("int")


def _compute_product_ctr_lift(train_df: DataFrame) -> DataFrame:
    """Compute each product's smoothed CTR lift over the global CTR, in log odds.

    ``appeals[fold]`` is an out-of-fold estimate that excludes that fold's customers to prevent target leakage. The last
    entry uses all customers and is meant for scoring new impressions.
    """
    global_ctr = train_df.agg(avg(col("clicked").cast("int"))).first()[0] or 0.0

    def compute_out_of_fold_lift(fold: int) -> Column:
        is_included = col("fold") != fold
        smoothed_clicks = (
            count_if(is_included & col("clicked")) + PRIOR_IMPRESSIONS * global_ctr
        )
        return log_odds(
            smoothed_clicks / (count_if(is_included) + PRIOR_IMPRESSIONS)
        ) - log_odds(lit(global_ctr))

    return train_df.groupBy("product_id").agg(
        array(*map(compute_out_of_fold_lift, range(FOLDS + 1))).alias("appeals")
    )


def _compute_category_affinity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each customer's share of order lines per category and flag their top categories, including ties."""
    purchases = (
        with_product_columns(lines, products, "category")
        .select("customer_id", "category")
        .dropna()
    )
    customer_window = Window.partitionBy("customer_id")
    return (
        purchases.groupBy("customer_id", "category")
        .count()
        .select(
            "customer_id",
            "category",
            (col("count") / F.sum("count").over(customer_window)).alias("share"),
            (col("count") == F.max("count").over(customer_window)).alias("leads"),
        )
    )


def _with_features(
    impressions: DataFrame,
    products: DataFrame,
    ctr_lift: DataFrame,
    affinity: DataFrame,
) -> DataFrame:
    hot_keys = HotKeys(impressions, "product_id")
    enriched = join_dimension(
        with_product_columns(impressions, products, "category", hot=hot_keys),
        ctr_lift,
        "product_id",
        hot=hot_keys,
    )
    return join_dimension(
        enriched,
        affinity,
        ["customer_id", "category"],
        hot=HotKeys(impressions, "customer_id"),
    ).withColumns(
        {
            **{
                name: col("slot").eqNullSafe(slot).cast("int")
                for name, slot in SLOTS.items()
            },
            "appeal": quantize(
                coalesce(col("appeals")[col("fold")], lit(0.0)), 0.05, 2
            ),
            "category_share": quantize(coalesce("share", lit(0.0)), 0.05, 1),
            "is_favorite": col("leads").eqNullSafe(True).cast("int"),
        }
    )


def with_click_probability(
    impressions: DataFrame, products: DataFrame, path: str
) -> DataFrame:
    """Score each new (customer_id, product_id, slot) row independently with the model saved at ``path``."""
    spark = impressions.sparkSession
    model = LogisticRegressionModel.load(f"{path}/regression")
    feature_tables = (
        spark.read.parquet(f"{path}/{name}")
        for name in ("product_appeal", "category_affinity")
    )
    features_df = _with_features(
        impressions.withColumn("fold", lit(FOLDS)), products, *feature_tables
    )
    return features_df.select(
        *impressions.columns,
        predict_probability(model, FEATURES).alias("click_probability"),
    )


def predict_clicks(
    events: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    holdout: timedelta,
    path: str,
) -> DataFrame:
    """Train on all data up to ``holdout`` before the last impression, and score the impressions after that cutoff.

    Saves the model under ``path``: the ``regression`` and its two feature tables, ``product_appeal`` and
    ``category_affinity``. Events are split before attribution, so later clicks cannot leak into training labels.
    """
    spark = events.sparkSession
    cutoff = get_lookback_cutoff(
        filter_attributable_events(events).filter(col("kind") == "impression"), holdout
    )
    is_train = col("ts") <= cutoff

    def label_impressions(period_filter: Column) -> DataFrame:
        label_and_fold = [
            (col("click_count") > 0).alias("clicked"),
            _assign_fold().alias("fold"),
        ]
        attributed = attribute(events.filter(period_filter)).select(
            "event_id", "customer_id", "product_id", "slot", *label_and_fold
        )
        return materialize(attributed, "impressions")

    train_df, holdout_df, affinity = run_concurrently(
        spark,
        lambda: label_impressions(is_train),
        lambda: label_impressions(~is_train),
        lambda: write_table(
            _compute_category_affinity(lines.filter(is_train), products),
            f"{path}/category_affinity",
        ),
    )
    ctr_lift = write_table(
        _compute_product_ctr_lift(train_df), f"{path}/product_appeal"
    )
    fit_logistic(
        _with_features(train_df, products, ctr_lift, affinity),
        FEATURES,
        "clicked",
        f"{path}/regression",
    )
    return with_click_probability(holdout_df, products, path).select(
        "event_id", "clicked", "click_probability"
    )
