"""Train and apply a model that predicts the category of a customer's next purchase.

A single logistic regression scores each customer's candidate categories, so the model size does not depend on the
number of categories. It is trained to predict each customer's last history line from the preceding lines.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    mode,
    struct,
    when,
)

from basketflow.functions.metrics import safe_divide
from basketflow.models.logistic import (
    quantize,
    fit_logistic,
    log_odds,
    predict_probability,
)
from basketflow.operators.dimensions import (
    filter_lines_with_customer,
    with_product_columns,
)
from basketflow.operators.ordering import top_n_per_group
from basketflow.operators.sequences import SEQUENCE_COLUMNS, split_history
from basketflow.operators.skew import HotKeys, join_dimension
from basketflow.sources.scratch import materialize
from basketflow.sources.sinks import write_table

FEATURES = ["blended_odds", "own_share", "is_latest"]
PRIOR_LINES = 3

# Offset of each scenario's target line from the customer's last history line.
SCENARIOS = {"to_learn": 0, "to_guess": 1}


def _peer_group_key() -> Column:
    return struct("gender", "age_group").alias("peers")


def _category_state(situation: str) -> Column:
    """Aggregate per customer and category: line count and last offset before the target, and whether it is the target."""
    offset = col("seq_no") - col("history_count")
    target_offset = SCENARIOS[situation]
    return struct(
        count_if(offset < target_offset).alias("lines"),
        F.max(when(offset < target_offset, offset)).alias("last_step"),
        bool_or(offset == target_offset).alias("is_next"),
    ).alias(situation)


def _customer_state(situation: str) -> Column:
    """Aggregate per customer: ``past`` line counts by category, the ``latest`` category and the ``next`` (target) one."""
    state = col(situation)
    category = col("category")
    return struct(
        map_from_entries(
            collect_list(when(state.lines > 0, struct(category, state.lines)))
        ).alias("past"),
        F.sum(state.lines).alias("lines"),
        max_by(category, state.last_step).alias("latest"),
        F.max(when(state.is_next, category)).alias("next"),
    ).alias(situation)


def _build_customer_records(
    lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per customer with their peer group key (``peers``) and their state in each scenario."""
    enriched_lines = with_product_columns(
        lines.select(*SEQUENCE_COLUMNS, "product_id"), products, "category"
    )
    return (
        split_history(enriched_lines, HotKeys(lines, "customer_id"))
        .filter(isnotnull("category"))
        .groupBy("customer_id", "category")
        .agg(*map(_category_state, SCENARIOS))
        .groupBy("customer_id")
        .agg(*map(_customer_state, SCENARIOS))
        .join(customers, "customer_id", "left")
        .select("customer_id", _peer_group_key(), *SCENARIOS)
    )


def _compute_peer_shares(records: DataFrame) -> DataFrame:
    """Compute each category's mean share of a customer's history, per peer group."""
    category_counts = records.select(
        "peers",
        "to_guess.lines",
        explode("to_guess.past").alias("category", "in_category"),
    )
    # Decimal sums are order-independent, which keeps the ranking deterministic across runs.
    share = safe_divide("in_category", "lines").cast("decimal(18,9)")
    weights = category_counts.groupBy("peers", "category").agg(
        F.sum(share).alias("weight")
    )
    group_sizes = weights.groupBy("peers").agg(F.sum("weight").alias("members"))
    return weights.join(group_sizes, "peers").select(
        "peers", "category", safe_divide("weight", "members").alias("peer_share")
    )


def _generate_candidates(
    states: DataFrame, peer_shares: DataFrame, products: DataFrame
) -> DataFrame:
    """Build feature rows for each customer's purchased categories and their peer group's top category.

    Any other category has no purchases and a lower peer share, so it cannot be the top prediction. Unseen peer groups
    fall back to the catalog's largest category.
    """
    catalog_shares = peer_shares.join(
        products.select("category").distinct(), "category", "left_semi"
    )
    top_categories = top_n_per_group(
        catalog_shares, ["peers"], [desc("peer_share"), "category"], 1
    )
    top_categories = materialize(
        top_categories.select("peers", col("category").alias("leader")), "peer-leaders"
    )
    top_category = coalesce(
        "leader", lit(products.agg(mode("category", deterministic=True)).first()[0])
    )
    categories = array_distinct(
        array_compact(array_append(coalesce(map_keys("past"), array()), top_category))
    )
    hot = HotKeys(states, "peers")
    category = col("category")
    line_count = coalesce("lines", lit(0))
    candidates = join_dimension(states, top_categories, "peers", hot=hot).withColumn(
        "category", explode(categories)
    )
    category_lines = coalesce(col("past")[category], lit(0))
    smoothed_share = (
        category_lines + PRIOR_LINES * coalesce("peer_share", lit(0.0))
    ) / (line_count + PRIOR_LINES)
    return join_dimension(
        candidates, peer_shares, ["peers", "category"], hot=hot
    ).withColumns(
        {
            "blended_odds": quantize(log_odds(smoothed_share), 0.05, 5),
            "own_share": quantize(
                category_lines / greatest(line_count, lit(1)), 0.05, 1
            ),
            "is_latest": category.eqNullSafe(col("latest")).cast("int"),
        }
    )


def _with_top_prediction(
    states: DataFrame, products: DataFrame, path: str
) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` to each customer's state, using the model saved at ``path``."""
    model = LogisticRegressionModel.load(f"{path}/regression")
    candidates = _generate_candidates(
        states, states.sparkSession.read.parquet(f"{path}/peer_shares"), products
    )
    scored = candidates.withColumn("confidence", predict_probability(model, FEATURES))
    predictions = top_n_per_group(
        scored,
        ["customer_id"],
        [desc("confidence"), desc("blended_odds"), "category"],
        1,
    )
    return predictions.withColumnRenamed("category", "predicted_category")


def apply_next_category(
    lines: DataFrame, products: DataFrame, customers: DataFrame, path: str
) -> DataFrame:
    """Use a saved model to predict the next category for every buyer and known customer from all their lines."""
    sort_key = struct(isnull("ts"), "ts", "line_id")
    category = col("category")
    grouped = with_product_columns(
        filter_lines_with_customer(lines), products, "category"
    ).groupBy("customer_id", "category")
    per_category = grouped.agg(count("*").alias("lines"), F.max(sort_key).alias("last"))
    buyers = per_category.groupBy("customer_id").agg(
        F.sum("lines").alias("line_count"),
        map_from_entries(
            collect_list(when(category.isNotNull(), struct(category, "lines")))
        ).alias("past"),
        F.sum(when(category.isNotNull(), col("lines"))).alias("lines"),
        max_by(category, when(category.isNotNull(), col("last"))).alias("latest"),
    )
    all_customers = buyers.join(customers, "customer_id", "full").fillna(
        {"line_count": 0}
    )
    states = materialize(
        all_customers.select(*buyers.columns, _peer_group_key()), "category-states"
    )
    return _with_top_prediction(states, products, path).select(
        "customer_id", "line_count", "predicted_category", "confidence"
    )


def predict_next_category(
    lines: DataFrame, products: DataFrame, customers: DataFrame, path: str
) -> DataFrame:
    """Train the model and predict the category of each customer's first held-out line, if that line has one.

    Saves the ``regression`` model and the ``peer_shares`` table under ``path``.
    """
    records = materialize(
        _build_customer_records(lines, products, customers), "category-records"
    )
    peer_shares = write_table(_compute_peer_shares(records), f"{path}/peer_shares")
    states = (
        records.select("customer_id", "peers", f"{scenario}.*")
        for scenario in SCENARIOS
    )
    train_states, test_states = (state.filter(isnotnull("next")) for state in states)
    labeled = _generate_candidates(train_states, peer_shares, products).withColumn(
        "is_next", col("category") == col("next")
    )
    fit_logistic(labeled, FEATURES, "is_next", f"{path}/regression")
    predictions = _with_top_prediction(test_states, products, path)
    return predictions.select(
        "customer_id",
        col("next").alias("actual_category"),
        "predicted_category",
        "confidence",
    )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of the predictions and of the majority-class baseline."""
    correct_count = count_if(col("predicted_category") == col("actual_category")).alias(
        "right"
    )
    per_category = predictions.groupBy("actual_category").agg(
        count("*").alias("cases"), correct_count
    )
    return per_category.agg(
        F.sum("cases").alias("customers"),
        safe_divide(F.sum("right"), F.sum("cases")).alias("accuracy"),
        safe_divide(F.max("cases"), F.sum("cases")).alias("majority_accuracy"),
    )
