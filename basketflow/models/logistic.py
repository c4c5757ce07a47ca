"""Logistic regression on pre-aggregated, count-weighted rows, shared by the click and next-category models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, least, lit, log

from basketflow.sources.filesystem import archive_existing

REGULARIZATION = 1e-3


def quantize(value: Column, step: float, limit: float) -> Column:
    """Clip a feature to ``[-limit, limit]`` and round it to a multiple of ``step`` to reduce its cardinality."""
    return F.round(greatest(lit(-limit), least(lit(limit), value)) / step) * step


def log_odds(probability: Column) -> Column:
    """Return the logit of a probability, smoothed slightly toward 0.5 so that it is finite at 0 and 1."""
    return log((probability + 1e-6) / (1 - probability + 1e-6))


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, path: str) -> None:
    """Fit a logistic regression on a boolean ``label`` and save the model to ``path``.

    Every feature must be binary or discretized with ``quantize``. A single pass counts the rows per combination of
    values, and the optimizer iterates over those groups, whose number is bounded regardless of data size. The groups
    are sorted so that reruns produce bit-identical coefficients.
    """
    counts = df.groupBy(*features, col(label).cast("bigint").alias("label")).count()
    # Add one pseudo-observation per class so the fit is defined even for single-class or empty data.
    pseudo_counts = df.sparkSession.range(2).select(
        *(lit(0) for _ in features), "id", lit(1)
    )
    vector = array_to_vector(array(*(col(name).cast("double") for name in features)))
    train_df = (
        counts.union(pseudo_counts)
        .repartition(1)
        .sortWithinPartitions(counts.columns)
        .withColumn("features", vector)
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=REGULARIZATION, family="binomial", tol=1e-5
    )
    model = estimator.fit(train_df)
    archive_existing(df.sparkSession, path)
    model.save(path)


def predict_probability(
    model: LogisticRegressionModel, features: Sequence[str]
) -> Column:
    """Return the predicted probability as a native column expression, so scoring stays in whole-stage codegen."""
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
