"""Filter documents by id and find exact duplicates while shuffling as little text as possible."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    row_number,
    struct,
    to_json,
)

from basketflow.operators.skew import join_dimension
from basketflow.sources.scratch import materialize

MAX_BROADCAST_IDS = 500_000


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup_ids = ids.select(col("doc_id").alias("listed_id"))
    right = (
        broadcast(lookup_ids) if lookup_ids.count() <= MAX_BROADCAST_IDS else lookup_ids
    )
    return docs.join(right, docs["doc_id"] == right["listed_id"], how)


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``, which should be materialized.

    Uses a broadcast join for up to ``MAX_BROADCAST_IDS`` ids and a shuffle join otherwise.
    """
    return _filter_by_ids(docs, ids, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``, the complement of ``semi_join_ids``."""
    return _filter_by_ids(docs, ids, "left_anti")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content_column`` value for each key.

    The key column is checked for duplicates first, so full rows are not shuffled when the keys are already unique.
    """
    non_null = df.filter(col(key).isNotNull())
    if not non_null.groupBy(key).count().filter(col("count") > 1).count():
        return non_null
    window = Window.partitionBy(f"row.{key}").orderBy(
        desc(f"row.{content_column}"), to_json("row")
    )
    ranked = non_null.select(struct("*").alias("row")).withColumn(
        "rank", row_number().over(window)
    )
    return ranked.filter(col("rank") == 1).select("row.*")


def with_canonical_id(digests: DataFrame) -> DataFrame:
    """Replace the ``digest`` column with ``original``, the smallest ``doc_id`` that has the same digest.

    ``digests`` should be materialized. A row with a null digest gets its own ``doc_id`` as its canonical id.
    """
    groups = digests.dropna(subset="digest").groupBy("digest")
    duplicates = groups.agg(
        F.min("doc_id").alias("original"), count("*").alias("rows")
    ).filter(col("rows") > 1)
    joined = join_dimension(
        digests, materialize(duplicates.drop("rows"), "copied"), "digest"
    )
    return joined.withColumn("original", coalesce("original", "doc_id")).drop("digest")
