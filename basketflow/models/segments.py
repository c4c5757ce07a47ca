"""Customer segmentation using k-means on each buyer's vector of category shares.

Vectors are sparse and centroids are stored as a table, so any number of categories is supported. MLlib computes an
initial assignment on a fixed-size sketch (lossless for few categories), which joins then refine on the full vectors.
"""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    inline,
    lit,
    md5,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)

from basketflow.functions.metrics import sum_or_zero
from basketflow.operators.dimensions import with_product_columns
from basketflow.operators.ordering import number_all_rows
from basketflow.operators.skew import HotKeys, join_dimension
from basketflow.sources.scratch import materialize

SKETCH_SIZE = 32
MAX_UNSETTLED_SHARE = 0.005
MAX_REFINEMENTS = 100
POINT = ["point", "weight"]


class Segmentation(NamedTuple):
    """Each customer's segment assignment, and the centroids as (segment, category, share) rows."""

    members: DataFrame
    centres: DataFrame


def _compute_category_shares(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each buyer's (category, share) array as ``mix`` and its hash as ``point``."""
    purchases = (
        with_product_columns(lines, products, "category")
        .select("customer_id", "category")
        .dropna()
    )
    counts = purchases.groupBy("customer_id", "category").count()
    sorted_counts = sort_array(collect_list(struct("category", "count")))
    total_lines = F.sum("count")
    shares = transform(
        sorted_counts,
        lambda entry: struct(
            entry["category"], (entry["count"] / total_lines).alias("share")
        ),
    )
    vectors = counts.groupBy("customer_id").agg(
        total_lines.alias("line_count"), shares.alias("mix")
    )
    return vectors.withColumn("point", md5(to_json("mix")))


def _entries(points: DataFrame) -> DataFrame:
    return points.select("*", inline("mix").alias("category", "share")).drop("mix")


def _initialize_segments(
    points: DataFrame, hot: HotKeys, count: int, seed: int
) -> DataFrame:
    if points.limit(count + 1).count() <= count:
        return number_all_rows(points, ["mix"]).select(
            "point", (col("position") - 1).cast("int").alias("segment")
        )
    category_index = materialize(
        number_all_rows(_entries(points).select("category").distinct(), ["category"]),
        "categories",
    )
    bucket = col("position") % SKETCH_SIZE
    sketch = array(
        *(sum_or_zero(when(bucket == i, col("share"))) for i in range(SKETCH_SIZE))
    )
    sketches = (
        join_dimension(_entries(points), category_index, "category", hot=hot)
        .groupBy(POINT)
        .agg(sketch.alias("sketch"))
    )
    sketches = materialize(sketches, "sketches").withColumn(
        "features", array_to_vector("sketch")
    )
    kmeans = KMeans(
        k=count,
        seed=seed,
        weightCol="weight",
        predictionCol="segment",
        maxIter=100,
        tol=1e-3,
    )
    return kmeans.fit(sketches).transform(sketches).select("point", "segment")


def _compute_centroids(assigned: DataFrame, sizes: dict[int, float]) -> DataFrame:
    """Compute each category's weighted mean share in every non-empty segment."""
    means = [
        sum_or_zero(
            when(col("segment") == segment, col("share") * (col("weight") / size))
        ).alias(f"in_{segment}")
        for segment, size in sizes.items()
    ]
    return _entries(assigned).groupBy("category").agg(*means)


def _with_centroid_distances(
    assigned: DataFrame, centroids: DataFrame, segments: list[int], hot: HotKeys
) -> DataFrame:
    """Compute each point's ``distance`` to its centroid and its ``nearest`` segment. Ties keep the current segment."""

    def scaled_squared_norm(segment: int) -> Column:
        # Use fixed-point integers so that subtracting from the total gives the exact sum over a point's absent categories.
        return F.sum(F.round(col(f"in_{segment}") ** 2 * 2.0**60).cast("bigint"))

    def distance_struct(segment: int, total_squared_norm: int) -> Column:
        squared_error = F.sum((col("share") - col(f"in_{segment}")) ** 2)
        distance = sqrt(
            squared_error
            + (total_squared_norm - scaled_squared_norm(segment)) / 2.0**60
        ).alias("distance")
        return struct(
            distance,
            (col("segment") != segment).alias("foreign"),
            lit(segment).alias("segment"),
        )

    distance_array = array(
        *map(
            distance_struct,
            segments,
            centroids.agg(*map(scaled_squared_norm, segments)).first(),
        )
    )
    joined = join_dimension(_entries(assigned), centroids, "category", hot=hot)
    distances = joined.groupBy(*POINT, "segment").agg(distance_array.alias("gaps"))
    current_distance = F.filter("gaps", lambda entry: ~entry["foreign"])[0]["distance"]
    return distances.select(
        *POINT,
        "segment",
        current_distance.alias("distance"),
        array_min("gaps")["segment"].alias("nearest"),
    )


def _refine_segments(
    points: DataFrame, count: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Run k-means iterations until no segment is empty and almost all customers are assigned to their nearest centroid.

    MLlib's k-means may return fewer centroids than requested. Empty segments are reseeded with the points farthest
    from their assigned centroids. Returns the points with their distances, and the centroids.
    """
    hot = HotKeys(points, "category", expand=_entries)
    assignment = _initialize_segments(points, hot, count, seed)
    num_segments = points.limit(count).count()
    for _ in range(MAX_REFINEMENTS):
        assigned = materialize(points.join(assignment, "point"), "assigned-mixes")
        sizes = dict(assigned.groupBy("segment").sum("weight").collect())
        centroids = materialize(_compute_centroids(assigned, sizes), "centres")
        distances = materialize(
            _with_centroid_distances(assigned, centroids, list(sizes), hot), "distances"
        )
        empty_segments = [
            segment for segment in range(num_segments) if segment not in sizes
        ]
        next_segment = col("nearest")
        reassigned_weight = (
            distances.filter("nearest != segment").agg(sum_or_zero("weight")).first()[0]
        )
        if not empty_segments and reassigned_weight <= MAX_UNSETTLED_SHARE * sum(
            sizes.values()
        ):
            shares = create_map(
                *(expr for segment in sizes for expr in (lit(segment), f"in_{segment}"))
            )
            return distances, centroids.select(
                "category", explode(shares).alias("segment", "share")
            )
        for segment, outlier in zip(
            empty_segments,
            distances.orderBy(desc("distance"), "point").take(len(empty_segments)),
        ):
            next_segment = when(col("point") == outlier.point, segment).otherwise(
                next_segment
            )
        assignment = distances.select("point", next_segment.alias("segment"))
    raise RuntimeError(
        f"The segments did not settle within {MAX_REFINEMENTS} refinements."
    )


def segment_customers(
    lines: DataFrame, products: DataFrame, count: int = 8, seed: int = 42
) -> Segmentation:
    """Assign each buyer to one of ``count`` segments, or fewer if there are not enough distinct share vectors.

    Identical vectors are deduplicated into one weighted point, which removes most rows from the iterations.
    """
    vectors = materialize(_compute_category_shares(lines, products), "mixes")
    points = vectors.groupBy("point", "mix").agg(
        F.count("*").cast("double").alias("weight")
    )
    if vectors.isEmpty():
        distances = centroids = _entries(points).withColumns(
            {"segment": lit(0), "distance": lit(0.0)}
        )
    else:
        distances, centroids = _refine_segments(
            materialize(points, "distinct-mixes"), count, seed
        )
    members = join_dimension(vectors, distances, "point").select(
        "customer_id", "line_count", "segment", "distance"
    )
    return Segmentation(members, centroids.select("segment", "category", "share"))
