"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from ordermill.analytics.customers import compute_rfm_metrics
from ordermill.scratch import materialize

Point = Sequence[float]

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def segment_customers(
    orders: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``, numbered from 0 in ascending order of spend."""
    customers = materialize(compute_rfm_metrics(orders, as_of))
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    points = customers.withColumn("point", _standardize_features(customers))
    training_df = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(training_df)
    centroids = _reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_segments
    )
    centroids.sort(key=lambda centroid: centroid[::-1])
    return points.withColumn("segment", _nearest_centroid(centroids)["segment"]).drop(
        "point"
    )


def _standardize_features(customers: DataFrame) -> Column:
    """Log-transform the RFM metrics and scale to zero mean and unit variance, so large accounts don't dominate."""
    log_features = [log1p(greatest(col(name), lit(0))) for name in _RFM_COLUMNS]
    stats = customers.agg(
        *(
            array(avg(feature), stddev_pop(feature), F.max(feature) - F.min(feature))
            for feature in log_features
        )
    ).first()
    return array(
        *(
            (feature - mean) / stddev if value_range else lit(0.0)
            for feature, (mean, stddev, value_range) in zip(
                log_features, stats, strict=True
            )
        )
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    def squared_distance(centroid: Point) -> Column:
        diffs = [col("point")[axis] - value for axis, value in enumerate(centroid)]
        return sum(diff * diff for diff in diffs)

    candidates = [
        struct(
            squared_distance(centroid).alias("distance"), lit(segment).alias("segment")
        )
        for segment, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Reseed empty or missing clusters with the points farthest from their nearest centroid."""
    while True:
        assignments = points.select(
            "point", _nearest_centroid(centroids).alias("nearest")
        )
        farthest_by_segment = (
            assignments.groupBy("nearest.segment")
            .agg(F.max(struct("nearest.distance", "point")))
            .collect()
        )
        centroids = [centroids[segment] for segment, _ in farthest_by_segment]
        distance, point = max(farthest for _, farthest in farthest_by_segment)
        if len(centroids) == num_segments or distance == 0:
            return centroids
        centroids.append(point)
