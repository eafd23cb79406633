"""Clusters tickers into styles by momentum, volatility and 52-week position using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop

from barwright.functions.prices import range_position
from barwright.sources.scratch import checkpoint

FEATURES = ("momentum", "volatility", "range_position")

# Cap the features so that a few outliers do not form their own clusters.
MAX_MOMENTUM = 1.0
MAX_VOLATILITY = 0.1


def _with_scaled_features(features: DataFrame) -> DataFrame:
    """Add ``point``: the features standardized to mean 0 and variance 1, or 0 if constant."""
    stats = features.select(*(array(avg(name), stddev_pop(name)) for name in FEATURES))
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats.first())
    ]
    return features.withColumn("point", array(*scaled))


def _assign_clusters(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the index of the nearest centroid as ``style``, and the squared ``distance`` to it."""
    distances = ", ".join(
        " + ".join(
            f"pow(point[{axis}] - {float(coord)!r}D, 2)"
            for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    )
    return points.withColumn("distances", expr(f"array({distances})")).selectExpr(
        "*",
        "array_min(distances) AS distance",
        "int(array_position(distances, distance)) - 1 AS style",
    )


def _fit_centroids(
    points: DataFrame, num_clusters: int, seed: int
) -> list[Sequence[float]]:
    """Fit up to ``num_clusters`` centroids, reinitializing any whose cluster is empty."""
    distinct_points = sorted(
        row.point for row in points.select("point").distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        return distinct_points or [[0.0] * len(FEATURES)]

    vectors = points.select(array_to_vector("point").alias("features"))
    centroids = (
        KMeans(k=num_clusters, maxIter=200, tol=5e-3, seed=seed)
        .fit(vectors)
        .clusterCenters()
    )
    for _ in range(2 * num_clusters):
        farthest = expr("max(struct(distance, point))")
        farthest_by_style = dict(
            _assign_clusters(points, centroids).groupBy("style").agg(farthest).collect()
        )
        if len(farthest_by_style) == num_clusters:
            break
        # K-means can leave a cluster empty; reseed it with the point farthest from its centroid.
        centroids = [
            *(centroids[style] for style in sorted(farthest_by_style)),
            max(farthest_by_style.values()).point,
        ]
    return centroids


def ticker_style_clusters(
    metrics: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each ticker's features and its ``style`` cluster.

    No cluster is empty unless there are fewer distinct points than clusters.
    """
    priced = metrics.withColumn("range_position", range_position()).filter("close > 0")
    features = checkpoint(
        priced.dropna(subset=["atr", "range_position", "one_year_return"]).selectExpr(
            "ticker",
            f"least(one_year_return, {MAX_MOMENTUM}D) AS momentum",
            f"least(atr / close, {MAX_VOLATILITY}D) AS volatility",
            "range_position",
        )
    )
    points = _with_scaled_features(features)
    return _assign_clusters(points, _fit_centroids(points, num_clusters, seed)).select(
        "ticker", *FEATURES, "style"
    )
