"""K-means on the RFM measures, initialised from the rule-based segments so that the two can be compared.

Spark ML's KMeans does not accept initial centroids, so each iteration is implemented as one grouped aggregation.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from spendlens.functions.literals import literal
from spendlens.operators.frames import summarise
from spendlens.sources.scratch import materialize

_FEATURES = {
    "x": "double(recency_days)",
    "y": "ln(frequency)",
    "z": "ln(1 + double(monetary))",
}
# Floating-point sums vary slightly with the order in which tasks finish.
_CONVERGENCE_TOLERANCE = 1e-13

Centroids = Mapping[str, Sequence[float]]


def fit_rfm_clusters(segments: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each buyer's cluster, named after its initial segment, and their distance to its centroid."""
    points = materialize(_standardise_features(segments))
    prev_centroids = centroids = _compute_centroids(points, "rfm_segment")
    if not centroids:
        return points.selectExpr(
            "customer_id",
            "rfm_segment",
            "string(NULL) AS cluster_name",
            "0D AS distance",
        )
    for _ in range(iterations):
        prev_centroids, centroids = centroids, {
            **centroids,
            **_compute_centroids(_assign_clusters(points, centroids), "cluster_name"),
        }
        if all(
            math.dist(centroid, prev_centroids[name]) < _CONVERGENCE_TOLERANCE
            for name, centroid in centroids.items()
        ):
            break
    distance_cases = " ".join(
        f"WHEN {literal(name)} THEN {_squared_distance_sql(centroid)}"
        for name, centroid in centroids.items()
    )
    return _assign_clusters(points, prev_centroids).selectExpr(
        "customer_id",
        "rfm_segment",
        "cluster_name",
        f"sqrt(CASE cluster_name {distance_cases} END) AS distance",
    )


def _standardise_features(segments: DataFrame) -> DataFrame:
    features = segments.selectExpr(
        "*", *(f"{sql} AS {axis}" for axis, sql in _FEATURES.items())
    )
    moments = {
        axis: f"struct(avg({axis}), stddev_pop({axis}), min({axis}) < max({axis}))"
        for axis in _FEATURES
    }
    scaled = [
        (
            f"({axis} - {literal(mean)}) / {literal(stddev)} AS {axis}"
            if has_variance
            else f"0D AS {axis}"
        )
        for axis, (mean, stddev, has_variance) in summarise(features, **moments)
        .first()
        .asDict()
        .items()
    ]
    return features.selectExpr("customer_id", "rfm_segment", *scaled)


def _compute_centroids(points: DataFrame, cluster_col: str) -> Centroids:
    means = summarise(
        points, cluster_col, **{axis: f"avg({axis})" for axis in _FEATURES}
    )
    return {name: centroid for name, *centroid in means.collect()}


def _squared_distance_sql(centroid: Sequence[float]) -> str:
    diffs = (
        f"({axis} - {literal(value)})"
        for axis, value in zip(_FEATURES, centroid, strict=True)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``cluster_name`` of the nearest centroid, breaking ties alphabetically."""
    distance_cols = {
        f"gap_{index}": name for index, name in enumerate(sorted(centroids))
    }
    cluster_cases = " ".join(
        f"WHEN {column} THEN {literal(name)}" for column, name in distance_cols.items()
    )
    return points.selectExpr(
        "*",
        *(
            f"{_squared_distance_sql(centroids[name])} AS {column}"
            for column, name in distance_cols.items()
        ),
        f"CASE least({', '.join(distance_cols)}, double('Infinity')) {cluster_cases} END AS cluster_name",
    )
