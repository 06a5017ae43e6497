"""Unsupervised models on the four main sensors: operating mode clustering and multivariate anomaly detection."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    covar_samp,
    floor,
    lit,
    stddev_pop,
)

from gaugeline.functions.values import all_of, is_plausible, sum_of
from gaugeline.ml.fitting import SEED, fit_concurrently
from gaugeline.model import MAIN_TYPES
from gaugeline.operators.cycles import is_complete, cast_values_to_float
from gaugeline.sources.tables import materialize, create_local_dataframe

# k-means is initialized on weighted grid cells: the cell width in standard deviations, and the number of runs.
_CELL_WIDTH = 0.5
_N_INITIALIZATIONS = 4
# Stop once a full pass shows that updating the centroids would reduce the cost by less than this fraction.
_TOLERANCE = 0.001


def find_operating_modes(cycles: DataFrame, mode_count: int = 5) -> DataFrame:
    """Cluster plausible cycles with k-means, scaling each feature by its standard deviation.

    Modes are numbered by ascending pressure. Each row has the centroid in original units, the cluster
    size as ``row_count`` and the within-cluster sum of squared distances as ``cost``.
    """
    spark = cycles.sparkSession
    feature_ddl = ", ".join(f"{name} double" for name in MAIN_TYPES)
    schema = f"mode_no int, {feature_ddl}, row_count bigint, cost double"
    points = materialize(
        _select_plausible_values(cast_values_to_float(cycles)), "mode-points"
    )
    stddevs = list(points.agg(*map(stddev_pop, MAIN_TYPES)).first())
    if None in stddevs:
        return create_local_dataframe(spark, [], schema)
    scales = [stddev or 1.0 for stddev in stddevs]
    initial_centroids = _initialize_centroids(points, scales, mode_count)
    centroids = np.array(
        initial_centroids
        + initial_centroids[:1] * (mode_count - len(initial_centroids))
    )
    while True:
        counts, costs, means = _compute_cluster_stats(points, centroids, scales)
        if not (
            counts * np.square((means - centroids) / scales).sum(axis=1)
        ).sum() > _TOLERANCE * max(costs.sum(), 1e-9):
            break
        centroids = means
    modes = sorted(
        zip(centroids.tolist(), counts.tolist(), costs.tolist()),
        key=lambda mode: mode[0],
    )
    return create_local_dataframe(
        spark,
        [
            (mode_no, *centroid, *stats)
            for mode_no, (centroid, *stats) in enumerate(modes, 1)
        ],
        schema,
    )


def find_multivariate_anomalies(
    cycles: DataFrame, inspections: DataFrame, threshold: float = 25.0
) -> DataFrame:
    """Return cycles whose ``score``, the squared Mahalanobis distance from the baseline, exceeds ``threshold``.

    The baseline comes from inspections with normal status. If their covariance is singular, no rows are returned.
    """
    baseline_df = _select_plausible_values(
        inspections.filter(col("found_status") == "normal")
    )
    covariance_expr = array(
        *(covar_samp(*sorted([a, b])) for a in MAIN_TYPES for b in MAIN_TYPES)
    )
    means, covariance = baseline_df.agg(
        array(*map(avg, MAIN_TYPES)), covariance_expr
    ).first()
    precision = _invert_covariance(
        np.array(covariance, float).reshape(len(MAIN_TYPES), -1)
    )
    score = lit(None).cast("double")
    if precision is not None:
        offsets = [col(name) - mean for name, mean in zip(MAIN_TYPES, means)]
        score = sum_of(
            offsets[i] * offsets[j] * float(weight)
            for (i, j), weight in np.ndenumerate(precision)
        )
    return (
        cast_values_to_float(cycles)
        .filter(is_complete())
        .withColumn("score", score)
        .filter(col("score") > threshold)
    )


def _compute_cluster_stats(
    points: DataFrame, centroids: np.ndarray, scales: Sequence[float]
) -> tuple[np.ndarray, ...]:
    """Assign points to the nearest centroid and return each cluster's size, sum of squared distances and mean."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum_of(
            ((col(name) - coord) / scale) ** 2
            for name, coord, scale in zip(MAIN_TYPES, centroid, scales)
        )

    cluster_stats = (
        points.withColumn(
            "distances", array(*map(squared_distance, centroids.tolist()))
        )
        .groupBy(array_position("distances", array_min("distances")) - 1)
        .agg(count("*"), F.sum(array_min("distances")), array(*map(avg, MAIN_TYPES)))
    )
    counts = np.zeros(len(centroids), int)
    costs = np.zeros(len(centroids))
    means = centroids.copy()
    for cluster_id, *stats in cluster_stats.collect():
        counts[cluster_id], costs[cluster_id], means[cluster_id] = stats
    return counts, costs, means


def _initialize_centroids(
    points: DataFrame, scales: Sequence[float], n_clusters: int
) -> list[list[float]]:
    """Return up to ``n_clusters`` centroids from the best of several runs, as outliers can cause poor local optima.

    The points are aggregated into small grid cells in one pass, and each run is fitted on the cell centroids.
    """
    scaled_cols = [col(name) / scale for name, scale in zip(MAIN_TYPES, scales)]
    cells = points.groupBy(*(floor(value / _CELL_WIDTH) for value in scaled_cols)).agg(
        array_to_vector(array(*map(avg, scaled_cols))).alias("features"),
        count("*").alias("weight"),
    )
    cells = materialize(cells.select("features", "weight"), "mode-cells")

    def fit(seed: int) -> KMeansModel:
        # Only the row solver supports fewer cells than clusters.
        return KMeans(
            k=n_clusters, weightCol="weight", seed=seed, tol=0.01, solver="row"
        ).fit(cells)

    models = fit_concurrently(
        points.sparkSession, fit, range(SEED, SEED + _N_INITIALIZATIONS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [(centroid * scales).tolist() for centroid in best_model.clusterCenters()]


def _select_plausible_values(df: DataFrame) -> DataFrame:
    plausible_df = df.filter(all_of(map(is_plausible, MAIN_TYPES)))
    return plausible_df.select(*(col(name).cast("double") for name in MAIN_TYPES))


def _invert_covariance(covariance: np.ndarray) -> np.ndarray | None:
    """Return the inverse, or None if singular. The rank check uses the correlation matrix to be scale-invariant."""
    if not (np.diag(covariance) > 0).all():
        return None
    stddevs = np.sqrt(np.diag(covariance))
    is_full_rank = np.linalg.matrix_rank(
        covariance / np.outer(stddevs, stddevs), tol=1e-12
    ) == len(covariance)
    return np.linalg.inv(covariance) if is_full_rank else None
