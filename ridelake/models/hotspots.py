"""Cluster pickups into hotspots using k-means on a planar projection of the city.

Lloyd's algorithm can take a hundred iterations, too many to scan the rides for each. It therefore
runs coarse to fine, warm-starting each level from the previous one: first on the centroids of 500 m
grid squares, then in Spark on those of 50 m squares, and finally on the individual pickups, where
it usually converges in a single pass.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, col, expr, lit, sqrt

from ridelake.functions.geo import (
    CELL_MICRODEGREES,
    KM_PER_DEGREE,
    cell_columns,
    valid_point,
)
from ridelake.relational import create_local_df
from ridelake.sources.scratch import materialize

_LOCATION_COLUMNS = ["pickup_longitude", "pickup_latitude"]
# Grid square sizes in microdegrees. The service area spans at most 401 x 401 coarse squares.
_COARSE = CELL_MICRODEGREES // 2
_FINE = CELL_MICRODEGREES // 20
_MAX_STEPS = 300
_SCHEMA = "hotspot int, centre_longitude double, centre_latitude double, pickups bigint, mean_km double"


class _Clusters(NamedTuple):
    """Summary statistics of the pickups assigned to each cluster centre.

    ``gain`` is the reduction in total squared distance (inertia) relative to the seeds.
    """

    centres: np.ndarray
    pickups: np.ndarray
    means: np.ndarray
    mean_km: np.ndarray
    gain: float


def pickup_hotspots(
    rides: DataFrame, n_clusters: int = 12, tolerance_km: float = 0.04
) -> DataFrame:
    """Return cluster centres, numbered west to east, with pickup counts and mean distances.

    Each centre lies within ``tolerance_km`` of the mean of its pickups. Clustering is seeded with
    the centres of the busiest cells, and the result never has higher inertia than those seeds.
    """
    pickups = rides.where(valid_point("pickup")).select(
        *_LOCATION_COLUMNS, lit(1).alias("pickups")
    )
    fine_centroids, n_squares = materialize(
        _centroids(pickups, _FINE), "pickup-squares"
    )
    if not n_squares:
        return create_local_df(rides.sparkSession, [], _SCHEMA)
    seeds, initial_centres = _initialize_centres(
        _centroids(fine_centroids, _COARSE), n_clusters
    )
    approx_clusters = _run_kmeans(
        fine_centroids, initial_centres, seeds, 0.9 * tolerance_km
    )
    clusters = _run_kmeans(pickups, approx_clusters.centres, seeds, tolerance_km)
    rows = zip(
        range(1, len(seeds) + 1),
        *clusters.centres.T,
        clusters.pickups,
        clusters.mean_km,
    )
    return create_local_df(rides.sparkSession, rows, _SCHEMA)


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("pickups")) / F.sum("pickups")


def _centroids(points: DataFrame, side: int) -> DataFrame:
    return points.groupBy(*cell_columns("pickup", "square", side)).agg(
        *(_weighted_mean(col(name)).alias(name) for name in _LOCATION_COLUMNS),
        F.sum("pickups").alias("pickups"),
    )


def _initialize_centres(
    centroids: DataFrame, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return seeds at the busiest cells' centres and their k-means result on the coarse grid."""
    squares = centroids.toArrow().to_pandas()
    cells = [
        squares[name] // (CELL_MICRODEGREES // _COARSE)
        for name in ("square_x", "square_y")
    ]
    pickups_by_cell = squares.groupby(cells)["pickups"].sum()
    top_cells = pickups_by_cell.sort_values(ascending=False, kind="stable").index[
        :n_clusters
    ]
    seeds = (np.array(top_cells.tolist()) + 0.5) * CELL_MICRODEGREES / 1e6

    points = squares[_LOCATION_COLUMNS].to_numpy() * KM_PER_DEGREE
    weights, centres = squares["pickups"].to_numpy(float), seeds * KM_PER_DEGREE
    for _ in range(_MAX_STEPS):
        labels = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        counts = np.bincount(labels, weights, len(centres))[:, None]
        sums = np.transpose(
            [np.bincount(labels, weights * km, len(centres)) for km in points.T]
        )
        centres, previous = (
            np.where(counts > 0, sums / np.maximum(counts, 1), centres),
            centres,
        )
        if np.array_equal(centres, previous):
            break
    return seeds, centres / KM_PER_DEGREE


def _run_kmeans(
    points: DataFrame, centres: np.ndarray, seeds: np.ndarray, tolerance_km: float
) -> _Clusters:
    """Run Lloyd's algorithm, one pass per iteration, until it converges with no empty clusters."""
    for _ in range(_MAX_STEPS):
        clusters = _assign_clusters(points, centres[np.lexsort(centres.T[::-1])], seeds)
        if clusters.gain < -1e-9:
            centres = seeds
        elif not clusters.pickups.all():
            centres = clusters.centres.copy()
            centres[clusters.pickups.argmin()] = _find_farthest_point(
                points, clusters.centres
            )
        elif (
            np.hypot(*((clusters.means - clusters.centres) * KM_PER_DEGREE).T).max()
            > tolerance_km
        ):
            centres = clusters.means
        else:
            return clusters
    raise ArithmeticError(f"the centres were still moving after {_MAX_STEPS} passes")


def _squared_distances_km(centres: np.ndarray) -> Column:
    """Return an array column of the point's squared distance to each centre."""
    x_km, y_km = (
        f"{name} * {scale}D" for name, scale in zip(_LOCATION_COLUMNS, KM_PER_DEGREE)
    )
    distance_exprs = (
        f"pow({x_km} - ({x}D), 2) + pow({y_km} - ({y}D), 2)"
        for x, y in (centres * KM_PER_DEGREE).tolist()
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _assign_clusters(
    points: DataFrame, centres: np.ndarray, seeds: np.ndarray
) -> _Clusters:
    summary = (
        points.withColumn("squares", _squared_distances_km(centres))
        .withColumn("least", array_min("squares"))
        .groupBy(array_position("squares", col("least")) - 1)
        .agg(
            F.sum("pickups"),
            *(_weighted_mean(col(name)) for name in _LOCATION_COLUMNS),
            _weighted_mean(sqrt("least")),
            F.sum(
                (array_min(_squared_distances_km(seeds)) - col("least"))
                * col("pickups")
            ),
        )
    )
    stats = np.zeros((len(centres), 5))
    for cluster_idx, *values in summary.collect():
        stats[cluster_idx] = values
    pickups = stats[:, 0]
    means = stats[:, 1:3]
    mean_km = stats[:, 3]
    gains = stats[:, 4]
    return _Clusters(centres, pickups.astype(int), means, mean_km, gains.sum())


def _find_farthest_point(points: DataFrame, centres: np.ndarray) -> tuple[float, float]:
    """Return the point farthest from its nearest centre, used to reseed an empty cluster."""
    sq_dist = array_min(_squared_distances_km(centres))
    return tuple(
        points.select(*_LOCATION_COLUMNS)
        .orderBy(sq_dist.desc(), *_LOCATION_COLUMNS)
        .first()
    )
