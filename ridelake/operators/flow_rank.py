"""Weighted PageRank over ride flows between grid cells.

Rides are aggregated to one row per route, and each iteration is one aggregation over the routes.
The service area has at most 201 x 201 cells, which bounds the score vector that is sent to the
executors and collected on the driver in each iteration.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, get, lit, split

from ridelake.functions.geo import route_columns, is_valid_trip
from ridelake.relational import cached
from ridelake.sources.scratch import materialize

_HISTORY_SIZE = 30


def cell_flow_rank(
    rides: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute departures, arrivals and the PageRank score for each cell.

    With probability ``damping``, the random walk follows one of the cell's departing rides.
    Otherwise, and always from a cell without departures, it teleports to a uniformly random cell.
    The L1 error of the scores is at most ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie strictly between 0 and 1, got {damping}")
    spark = rides.sparkSession
    routes, route_count = materialize(
        rides.filter(is_valid_trip())
        .groupBy(*route_columns())
        .agg(count("*").alias("rides")),
        "routes",
    )
    if not route_count:
        return _traffic_by_cell(routes).withColumn("score", lit(0.0))
    cells = _traffic_by_cell(routes).toArrow()
    indexed_cells = spark.createDataFrame(
        cells.append_column("number", [np.arange(len(cells))])
    )
    departures = np.maximum(cells["departures"].to_numpy(), 1)

    with cached(_index_routes(routes, indexed_cells)) as edges:

        def update_scores(scores: np.ndarray) -> np.ndarray:
            damped_inflow = damping * _compute_inflow(edges, scores / departures)
            return damped_inflow + (1 - damped_inflow.sum()) / len(cells)

        scores = _solve_fixed_point(
            update_scores, np.full(len(cells), 1 / len(cells)), damping, tolerance
        )
    return spark.createDataFrame(cells.append_column("score", [scores]))


def _traffic_by_cell(routes: DataFrame) -> DataFrame:
    outbound = routes.select("from_x", "from_y", "rides", lit(0))
    inbound = routes.select("to_x", "to_y", lit(0), "rides")
    return (
        outbound.union(inbound)
        .toDF("cell_x", "cell_y", "departures", "arrivals")
        .groupBy("cell_x", "cell_y")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )


def _index_routes(routes: DataFrame, cells: DataFrame) -> DataFrame:
    for prefix, index_col in (("from", "origin"), ("to", "destination")):
        cell_lookup = cells.select("cell_x", "cell_y", "number").toDF(
            f"{prefix}_x", f"{prefix}_y", index_col
        )
        routes = routes.join(broadcast(cell_lookup), [f"{prefix}_x", f"{prefix}_y"])
    return routes.select("origin", "destination", "rides")


def _compute_inflow(edges: DataFrame, score_per_ride: np.ndarray) -> np.ndarray:
    """Sum the inflow to each cell, where every ride contributes its origin's ``score_per_ride``."""
    # Spark constant-folds the string into an array, so an iteration needs no join or new codegen.
    vector = split(lit(",".join(map(repr, score_per_ride.tolist()))), ",").cast(
        "array<double>"
    )
    contribution = get(vector, col("origin").cast("int")) * col("rides")
    inflow = (
        edges.groupBy("destination")
        .agg(F.sum(contribution).alias("received"))
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in inflow.columns), minlength=len(score_per_ride)
    )


def _solve_fixed_point(
    step: Callable[[np.ndarray], np.ndarray],
    guess: np.ndarray,
    contraction: float,
    tolerance: float,
) -> np.ndarray:
    """Find the fixed point of ``step``, a contraction mapping with factor ``contraction``.

    Plain iteration could need over a hundred passes over the routes. Anderson acceleration starts
    each step from the combination of past results that minimises the residual, and needs about 30.
    """
    results, residuals = [], []
    for _ in range(
        2 * math.ceil(math.log(tolerance * (1 - contraction) / 2, contraction))
    ):
        result = step(guess)
        residual = result - guess
        if np.abs(residual).sum() <= tolerance * (1 - contraction):
            return result
        results = [*results[-_HISTORY_SIZE:], result]
        residuals = [*residuals[-_HISTORY_SIZE:], residual]
        weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residual, rcond=1e-14)[
            0
        ]
        guess = result - weights @ np.diff(results, axis=0)
    raise ArithmeticError(f"the scores did not settle to within {tolerance}")
