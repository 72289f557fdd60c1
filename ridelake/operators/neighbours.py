"""Impute missing fares with an exact k-nearest-neighbour search.

The distance between trips is the Manhattan distance over their four coordinates, in microdegrees.
Searching the full radius at once would join a trip in the city centre to a fixed fraction of all
rides. The search therefore starts with a small radius and expands only for trips that still have
too few neighbours. Once a radius contains enough, no trip outside it can be nearer.
"""

import math
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    try_divide,
    xxhash64,
    zeroifnull,
)

from ridelake.functions.geo import to_microdegrees, is_valid_trip
from ridelake.functions.values import finite_or_null
from ridelake.operators.quality import is_plausible_fare
from ridelake.relational import broadcast_if_small
from ridelake.schema import COORDINATES
from ridelake.sources.lake import read_parquet
from ridelake.sources.scratch import materialize

_RADIUS_GROWTH_FACTOR = 2.5
# Maximum number of grid cells a search can overlap when the cell size equals its radius.
_NEIGHBOUR_CELL_COUNT = 3 ** len(COORDINATES)


def similar_ride_fares(
    rides: DataFrame, k: int = 5, max_distance: int = 50_000
) -> DataFrame:
    """Estimate each missing fare as the mean fare of the ``k`` nearest trips.

    Only trips within ``max_distance`` that have a plausible fare are used as donors. Ties with
    the k-th neighbour are included.
    """
    trips = rides.filter(is_valid_trip()).withColumns(
        {c: to_microdegrees(c) for c in COORDINATES}
    )
    unpriced, _ = materialize(
        trips.filter(finite_or_null("fare_amount").isNull()).select(
            "key", "pickup_datetime", *COORDINATES
        ),
        "unpriced",
    )
    donors, donor_count = materialize(
        trips.filter(is_plausible_fare())
        .groupBy(*COORDINATES)
        .agg(F.count("*").alias("neighbours"), F.sum("fare_amount").alias("fares")),
        "donors",
    )
    targets, target_count = materialize(
        unpriced.select(*COORDINATES).distinct(), "targets"
    )

    results = []
    pending = targets
    pending_count = target_count
    for radius in _choose_search_radii(
        targets, target_count, donors, donor_count, max_distance
    ):
        nearest = _aggregate_nearest_fares(pending, pending_count, donors, radius, k)
        observation = Observation()
        is_resolved = (col("neighbours") >= k) | lit(radius == max_distance)
        matches, _ = materialize(
            nearest.observe(observation, count_if(~is_resolved).alias("pending")),
            "near",
        )
        results.append(matches.filter(is_resolved))
        pending = matches.filter(~is_resolved).select(*COORDINATES)
        pending_count = observation.get["pending"]
        if not pending_count:
            break

    neighbour_totals = broadcast_if_small(
        reduce(DataFrame.union, results), target_count
    )
    return unpriced.join(neighbour_totals, list(COORDINATES)).select(
        "key",
        "pickup_datetime",
        "neighbours",
        try_divide("fares", "neighbours").alias("estimated_fare"),
    )


def _aggregate_nearest_fares(
    targets: DataFrame, target_count: int, donors: DataFrame, radius: int, k: int
) -> DataFrame:
    """Return the count and total fare of each target's nearest donors within the radius."""
    indexed_donors = donors.select(
        _grid_cell(lit(radius)).alias("cell"),
        *(col(name).alias(f"donor_{name}") for name in COORDINATES),
        "neighbours",
        "fares",
    )
    probes = broadcast_if_small(
        _explode_neighbour_cells(targets, radius),
        target_count * _NEIGHBOUR_CELL_COUNT,
        row_bytes=32,
    )
    distance = sum(F.abs(col(name) - col(f"donor_{name}")) for name in COORDINATES)
    candidates = (
        indexed_donors.join(probes, "cell")
        .select(*COORDINATES, distance.alias("gap"), "neighbours", "fares")
        .filter(col("gap") <= radius)
    )
    sums = [
        zeroifnull(F.sum("neighbours")).alias("neighbours"),
        F.sum("fares").alias("fares"),
    ]
    running_count = F.sum("neighbours").over(
        Window.partitionBy(*COORDINATES).orderBy("gap")
    )
    # Pre-aggregate by distance so the radius bounds each window's size, regardless of donor count.
    return (
        candidates.unionByName(targets, allowMissingColumns=True)
        .groupBy(*COORDINATES, "gap")
        .agg(*sums)
        .withColumn("nearer", running_count - col("neighbours"))
        .filter(col("nearer") < k)
        .groupBy(*COORDINATES)
        .agg(*sums)
    )


def _grid_cell(cell_size: Column) -> Column:
    return xxhash64(*(floor(col(name) / cell_size) for name in COORDINATES))


def _explode_neighbour_cells(targets: DataFrame, radius: int) -> DataFrame:
    """Explode each target into one row per grid cell that overlaps its search radius."""
    min_distance = lit(0)
    for name in COORDINATES:
        value, index = col(name), col(f"{name}_index")
        centre_index = floor(value / radius)
        min_distance += greatest(
            index * radius - value, value + 1 - (index + 1) * radius, lit(0)
        )
        targets = targets.withColumn(
            f"{name}_index", explode(sequence(centre_index - 1, centre_index + 1))
        )
        targets = targets.filter(min_distance <= radius)
    cell = xxhash64(*(f"{name}_index" for name in COORDINATES))
    return targets.select(*COORDINATES, cell.alias("cell"))


def _choose_search_radii(
    targets: DataFrame,
    target_count: int,
    donors: DataFrame,
    donor_count: int,
    max_distance: int,
) -> list[int]:
    """Return increasing radii, starting at the largest whose join is about the size of its inputs.

    Join sizes are estimated from samples, which affects the starting radius but not the result.
    """
    radii = [max_distance]
    while radii[0] >= _RADIUS_GROWTH_FACTOR:
        radii.insert(0, int(radii[0] / _RADIUS_GROWTH_FACTOR))

    def sample_points(points: DataFrame, count: int, name: str) -> DataFrame:
        fraction = min(1.0, 0.001 + 10_000 / max(count, 1))
        # Grouping hash-partitioned the points across files, so a few files are representative.
        files = sorted(map(unquote, points.inputFiles()))
        num_files = max(1, math.ceil(fraction * len(files)))
        subset = read_parquet(points.sparkSession, files[:num_files], points.schema)
        sample = subset.sample(fraction * len(files) / num_files, seed=0)
        return sample.select(*COORDINATES, lit(1.0).alias(name))

    same_cell_pairs = F.sum(col("targets") * col("donors"))
    selectivity = try_divide(same_cell_pairs, F.sum("targets") * F.sum("donors"))
    join_sizes = (
        sample_points(targets, target_count, "targets")
        .unionByName(
            sample_points(donors, donor_count, "donors"), allowMissingColumns=True
        )
        .withColumn("radius", explode(lit(radii)))
        .groupBy("radius", _grid_cell(col("radius")))
        .agg(F.sum("targets").alias("targets"), F.sum("donors").alias("donors"))
        .groupBy("radius")
        .agg(zeroifnull(selectivity * target_count * donor_count).alias("pairs"))
    )
    max_pairs = 500_000 + donor_count + 16 * target_count
    start_radius = max(
        (row.radius for row in join_sizes.collect() if row.pairs <= max_pairs),
        default=0,
    )
    return [radius for radius in radii if radius >= start_radius]
