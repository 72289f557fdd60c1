"""Identify rides that could have been shared with another ride.

Each ride is a point on five axes (pickup time and two coordinates per endpoint), scaled so that
sharing partners differ by less than one unit on each axis. Only the existence of a partner is
checked, so pairs are never materialized and the search stays exact and roughly linear at any
density:

* Points are bucketed into grid blocks. In a sparse block, every point is a candidate for each ride
  in range of that block.
* In a dense block, points are deduplicated and grouped into buckets (``pocket``) small enough that
  any two points are within the thresholds. If a bucket has multiple keys, as is typical in dense
  blocks, an aggregation marks all of its rides as matched.
* The remaining rides probe dense blocks on a much finer grid (``patch``), skipping candidates with
  their own key when it is the block's hot key.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from ridelake.functions.geo import (
    EARTH_RADIUS_KM,
    SERVICE_AREA,
    great_circle_km,
    endpoint_coordinates,
    is_valid_trip,
)
from ridelake.functions.times import utc_date
from ridelake.functions.values import has_text
from ridelake.operators.filters import filter_with_pickup_time
from ridelake.relational import broadcast_if_small
from ridelake.schema import COORDINATES
from ridelake.sources.scratch import materialize

_AXES = ("second", *COORDINATES)
# Grid cell sizes in scaled units. The diagonal of a _POCKET cell stays within the distance
# threshold at every latitude of the service area.
_BLOCK, _PATCH, _POCKET = 8, 2, 2 / 3
_ROUNDING_MARGIN = 1.001


@dataclass(frozen=True)
class SharingThresholds:
    """Maximum time and distance between two rides that can share a taxi."""

    seconds: int = 600
    pickup_km: float = 0.5
    dropoff_km: float = 1.0

    def units(self) -> dict[str, float]:
        """Return each axis's unit: the maximum difference between partners plus a small margin."""
        lat_deg_per_km = math.degrees(1 / EARTH_RADIUS_KM)
        lon_deg_per_km = lat_deg_per_km / math.cos(
            math.radians(SERVICE_AREA.max_latitude)
        )
        spans = [
            km * scale
            for km in (self.pickup_km, self.dropoff_km)
            for scale in (lon_deg_per_km, lat_deg_per_km)
        ]
        return {
            axis: span * _ROUNDING_MARGIN
            for axis, span in zip(_AXES, [self.seconds, *spans])
        }

    def grid(self, cell_size: float, offset: int = 0) -> list[Column]:
        """Return the ride's grid index on each axis after shifting it by ``offset`` units."""
        return [
            floor((col(axis) / unit + offset) / cell_size)
            for axis, unit in self.units().items()
        ]


def shareable_rides(
    rides: DataFrame,
    thresholds: SharingThresholds = SharingThresholds(),
    crowd: int = 1000,
) -> DataFrame:
    """Count total and shareable rides per pickup date.

    A ride is shareable if a ride with a different key is within ``thresholds``. Blocks with more
    than ``crowd`` rides are treated as dense and get skew handling. This setting affects
    performance only, never the result.
    """
    points, _ = materialize(
        filter_with_pickup_time(rides.filter(has_text("key") & is_valid_trip()))
        .select("key", unix_seconds("pickup_time").alias("second"), *COORDINATES)
        .withColumn("ride", monotonically_increasing_id()),
        "share-points",
    )
    points = points.withColumns(
        {"block": xxhash64(*thresholds.grid(_BLOCK)), "copies": lit(1)}
    )
    dense_blocks, dense_block_count = materialize(
        points.groupBy("block").count().filter(col("count") > crowd).select("block"),
        "crowds",
    )
    if dense_block_count:
        dense_blocks = broadcast_if_small(dense_blocks, dense_block_count, row_bytes=16)
        matched = _find_partners_with_skew(points, dense_blocks, thresholds, crowd)
    else:
        matched = _filter_with_partner(
            _explode_neighbour_blocks(points, thresholds), points, "block", thresholds
        )

    pickup_date = utc_date(timestamp_seconds("second")).alias("pickup_date")
    total_counts = points.groupBy(pickup_date).agg(count("*").alias("rides"))
    shareable_counts = (
        matched.distinct()
        .groupBy(pickup_date)
        .agg(F.sum("copies").alias("shareable_rides"))
    )
    return total_counts.join(shareable_counts, "pickup_date", "left").fillna(
        0, ["shareable_rides"]
    )


def _find_partners_with_skew(
    points: DataFrame,
    dense_blocks: DataFrame,
    thresholds: SharingThresholds,
    crowd: int,
) -> DataFrame:
    sparse_points = points.join(dense_blocks, "block", "left_anti")
    dense_points, _ = materialize(
        points.join(dense_blocks, "block", "left_semi")
        .groupBy("block", "key", *_AXES)
        .agg(F.min("ride").alias("ride"), count("*").alias("copies")),
        "crowded-points",
    )
    matched, unresolved = _split_multi_key_buckets(dense_points, thresholds)
    probes = _explode_neighbour_blocks(
        sparse_points.unionByName(unresolved), thresholds
    )
    return (
        matched.select("ride", "second", "copies")
        .union(
            _filter_with_partner(
                probes.join(dense_blocks, "block", "left_anti"),
                sparse_points,
                "block",
                thresholds,
            )
        )
        .union(
            _search_dense_blocks(
                probes.join(dense_blocks, "block", "left_semi"),
                dense_points,
                thresholds,
                crowd,
            )
        )
    )


def _split_multi_key_buckets(
    dense_points: DataFrame, thresholds: SharingThresholds
) -> tuple[DataFrame, DataFrame]:
    """Split points into those in buckets with multiple distinct keys and the rest."""
    bucketed = dense_points.withColumn("pocket", array(*thresholds.grid(_POCKET)))
    multi_key_buckets, bucket_count = materialize(
        bucketed.groupBy("pocket")
        .agg((F.min(xxhash64("key")) != F.max(xxhash64("key"))).alias("mixed"))
        .filter("mixed"),
        "mixed-pockets",
    )
    multi_key_buckets = broadcast_if_small(
        multi_key_buckets, bucket_count, row_bytes=128
    )
    return (
        bucketed.join(multi_key_buckets, "pocket", "left_semi").drop("pocket"),
        bucketed.join(multi_key_buckets, "pocket", "left_anti").drop("pocket"),
    )


def _search_dense_blocks(
    probes: DataFrame,
    dense_points: DataFrame,
    thresholds: SharingThresholds,
    crowd: int,
) -> DataFrame:
    """Search dense blocks on a finer grid, with separate join keys for each block's hot key."""
    hot_keys, hot_key_count = materialize(
        dense_points.groupBy("block", "key")
        .count()
        .filter(col("count") > crowd)
        .groupBy("block")
        .agg(max_by("key", "count").alias("main_key")),
        "main-keys",
    )
    hot_keys = broadcast_if_small(hot_keys, hot_key_count, row_bytes=256)
    is_hot_key = col("key").eqNullSafe(col("main_key"))
    candidates = dense_points.join(hot_keys, "block", "left").withColumn(
        "patch", xxhash64(*thresholds.grid(_PATCH), is_hot_key)
    )

    probes = probes.join(hot_keys, "block", "left")
    cells_per_axis = _BLOCK // _PATCH
    for axis, low, high in zip(
        _AXES, thresholds.grid(_PATCH, -1), thresholds.grid(_PATCH, +1)
    ):
        first_index = col(f"{axis}_index") * cells_per_axis
        cell_indices = sequence(
            greatest(low, first_index), least(high, first_index + cells_per_axis - 1)
        )
        probes = probes.withColumn(f"{axis}_index", explode(cell_indices))
    skip_hot_key = isnull("main_key") | is_hot_key
    hot_key_flags = when(skip_hot_key, lit([False])).otherwise(lit([False, True]))
    probes = probes.withColumn("lane", explode(hot_key_flags)).withColumn(
        "patch", xxhash64(*(f"{axis}_index" for axis in _AXES), "lane")
    )
    return _filter_with_partner(probes, candidates, "patch", thresholds)


def _explode_neighbour_blocks(
    points: DataFrame, thresholds: SharingThresholds
) -> DataFrame:
    """Explode points to one row per ``block`` that could hold a partner (about three per point)."""
    for axis, low, high in zip(
        _AXES, thresholds.grid(_BLOCK, -1), thresholds.grid(_BLOCK, +1)
    ):
        points = points.withColumn(f"{axis}_index", explode(sequence(low, high)))
    return points.withColumn("block", xxhash64(*(f"{axis}_index" for axis in _AXES)))


def _filter_with_partner(
    probes: DataFrame, points: DataFrame, join_key: str, thresholds: SharingThresholds
) -> DataFrame:
    """Semi-join on ``join_key`` to keep probes with a partner, testing cheap predicates first."""
    candidates = points.select(
        *(col(name).alias(f"other_{name}") for name in (join_key, "key", *_AXES))
    )
    condition = col(join_key) == col(f"other_{join_key}")
    condition &= F.abs(col("second") - col("other_second")) <= thresholds.seconds
    for axis in COORDINATES:
        condition &= F.abs(col(axis) - col(f"other_{axis}")) <= thresholds.units()[axis]
    condition &= col("key") != col("other_key")
    condition &= (
        great_circle_km(
            endpoint_coordinates("pickup"), endpoint_coordinates("other_pickup")
        )
        <= thresholds.pickup_km
    )
    condition &= (
        great_circle_km(
            endpoint_coordinates("dropoff"), endpoint_coordinates("other_dropoff")
        )
        <= thresholds.dropoff_km
    )
    return probes.join(candidates, condition, "left_semi").select(
        "ride", "second", "copies"
    )
