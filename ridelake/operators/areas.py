"""Spatial joins between rides and the bounding boxes of named areas and consumer filters."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    sequence,
    when,
)

from ridelake.functions.geo import ENDPOINTS, SERVICE_AREA, Box, endpoint_coordinates
from ridelake.functions.measures import money_mean, money_sum
from ridelake.functions.times import parse_strict_date
from ridelake.functions.values import null_as_false
from ridelake.operators.filters import SIDES, filter_with_ride_date, side_conditions
from ridelake.relational import broadcast_if_small

_TILES_PER_SIDE = 64


def join_boxes(
    rides: DataFrame, boxes: DataFrame, endpoints: Sequence[str] = ENDPOINTS
) -> DataFrame:
    """Return one row per ride and bounding box that contains any of its ``endpoints``.

    Adds an ``<end>_inside`` flag per endpoint. A box with null bounds matches every ride. Boxes are
    indexed by the grid tiles they cover, so this is an equi-join that compares each ride only with
    nearby boxes. ``rides`` may be a streaming DataFrame.
    """
    (west, south), (east, north) = _tile("min"), _tile("max", missing=_TILES_PER_SIDE)
    box_tiles = (
        boxes.withColumn("tile_x", explode(sequence(west, east)))
        .withColumn("tile_y", explode(sequence(south, north)))
        .select(
            *boxes.columns, _tile_number(col("tile_x"), col("tile_y")).alias("tile")
        )
    )
    tiles = {f"{end}_tile": _tile_number(*_tile(end)) for end in endpoints}
    flags = {f"{end}_inside": _is_in_row_box(end) for end in endpoints}
    # Both endpoints may join to the same box. Deduplicate by keeping the first one inside it.
    matching_tile = coalesce(
        *(when(col(flag), col(tile)) for flag, tile in zip(flags, tiles))
    )
    return (
        rides.withColumns(tiles)
        .withColumn("tile", explode(array_distinct(array(*tiles))))
        .join(broadcast_if_small(box_tiles, row_bytes=128), "tile")
        .withColumns(flags)
        .filter(col("tile") == matching_tile)
        .drop("tile", *tiles)
    )


def area_revenue(rides: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate pickups, dropoffs, internal rides and pickup revenue per area, even if empty."""
    pickup = col("pickup_inside")
    dropoff = col("dropoff_inside")
    pickup_fare = when(pickup, col("fare_amount"))
    count_conditions = {
        "pickups": pickup,
        "dropoffs": dropoff,
        "internal_rides": pickup & dropoff,
    }
    area_metrics = (
        join_boxes(rides, areas.select("area_id", *Box._fields))
        .groupBy("area_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            money_sum(pickup_fare).alias("total_revenue"),
            money_mean(pickup_fare).alias("avg_ticket"),
        )
    )
    area_names = areas.select("area_id", "area_name")
    return area_names.join(area_metrics, "area_id", "left").fillna(
        0, list(count_conditions)
    )


def validate_filters(filters: DataFrame, areas: DataFrame) -> DataFrame:
    """Parse raw consumer filters into typed columns and flag the valid ones as ``accepted``."""
    start = parse_strict_date("start_date")
    end = parse_strict_date("end_date")
    side = coalesce(lower("ride_side"), lit("pickup"))
    is_valid_area = isnull("area_id") | isnotnull("min_longitude")
    return filters.join(areas, "area_id", "left").select(
        "filter_id",
        null_as_false((start <= end) & is_valid_area & side.isin(*SIDES)).alias(
            "accepted"
        ),
        start.alias("first_date"),
        end.alias("last_date"),
        side.alias("side"),
        *Box._fields,
    )


def route_rides(rides: DataFrame, validated_filters: DataFrame) -> DataFrame:
    """Return one row per ride and matching accepted filter, tagged with its ``filter_id``."""
    matches = lit(False)
    for side, condition in side_conditions(
        col("pickup_inside"), col("dropoff_inside")
    ).items():
        matches |= (col("side") == side) & condition
    return (
        join_boxes(filter_with_ride_date(rides), validated_filters.filter("accepted"))
        .filter(col("ride_date").between(col("first_date"), col("last_date")) & matches)
        .select(*rides.columns, "filter_id")
    )


@cache
def _is_in_row_box(end: str) -> Column:
    return isnull("min_longitude") | null_as_false(
        Box.of_row().holds(endpoint_coordinates(end))
    )


@cache
def _tile(place: str, missing: int = 0) -> tuple[Column, Column]:
    """Return the tile indices of a ride endpoint, or of a box's ``min`` or ``max`` corner.

    Coordinates outside the service area are clamped to the edge tiles.
    """

    def to_tile_index(degrees: Column, low: float, high: float) -> Column:
        position = coalesce(
            (degrees - low) / (high - low) * _TILES_PER_SIDE, lit(missing)
        )
        return least(greatest(position, lit(0)), lit(_TILES_PER_SIDE)).cast("int")

    longitude, latitude = endpoint_coordinates(place)
    return (
        to_tile_index(
            longitude, SERVICE_AREA.min_longitude, SERVICE_AREA.max_longitude
        ),
        to_tile_index(latitude, SERVICE_AREA.min_latitude, SERVICE_AREA.max_latitude),
    )


def _tile_number(x: Column, y: Column) -> Column:
    return x * (_TILES_PER_SIDE + 1) + y
