"""Geospatial expressions for bounding boxes, grid cells and distances.

The ``end`` parameter selects a ride endpoint: ``"pickup"`` or ``"dropoff"``.
"""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    concat,
    cos,
    floor,
    lit,
    radians,
    rint,
    sin,
    sqrt,
)

from ridelake.functions.values import ColumnOrName, as_column

ENDPOINTS = ("pickup", "dropoff")
EARTH_RADIUS_KM = 6371.0
CELL_MICRODEGREES = 10_000

# Kilometres per degree of longitude and latitude, for a planar approximation of the city.
KM_PER_DEGREE = (84.3, 111.2)

Point = tuple[Column, Column]


def endpoint_coordinates(end: str) -> Point:
    """Return the longitude and latitude columns of a ride endpoint."""
    return col(f"{end}_longitude"), col(f"{end}_latitude")


class Box(NamedTuple):
    """A longitude/latitude bounding box. Bounds are inclusive and may be numbers or columns."""

    min_longitude: float | Column
    max_longitude: float | Column
    min_latitude: float | Column
    max_latitude: float | Column

    @classmethod
    def of_row(cls) -> "Box":
        """Build a per-row bounding box from the columns named after this class's fields."""
        return cls(*map(col, cls._fields))

    def holds(self, point: Point) -> Column:
        """Check whether the box contains the point. Never true for a null or NaN coordinate."""
        longitude, latitude = point
        return longitude.between(
            self.min_longitude, self.max_longitude
        ) & latitude.between(self.min_latitude, self.max_latitude)


# Points outside this box are treated as invalid readings. It spans 201 x 201 cells, which bounds
# the size of any table keyed by cell, regardless of ride volume.
SERVICE_AREA = Box(-75.0, -73.0, 40.0, 42.0)


@cache
def valid_point(end: str) -> Column:
    """Check whether the ride endpoint is inside the service area."""
    return SERVICE_AREA.holds(endpoint_coordinates(end))


def is_valid_trip() -> Column:
    """Check whether both pickup and dropoff are inside the service area."""
    return valid_point("pickup") & valid_point("dropoff")


def to_microdegrees(degrees: ColumnOrName) -> Column:
    """Convert degrees to microdegrees, rounded to the nearest integer."""
    return rint(as_column(degrees) * 1e6).try_cast("int")


@cache
def cell(end: str, size: int = CELL_MICRODEGREES) -> tuple[Column, Column]:
    """Return the (x, y) grid cell of a ride endpoint.

    Using integer microdegrees assigns boundary coordinates, such as 40.62, to the correct cell.
    """
    x, y = (
        floor(to_microdegrees(degrees) / size).cast("int")
        for degrees in endpoint_coordinates(end)
    )
    return x, y


def cell_columns(
    end: str, prefix: str = "cell", size: int = CELL_MICRODEGREES
) -> list[Column]:
    """Return the endpoint's grid cell as the columns ``<prefix>_x`` and ``<prefix>_y``."""
    x, y = cell(end, size)
    return [x.alias(f"{prefix}_x"), y.alias(f"{prefix}_y")]


ROUTE_COLUMNS = ("from_x", "from_y", "to_x", "to_y")


def route_columns() -> list[Column]:
    """Return the pickup and dropoff cells, aliased as ``ROUTE_COLUMNS``."""
    return cell_columns("pickup", "from") + cell_columns("dropoff", "to")


def cell_label(x: Column, y: Column) -> Column:
    """Format a cell as ``x_y``, a key that is stable across runs."""
    return concat(x.cast("string"), lit("_"), y.cast("string"))


def cell_center(index: Column, size: int = CELL_MICRODEGREES) -> Column:
    """Return the center coordinate, in degrees, for a cell's x or y index."""
    return (index + 0.5) * size / 1e6


def great_circle_km(origin: Point, destination: Point) -> Column:
    """Return the haversine distance between two points, in kilometres."""
    sin_half_dlon = sin(radians(destination[0] - origin[0]) / 2)
    sin_half_dlat = sin(radians(destination[1] - origin[1]) / 2)
    cos_product = cos(radians(origin[1])) * cos(radians(destination[1]))
    return (
        2
        * EARTH_RADIUS_KM
        * asin(sqrt(sin_half_dlat**2 + cos_product * sin_half_dlon**2))
    )


@cache
def trip_km() -> Column:
    """Return the great-circle distance from pickup to dropoff, in kilometres."""
    return great_circle_km(
        endpoint_coordinates("pickup"), endpoint_coordinates("dropoff")
    )
