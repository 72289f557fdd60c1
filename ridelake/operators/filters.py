"""Filter rides by date and location, and add processing dates. Supports batch and streaming."""

import re
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    lit,
    month,
    shiftrightunsigned,
    xxhash64,
    year,
)

from ridelake.functions.geo import ENDPOINTS, Box, endpoint_coordinates
from ridelake.functions.times import pickup_time, ride_date, utc_date
from ridelake.functions.values import has_text, null_as_false
from ridelake.relational import with_columns_no_pushdown
from ridelake.schema import PROCESS_DAY

SIDES = ("pickup", "dropoff", "either", "both")
DATE_MODES = ("calendar", "lexical")

DateMode = Literal["calendar", "lexical"]


def parse_date(value: str | date) -> date:
    """Parse a strict ``yyyy-MM-dd`` string or raise ``ValueError``. Dates pass through as is."""
    if isinstance(value, date):
        return value
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value or ""):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {value!r}")
    return date.fromisoformat(value)


def parse_date_range(start: str | date, end: str | date) -> tuple[date, date]:
    """Parse a date range, raising ``ValueError`` for invalid dates or a start after the end."""
    start_date = parse_date(start)
    end_date = parse_date(end)
    _validate_range(start_date, end_date)
    return start_date, end_date


def filter_with_ride_date(rides: DataFrame) -> DataFrame:
    """Add ``ride_date`` and drop rows where it is null."""
    return with_columns_no_pushdown(rides, ride_date=ride_date()).filter(
        isnotnull("ride_date")
    )


def filter_with_pickup_time(rides: DataFrame) -> DataFrame:
    """Add ``pickup_time`` and drop rows where it is null."""
    return with_columns_no_pushdown(rides, pickup_time=pickup_time()).filter(
        isnotnull("pickup_time")
    )


def date_range_filter(
    rides: DataFrame,
    start: str | date,
    end: str | date,
    mode: DateMode = "calendar",
    column: str = "pickup_datetime",
) -> DataFrame:
    """Keep rides from ``start`` to ``end``, inclusive. Rides without a timestamp are dropped.

    ``calendar`` compares ride dates and includes both days in full. ``lexical`` compares raw
    strings: bounds may include a time of day, and a date-only end excludes that day's rides.
    """
    if mode == "calendar":
        start_date, end_date = parse_date_range(start, end)
        # Apply a coarse filter on the raw string first, as it can be pushed down to the scan.
        text = col(column)
        upper_bound = str(end_date)[:-1] + chr(ord(str(end_date)[-1]) + 1)
        candidates = rides.filter(
            (text >= str(start_date)) & (text < upper_bound) | text.startswith(" ")
        )
        dated_rides = with_columns_no_pushdown(candidates, filter_day=ride_date(column))
        return dated_rides.filter(col("filter_day").between(start_date, end_date)).drop(
            "filter_day"
        )
    if mode == "lexical":
        if not start or not end:
            raise ValueError("a start and an end are both required")
        _validate_range(str(start), str(end))
        return rides.filter(col(column).between(str(start), str(end)))
    raise ValueError(f"mode must be one of {DATE_MODES}, got {mode!r}")


def bounding_box_flags(box: Box) -> dict[str, Column]:
    """Return non-null ``pickup_inside`` and ``dropoff_inside`` flags for the bounding box."""
    return {
        f"{end}_inside": null_as_false(box.holds(endpoint_coordinates(end)))
        for end in ENDPOINTS
    }


def side_conditions(pickup_inside: Column, dropoff_inside: Column) -> dict[str, Column]:
    """Map each of ``SIDES`` to its filter predicate."""
    return dict(
        zip(
            SIDES,
            (
                pickup_inside,
                dropoff_inside,
                pickup_inside | dropoff_inside,
                pickup_inside & dropoff_inside,
            ),
        )
    )


def location_filter(rides: DataFrame, box: Box, side: str = "pickup") -> DataFrame:
    """Keep rides whose pickup, dropoff, either or both lie in the box. Supports filter pushdown."""
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}, got {side!r}")
    _validate_range(box.min_longitude, box.max_longitude)
    _validate_range(box.min_latitude, box.max_latitude)
    return rides.filter(
        side_conditions(*(box.holds(endpoint_coordinates(end)) for end in ENDPOINTS))[
            side
        ]
    )


def processing_date_stamp(
    rides: DataFrame, as_of: date | Column | None = None
) -> DataFrame:
    """Add processing-date columns from ``as_of``, a date or date column (default: today in UTC)."""
    day = utc_date(current_timestamp()) if as_of is None else lit(as_of)
    return rides.withColumns(
        dict(zip(PROCESS_DAY, (year(day), month(day), F.day(day))))
    )


def sample_by_key(rides: DataFrame, fraction: float = 0.05, seed: int = 0) -> DataFrame:
    """Keep all rows for a sampled fraction of keys. Selection depends only on the key and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    uniform = shiftrightunsigned(xxhash64(lit(seed).cast("long"), "key"), 11) / 2**53
    return rides.filter(has_text("key") & (uniform < fraction))


def _validate_range(low: str | date | float, high: str | date | float) -> None:
    if not low <= high:
        raise ValueError(f"a range cannot start after its end: {low} to {high}")
