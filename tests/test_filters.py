from datetime import UTC, datetime

import pytest

from ridelake.functions.geo import Box
from ridelake.functions.times import process_date
from ridelake.operators.filters import (
    date_range_filter,
    location_filter,
    processing_date_stamp,
)
from tests.building import ride, make_silver_df
from tests.comparing import column_values

BOX = Box(-73.985, -73.965, 40.755, 40.775)


@pytest.mark.parametrize(
    ("mode", "kept"),
    [("calendar", ["first", "last", "padded"]), ("lexical", ["first", "impossible"])],
)
def test_only_calendar_mode_includes_end_date(spark, mode, kept):
    pickup_times = {
        "before": "2023-12-31 23:59:59 UTC",
        "first": "2024-01-01 00:00:00 UTC",
        "padded": " 2024-01-15 00:00:00 UTC",
        "impossible": "2024-02-31 00:00:00 UTC",
        "last": "2024-03-31 23:59:59 UTC",
        "untimed": None,
    }
    rides_df = make_silver_df(spark, [ride(*item) for item in pickup_times.items()])
    assert (
        column_values(
            date_range_filter(rides_df, "2024-01-01", "2024-03-31", mode), "key"
        )
        == kept
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ("2024-02-01", "2024-01-01", "calendar"),
        ("2024-02-01", "2024-01-01", "lexical"),
        ("2024-02-30", "2024-03-01", "calendar"),
        ("20240101", "2024-03-01", "calendar"),
        (None, "2024-03-01", "lexical"),
        ("2024-01-01", "2024-03-01", "lunar"),
    ],
)
def test_date_range_filter_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        date_range_filter(make_silver_df(spark, [ride()]), *arguments)


@pytest.mark.parametrize(
    ("side", "kept"),
    [
        ("pickup", ["leaves", "within"]),
        ("dropoff", ["enters", "within"]),
        ("either", ["enters", "leaves", "within"]),
        ("both", ["within"]),
    ],
)
def test_location_filter_bounds_are_inclusive(spark, side, kept):
    rides = [
        ride("within"),
        ride("leaves", dropoff_latitude=None),
        ride("enters", pickup_longitude=float("nan")),
        ride("outside", pickup_latitude=40.754999, dropoff_latitude=40.775001),
    ]
    assert (
        column_values(location_filter(make_silver_df(spark, rides), BOX, side), "key")
        == kept
    )


@pytest.mark.parametrize(
    ("box", "side"), [(BOX, "middle"), (Box(1, 0, 0, 1), "pickup")]
)
def test_location_filter_rejects_invalid_box_or_side(spark, box, side):
    with pytest.raises(ValueError):
        location_filter(make_silver_df(spark, [ride()]), box, side)


def test_processing_date_defaults_to_current_utc_date(spark):
    date_before = datetime.now(UTC).date()
    processing_date = (
        processing_date_stamp(spark.range(1)).select(process_date()).first()[0]
    )
    assert date_before <= processing_date <= datetime.now(UTC).date()
