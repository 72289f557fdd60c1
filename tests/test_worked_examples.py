"""Check reports against hand-calculated results for small, synthetic boundary cases."""

import math
from datetime import date, datetime, timedelta

import pytest

from ridelake.plans.catalogue import all_plans
from tests.building import (
    DAY,
    HEADER,
    NOON,
    minutes_after_noon,
    landed,
    message,
    ride,
    write_dataset,
)
from tests.comparing import assert_rows


@pytest.fixture
def answer(spark, tmp_path):
    def run_plan(plan_name: str, rides=(), **tables):
        dataset = write_dataset(
            tmp_path, silver_rides=list(map(landed, rides)), **tables
        )
        return all_plans()[plan_name](spark, dataset)

    return run_plan


def make_rides_with_fares(pickup_date: str | None, *fares: float | None) -> list[dict]:
    return [ride(when=pickup_date, fare_amount=fare) for fare in fares]


def test_publish_audit(answer):
    messages = [
        message(10, b"ab"),
        message(11, b"ab", minutes_after_noon(5)),
        message(12, b"AB"),
        message(15, b""),
        message(17, None),
        {**message(10, b"ab"), "partition_no": 1},
        {**message(3, b"abc"), "topic": "Taxi-Fares"},
    ]
    assert_rows(
        answer("publish_audit", ride_messages=messages),
        [
            ("taxi-fares", 0, 5, 10, 17, 3, 2, 1, 6, minutes_after_noon(5)),
            ("taxi-fares", 1, 1, 10, 10, 0, 0, 0, 2, NOON),
            ("Taxi-Fares", 0, 1, 3, 3, 0, 0, 0, 3, NOON),
        ],
    )


def test_profile_rides(answer):
    values = zip(
        ["", " b", "é", "é", "z", None],
        [0.0, -0.0, 6.0, math.nan, -math.inf, None],
        [3.0, *[None] * 5],
    )
    rides = [
        ride(
            key,
            None,
            fare_amount=fare,
            passenger_count=passengers,
            dropoff_latitude=math.nan,
        )
        for key, fare, passengers in values
    ]
    assert_rows(
        answer("profile_rides", rides),
        [
            ("key", 6, 1, 0, 4, None, None, None, None, "", "é"),
            ("fare_amount", 6, 1, 2, 2, 0.0, 6.0, 2.0, 12**0.5, None, None),
            ("pickup_datetime", 6, 6, 0, 0, None, None, None, None, None, None),
            (
                "pickup_longitude",
                6,
                0,
                0,
                1,
                -73.985,
                -73.985,
                -73.985,
                0.0,
                None,
                None,
            ),
            ("pickup_latitude", 6, 0, 0, 1, 40.755, 40.755, 40.755, 0.0, None, None),
            (
                "dropoff_longitude",
                6,
                0,
                0,
                1,
                -73.965,
                -73.965,
                -73.965,
                0.0,
                None,
                None,
            ),
            ("dropoff_latitude", 6, 0, 6, 0, None, None, None, None, None, None),
            ("passenger_count", 6, 5, 0, 1, 3.0, 3.0, 3.0, None, None, None),
        ],
    )


def test_delay_tradeoff(answer):
    minutes_late = [0, 15, 16, 120, 4321, -1]
    payloads = [ride(when=minutes_after_noon(-delay)) for delay in minutes_late] + [
        ride(when=None)
    ]
    assert_rows(
        answer(
            "delay_tradeoff",
            ride_messages=[message(*args) for args in enumerate(payloads)],
        ),
        [
            (15, 2, 3, 0.6, 30.0),
            *[(minutes, 3, 2, 0.4, 20.0) for minutes in (30, 60)],
            *[(minutes, 4, 1, 0.2, 10.0) for minutes in (120, 360, 1440, 4320)],
        ],
    )


def test_landing_completeness(answer):
    rides = (
        make_rides_with_fares("2025-02-04", 1)
        + make_rides_with_fares("2025-02-03", 2)
        + make_rides_with_fares("2025-02-02", None)
    )
    assert_rows(
        answer(
            "landing_completeness",
            rides
            + make_rides_with_fares("2025-01-03", 4)
            + make_rides_with_fares(None, 8),
        ),
        [(0, 2, 3.0, 0.5), (1, 1, None, 0.75), (31, 1, 4.0, 1.0)],
    )


def test_standardise_rides(answer):
    rides = [
        ride(
            " A ",
            " 2024-03-01T23:30:00-05:00",
            pickup_longitude=42.0,
            pickup_latitude=-75.0,
        ),
        ride("  ", "03/01/2024 08:00:00", fare_amount=math.inf, passenger_count=1.5),
        ride(
            "c",
            "2023-02-29",
            dropoff_latitude=42.01,
            fare_amount=-1.0,
            passenger_count=6.0,
        ),
    ]
    assert_rows(
        answer("standardise_rides", rides),
        [
            (
                "A",
                datetime(2024, 3, 2, 4, 30),
                10.0,
                -75.0,
                42.0,
                -73.965,
                40.775,
                1,
                True,
            ),
            (
                None,
                datetime(2024, 3, 1, 8),
                None,
                -73.985,
                40.755,
                -73.965,
                40.775,
                None,
                False,
            ),
            ("c", None, -1.0, -73.985, 40.755, None, None, 6, False),
        ],
    )


def test_coverage_gaps(answer):
    just_over_threshold = minutes_after_noon(240) + timedelta(seconds=1)
    pickup_times = [
        NOON,
        NOON,
        minutes_after_noon(120),
        just_over_threshold,
        just_over_threshold + timedelta(days=2),
        "2025-03-11",
    ]
    assert_rows(
        answer("coverage_gaps", [ride(when=time) for time in pickup_times]),
        [
            (minutes_after_noon(120), just_over_threshold, 7201),
            (just_over_threshold, just_over_threshold + timedelta(days=2), 172_800),
        ],
    )


def test_fare_percentiles(answer):
    rides = (
        make_rides_with_fares("2024-01-31", -10, 0, 0, 30, math.nan)
        + make_rides_with_fares(" 2024-02-01", 7)
        + make_rides_with_fares(None, 1)
    )
    assert_rows(
        answer("fare_percentiles", rides),
        [("2024-01", 4, -2.5, 0.0, 7.5, 25.5, 29.1), ("2024-02", 1, *[7.0] * 5)],
    )


def test_fare_drift_by_month(answer):
    rides = (
        make_rides_with_fares("2023-12-31", 1, 2, 3, 4)
        + make_rides_with_fares("2024-01-01", 3, 9)
        + make_rides_with_fares("2024-03-01", 5)
    )
    assert_rows(
        answer(
            "fare_drift_by_month", rides + make_rides_with_fares("2024-02-01", None)
        ),
        [("2023-12", 4, 0, None), ("2024-01", 2, 4, 0.5), ("2024-03", 1, 0, None)],
    )


def test_weekly_revenue_trend(answer):
    rides = (
        make_rides_with_fares("2024-01-07", 5)
        + make_rides_with_fares("2024-12-29", 10, -2)
        + make_rides_with_fares("2024-12-30", 4)
    )
    assert_rows(
        answer(
            "weekly_revenue_trend", rides + make_rides_with_fares("2025-01-20", None)
        ),
        [
            (date(2024, 1, 1), 5.0, 0.0, 0.0, None, 1.25, 5.0),
            (date(2024, 12, 23), 8.0, 0.0, 0.0, None, 2.0, 13.0),
            (date(2024, 12, 30), 4.0, 8.0, 5.0, 0.5, 3.0, 4.0),
            (date(2025, 1, 20), 0.0, 0.0, 0.0, None, 1.0, 4.0),
        ],
    )


def test_weekly_restatements(answer):
    reported_rides = make_rides_with_fares("2025-02-10", 5, 6) + make_rides_with_fares(
        "2025-01-01", 7
    )
    new_rides = (
        make_rides_with_fares("2025-02-16", 1)
        + make_rides_with_fares("2025-02-12", 2)
        + make_rides_with_fares("2025-02-19", None)
    )
    rides = [landed(row, date(2025, 2, 16)) for row in reported_rides]
    rides += [
        landed(row, date(2025, 2, 17))
        for row in new_rides + make_rides_with_fares(None, 9)
    ]
    assert_rows(
        answer("weekly_restatements", rides),
        [("2025-07", 2, 2, 11.0, 3.0, 5), ("2025-08", 0, 1, 0.0, 0.0, -2)],
    )


def test_demand_spikes(answer):
    # Of the four preceding Mondays, only January 8 and 22 have any pickups.
    pickup_counts = {
        40.705: {"2024-01-22": 4, "2024-01-29": 7},
        40.715: {"2024-01-08": 4, "2024-01-29": 6},
        40.725: {"2024-01-29": 5, "2024-01-30": 9},
        40.735: {"2024-01-29": 4},
    }
    rides = [
        ride(when=day, pickup_latitude=latitude)
        for latitude, daily_counts in pickup_counts.items()
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    assert_rows(
        answer("demand_spikes", rides),
        [
            (-7399, 4070, date(2024, 1, 29), 7, 2.0),
            (-7399, 4072, date(2024, 1, 29), 5, 0.0),
        ],
    )


def test_double_charged_rides(answer):
    pickup_offsets = [
        ("b", 0),
        ("b", 0),
        ("a", 60),
        ("c", 61),
        ("c", 100),
        ("d", 161),
        (" ", 0),
    ]
    rides = [
        ride(key, NOON + timedelta(seconds=offset)) for key, offset in pickup_offsets
    ]
    assert_rows(
        answer("double_charged_rides", [*rides, ride("dearer", fare_amount=10.01)]),
        [("a", "b", 60), ("a", "c", 1)],
    )


def test_repeated_key_report(answer):
    later_date = DAY + timedelta(days=2)
    fares_by_key = {
        "a": [5, 7],
        "b": [math.nan] * 2,
        "c": [3, None],
        "A": [1],
        " ": [1, 1],
    }
    rides = [
        ride(key, fare_amount=fare)
        for key, fares in fares_by_key.items()
        for fare in fares
    ]
    assert_rows(
        answer(
            "repeated_key_report",
            [*rides, landed(ride("a", fare_amount=7), later_date)],
        ),
        [
            ("a", 3, 2, DAY, later_date, 12.0),
            ("b", 2, 1, DAY, DAY, None),
            ("c", 2, 2, DAY, DAY, 0.0),
        ],
    )


def test_bronze_silver_reconciliation(answer):
    files = {
        "b.csv": [HEADER, "even", "short,1", '"lost"', " ,1"],
        "a.csv": ["x", "short", "more"],
    }
    bronze_lines = [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rides = map(ride, ["even", "short", "more", "more", "Lost", "only in silver"])
    assert_rows(
        answer("bronze_silver_reconciliation", rides, bronze_lines=bronze_lines),
        [
            ("lost", 1, 0, "lost", "b.csv"),
            ("short", 2, 1, "short", "a.csv"),
            ("more", 1, 2, "multiplied", "a.csv"),
        ],
    )


def test_star_revenue_cube(answer):
    rides = [
        ride("sunday", datetime(2024, 3, 31, 23, 59, 59), fare_amount=4.005),
        ride("monday", datetime(2024, 4, 1), fare_amount=99.0),
        landed(
            ride("monday", datetime(2024, 4, 1), passenger_count=4.0),
            DAY + timedelta(days=1),
        ),
        ride("free", fare_amount=0.0),
    ]
    metrics_by_group = {
        **dict.fromkeys(
            [("2024-Q1", "weekend"), ("2024-Q1", "ALL")], (1, 4.01, 4.01, 1.0)
        ),
        **dict.fromkeys(
            [("2024-Q2", "weekday"), ("2024-Q2", "ALL")], (1, 10.0, 10.0, 4.0)
        ),
        ("ALL", "weekend"): (1, 4.01, 4.01, 1.0),
        ("ALL", "weekday"): (1, 10.0, 10.0, 4.0),
        ("ALL", "ALL"): (2, 14.01, 7.005, 2.5),
    }
    assert_rows(
        answer("star_revenue_cube", rides),
        [
            (*group, cell, *metrics)
            for group, metrics in metrics_by_group.items()
            for cell in ("-7399_4075", "ALL")
        ],
    )


def test_live_arrival_lag(answer):
    pickup_times = [
        NOON,
        minutes_after_noon(-120),
        minutes_after_noon(-120) - timedelta(seconds=3),
        minutes_after_noon(1),
        "noon",
    ]
    messages = [
        message(offset, ride(when=time)) for offset, time in enumerate(pickup_times)
    ]
    assert_rows(
        answer(
            "live_arrival_lag",
            ride_messages=[*messages, message(9, b"junk", minutes_after_noon(60))],
        ),
        [
            (NOON, 5, 1, 1, 2, 1, 4801.0, 7203.0),
            (minutes_after_noon(60), 1, 1, 0, 0, 0, None, None),
        ],
    )
