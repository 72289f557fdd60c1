"""Unit tests for column expressions. The invalid inputs are synthetic."""

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col

from ridelake.functions import geo, times
from ridelake.functions.csv_text import csv_fields
from ridelake.functions.measures import money_sum
from ridelake.functions.values import readable_number, whole_passengers
from ridelake.relational import create_local_df
from tests.building import ride, make_silver_df
from tests.comparing import assert_rows


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases: dict, data_type: str = "string") -> None:
        input_df = create_local_df(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        assert_rows(input_df.select("value", column_fn("value")), list(cases.items()))

    return assert_outputs


def test_pickup_time_requires_exact_format(check):
    cases = {
        "2024-02-29 23:59:59 UTC": datetime(2024, 2, 29, 23, 59, 59),
        "1969-12-31 00:00:01 UTC": datetime(1969, 12, 31, 0, 0, 1),
        "0001-01-02 00:00:00 UTC": datetime(1, 1, 2),
        "0000-01-01 00:00:00 UTC": None,
        "2023-02-29 10:00:00 UTC": None,
        "2024-02-29 24:00:00 UTC": None,
        "2024-02-29 10:00:00": None,
        "2024-02-29 10:00:00 UTC\n": None,
        " 2024-02-29 10:00:00 UTC": None,
        None: None,
    }
    check(times.pickup_time, cases)


def test_ride_date_requires_only_valid_date_prefix(check):
    cases = {
        "  2024-12-31T23:30:00-05:00": date(2024, 12, 31),
        "2024-12-319": date(2024, 12, 31),
        "\t2024-12-31": None,
        "2024-13-01": None,
        "2024-1-1": None,
    }
    check(times.ride_date, cases)


def test_alternate_timestamp_formats_are_parsed_to_utc(check):
    cases = {
        " 2024-01-31 08:15:00 ": datetime(2024, 1, 31, 8, 15),
        "2024-01-31T08:15:00Z": datetime(2024, 1, 31, 8, 15),
        "2024-01-31T23:15:00-05:00": datetime(2024, 2, 1, 4, 15),
        "01/31/2024 08:15:00": datetime(2024, 1, 31, 8, 15),
        "2024-01-31": datetime(2024, 1, 31),
        "31/01/2024 08:15:00": None,
        "2024-01-31T08:15:00": None,
    }
    check(times.pickup_time_in_any_form, cases)


def test_iso_and_calendar_week_keys_differ_at_year_boundary(check):
    days = [
        date(2012, 1, 1),
        date(2012, 1, 2),
        date(2012, 12, 30),
        date(2012, 12, 31),
        None,
    ]
    iso_weeks = ["2011-52", "2012-01", "2012-52", "2013-01", None]
    calendar_year_weeks = ["2012-52", "2012-1", "2012-52", "2012-1", ""]
    check(times.iso_week, dict(zip(days, iso_weeks)), "date")
    check(times.calendar_year_week, dict(zip(days, calendar_year_weeks)), "date")


def test_readable_number_parses_only_valid_numeric_strings(check):
    valid_cases = {
        " 4.5 ": 4.5,
        "-.5e1": -5.0,
        "7.": 7.0,
        "NaN": nan,
        "-Infinity": -inf,
    }
    invalid_cases = dict.fromkeys(
        ["", "12d", "inf", "nan", "0x1p3", "12,50", "1e", "\t1"]
    )
    check(readable_number, valid_cases | invalid_cases)


def test_whole_passengers_nulls_invalid_counts(check):
    invalid_cases = dict.fromkeys([0.0, 1.5, 7.0, 1e300, nan])
    check(whole_passengers, {1.0: 1, 6.0: 6} | invalid_cases, "double")


def test_csv_fields_preserves_field_text(check):
    cases = {
        "a, b ,,": ["a", " b ", "", ""],
        '"a,b","",c': ["a,b", "", "c"],
        '"say ""hi""",5" nail': ['say "hi"', '5" nail'],
    }
    check(csv_fields, cases)


def test_boundary_point_maps_to_upper_grid_cell(spark):
    rides_df = make_silver_df(
        spark, [ride(pickup_longitude=-73.975, pickup_latitude=40.62)]
    )
    assert_rows(rides_df.select(*geo.cell("pickup")), [(-7398, 4062)])


def test_one_degree_of_latitude_is_111_km(spark):
    rides_df = make_silver_df(
        spark, [ride(dropoff_longitude=-73.985, dropoff_latitude=41.755)]
    )
    assert rides_df.select(geo.trip_km()).first()[0] == pytest.approx(
        111.19493, abs=1e-5
    )


@pytest.mark.parametrize("tasks", [1, 7])
def test_money_sum_is_exact_regardless_of_partitioning(spark, tasks):
    fares_df = spark.range(30_000, numPartitions=tasks).select(
        (col("id") / 100).alias("fare")
    )
    assert fares_df.agg(money_sum("fare")).first()[0] == sum(range(30_000)) / 100


def test_money_sum_keeps_fractional_cents_and_skips_non_finite_values(spark):
    fares_df = create_local_df(
        spark, [(0.004,), (0.004,), (nan,), (inf,), (None,)], "fare double"
    )
    assert_rows(fares_df.agg(money_sum("fare")), [(0.008,)])
