"""Data quality rules and operators for validating, cleaning and standardising rides."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    nullif,
    trim,
    when,
)

from ridelake.functions.geo import (
    ENDPOINTS,
    SERVICE_AREA,
    endpoint_coordinates,
    valid_point,
)
from ridelake.functions.times import pickup_time, pickup_time_in_any_form, process_date
from ridelake.functions.values import (
    finite_or_null,
    has_text,
    null_as_false,
    whole_passengers,
)
from ridelake.relational import max_row_per_key, with_columns_no_pushdown
from ridelake.schema import COORDINATES, PROCESS_DAY

MIN_FARE, MAX_FARE = 0.01, 1000.0


def is_plausible_fare() -> Column:
    """Check whether the fare is between ``MIN_FARE`` and ``MAX_FARE``, inclusive."""
    return col("fare_amount").between(MIN_FARE, MAX_FARE)


def ride_validation_rules() -> dict[str, Column]:
    """Return each rule's violation predicate, in reporting order. Null and NaN are violations."""
    checks = {
        "missing_key": has_text("key"),
        "bad_time": pickup_time().isNotNull(),
        "bad_fare": is_plausible_fare(),
        "bad_pickup": valid_point("pickup"),
        "bad_dropoff": valid_point("dropoff"),
        "bad_passengers": whole_passengers().isNotNull(),
    }
    return {name: ~null_as_false(passed) for name, passed in checks.items()}


def validate_rides(
    rides: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add ``broken_rules`` (comma-separated names of violated rules) and ``is_valid``."""
    rules = ride_validation_rules() if rules is None else rules
    violations = concat_ws(
        ",", *(when(violated, name) for name, violated in rules.items())
    )
    validated = with_columns_no_pushdown(rides, broken_rules=violations)
    return validated.withColumn("is_valid", col("broken_rules") == "")


def quality_by_day(silver: DataFrame, max_invalid_ratio: float = 0.1) -> DataFrame:
    """Count violations of each rule per processing date and flag whether the date ``passed``."""
    rules = ride_validation_rules()
    return (
        silver.withColumns(rules)
        .groupBy(process_date().alias("process_date"))
        .agg(
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in rules),
            count_if(reduce(or_, map(col, rules))).alias("bad_rows"),
        )
        .withColumn("passed", col("bad_rows") / col("row_count") <= max_invalid_ratio)
    )


def typed_measurements() -> list[Column]:
    """Return a valid ride's decimal fare, coordinates and integer passenger count as columns."""
    return [
        col("fare_amount").cast("decimal(18,2)"),
        *map(col, COORDINATES),
        col("passenger_count").cast("int"),
    ]


def clean_rides(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split silver into typed, deduplicated valid rides and invalid rows with their violations.

    The valid row with the latest processing date is kept for each key. Ties go to the greatest
    field values, so the result does not depend on input order.
    """
    validated = validate_rides(silver)
    latest = max_row_per_key(
        validated.filter("is_valid"),
        "key",
        [
            *PROCESS_DAY,
            "fare_amount",
            "pickup_datetime",
            *COORDINATES,
            "passenger_count",
        ],
    )
    clean = latest.select(
        "key",
        pickup_time().alias("pickup_time"),
        *typed_measurements(),
        process_date().alias("process_date"),
    )
    return clean, validated.filter(~col("is_valid")).drop("is_valid")


def standardise_rides(rides: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Standardise ride fields, setting unrecoverable values to null. No rows are dropped.

    Keys are trimmed and timestamps are parsed in any supported format. Points with longitude and
    latitude reversed are corrected and flagged as ``swapped``. Columns in ``keep`` pass through.
    """
    coordinate_cols, swap_flags = [], []
    for end in ENDPOINTS:
        longitude, latitude = endpoint_coordinates(end)
        is_valid = valid_point(end)
        is_swapped = null_as_false(SERVICE_AREA.holds((latitude, longitude)))
        coordinate_cols += [
            when(is_valid, longitude)
            .when(is_swapped, latitude)
            .alias(f"{end}_longitude"),
            when(is_valid, latitude)
            .when(is_swapped, longitude)
            .alias(f"{end}_latitude"),
        ]
        swap_flags.append(is_swapped)
    return rides.select(
        nullif(trim("key"), lit("")).alias("key"),
        pickup_time_in_any_form().alias("pickup_time"),
        finite_or_null("fare_amount").alias("fare_amount"),
        *coordinate_cols,
        whole_passengers().alias("passenger_count"),
        reduce(or_, swap_flags).alias("swapped"),
        *keep,
    )
