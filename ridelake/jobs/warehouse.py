"""Bronze-to-gold batch job: builds clean silver, the star schema and a summary from raw lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from ridelake.functions.measures import MEASURE_COLUMNS, ride_measures
from ridelake.functions.times import utc_date
from ridelake.jobs.reporting import IntegrityError, store_star
from ridelake.operators.audit import parse_ride_lines
from ridelake.operators.quality import (
    is_plausible_fare,
    standardise_rides,
    typed_measurements,
)
from ridelake.operators.star import StarSchema
from ridelake.relational import max_row_per_key
from ridelake.schema import NUMBER_FIELDS
from ridelake.sources.lake import write_and_read_back
from ridelake.sources.scratch import materialize

_SOURCE_LOCATION_COLUMNS = ("file_name", "line_no")
_VALUE_COLUMNS = ("pickup_time", *NUMBER_FIELDS)


def bronze_to_star(
    lines: DataFrame, silver: str, rejected: str, gold: str
) -> DataFrame:
    """Fully refresh clean silver, the star schema and a daily summary from archived CSV lines.

    Standardised rides with a missing field or an implausible fare are rejected with their source
    file and line. Valid rides are deduplicated by key, and the last by file and line becomes a
    fact. The summary gives raw, rejected and duplicate counts and fact measures per pickup date.
    """
    rides, _ = materialize(
        standardise_rides(parse_ride_lines(lines), keep=_SOURCE_LOCATION_COLUMNS),
        "standardised",
    )
    latest = max_row_per_key(
        rides.filter(_is_valid_ride()),
        "key",
        [*_SOURCE_LOCATION_COLUMNS, *_VALUE_COLUMNS],
    )
    typed = latest.select(
        "key", "pickup_time", *typed_measurements(), *_SOURCE_LOCATION_COLUMNS
    )
    cleaned_rides = write_and_read_back(typed, silver, mode="overwrite")
    write_and_read_back(rides.filter(~_is_valid_ride()), rejected, mode="overwrite")
    model = store_star(cleaned_rides, gold, mode="overwrite")
    summary = write_and_read_back(
        _build_daily_summary(rides, model), f"{gold}/daily_summary", mode="overwrite"
    )
    if inconsistent_days := summary.filter(col("repeated_rides") < 0).take(5):
        raise IntegrityError(
            f"some dates have more facts than sound rides, such as {inconsistent_days}"
        )
    return summary


def _is_valid_ride() -> Column:
    is_valid = is_plausible_fare()
    for name in ("key", *_VALUE_COLUMNS):
        is_valid &= isnotnull(name)
    return is_valid


def _build_daily_summary(rides: DataFrame, model: StarSchema) -> DataFrame:
    daily_counts = rides.groupBy(utc_date("pickup_time").alias("pickup_date")).agg(
        count("*").alias("raw_rides"),
        count_if(~_is_valid_ride()).alias("rejected_rides"),
    )
    daily_measures = (
        model.fact_rides.withColumn("fare_amount", col("fare_amount").cast("double"))
        .groupBy("date_key")
        .agg(*ride_measures())
        .join(
            model.dim_date.select("date_key", col("date").alias("pickup_date")),
            "date_key",
        )
    )
    duplicate_count = col("raw_rides") - col("rejected_rides") - col("total_rides")
    return (
        daily_counts.join(daily_measures, "pickup_date", "left")
        .fillna(0, ["total_rides"])
        .select(
            *daily_counts.columns,
            duplicate_count.alias("repeated_rides"),
            *MEASURE_COLUMNS,
        )
    )
