"""Gold-layer star schema: a ride fact table with date and location dimensions.

Dimension keys are derived directly from the date or grid cell, so they need no sequence or lookup
and are stable across rebuilds.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    day,
    explode,
    inline,
    isnotnull,
    lit,
    lpad,
    month,
    quarter,
    split,
    struct,
    to_date,
    when,
    year,
)

from ridelake.functions import times
from ridelake.functions.geo import (
    ENDPOINTS,
    cell,
    cell_columns,
    cell_label,
    cell_center,
    valid_point,
)
from ridelake.functions.measures import measures_of_totals, ride_totals, sum_totals
from ridelake.operators.filters import filter_with_ride_date


class StarSchema(NamedTuple):
    """The ride fact table and its two dimension tables."""

    fact_rides: DataFrame
    dim_date: DataFrame
    dim_location: DataFrame


def build_ride_facts(clean_rides: DataFrame) -> DataFrame:
    """Build one fact row per clean ride, with date, pickup and dropoff foreign keys."""
    return clean_rides.select(
        "key",
        _date_key(times.utc_date("pickup_time")).alias("date_key"),
        times.utc_hour("pickup_time").alias("pickup_hour"),
        *(
            cell_label(*cell(endpoint)).alias(f"{endpoint}_location")
            for endpoint in ENDPOINTS
        ),
        "fare_amount",
        "passenger_count",
        year(times.utc_date("pickup_time")).alias("pickup_year"),
    )


def build_date_dimension(facts: DataFrame) -> DataFrame:
    """Build one row of calendar attributes per distinct date in the fact table."""
    parsed_date = to_date(lpad(col("date_key").cast("string"), 8, "0"), "yyyyMMdd")
    return (
        facts.select("date_key")
        .distinct()
        .withColumn("date", parsed_date)
        .withColumns(
            {
                "year": year("date"),
                "quarter": quarter("date"),
                "month": month("date"),
                "iso_week": times.iso_week("date"),
                "iso_weekday": times.iso_weekday("date"),
                "ride_quarter": times.quarter_label("date"),
                "day_type": when(times.is_weekend("date"), "weekend").otherwise(
                    "weekday"
                ),
            }
        )
    )


def build_location_dimension(facts: DataFrame) -> DataFrame:
    """Build one row per distinct pickup or dropoff cell, with its centre coordinates."""
    cell_indices = split("location", "_").cast("array<int>")
    return (
        facts.select(
            explode(array("pickup_location", "dropoff_location")).alias("location")
        )
        .distinct()
        .withColumns({"cell_x": cell_indices[0], "cell_y": cell_indices[1]})
        .withColumn("centre_longitude", cell_center(col("cell_x")))
        .withColumn("centre_latitude", cell_center(col("cell_y")))
    )


def find_unresolved_keys(star: StarSchema) -> DataFrame:
    """Return the fact table's foreign keys that are missing or duplicated in their dimension."""
    date_key = col("date_key").cast("string")
    foreign_keys = array(date_key, "pickup_location", "dropoff_location")
    fact_keys = star.fact_rides.select(explode(foreign_keys).alias("dimension_key"))
    dimension_keys = star.dim_date.select(date_key).union(
        star.dim_location.select("location")
    )
    return (
        fact_keys.withColumn("listed", lit(False))
        .union(dimension_keys.withColumn("listed", lit(True)))
        .groupBy("dimension_key")
        .agg(count_if(~col("listed")).alias("uses"), count_if("listed").alias("rows"))
        .filter((col("uses") > 0) & (col("rows") != 1))
    )


def join_dimensions(star: StarSchema) -> DataFrame:
    """Join the fact table to its date and pickup location dimensions."""
    dim_pickup = star.dim_location.toDF(
        *(f"pickup_{name}" for name in star.dim_location.columns)
    )
    return star.fact_rides.join(star.dim_date, "date_key").join(
        dim_pickup, "pickup_location"
    )


def revenue_cube(star: StarSchema) -> DataFrame:
    """Cube ride measures by quarter, day type and pickup cell, labelling subtotals ``ALL``.

    Facts are pre-aggregated at the finest grain, so only those totals are expanded into the eight
    grouping sets.
    """
    dimensions = ["ride_quarter", "day_type", "pickup_location"]
    return (
        join_dimensions(star)
        .withColumn("fare_amount", col("fare_amount").cast("double"))
        .groupBy(*dimensions)
        .agg(*ride_totals())
        .cube(*dimensions)
        .agg(*sum_totals())
        .select(*dimensions, *measures_of_totals())
        .fillna("ALL", dimensions)
    )


def cell_visits(rides: DataFrame) -> DataFrame:
    """Count valid pickups and dropoffs per ``location``, with the first and last ride dates.

    Rides without a date are excluded.
    """
    endpoint_cells = array(
        *(
            when(valid_point(endpoint), struct(*cell_columns(endpoint)))
            for endpoint in ENDPOINTS
        )
    )
    return (
        filter_with_ride_date(rides)
        .select("ride_date", inline(endpoint_cells))
        .filter(isnotnull("cell_x"))
        .groupBy("cell_x", "cell_y")
        .agg(
            cell_label(col("cell_x"), col("cell_y")).alias("location"),
            F.min("ride_date").alias("first_date"),
            F.max("ride_date").alias("last_date"),
            count("*").alias("visits"),
        )
        .drop("cell_x", "cell_y")
    )


def _date_key(date_col: Column) -> Column:
    return year(date_col) * 10_000 + month(date_col) * 100 + day(date_col)
