"""Forecast daily pickups per area."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_add, datediff, explode, lit, sequence

from ridelake.functions.geo import Box
from ridelake.models.kernels import forecast_area
from ridelake.operators.areas import join_boxes
from ridelake.operators.filters import filter_with_ride_date
from ridelake.sources.scratch import materialize

_SCHEMA = "area_id bigint, day int, forecast_pickups double, last_week_pickups double"


def demand_forecast(
    rides: DataFrame, areas: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Return forecast, actual and last week's pickups per area and day from ``start_date``.

    The model trains on all ride dates strictly before ``start_date``. Spark aggregates pickups to
    one row per area and day, then each area's time series is fitted independently.
    """
    dated_rides = filter_with_ride_date(rides).where(
        col("ride_date") < start_date + timedelta(horizon_days)
    )
    daily_pickups, _ = materialize(
        join_boxes(dated_rides, areas.select("area_id", *Box._fields), ["pickup"])
        .groupBy("area_id", datediff("ride_date", lit(start_date)).alias("day"))
        .agg(count("*").alias("pickups")),
        "area-days",
    )
    forecasts = (
        daily_pickups.where(col("day") < 0)
        .groupBy("area_id")
        .applyInPandas(lambda history: forecast_area(history, horizon_days), _SCHEMA)
    )
    day_offsets = explode(sequence(lit(0), lit(horizon_days - 1))).alias("day")
    return (
        areas.select("area_id", day_offsets)
        .join(forecasts, ["area_id", "day"], "left")
        .join(daily_pickups, ["area_id", "day"], "left")
        .select(
            "area_id",
            date_add(lit(start_date), "day").alias("forecast_date"),
            col("pickups").alias("actual_pickups"),
            "forecast_pickups",
            "last_week_pickups",
        )
        .fillna(0)
    )
