"""Ride demand aggregations by hour of week, route and grid cell.

Rides are pre-aggregated, so each window partition has at most one row per date, hour or cell.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    weekday,
    zeroifnull,
)

from ridelake.functions.geo import (
    ENDPOINTS,
    cell_columns,
    route_columns,
    valid_point,
    is_valid_trip,
)
from ridelake.functions.measures import (
    measures_of_totals,
    ride_measures,
    ride_totals,
    sum_totals,
)
from ridelake.functions.times import iso_weekday, utc_date, utc_hour
from ridelake.operators.filters import filter_with_ride_date, filter_with_pickup_time


def hour_of_week_demand(rides: DataFrame) -> DataFrame:
    """Compute ride measures for each of the 168 hours of the week.

    ``rides_per_day`` averages over the dates of that weekday with at least one ride.
    """
    weekday_window = Window.partitionBy("iso_weekday")
    hourly_totals = (
        filter_with_pickup_time(rides)
        .groupBy(
            utc_date("pickup_time").alias("day"),
            utc_hour("pickup_time").alias("pickup_hour"),
        )
        .agg(*ride_totals())
        .withColumn("iso_weekday", iso_weekday("day"))
        .withColumn("days_so_far", dense_rank().over(weekday_window.orderBy("day")))
    )
    hour_spine = rides.sparkSession.range(1, 8, numPartitions=1).select(
        col("id").cast("int").alias("iso_weekday"),
        explode(sequence(lit(0), lit(23))).alias("pickup_hour"),
        lit(0).alias("rides"),
    )
    rides_per_day = try_divide("rides", F.max("days_so_far").over(weekday_window))
    return (
        hourly_totals.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("iso_weekday", "pickup_hour")
        .agg(*sum_totals(), F.max("days_so_far").alias("days_so_far"))
        .select(
            "iso_weekday",
            "pickup_hour",
            *measures_of_totals(),
            rides_per_day.alias("rides_per_day")
        )
    )


def route_flows(rides: DataFrame) -> DataFrame:
    """Compute ride measures per route and each route's share of its origin cell's departures."""
    departures = F.sum("total_rides").over(Window.partitionBy("from_x", "from_y"))
    return (
        rides.filter(is_valid_trip())
        .groupBy(*route_columns())
        .agg(*ride_measures())
        .withColumn("origin_share", col("total_rides") / departures)
    )


def cell_net_flow(rides: DataFrame) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) and its running sum per cell and hour of day."""
    endpoints = array(
        *(
            struct(*cell_columns(end), lit(end == "pickup").alias("leaves"))
            for end in ENDPOINTS
        )
    )
    running_window = Window.partitionBy("cell_x", "cell_y").orderBy("pickup_hour")
    return (
        filter_with_pickup_time(rides.filter(is_valid_trip()))
        .select(utc_hour("pickup_time").alias("pickup_hour"), inline(endpoints))
        .groupBy("cell_x", "cell_y", "pickup_hour")
        .agg(
            count_if("leaves").alias("pickups"),
            count_if(~col("leaves")).alias("dropoffs"),
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn("running_inflow", F.sum("net_inflow").over(running_window))
    )


def demand_spikes(
    rides: DataFrame, factor: int = 3, min_pickups: int = 5, lookback_weeks: int = 4
) -> DataFrame:
    """Find dates on which a cell's pickups exceed ``factor`` times its trailing same-weekday mean.

    A date with no pickups in the cell counts as 0. A date with no pickups in any cell is treated
    as missing data and excluded from the ``baseline``.
    """

    def lookback_window(*keys: str):
        same_weekday = Window.partitionBy(*keys, weekday("ride_date"))
        return same_weekday.orderBy(unix_date("ride_date")).rangeBetween(
            -7 * lookback_weeks, -7
        )

    pickups = col("pickups")
    daily_counts = (
        filter_with_ride_date(rides.filter(valid_point("pickup")))
        .groupBy(*cell_columns("pickup"), "ride_date")
        .agg(count("*").alias("pickups"))
    )
    # Both uses of the daily counts need the same columns, so they share one scan and shuffle.
    baseline_days = (
        daily_counts.groupBy("ride_date")
        .agg(F.sum(pickups).alias("anywhere"))
        .select(
            "ride_date", count("anywhere").over(lookback_window()).alias("known_days")
        )
    )
    prior_pickups = zeroifnull(F.sum(pickups).over(lookback_window("cell_x", "cell_y")))
    return (
        daily_counts.withColumn("earlier", prior_pickups)
        .filter(pickups >= min_pickups)
        .join(baseline_days, "ride_date")
        .filter(pickups * col("known_days") > factor * col("earlier"))
        .withColumn("baseline", try_divide("earlier", "known_days"))
        .select("cell_x", "cell_y", "ride_date", "pickups", "baseline")
    )
