"""Event-time aggregates over a stream of decoded ride messages.

A message is classified as on time from its own arrival lag, not from the watermark, which depends
on micro-batch boundaries. This also stops a future-dated meter timestamp from advancing the
watermark. The watermark delay is ``max_delay`` plus ``disorder``: the number of seconds by which a
message's arrival time may precede that of a message read in an earlier batch. Within that bound,
no on-time message falls behind the watermark.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    row_number,
    session_window,
    when,
)

from ridelake.functions.geo import cell_columns, valid_point
from ridelake.functions.measures import MEASURE_COLUMNS, money_sum, ride_measures
from ridelake.functions.times import DAY_SECONDS, HOUR_SECONDS
from ridelake.functions.values import null_as_false
from ridelake.operators.areas import join_boxes
from ridelake.operators.lateness import with_arrival_lag
from ridelake.streaming.runner import track_late_rows

MAX_DELAY_SECONDS = 2 * HOUR_SECONDS


def filter_on_time_messages(
    messages: DataFrame, max_delay: int, disorder: int, is_valid: Column | None = None
) -> DataFrame:
    """Keep valid messages that arrived within ``max_delay`` seconds after pickup; set a watermark.

    Dropped messages are counted in the ``set_aside`` metric of each micro-batch's report.
    """
    is_on_time = col("lag").between(0, max_delay)
    is_accepted = null_as_false(
        is_on_time if is_valid is None else is_on_time & is_valid
    )
    return (
        with_arrival_lag(messages)
        .observe("arrivals", count_if(~is_accepted).alias("set_aside"))
        .filter(is_accepted)
        .withWatermark("pickup_time", f"{max_delay + disorder} seconds")
    )


def live_revenue(
    messages: DataFrame,
    window: str = "1 hour",
    max_delay: int = MAX_DELAY_SECONDS,
    disorder: int = 0,
) -> DataFrame:
    """Aggregate the revenue measures per tumbling window of pickup time."""
    return (
        filter_on_time_messages(messages, max_delay, disorder)
        .groupBy(F.window("pickup_time", window))
        .agg(*ride_measures())
        .select(
            _window_start(), col("window.end").alias("window_end"), *MEASURE_COLUMNS
        )
    )


def live_cell_demand(
    messages: DataFrame,
    window: str = "1 hour",
    slide: str = "15 minutes",
    max_delay: int = MAX_DELAY_SECONDS,
    disorder: int = 0,
) -> DataFrame:
    """Aggregate pickups and revenue per grid cell and sliding window of pickup time."""
    return (
        filter_on_time_messages(messages, max_delay, disorder, valid_point("pickup"))
        .groupBy(F.window("pickup_time", window, slide), *cell_columns("pickup"))
        .agg(count("*").alias("pickups"), money_sum().alias("revenue"))
        .select(_window_start(), "cell_x", "cell_y", "pickups", "revenue")
    )


def live_area_pickups(
    messages: DataFrame,
    areas: DataFrame,
    max_delay: int = MAX_DELAY_SECONDS,
    disorder: int = 0,
) -> DataFrame:
    """Count pickups per area and hour of pickup time."""
    return (
        join_boxes(
            filter_on_time_messages(messages, max_delay, disorder), areas, ["pickup"]
        )
        .groupBy(F.window("pickup_time", "1 hour"), "area_id", "area_name")
        .agg(count("*").alias("pickups"))
        .select(_window_start(), "area_id", "area_name", "pickups")
    )


def leaderboard(area_pickups: DataFrame, places: int = 3) -> DataFrame:
    """Return the top ``places`` areas by pickups for each hour, breaking ties by lowest id.

    Counts only increase, so an area can enter the leaderboard only when its own count changes. The
    result can therefore be updated incrementally from the previous one and the changed counts.
    """
    rank_window = Window.partitionBy("window_start").orderBy(desc("pickups"), "area_id")
    return (
        area_pickups.withColumn("area_rank", row_number().over(rank_window))
        .filter(col("area_rank") <= places)
        .select("window_start", "area_rank", "area_id", "area_name", "pickups")
    )


def live_busy_spells(
    messages: DataFrame,
    gap: str = "15 minutes",
    min_pickups: int = 3,
    max_delay: int = MAX_DELAY_SECONDS,
    disorder: int = 0,
) -> DataFrame:
    """Sessionise pickups per grid cell by ``gap``, keeping sessions of at least ``min_pickups``."""
    on_time_df = filter_on_time_messages(
        messages, max_delay, disorder, valid_point("pickup")
    )
    return (
        # A pickup just behind the watermark is not dropped, but its session may have been emitted.
        track_late_rows(on_time_df, "pickup_time")
        .groupBy(*cell_columns("pickup"), session_window("pickup_time", gap))
        .agg(
            F.min("pickup_time").alias("first_pickup"),
            F.max("pickup_time").alias("last_pickup"),
            count("*").alias("pickups"),
            money_sum().alias("revenue"),
        )
        .filter(col("pickups") >= min_pickups)
        .drop("session_window")
    )


def live_arrival_lag(
    messages: DataFrame, max_delay: int = MAX_DELAY_SECONDS, disorder: int = DAY_SECONDS
) -> DataFrame:
    """Compute message counts by lateness category, and mean and max lag, per hour of arrival."""
    lag = col("lag")
    non_negative_lag = when(lag >= 0, lag)
    return (
        with_arrival_lag(messages)
        .withWatermark("arrived_at", f"{disorder} seconds")
        .groupBy(F.window("arrived_at", "1 hour"))
        .agg(
            count("*").alias("messages"),
            count_if(lag.isNull()).alias("untimed"),
            count_if(lag < 0).alias("early"),
            count_if(lag.between(0, max_delay)).alias("on_time"),
            count_if(lag > max_delay).alias("late"),
            avg(non_negative_lag).alias("avg_lag_seconds"),
            F.max(non_negative_lag).alias("max_lag_seconds"),
        )
        .select(_window_start(), "*")
        .drop("window")
    )


def _window_start() -> Column:
    return col("window.start").alias("window_start")
