"""Late-arriving data metrics for choosing a watermark delay and deciding when a report is final."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ridelake.functions.measures import money_sum
from ridelake.functions.times import pickup_time, process_date, seconds_between
from ridelake.operators.filters import filter_with_ride_date
from ridelake.relational import with_columns_no_pushdown

CANDIDATE_DELAY_MINUTES = (15, 30, 60, 120, 360, 1440, 4320)


def with_arrival_lag(messages: DataFrame) -> DataFrame:
    """Add ``pickup_time`` and ``lag`` (seconds from pickup to arrival) to decoded messages."""
    with_pickup_time = with_columns_no_pushdown(messages, pickup_time=pickup_time())
    return with_pickup_time.withColumn(
        "lag", seconds_between("pickup_time", "arrived_at")
    )


def delay_tradeoff(
    messages: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Compute the rides a streaming report would count and miss for each candidate delay.

    Messages with no pickup time or a negative lag are excluded, as no delay would help them.
    """
    lag = col("lag")

    def build_delay_metrics(minutes: int) -> Column:
        is_late = lag > minutes * 60
        return struct(
            lit(minutes).alias("delay_minutes"),
            count_if(~is_late).alias("counted_rides"),
            count_if(is_late).alias("missed_rides"),
            try_divide(count_if(is_late), count("*")).alias("missed_share"),
            zeroifnull(money_sum(when(is_late, col("fare_amount")))).alias(
                "missed_revenue"
            ),
        )

    metrics = array(*map(build_delay_metrics, delay_minutes)).alias("outcomes")
    return (
        with_arrival_lag(messages)
        .filter(lag >= 0)
        .agg(metrics)
        .select(inline("outcomes"))
    )


def landing_completeness(silver: DataFrame) -> DataFrame:
    """Compute rides, revenue and cumulative ride share by days from ride date to processing date.

    Rides dated after their processing date count as on time. The unpartitioned windows process
    only one row per delay.
    """
    days_late = greatest(datediff(process_date(), "ride_date"), lit(0))
    running_window = Window.orderBy("days_late")
    global_window = Window.partitionBy()
    return (
        filter_with_ride_date(silver)
        .groupBy(days_late.alias("days_late"))
        .agg(count("*").alias("rides"), money_sum().alias("total_revenue"))
        .withColumn(
            "landed_share",
            F.sum("rides").over(running_window) / F.sum("rides").over(global_window),
        )
    )
