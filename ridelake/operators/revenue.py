"""Revenue aggregations by week, time and location.

Each report aggregates rides first, using partial aggregation before the shuffle, so a hot week or
cell does not cause skew. Window functions and sorts run only on the aggregated rows, whose count
is bounded by the number of dates and grid cells.
"""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    row_number,
    substring,
    when,
    zeroifnull,
)

from ridelake.functions import times
from ridelake.functions.geo import CELL_MICRODEGREES, cell, cell_columns, valid_point
from ridelake.functions.measures import (
    measures_of_totals,
    money_sum,
    revenue_from_totals,
    ride_measures,
    ride_totals,
    sum_totals,
)
from ridelake.functions.values import is_finite
from ridelake.operators.filters import filter_with_ride_date
from ridelake.schema import PROCESS_DAY

# Maps each week mode to its output column and the function that derives it from a date.
WEEK_KEYS = {
    "iso": ("iso_week", times.iso_week),
    "calendar_year": ("week_of_year", times.calendar_year_week),
}
GRAINS = ("hour", "day")

WeekMode = Literal["iso", "calendar_year"]


def week_key(rides: DataFrame, mode: WeekMode = "iso") -> DataFrame:
    """Add a week column: ``iso_week`` (e.g. ``2025-01``) or ``week_of_year`` (e.g. ``2024-1``)."""
    if mode not in WEEK_KEYS:
        raise ValueError(f"mode must be one of {tuple(WEEK_KEYS)}, got {mode!r}")
    week_col, week_fn = WEEK_KEYS[mode]
    dated_rides = rides.withColumn("week_day", times.ride_date())
    return dated_rides.withColumn(week_col, week_fn("week_day")).drop("week_day")


def weekly_revenue(
    rides: DataFrame, group_cols: Sequence[str] = ("week_of_year",)
) -> DataFrame:
    """Aggregate ride count, revenue, average fare and average passenger count by week."""
    return rides.groupBy(*group_cols).agg(*ride_measures())


def revenue_ranking(
    weekly_df: DataFrame, week_col: str = "week_of_year", within: Sequence[str] = ()
) -> DataFrame:
    """Add ``revenue_rank``, ordered by revenue rounded to cents, average passengers, then week."""
    rank_window = Window.partitionBy(*within).orderBy(
        F.round("total_revenue", 2).desc_nulls_last(),
        desc_nulls_last("avg_passenger"),
        asc_nulls_last(week_col),
    )
    return weekly_df.withColumn("revenue_rank", row_number().over(rank_window))


def ranked_weekly_revenue(
    rides: DataFrame, mode: WeekMode = "iso", within: Sequence[str] = ()
) -> DataFrame:
    """Compute and rank weekly revenue, optionally partitioned by the ``within`` columns."""
    totals = weekly_totals(rides, mode, within)
    week_col, _ = WEEK_KEYS[mode]
    return revenue_ranking(
        totals.select(*within, week_col, *measures_of_totals()), week_col, within
    )


def rides_by_time(
    rides: DataFrame, grain: Literal["hour", "day"] = "hour"
) -> DataFrame:
    """Aggregate ride measures by pickup date, or by date and hour.

    Rides without a pickup time are grouped under a null key.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    group_cols = [times.utc_date("pickup_time").alias("pickup_date")]
    if grain == "hour":
        group_cols.append(times.utc_hour("pickup_time").alias("pickup_hour"))
    return (
        rides.withColumn("pickup_time", times.pickup_time())
        .groupBy(*group_cols)
        .agg(*ride_measures())
    )


def rides_by_location(
    rides: DataFrame, cell_degrees: float = CELL_MICRODEGREES / 1e6
) -> DataFrame:
    """Aggregate ride measures by pickup cell. Invalid pickups are grouped under a null key."""
    cell_microdegrees = round(cell_degrees * 1e6)
    if cell_microdegrees < 1:
        raise ValueError(
            f"a cell must be at least a microdegree wide, got {cell_degrees}"
        )
    x, y = (
        when(valid_point("pickup"), index)
        for index in cell("pickup", cell_microdegrees)
    )
    return rides.groupBy(x.alias("cell_x"), y.alias("cell_y")).agg(*ride_measures())


def daily_totals(rides: DataFrame) -> DataFrame:
    """Compute additive totals per ``ride_date``, excluding rides without a date."""
    return (
        filter_with_ride_date(_totals_by_date_text(rides))
        .groupBy("ride_date")
        .agg(*sum_totals())
    )


def weekly_totals(
    rides: DataFrame, mode: WeekMode = "iso", within: Sequence[str] = ()
) -> DataFrame:
    """Compute additive totals grouped by week and the ``within`` columns.

    Rides without a date are grouped under a single week key.
    """
    totals_by_date = week_key(_totals_by_date_text(rides, within), mode)
    week_col, _ = WEEK_KEYS[mode]
    return totals_by_date.groupBy(*within, week_col).agg(*sum_totals())


def revenue_rollup(rides: DataFrame) -> DataFrame:
    """Roll up pre-aggregated daily totals into day, month, year and grand total measures."""
    day = col("ride_date").cast("string")
    periods = {"year": substring(day, 1, 4), "month": substring(day, 1, 7), "day": day}
    finest_first = list(reversed(periods))
    grain = coalesce(
        *(when(isnotnull(name), name) for name in finest_first), lit("all")
    )
    period = coalesce(*finest_first, lit("all"))
    return (
        daily_totals(rides)
        .withColumns(periods)
        .rollup(*periods)
        .agg(*sum_totals())
        .select(grain.alias("grain"), period.alias("period"), *measures_of_totals())
    )


def weekly_revenue_trend(rides: DataFrame) -> DataFrame:
    """Compare weekly revenue with the prior week, the four-week moving average and the prior year.

    Each week's revenue is exploded to the later weeks that reference it, so a week without rides
    counts as 0 and does not shift the offsets, as it would with ``lag``.
    """
    weekly_df = (
        filter_with_ride_date(_totals_by_date_text(rides))
        .groupBy(times.week_start("ride_date").alias("earned_in"))
        .agg(zeroifnull(money_sum(revenue_from_totals())).alias("earned"))
    )

    def sum_revenue(*weeks_ago: int) -> Column:
        return zeroifnull(
            money_sum(when(col("weeks_ago").isin(*weeks_ago), col("earned")))
        )

    trend_df = (
        weekly_df.withColumn("weeks_ago", explode(lit([0, 1, 2, 3, 52])))
        .groupBy(date_add("earned_in", col("weeks_ago") * 7).alias("week_start"))
        .agg(
            sum_revenue(0).alias("revenue"),
            sum_revenue(1).alias("previous_revenue"),
            sum_revenue(52).alias("year_ago_revenue"),
            when(
                F.round(sum_revenue(1), 2) != 0, sum_revenue(0) / sum_revenue(1)
            ).alias("week_ratio"),
            (sum_revenue(0, 1, 2, 3) / 4).alias("four_week_mean"),
            bool_or(col("weeks_ago") == 0).alias("has_rides"),
        )
        .filter("has_rides")
        .drop("has_rides")
    )
    ytd_window = Window.partitionBy(times.iso_week_year("week_start")).orderBy(
        "week_start"
    )
    return trend_df.withColumn("year_to_date", F.sum("revenue").over(ytd_window))


def weekly_restatements(silver: DataFrame, reported_through: date) -> DataFrame:
    """Return reported totals, added totals and maximum delay for weeks with late-arriving rides."""
    is_late = times.process_date() > reported_through
    ride_count = col("rides")
    revenue = revenue_from_totals()
    delay_days = datediff(times.process_date(), "ride_date")
    return (
        filter_with_ride_date(_totals_by_date_text(silver, PROCESS_DAY))
        .groupBy(times.iso_week("ride_date").alias("iso_week"))
        .agg(
            zeroifnull(F.sum(when(~is_late, ride_count))).alias("reported_rides"),
            zeroifnull(F.sum(when(is_late, ride_count))).alias("added_rides"),
            zeroifnull(money_sum(when(~is_late, revenue))).alias("reported_revenue"),
            zeroifnull(money_sum(when(is_late, revenue))).alias("added_revenue"),
            F.max(when(is_late, delay_days)).alias("max_delay_days"),
        )
        .filter(col("added_rides") > 0)
    )


def top_cells_by_week(rides: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each week's ``top_n`` pickup cells by revenue, breaking ties by lowest cell index."""
    rank_window = Window.partitionBy("week_start").orderBy(
        F.round("revenue", 2).desc(), "cell_x", "cell_y"
    )
    return (
        filter_with_ride_date(
            rides.filter(valid_point("pickup") & is_finite("fare_amount"))
        )
        .groupBy(
            times.week_start("ride_date").alias("week_start"), *cell_columns("pickup")
        )
        .agg(count("*").alias("rides"), money_sum().alias("revenue"))
        .withColumn("revenue_rank", row_number().over(rank_window))
        .filter(col("revenue_rank") <= top_n)
        .select("week_start", "revenue_rank", "cell_x", "cell_y", "rides", "revenue")
    )


def _totals_by_date_text(rides: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate by the date part of ``pickup_datetime`` so it is parsed once per day."""
    return rides.groupBy(
        *within, times.extract_date_text().alias("pickup_datetime")
    ).agg(*ride_totals())
