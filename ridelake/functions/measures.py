"""Revenue measures shared across reports, and the additive totals they are derived from."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, rint, try_divide, when

from ridelake.functions.values import ColumnOrName, finite_or_null

MEASURE_COLUMNS = ("total_rides", "total_revenue", "avg_ticket", "avg_passenger")
TOTAL_COLUMNS = (
    "rides",
    "fare_cents",
    "fare_rest",
    "fares",
    "passengers",
    "passenger_counts",
)

# Above this amount, doubles lose cent precision.
_MAX_EXACT_AMOUNT = 1e13


def _split_cents(amount: ColumnOrName) -> tuple[Column, Column]:
    amount = finite_or_null(amount)
    cents = when(F.abs(amount) < _MAX_EXACT_AMOUNT, rint(amount * 100)).otherwise(0.0)
    return cents, amount - cents / 100


def money_sum(amount: ColumnOrName = "fare_amount") -> Column:
    """Return the sum of the finite amounts, or null if there are none.

    Whole cents sum exactly as doubles, which avoids a plain sum's dependence on row order and is
    much cheaper than a decimal sum. Sub-cent remainders are summed separately and added back.
    """
    cents, remainder = _split_cents(amount)
    return F.sum(cents) / 100 + F.sum(remainder)


def money_mean(amount: ColumnOrName = "fare_amount") -> Column:
    """Return the mean of the finite amounts, or null if there are none."""
    return try_divide(money_sum(amount), count(finite_or_null(amount)))


@cache
def ride_measures() -> tuple[Column, ...]:
    """Return the aggregate expressions for ``MEASURE_COLUMNS``.

    Every row counts as a ride, but only finite values are averaged.
    """
    return (
        count("*").alias("total_rides"),
        money_sum().alias("total_revenue"),
        money_mean().alias("avg_ticket"),
        avg(finite_or_null("passenger_count")).alias("avg_passenger"),
    )


@cache
def ride_totals() -> tuple[Column, ...]:
    """Return the aggregate expressions for ``TOTAL_COLUMNS``.

    Unlike averages, these totals are additive across groups and loads.
    """
    cents, remainder = _split_cents("fare_amount")
    passengers = finite_or_null("passenger_count")
    return (
        count("*").alias("rides"),
        F.sum(cents).alias("fare_cents"),
        F.sum(remainder).alias("fare_rest"),
        count(remainder).alias("fares"),
        F.sum(passengers).alias("passengers"),
        count(passengers).alias("passenger_counts"),
    )


def sum_totals() -> list[Column]:
    """Return aggregate expressions that roll up ``TOTAL_COLUMNS`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def revenue_from_totals() -> Column:
    """Compute revenue from a row's ``TOTAL_COLUMNS``."""
    return col("fare_cents") / 100 + col("fare_rest")


@cache
def measures_of_totals() -> tuple[Column, ...]:
    """Compute ``MEASURE_COLUMNS`` from a row's ``TOTAL_COLUMNS``."""
    revenue = revenue_from_totals()
    return (
        col("rides").alias("total_rides"),
        revenue.alias("total_revenue"),
        try_divide(revenue, "fares").alias("avg_ticket"),
        try_divide("passengers", "passenger_counts").alias("avg_passenger"),
    )
