"""Estimate each month's base fare and price per km with regression that is robust to outliers.

A least absolute deviations line is fitted to bin centroids instead of individual rides. Its error
on the centroids is a lower bound on any line's error on the rides (Jensen's inequality), so
comparing it with the error on the rides bounds the optimality gap. Months outside the tolerance are
rebinned by their residuals from the current fit. This follows Park and Klabjan, "An aggregate and
iterative disaggregate algorithm with proven optimality in machine learning" (2016).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, broadcast, col, count, floor, lit, trunc

from ridelake.functions.times import month_label
from ridelake.models.kernels import fit_tariff
from ridelake.operators.fares import measured, priced
from ridelake.operators.filters import filter_with_ride_date
from ridelake.sources.scratch import materialize

# Bin widths near zero. Bins widen with magnitude, so even extreme fares add few bins.
_BIN_WIDTHS = (0.03, 0.015, 0.005, 0.002, 0.001)
_LINE_SCHEMA = (
    "month date, rides bigint, base_fare double, per_km double, least_error double"
)


def robust_tariff_fit(
    rides: DataFrame, min_rides: int = 20, tolerance: float = 0.01
) -> DataFrame:
    """Fit a line per ride month whose mean absolute error is within ``tolerance`` of the optimum.

    Raises ``ArithmeticError`` if the finest bins cannot guarantee that bound. The fitted lines are
    safe to broadcast because there is only one per month.
    """
    trips = measured(filter_with_ride_date(priced(rides))).select(
        trunc("ride_date", "month").alias("month"), "distance_km", "fare_amount"
    )
    converged = (
        col("mean_abs_error") <= col("least_error") * (1 + tolerance) + tolerance / 10
    )
    pending_trips = trips.withColumns({"base_fare": lit(0.0), "per_km": lit(0.0)})
    fits = None
    for bin_width in _BIN_WIDTHS:
        candidate_fits = _fit_bins(pending_trips, bin_width).where(
            col("rides") >= min_rides
        )
        scored_fits, _ = materialize(
            _with_mean_abs_error(trips, candidate_fits), "tariffs"
        )
        fits = (
            scored_fits
            if fits is None
            else fits.where(converged).unionByName(scored_fits)
        )
        unconverged_fits = scored_fits.where(~converged).select(
            "month", "base_fare", "per_km"
        )
        if unconverged_fits.isEmpty():
            break
        pending_trips = trips.join(broadcast(unconverged_fits), "month")
    else:
        raise ArithmeticError(
            f"some lines are not provably within {tolerance} of the best"
        )
    return fits.select(
        month_label("month").alias("ride_month"),
        "rides",
        "base_fare",
        "per_km",
        "mean_abs_error",
    )


def _residual() -> Column:
    return col("fare_amount") - col("base_fare") - col("per_km") * col("distance_km")


def _fit_bins(trips: DataFrame, width: float) -> DataFrame:
    return (
        trips.groupBy(
            "month", *(floor(asinh(x) / width) for x in ("distance_km", _residual()))
        )
        .agg(
            avg("distance_km").alias("km"),
            avg("fare_amount").alias("fare"),
            count("*").alias("rides"),
        )
        .select("month", "km", "fare", "rides")
        .groupBy("month")
        .applyInPandas(fit_tariff, _LINE_SCHEMA)
    )


def _with_mean_abs_error(trips: DataFrame, fits: DataFrame) -> DataFrame:
    return (
        trips.join(broadcast(fits), "month")
        .groupBy(*fits.columns)
        .agg(avg(F.abs(_residual())).alias("mean_abs_error"))
    )
