"""Data profiling: column statistics, correlations and gaps in time coverage."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    get,
    inline,
    lit,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_seconds,
)

from ridelake.functions.geo import trip_km, is_valid_trip
from ridelake.functions.times import HOUR_SECONDS, time_bucket
from ridelake.functions.values import finite_or_null, whole_passengers
from ridelake.operators.filters import filter_with_pickup_time
from ridelake.operators.quality import is_plausible_fare
from ridelake.relational import with_previous_row
from ridelake.schema import NUMBER_FIELDS, RIDE_FIELDS, TEXT_FIELDS


def profile_rides(rides: DataFrame) -> DataFrame:
    """Compute null, non-finite and exact distinct counts and summary statistics per ride field."""
    summary = rides.agg(array(*map(_column_summary, RIDE_FIELDS)).alias("fields"))
    numeric_counts = _distinct_counts(
        rides, {name: finite_or_null(name) for name in NUMBER_FIELDS}
    )
    string_counts = _distinct_counts(rides, {name: col(name) for name in TEXT_FIELDS})
    return (
        summary.select(inline("fields"))
        .join(numeric_counts.union(string_counts), "column_name", "left")
        .fillna(0, ["distinct_values"])
        .select(
            *(
                "column_name",
                "row_count",
                "null_count",
                "non_finite",
                "distinct_values",
            ),
            *("min_number", "max_number", "mean", "std_dev", "min_text", "max_text"),
        )
    )


def compute_moments(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the row count, means and population covariances in a single pass.

    Returns one row: ``rows``, ``mean_<a>`` per variable and ``cov_<a>_<b>`` per pair, in list
    order. Values are shifted by those of the first row, which avoids catastrophic cancellation and
    gives a constant variable a variance of exactly 0.
    """
    offsets = df.select(*variables).first() or dict.fromkeys(variables, 0.0)
    shifted = df.select(
        *((col(name) - float(offsets[name])).alias(name) for name in variables)
    )
    return shifted.agg(
        count("*").alias("rows"),
        *((avg(name) + offsets[name]).alias(f"mean_{name}") for name in variables),
        *(
            (avg(col(a) * col(b)) - avg(a) * avg(b)).alias(f"cov_{a}_{b}")
            for a, b in combinations_with_replacement(variables, 2)
        ),
    )


def ride_correlations(rides: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of distance and the numeric fields of valid rides."""
    variables = sorted(["distance_km", *NUMBER_FIELDS])
    valid_rides = rides.filter(
        is_valid_trip() & is_plausible_fare() & whole_passengers().isNotNull()
    )

    def build_correlation(a: str, b: str) -> Column:
        stddev_product = sqrt(col(f"cov_{a}_{a}") * col(f"cov_{b}_{b}"))
        return struct(
            lit(a).alias("variable_a"),
            lit(b).alias("variable_b"),
            col("rows").alias("rides"),
            try_divide(f"cov_{a}_{b}", stddev_product).alias("correlation"),
        )

    pairs = array(*(build_correlation(a, b) for a, b in combinations(variables, 2)))
    return compute_moments(
        valid_rides.withColumn("distance_km", trip_km()), variables
    ).select(inline(pairs))


def coverage_gaps(
    rides: DataFrame, threshold_seconds: int = 2 * HOUR_SECONDS
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive pickups.

    No such gap fits inside a time bucket of that length, so rides are aggregated to each bucket's
    first and last pickup instead of being sorted.
    """
    buckets = (
        filter_with_pickup_time(rides)
        .groupBy(time_bucket("pickup_time", threshold_seconds).alias("slot"))
        .agg(F.min("pickup_time").alias("first"), F.max("pickup_time").alias("last"))
    )
    return (
        with_previous_row(buckets, keys=[], order=["slot"], columns=["last"])
        .select(col("previous.last").alias("gap_start"), col("first").alias("gap_end"))
        .withColumn("gap_seconds", unix_seconds("gap_end") - unix_seconds("gap_start"))
        .filter(col("gap_seconds") > threshold_seconds)
    )


def _column_summary(name: str) -> Column:
    is_numeric = name in NUMBER_FIELDS
    value = finite_or_null(name) if is_numeric else col(name)

    def agg_if_numeric(agg_func) -> Column:
        return agg_func(value) if is_numeric else lit(None).cast("double")

    def agg_if_string(agg_func) -> Column:
        return lit(None).cast("string") if is_numeric else agg_func(value)

    return struct(
        lit(name).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count(name)).alias("null_count"),
        (count(name) - count(value)).alias("non_finite"),
        agg_if_numeric(F.min).alias("min_number"),
        agg_if_numeric(F.max).alias("max_number"),
        agg_if_numeric(avg).alias("mean"),
        agg_if_numeric(stddev_samp).alias("std_dev"),
        agg_if_string(F.min).alias("min_text"),
        agg_if_string(F.max).alias("max_text"),
    )


def _distinct_counts(rides: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Compute exact distinct counts for columns of the same type in a single shuffle by value."""
    return (
        rides.select(posexplode(array(*columns.values())).alias("position", "value"))
        .groupBy("position")
        .agg(count_distinct("value").alias("distinct_values"))
        .select(
            get(lit(list(columns)), "position").alias("column_name"), "distinct_values"
        )
    )
