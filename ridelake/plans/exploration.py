"""Plans for exploring silver data: filters, profiles, distributions, samples and estimates."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.jobs import cleaning, reporting
from ridelake.operators import fares, filters, profile, sketches
from ridelake.plans.settings import CITY_CENTRE
from ridelake.schema import RIDE_FIELDS
from ridelake.sources.dataset import load_silver
from ridelake.sources.scratch import new_scratch_path


def location_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides that start or end in the city centre, with a flag for each endpoint."""
    rides = load_silver(spark, data_dir).select(*RIDE_FIELDS)
    city_centre_rides = filters.location_filter(rides, CITY_CENTRE, "either")
    return city_centre_rides.withColumns(filters.bounding_box_flags(CITY_CENTRE))


def profile_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ride field: nulls, distinct values, min, max, mean and dispersion."""
    return profile.profile_rides(load_silver(spark, data_dir))


def ride_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between fare, distance, passenger count and location."""
    return profile.ride_correlations(load_silver(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours between pickups, which suggest missing loads."""
    return profile.coverage_gaps(load_silver(spark, data_dir))


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fare distribution for each passenger count."""
    return fares.fare_histogram(load_silver(spark, data_dir))


def fare_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the fare distribution."""
    return fares.fare_drift_by_month(load_silver(spark, data_dir))


def exploration_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for a deterministic 5% sample of ride keys."""
    sample_path = new_scratch_path(spark, "sample")
    return cleaning.exploration_sample(load_silver(spark, data_dir), sample_path)


def approx_weekly_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per processing day and return weekly row and approximate distinct counts."""
    table_path = new_scratch_path(spark, "key-sketches")
    daily_sketches = reporting.store_key_sketches(
        load_silver(spark, data_dir), table_path
    )
    return sketches.weekly_distinct_keys(daily_sketches)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper fare percentiles for each pickup cell."""
    return sketches.approx_fare_quantiles(load_silver(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.2% of all rides, with estimated counts."""
    return sketches.approx_heavy_routes(load_silver(spark, data_dir))
