"""Plans that build and maintain tables derived from silver, then read back the results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions.times import process_date, processed_before
from ridelake.jobs import incremental, layout, reporting
from ridelake.operators import star
from ridelake.operators.events import event_decode
from ridelake.plans.inputs import create_partitioned_silver
from ridelake.plans.settings import REPORT_DAY
from ridelake.schema import PROCESS_DAY
from ridelake.sources.dataset import load_ride_topic, load_silver, load_table
from ridelake.sources.lake import write_table
from ridelake.sources.scratch import new_scratch_path


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked weekly revenue report for rides processed on 2025-02-03."""
    silver_path = create_partitioned_silver(spark, data_dir)
    gold_path = new_scratch_path(spark, "revenue-report")
    return reporting.revenue_report(
        spark, silver_path, gold_path, REPORT_DAY, allow_missing=True
    )


def revenue_report_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked weekly revenue report for every processing day."""
    gold_path = new_scratch_path(spark, "revenue-reports")
    return reporting.revenue_report_all_days(load_silver(spark, data_dir), gold_path)


def report_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stale partitions in a copy of the gold reports and flag the backfilled rows."""
    gold_path = new_scratch_path(spark, "stale-reports")
    write_table(load_table(spark, data_dir, "gold_reports"), gold_path, PROCESS_DAY)
    backfilled_days = reporting.report_stale_days(
        load_silver(spark, data_dir), gold_path
    )
    reports = reporting.read_revenue_reports(spark, gold_path)
    return reports.withColumn("caught_up", process_date().isin(backfilled_days))


def rides_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides and revenue by pickup date and hour."""
    gold_path = new_scratch_path(spark, "rides-by-hour")
    return reporting.consolidate_by_time(
        load_silver(spark, data_dir), gold_path, "hour"
    )


def rides_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides and revenue by pickup cell."""
    gold_path = new_scratch_path(spark, "rides-by-location")
    return reporting.consolidate_by_location(load_silver(spark, data_dir), gold_path)


def daily_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily gold from rows processed before 2025-03-05, then load the rest incrementally."""
    gold_path = new_scratch_path(spark, "daily-gold")
    silver = load_silver(spark, data_dir)
    is_new = ~processed_before(date(2025, 3, 5))
    incremental.refresh_daily_gold(silver.filter(~is_new), gold_path, load="initial")
    incremental.refresh_daily_gold(silver.filter(is_new), gold_path, load="2025-03-05")
    return incremental.read_daily_gold(spark, gold_path)


def silver_by_ride_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorganise silver by ride date and read back the two weeks around New Year 2025."""
    table_path = new_scratch_path(spark, "by-ride-date")
    layout.organise_by_ride_date(load_silver(spark, data_dir), table_path)
    return layout.read_ride_dates(spark, table_path, "2024-12-23", "2025-01-05")


def ride_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the fact rows joined to their dimensions."""
    star_schema = reporting.ride_star_schema(
        load_silver(spark, data_dir), new_scratch_path(spark, "star")
    )
    return star.join_dimensions(star_schema).select(
        "key",
        "date_key",
        "iso_weekday",
        "pickup_hour",
        "pickup_location",
        "dropoff_location",
        "pickup_centre_longitude",
        "pickup_centre_latitude",
        "fare_amount",
        "passenger_count",
    )


def star_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and cube revenue by quarter, day type and pickup cell."""
    star_schema = reporting.ride_star_schema(
        load_silver(spark, data_dir), new_scratch_path(spark, "star")
    )
    return star.revenue_cube(star_schema)


def location_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from silver, then upsert locations from the topic's rides."""
    dimension_path = new_scratch_path(spark, "locations")
    new_rides = event_decode(load_ride_topic(spark, data_dir))
    incremental.upsert_location_dimension(
        load_silver(spark, data_dir), dimension_path, load="silver"
    )
    incremental.upsert_location_dimension(new_rides, dimension_path, load="topic")
    return incremental.read_location_dimension(spark, dimension_path)
