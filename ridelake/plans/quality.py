"""Plans that validate and clean the silver table."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.jobs import cleaning
from ridelake.operators import audit, duplicates, lateness, quality
from ridelake.sources.dataset import load_silver, load_table
from ridelake.sources.lake import read_parquet
from ridelake.sources.scratch import new_scratch_path


def validate_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every silver row with the validation rules it violates."""
    return quality.validate_rides(load_silver(spark, data_dir))


def daily_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule violations per processing day and whether at most 10% of its rows are invalid."""
    report_path = new_scratch_path(spark, "quality-report")
    return cleaning.daily_quality_gate(load_silver(spark, data_dir), report_path).report


def standardise_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim keys, parse timestamps, repair coordinates and null out invalid values in silver."""
    table_path = new_scratch_path(spark, "standardised")
    return cleaning.standardise_silver(load_silver(spark, data_dir), table_path)


def clean_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split silver into clean and rejected rows and return the clean table, deduplicated by key."""
    lake_path = new_scratch_path(spark, "cleaning")
    cleaning.clean_silver(
        load_silver(spark, data_dir), f"{lake_path}/clean", f"{lake_path}/rejected"
    )
    return read_parquet(spark, f"{lake_path}/clean")


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, whether their rows conflict, and how much they inflate totals."""
    return duplicates.repeated_key_report(load_silver(spark, data_dir))


def double_charged_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of keys that record the same trip within one minute of each other."""
    return duplicates.double_charged_rides(load_silver(spark, data_dir))


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of rides ingested by number of days since the ride."""
    return lateness.landing_completeness(load_silver(spark, data_dir))


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that were dropped or duplicated between bronze and silver."""
    lines = load_table(spark, data_dir, "bronze_lines")
    return audit.bronze_silver_reconciliation(lines, load_silver(spark, data_dir))
