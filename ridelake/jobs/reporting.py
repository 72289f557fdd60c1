"""Silver-to-gold jobs: revenue reports, consolidated tables and the star schema."""

import logging
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions.times import process_date
from ridelake.operators import audit, revenue, sketches, star
from ridelake.operators.quality import clean_rides
from ridelake.schema import PROCESS_DAY, REPORT_SCHEMA
from ridelake.sources import storage
from ridelake.sources.lake import (
    partition_overwrite_sink,
    read_parquet,
    write_and_read_back,
    write_table,
    write_without_shuffle,
)
from ridelake.sources.scratch import materialize
from ridelake.sources.silver import partition_scan

log = logging.getLogger(__name__)


class MissingDayError(LookupError):
    """Silver has no rides for the processing date."""


class IntegrityError(RuntimeError):
    """Written data failed a reconciliation or integrity check."""


def revenue_report(
    spark: SparkSession, silver: str, gold: str, day: date, allow_missing: bool = False
) -> DataFrame:
    """Overwrite one daily gold partition with the ranked weekly revenue of its silver partition.

    Each row covers only the week's rides processed on that date. Use ``merge_weekly_gold`` for
    whole weeks.
    """
    rides = partition_scan(spark, silver, day)
    if not allow_missing and rides.isEmpty():
        raise MissingDayError(f"{silver} has no rides processed on {day}")
    ranked = revenue.ranked_weekly_revenue(rides, "calendar_year")
    return partition_overwrite_sink(ranked, gold, day)


def revenue_report_all_days(silver: DataFrame, gold: str) -> DataFrame:
    """Write ``revenue_report`` for every processing date in a single pass over silver."""
    ranked = revenue.ranked_weekly_revenue(silver, "calendar_year", within=PROCESS_DAY)
    return write_and_read_back(
        ranked, gold, PROCESS_DAY, sort_by=["revenue_rank"], mode="overwrite_partitions"
    )


def read_revenue_reports(spark: SparkSession, gold: str) -> DataFrame:
    """Read the ranked weekly revenue for all reported processing dates."""
    return read_parquet(spark, gold, REPORT_SCHEMA)


def report_stale_days(silver: DataFrame, gold: str) -> list[date]:
    """Repair gold partitions that no longer reconcile with silver, and return their dates.

    Missing or incorrect partitions are recomputed, and those absent from silver are emptied.
    The job takes no date, so it can run on a schedule. ``silver`` must be the full table and is
    read once.
    """
    spark = silver.sparkSession
    storage.make_folder(spark, gold)
    ranked = revenue.ranked_weekly_revenue(silver, "calendar_year", within=PROCESS_DAY)
    recomputed, _ = materialize(ranked, "fresh-reports")
    has_rides_by_day = dict(
        audit.find_stale_days(read_revenue_reports(spark, gold), recomputed).collect()
    )
    if any(has_rides_by_day.values()):
        updates = recomputed.filter(process_date().isin(*has_rides_by_day))
        write_table(
            updates,
            gold,
            PROCESS_DAY,
            sort_by=["revenue_rank"],
            mode="overwrite_partitions",
        )
    for day in (day for day, has_rides in has_rides_by_day.items() if not has_rides):
        partition_overwrite_sink(recomputed.drop(*PROCESS_DAY).limit(0), gold, day)
    log.info(
        "repaired %d days that were missing, out of date or gone", len(has_rides_by_day)
    )
    return sorted(has_rides_by_day)


def consolidate_by_time(
    rides: DataFrame, gold: str, grain: Literal["hour", "day"] = "hour"
) -> DataFrame:
    """Overwrite a gold table with hourly or daily measures, partitioned by pickup date."""
    return write_and_read_back(
        revenue.rides_by_time(rides, grain), gold, ["pickup_date"], mode="overwrite"
    )


def consolidate_by_location(
    rides: DataFrame, gold: str, cell_degrees: float = 0.01, mode: str = "errorifexists"
) -> DataFrame:
    """Write the measures per pickup cell as a gold table."""
    return write_and_read_back(
        revenue.rides_by_location(rides, cell_degrees), gold, mode=mode
    )


def store_key_sketches(silver: DataFrame, table: str) -> DataFrame:
    """Write key sketches for the processing dates in ``silver``, and return the full table."""
    daily_sketches = sketches.key_sketches(silver)
    return write_and_read_back(
        daily_sketches, table, ["process_date"], mode="overwrite_partitions"
    )


def ride_star_schema(
    silver: DataFrame, gold: str, mode: str = "errorifexists"
) -> star.StarSchema:
    """Write the fact and dimension tables under ``gold``, and check referential integrity."""
    cleaned_rides, _ = clean_rides(silver)
    return store_star(cleaned_rides, gold, mode)


def store_star(
    cleaned_rides: DataFrame, gold: str, mode: str = "errorifexists"
) -> star.StarSchema:
    """Write and validate the star schema like ``ride_star_schema``, from already cleaned rides.

    Facts are partitioned by year, which is coarse enough to write without an extra shuffle.
    """
    facts = star.build_ride_facts(cleaned_rides)
    write_without_shuffle(facts, f"{gold}/fact_rides", ["pickup_year"], mode)
    facts = read_parquet(cleaned_rides.sparkSession, f"{gold}/fact_rides", facts.schema)
    model = star.StarSchema(
        facts,
        write_and_read_back(
            star.build_date_dimension(facts), f"{gold}/dim_date", mode=mode
        ),
        write_and_read_back(
            star.build_location_dimension(facts), f"{gold}/dim_location", mode=mode
        ),
    )
    if unresolved_keys := star.find_unresolved_keys(model).take(5):
        raise IntegrityError(
            f"facts do not find exactly one dimension row, such as {unresolved_keys}"
        )
    return model
