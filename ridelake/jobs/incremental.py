"""Incremental updates to gold tables, without reprocessing earlier loads.

The tables store aggregates that merge exactly: sums, counts, minima and maxima, but not averages.
Each load's ID is committed atomically with its rows, so retries are idempotent. A load writes only
its changed rows to a new table part, and reads return the latest row for each key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ridelake.functions.measures import measures_of_totals, sum_totals
from ridelake.operators.revenue import daily_totals, weekly_totals
from ridelake.operators.star import cell_visits
from ridelake.relational import max_row_per_key
from ridelake.sources.versioned import VersionedTable

# Once a table has this many parts, the next load compacts them into one.
MAX_PARTS = 32


def refresh_daily_gold(rides: DataFrame, gold: str, load: str) -> bool:
    """Merge a batch of rides into daily gold, rewriting only the affected ride dates."""
    return _merge_load(daily_totals(rides), gold, load, "ride_date", sum_totals())


def read_daily_gold(spark: SparkSession, gold: str) -> DataFrame:
    """Return measures per ride date, flagging dates in the latest load as ``refreshed``."""
    table = VersionedTable(spark, gold)
    is_refreshed = col("last_load") == len(table.loads)
    daily_df = _get_latest_records(table, "ride_date")
    return daily_df.select(
        "ride_date", *measures_of_totals(), is_refreshed.alias("refreshed")
    )


def merge_weekly_gold(rides: DataFrame, gold: str, load: str) -> bool:
    """Merge a batch of rides into the revenue totals per ISO week."""
    return _merge_load(weekly_totals(rides), gold, load, "iso_week", sum_totals())


def read_weekly_gold(spark: SparkSession, gold: str) -> DataFrame:
    """Return measures per ISO week, with the number of ``loads`` that contributed to each."""
    weekly_df = _get_latest_records(VersionedTable(spark, gold), "iso_week")
    return weekly_df.select("iso_week", *measures_of_totals(), "loads")


def upsert_location_dimension(rides: DataFrame, dimension: str, load: str) -> bool:
    """Upsert the grid cells visited by a batch of rides into the location dimension."""
    aggregates = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("visits").alias("visits"),
    ]
    return _merge_load(cell_visits(rides), dimension, load, "location", aggregates)


def read_location_dimension(spark: SparkSession, dimension: str) -> DataFrame:
    """Return each visited cell with its outcome in the latest load: inserted, updated or kept."""
    table = VersionedTable(spark, dimension)
    outcome = (
        when(col("first_load") == len(table.loads), "inserted")
        .when(col("last_load") == len(table.loads), "updated")
        .otherwise("kept")
    )
    return _get_latest_records(table, "location").select(
        "location", "first_date", "last_date", "visits", outcome.alias("outcome")
    )


def _get_latest_records(table: VersionedTable, key: str) -> DataFrame:
    df = table.read()
    if len(table.parts) <= 1:
        return df
    return max_row_per_key(df, key, ["last_load", *df.drop(key, "last_load").columns])


def _merge_load(
    summary_df: DataFrame, path: str, load: str, key: str, aggregates: Sequence[Column]
) -> bool:
    """Merge a load's summary into the table, returning False if the load was already merged."""
    table = VersionedTable(summary_df.sparkSession, path)
    if load in table.loads:
        return False
    load_number = lit(len(table.loads) + 1)
    changes_df = summary_df.withColumns(
        {"loads": lit(1), "first_load": load_number, "last_load": load_number}
    )
    merged_df = (
        _get_latest_records(table.create(changes_df.schema), key)
        .unionByName(changes_df)
        .groupBy(key)
        .agg(
            *aggregates,
            F.sum("loads").cast("int").alias("loads"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
    )
    if len(table.parts) < MAX_PARTS:
        table.put(load, merged_df.filter(col("last_load") == load_number), load=load)
    else:
        table.put(load, merged_df, instead_of=table.parts, load=load)
    return True
