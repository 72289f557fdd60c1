"""Jobs that compact or repartition silver without changing its data."""

import logging
import uuid
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, lit, pmod
from pyspark.sql.types import DateType, StringType, StructType

from ridelake.functions.measures import money_sum
from ridelake.functions.times import month_label, process_date, ride_date
from ridelake.jobs.reporting import IntegrityError
from ridelake.operators.filters import parse_date_range, processing_date_stamp
from ridelake.relational import broadcast_if_small, create_local_df
from ridelake.schema import PROCESS_DAY, RIDE_FIELDS, SILVER_SCHEMA, build_schema
from ridelake.session import map_concurrently
from ridelake.sources import storage
from ridelake.sources.lake import (
    read_parquet,
    write_and_read_back,
    write_table,
    write_without_shuffle,
)
from ridelake.sources.silver import (
    Compaction,
    compacted_folder,
    compaction_manifest,
    read_compactions,
    file_processing_day,
    file_name,
    read_silver,
    replaced_files,
    replaced_files_folder,
)

log = logging.getLogger(__name__)

_BY_RIDE_DATE_SCHEMA = StructType(
    [
        *build_schema(ride_date=DateType()),
        *SILVER_SCHEMA,
        *build_schema(ride_month=StringType()),
    ]
)


class _CompactionTarget(NamedTuple):
    """Expected file and row counts of a daily partition after compaction."""

    files: int
    rows: int


def compact_silver(
    spark: SparkSession, silver: str, file_bytes: int = 128 * 2**20
) -> dict[date, tuple[int, int]]:
    """Compact each fragmented daily partition into files of about ``file_bytes``.

    Partitions that are already compact are not read. Each partition's new files are committed
    atomically, after their row count is verified. Files appended concurrently stay in the table.
    Returns each day's file counts before and after compaction.
    """
    if storage.input_files(read_silver(spark, silver)).isEmpty():
        return {}
    rides = read_silver(spark, silver, schema=None, with_file=True)
    file_stats = _count_files_by_day(rides)
    counts_before = counts_after = {
        day: file_count for day, file_count, _ in file_stats
    }
    candidates = {
        day: file_count
        for day, file_count, uncompacted in file_stats
        if uncompacted and file_count > 1
    }
    targets = _find_fragmented_days(rides, candidates, file_bytes)
    if targets:
        run_id = f"r{uuid.uuid4().hex}"
        compacted = _rewrite(rides, targets, compacted_folder(silver, run_id))
        row_counts = dict(compacted.groupBy(process_date()).count().collect())
        if row_counts != {day: target.rows for day, target in targets.items()}:
            raise IntegrityError(
                f"the compacted files do not hold the rows of {silver}"
            )
        _write_replaced_manifest(rides, silver, list(targets), run_id)
        counts_after = counts_before | {
            day: file_count for day, file_count, _ in _count_files_by_day(compacted)
        }

        def commit_partition(day: date) -> None:
            manifest = compaction_manifest(spark, silver, day)
            manifest.read()
            manifest.publish(Compaction(run_id, counts_after[day])._asdict())

        map_concurrently(spark, commit_partition, targets)
    log.info("compacted %d of %d days", len(targets), len(counts_before))
    return {day: (counts_before[day], counts_after[day]) for day in counts_before}


def compaction_report(
    spark: SparkSession, silver: str, file_counts: dict[date, tuple[int, int]]
) -> DataFrame:
    """Report each day's current row count, distinct row count and revenue with its file counts."""
    file_counts_df = create_local_df(
        spark,
        ((day, *counts) for day, counts in file_counts.items()),
        "process_date date, files_before int, files_after int",
    )
    return (
        read_silver(spark, silver)
        .groupBy(process_date().alias("process_date"), *RIDE_FIELDS)
        .count()
        .groupBy("process_date")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            money_sum(col("fare_amount") * col("count")).alias("total_revenue"),
        )
        .join(file_counts_df, "process_date")
    )


def organise_by_ride_date(
    silver: DataFrame, table: str, mode: str = "errorifexists"
) -> int:
    """Write all rides partitioned by ride month and sorted by ride date, and return the row count.

    Rides without a date go to the null partition.
    """
    rides = silver.withColumn("ride_date", ride_date())
    rides = rides.withColumn("ride_month", month_label("ride_date"))
    written_count = write_and_read_back(
        rides, table, ["ride_month"], sort_by=["ride_date"], mode=mode
    ).count()
    if written_count != (expected_count := silver.count()):
        raise IntegrityError(
            f"{table} holds {written_count} rows, but silver has {expected_count}"
        )
    return written_count


def read_ride_dates(spark: SparkSession, table: str, start: str, end: str) -> DataFrame:
    """Read a date range from an ``organise_by_ride_date`` table, pruning partitions by month."""
    start_date, end_date = parse_date_range(start, end)
    return (
        read_parquet(spark, table, _BY_RIDE_DATE_SCHEMA)
        .filter(
            col("ride_month").between(
                month_label(lit(start_date)), month_label(lit(end_date))
            )
        )
        .filter(col("ride_date").between(start_date, end_date))
        .drop("ride_month")
    )


def _is_uncompacted() -> Column:
    return ~col("uri").contains(compacted_folder("", ""))


def _count_files_by_day(rides: DataFrame) -> list[tuple[date, int, int]]:
    """Return each processing date with its total and uncompacted file counts."""
    by_day = storage.input_files(rides).groupBy(file_processing_day(file_name("uri")))
    return by_day.agg(count("*"), count_if(_is_uncompacted())).collect()


def _write_replaced_manifest(
    rides: DataFrame, silver: str, days: list[date], run: str
) -> None:
    """Write the paths of the files that a run replaces, plus those replaced by earlier runs."""
    spark = rides.sparkSession
    previous = {
        day: compaction
        for day, compaction in read_compactions(spark, silver).items()
        if day in days
    }
    replaced_paths = (
        storage.input_files(rides)
        .filter(_is_uncompacted())
        .select(file_name("uri"))
        .union(replaced_files(spark, silver, previous))
    )
    by_day = processing_date_stamp(replaced_paths, file_processing_day("name")).filter(
        process_date().isin(days)
    )
    write_table(by_day, replaced_files_folder(silver, run), PROCESS_DAY)


def _find_fragmented_days(
    rides: DataFrame, file_counts: dict[date, int], file_bytes: int
) -> dict[date, _CompactionTarget]:
    """Return targets for the given days that fit in fewer files. Other days are not scanned."""
    daily_stats = (
        rides.filter(process_date().isin(list(file_counts)))
        .groupBy(process_date().alias("day"), "file.file_name", "file.file_size")
        .count()
        .groupBy("day")
        .agg(ceil(F.sum("file_size") / file_bytes), F.sum("count"))
    )
    targets = {
        day: _CompactionTarget(file_count, row_count)
        for day, file_count, row_count in daily_stats.collect()
    }
    return {
        day: target
        for day, target in targets.items()
        if target.files < file_counts[day]
    }


def _rewrite(
    rides: DataFrame, due: dict[date, _CompactionTarget], folder: str
) -> DataFrame:
    """Rewrite each day in ``due`` to its target file count, one task per file, and read it back.

    Rows are assigned to tasks by a hash of their source file name and row index. This is
    deterministic across task retries and distributes rows evenly, including duplicates.
    """
    spark = rides.sparkSession
    file_counts = [target.files for target in due.values()]
    task_offsets = accumulate(file_counts, initial=0)
    plan = create_local_df(
        spark,
        zip(due, file_counts, task_offsets),
        "day date, files int, first_task int",
    )
    task_id = col("first_task") + pmod(
        F.hash("file.file_name", "file.row_index"), col("files")
    )
    repartitioned = (
        rides.filter(process_date().isin(*due))
        .join(broadcast_if_small(plan, len(due)), process_date() == col("day"))
        .select(*rides.drop("file").columns, task_id.alias("task"))
        .repartitionById(sum(file_counts), "task")
    )
    write_without_shuffle(repartitioned.drop("task"), folder, PROCESS_DAY)
    return read_parquet(spark, folder, SILVER_SCHEMA)
