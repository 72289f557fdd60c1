"""Readers for the silver table: rides partitioned by processing day and optionally compacted.

Compaction leaves the landed files in place. It writes compacted files under ``_compaction``, along
with a Parquet list of the landed files they replace, and records both in a per-day manifest. A plain
Parquet read skips that directory and scans the landed files; these readers return the same rows
from fewer files. Once all consumers use them, a retention policy may expire the ``superseded_files``.
"""

from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_date,
    regexp_extract,
    substring_index,
)
from pyspark.sql.types import StringType, StructType

from ridelake.functions.times import process_date
from ridelake.schema import PROCESS_DAY, SILVER_SCHEMA, build_schema
from ridelake.sources import storage
from ridelake.sources.lake import day_partition_path, create_empty_df, read_parquet

_FILE_LIST_SCHEMA = build_schema(name=StringType())


class Compaction(NamedTuple):
    """The run ID and output file count of a day's latest compaction."""

    run: str
    files: int


def compaction_manifest(
    spark: SparkSession, table_path: str, day: date
) -> storage.Manifest:
    """Return the manifest that records a day's ``Compaction``."""
    return storage.Manifest(spark, f"{table_path}/_compaction/days/{day}")


def read_compactions(
    spark: SparkSession, table_path: str, day: date | None = None
) -> dict[date, Compaction]:
    """Map each compacted day to its compaction. If ``day`` is given, read only its manifest."""
    names = (
        [str(day)]
        if day
        else storage.list_names(spark, f"{table_path}/_compaction/days")
    )
    days = map(date.fromisoformat, names)
    entries = {d: compaction_manifest(spark, table_path, d).read() for d in days}
    return {d: Compaction(**entry) for d, entry in entries.items() if entry}


def compacted_folder(table_path: str, run_id: str) -> str:
    """Return the directory of a run's compacted files, partitioned by processing day."""
    return f"{table_path}/_compaction/data/run={run_id}"


def replaced_files_folder(table_path: str, run_id: str) -> str:
    """Return the directory of a run's list of replaced files, partitioned by processing day."""
    return f"{table_path}/_compaction/replaced/{run_id}"


def file_name(uri: Column | str) -> Column:
    """Extract a data file's relative path, starting at its first partition directory."""
    partition_prefix = f"{PROCESS_DAY[0]}="
    return concat(
        lit(partition_prefix), substring_index(uri, partition_prefix, -1)
    ).alias("name")


def file_processing_day(file_path: Column | str) -> Column:
    """Parse the processing day from a data file's partition path."""
    return make_date(
        *(regexp_extract(file_path, rf"{unit}=(\d+)", 1) for unit in PROCESS_DAY)
    )


def superseded_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the ``path`` of every landed file that has been superseded by compacted files."""
    replaced_df = replaced_files(spark, table_path, read_compactions(spark, table_path))
    return replaced_df.select(concat(lit(f"{table_path}/"), "name").alias("path"))


def replaced_files(
    spark: SparkSession, table_path: str, compactions: dict[date, Compaction]
) -> DataFrame:
    """Return the ``name`` of every landed file replaced by the given compactions."""
    paths = [
        day_partition_path(replaced_files_folder(table_path, run), day)
        for day, (run, _) in compactions.items()
    ]
    return read_parquet(spark, paths, _FILE_LIST_SCHEMA)


def read_silver(
    spark: SparkSession,
    table_path: str,
    schema: StructType | None = SILVER_SCHEMA,
    day: date | None = None,
    with_file: bool = False,
) -> DataFrame:
    """Read a silver table, optionally limited to one processing day.

    If ``schema`` is None, it is inferred. ``with_file`` adds each row's ``_metadata`` as ``file``.
    """
    metadata_cols = {"file": col("_metadata")} if with_file else {}
    compactions = read_compactions(spark, table_path, day)
    if not compactions:
        return _read_landed(spark, table_path, schema, day).withColumns(metadata_cols)
    dirs = [
        day_partition_path(compacted_folder(table_path, run), d)
        for d, (run, _) in compactions.items()
    ]
    compacted_df = read_parquet(
        spark, dirs, schema, basePath=f"{table_path}/_compaction/data"
    ).drop("run")
    landed_files_df = storage.input_files(
        _read_landed(spark, table_path, compacted_df.schema, day)
    )
    # Collect individual paths only for files that have not been compacted.
    uncompacted_files_df = (
        landed_files_df.select(file_name("uri"))
        .filter(file_processing_day("name") == day if day else lit(True))
        .join(replaced_files(spark, table_path, compactions), "name", "anti")
    )
    paths = [
        f"{table_path}/{unquote(row.name)}" for row in uncompacted_files_df.collect()
    ]
    if not paths:
        return compacted_df.withColumns(metadata_cols)
    uncompacted_df = read_parquet(
        spark, paths, compacted_df.schema, basePath=table_path
    )
    return compacted_df.withColumns(metadata_cols).union(
        uncompacted_df.withColumns(metadata_cols)
    )


def partition_scan(spark: SparkSession, table_path: str, day: date) -> DataFrame:
    """Read one processing day's rides, scanning only its files. A missing day returns no rows."""
    return read_silver(spark, table_path, day=day).drop(*PROCESS_DAY)


def _read_landed(
    spark: SparkSession, table_path: str, schema: StructType | None, day: date | None
) -> DataFrame:
    if day is None:
        return read_parquet(spark, table_path, schema)
    if not storage.exists(spark, day_partition_path(table_path, day)):
        return create_empty_df(spark, schema or SILVER_SCHEMA)
    # Streaming output may contain files from failed batches. The root metadata log excludes them.
    if storage.exists(spark, f"{table_path}/_spark_metadata"):
        return read_parquet(spark, table_path, schema).filter(process_date() == day)
    return read_parquet(
        spark, day_partition_path(table_path, day), schema, basePath=table_path
    )
