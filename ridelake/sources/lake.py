"""Readers and writers for the data lake's Parquet tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from ridelake.schema import PROCESS_DAY
from ridelake.session import (
    CONCURRENT_WRITER_SETTINGS,
    get_unset_defaults,
    with_settings,
)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def read_parquet(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read Parquet directories. Passing a schema sets the column order and allows empty tables."""
    paths = [paths] if isinstance(paths, str) else paths
    if not paths:
        return create_empty_df(spark, schema)
    reader = spark.read.options(**options)
    if schema is None:
        return reader.parquet(*paths)
    return reader.schema(schema).parquet(*paths).select(*schema.names)


def write_and_count(frame: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write a table and return the row count observed during the write."""
    observation = Observation()
    frame.observe(observation, count("*").alias("rows")).write.mode(mode).parquet(path)
    return observation.get["rows"]


def write_and_read_back(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    sort_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> DataFrame:
    """Write a table with ``write_table`` and read it back."""
    write_table(frame, path, partition_by, sort_by=sort_by, mode=mode)
    return read_parquet(frame.sparkSession, path, frame.schema)


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    sort_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write a table with few files per partition, splitting skewed partitions across tasks."""
    if partition_by:
        # Per-file overhead dominates for a small table with many partitions, so prevent AQE from
        # coalescing the write into a single task.
        aqe_settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
        frame = with_settings(frame.hint("rebalance", *partition_by), aqe_settings)
    if sort_by:
        frame = frame.sortWithinPartitions(*partition_by, *sort_by)
    write_without_shuffle(frame, path, partition_by, mode)


def write_without_shuffle(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "errorifexists",
) -> None:
    """Write a DataFrame from its current partitions, without a shuffle.

    ``mode`` is one of Spark's save modes, or ``overwrite_partitions`` for a dynamic overwrite
    that replaces only the partitions present in the data.
    """
    dynamic_overwrite = mode == "overwrite_partitions"
    if partition_by:
        frame = with_settings(
            frame, get_unset_defaults(frame.sparkSession, CONCURRENT_WRITER_SETTINGS)
        )
    (
        frame.write.partitionBy(*partition_by)
        .mode("overwrite" if dynamic_overwrite else mode)
        .option("partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static")
        .parquet(path)
    )


def day_partition_path(table_path: str, day: date) -> str:
    """Return a processing day's partition path, in the format shared by writers and readers."""
    values = (day.year, day.month, day.day)
    return "/".join(
        [table_path, *(f"{name}={value}" for name, value in zip(PROCESS_DAY, values))]
    )


def partition_overwrite_sink(frame: DataFrame, table_path: str, day: date) -> DataFrame:
    """Overwrite only the given processing day's partition and read it back.

    Writes directly to the partition directory, because a dynamic overwrite would keep the old
    rows when the new result is empty.
    """
    return write_and_read_back(
        frame, day_partition_path(table_path, day), mode="overwrite"
    )


def batch_append_sink(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    batch_id: int | None = None,
) -> None:
    """Append rows to a partitioned table.

    With a ``batch_id``, rows are written to a ``batch_id=N`` directory inside each partition.
    Writing the same batch again overwrites those directories, so retries are idempotent.
    """
    if batch_id is None:
        write_without_shuffle(frame, path, partition_by, "append")
    else:
        batch = frame.withColumn("batch_id", lit(batch_id))
        write_without_shuffle(
            batch, path, [*partition_by, "batch_id"], "overwrite_partitions"
        )
