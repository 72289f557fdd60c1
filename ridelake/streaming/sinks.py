"""Streaming sinks with exactly-once semantics across restarts, crashes and retries."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridelake.sources import storage
from ridelake.sources.lake import read_parquet
from ridelake.sources.versioned import VersionedTable
from ridelake.streaming.runner import stream_resume, build_stream_writer

_SCHEMA_DIR = "_schema"


def prepare_output_table(df: DataFrame, path: str, checkpoint: str) -> None:
    """Prepare a table for streaming appends and record the schema of ``df`` alongside it.

    A new checkpoint is rejected if the table already has data. Batches are identified by ID, so
    its first batches would be treated as already committed and silently skipped.
    """
    spark = df.sparkSession
    is_new_checkpoint = not storage.exists(spark, f"{checkpoint}/metadata")
    if is_new_checkpoint and set(storage.list_names(spark, path)) - {_SCHEMA_DIR}:
        raise FileExistsError(
            f"{path} was not written from the checkpoint {checkpoint}"
        )
    schema_manifest = storage.Manifest(spark, f"{path}/{_SCHEMA_DIR}")
    if schema_manifest.read() != df.schema.jsonValue():
        schema_manifest.publish(df.schema.jsonValue())


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows that a stream has appended to a table so far. The result may be empty."""
    schema_json = storage.Manifest(spark, f"{path}/{_SCHEMA_DIR}").read()
    if not schema_json:
        raise FileNotFoundError(f"no stream has written to {path}")
    return read_parquet(spark, path, StructType.fromJson(schema_json))


def stream_parquet_sink(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Append the stream to a Parquet table. Its metadata log excludes files from failed batches."""
    prepare_output_table(stream_df, path, checkpoint)
    writer = (
        build_stream_writer(stream_df, checkpoint)
        .format("parquet")
        .option("path", path)
    )
    return stream_resume(
        stream_df.sparkSession, writer.partitionBy(*partition_by), checkpoint, every
    )


def stream_batch_sink(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new and updated rows to ``write_batch``, which must be idempotent."""
    writer = (
        build_stream_writer(stream_df, checkpoint)
        .outputMode("update")
        .foreachBatch(write_batch)
    )
    return stream_resume(stream_df.sparkSession, writer, checkpoint, every)


def stream_upsert_sink(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    keys: Sequence[str],
    partition_expr: Column | None = None,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a ``VersionedTable``, keeping one row per ``keys``.

    Only partitions with updated rows are rewritten, after ``postprocess`` is applied to them.
    Updated rows hold full totals rather than deltas, so replaying a batch is idempotent.
    """
    value_cols = [name for name in stream_df.columns if name not in keys]

    def upsert(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        existing_df = target_df.select(*stream_df.columns, lit(False).alias("changed"))
        return postprocess(
            existing_df.union(updates_df.withColumn("changed", lit(True)))
            .groupBy(*keys)
            .agg(*(max_by(name, "changed").alias(name) for name in value_cols))
        )

    table = VersionedTable(stream_df.sparkSession, path).create(
        postprocess(stream_df).schema
    )
    return stream_batch_sink(
        stream_df,
        lambda updates_df, _: table.merge(updates_df, upsert, partition_expr),
        checkpoint,
        every,
    )
