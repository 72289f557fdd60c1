"""Bronze layer: CSV files with a header and one ride per line.

All readers treat a file's first line as its header, regardless of content, and every later line
as a ride unless it is empty or only spaces. Spark's CSV reader would skip additional lines, so
the files are read as text and split by ``csv_fields``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    floor,
    get,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    replace,
    reverse,
    size,
    struct,
    substring_index,
    transform,
    url_decode,
)
from pyspark.sql.types import StructType

from ridelake.functions.csv_text import csv_fields, parse_csv_value
from ridelake.functions.values import has_text, row_index_in_partition
from ridelake.relational import broadcast_if_small
from ridelake.schema import RIDE_SCHEMA
from ridelake.session import (
    first_row_per_partition,
    bind_to_session,
    session_with_settings,
)
from ridelake.sources.scratch import materialize

LINES_PER_FILE = 250_000

# Each task reads from only one file, so the first row of a task at file offset 0 is the header.
_NO_FILE_PACKING_SETTINGS = {
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": 2**31 - 1,
}
_TASK_PER_FILE_SETTINGS = {
    **_NO_FILE_PACKING_SETTINGS,
    "spark.sql.files.maxPartitionBytes": "1t",
}
# Streaming rejects row numbering because retries may reorder rows, but file line order is stable.
_CSV_STREAM_SETTINGS = {
    **_NO_FILE_PACKING_SETTINGS,
    "spark.sql.streaming.unsupportedOperationCheck": "false",
}


def csv_scan_typed(
    spark: SparkSession, path: str, schema: StructType = RIDE_SCHEMA
) -> DataFrame:
    """Read CSV files with a declared schema, skipping each file's header and blank lines.

    Fields are matched by position. Empty, missing and unparseable fields become null, and extra
    fields are dropped.
    """
    return _parse_data_lines(_text(spark, path, _NO_FILE_PACKING_SETTINGS)).select(
        *_typed_columns(schema)
    )


def csv_stream_typed(
    spark: SparkSession,
    path: str,
    files_per_batch: int,
    schema: StructType = RIDE_SCHEMA,
) -> DataFrame:
    """Stream CSV files in micro-batches, parsed as in ``csv_scan_typed``, adding ``file_name``."""
    reader = session_with_settings(spark, _CSV_STREAM_SETTINGS).readStream
    lines = reader.option("maxFilesPerTrigger", files_per_batch).text(
        path, recursiveFileLookup=True
    )
    return _parse_data_lines(lines).select(
        _file_name().alias("file_name"), *_typed_columns(schema)
    )


def csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file`` with the column names in its ``header``, reading only the first line."""
    lines = _text(spark, path, _TASK_PER_FILE_SETTINGS).select(
        "_metadata.file_path", "value"
    )
    first_lines = first_row_per_partition(lines)
    return first_lines.select("file_path", csv_fields("value")).toDF("file", "header")


def csv_scan_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV line as a ``record`` that maps its file's header names to raw strings.

    Values are not trimmed or cast. Empty fields are ``''`` and missing trailing fields are null.
    If a header has duplicate names, the last occurrence is used.
    """
    names = array_distinct("header")
    field_indices = transform(
        names, lambda name: size("header") - array_position(reverse("header"), name)
    )
    layouts = csv_headers(spark, path).select(
        "file", names.alias("names"), field_indices.cast("array<int>").alias("places")
    )
    headers, file_count = materialize(layouts, "csv-headers")
    values = transform("places", lambda index: get("fields", index))
    return (
        _parse_data_lines(_text(spark, path, _NO_FILE_PACKING_SETTINGS))
        .join(broadcast_if_small(headers, file_count, row_bytes=512), "file")
        .select(map_from_arrays("names", values).alias("record"))
    )


def restore_csv_files(
    lines: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write a table of archived lines back as CSV files, in one directory per ``file_name``.

    Files longer than ``lines_per_file`` are split into chunks that each start with the header,
    so no single task has to write a very large file.
    """
    partition_cols = ["file_name", "piece"]
    lines = lines.withColumn("piece", floor(col("line_no") / lines_per_file))
    headers = (
        lines.groupBy(*partition_cols)
        .agg(F.min(struct("line_no", "line_text")).alias("first"))
        .withColumn("header", F.min("first").over(Window.partitionBy("file_name")))
        .filter(col("header.line_no") < col("first.line_no"))
        .select(*partition_cols, "header.line_no", "header.line_text")
    )
    (
        lines.unionByName(headers)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .mode("append")
        .text(path)
    )


def _text(
    spark: SparkSession, path: str, split_settings: dict[str, object]
) -> DataFrame:
    """Read files as text lines. A scan keeps the split settings of the session that created it."""
    lines = session_with_settings(spark, split_settings).read.text(
        path, recursiveFileLookup=True
    )
    return bind_to_session(lines, spark)


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    """Return each line's ``file`` and parsed ``fields``, skipping headers and blank lines."""
    is_header = (row_index_in_partition() == 0) & (
        col("_metadata.file_block_start") == 0
    )
    return (
        lines.select("_metadata.file_path", "value", is_header.alias("is_header"))
        .filter(~col("is_header") & has_text("value"))
        .select(col("file_path").alias("file"), csv_fields("value").alias("fields"))
    )


def _typed_columns(schema: StructType) -> list[Column]:
    return [
        parse_csv_value(get("fields", index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]


def _file_name() -> Column:
    """Return the name of a row's source file, using the original name for restored files."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    # The original name is escaped twice: as a partition value, and again as part of a URI.
    partition_value = regexp_extract("file", r"/file_name=([^/]++)/piece=", 1)
    basename = substring_index("file", "/", -1)
    return percent_decode(
        coalesce(nullif(percent_decode(partition_value), lit("")), basename)
    )
