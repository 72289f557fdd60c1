"""Data quality audits for CSV lines, the event log, and the bronze, silver and gold layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    count,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from ridelake.functions.csv_text import csv_fields, parse_csv_value
from ridelake.functions.json_text import (
    matches_serialized_schema,
    json_members,
    deduplicate_members,
)
from ridelake.functions.times import process_date
from ridelake.functions.values import has_text
from ridelake.relational import broadcast_if_small, with_columns_no_pushdown
from ridelake.schema import (
    NUMBER_FIELDS,
    PROCESS_DAY,
    RIDE_FIELDS,
    RIDE_SCHEMA,
    TEXT_FIELDS,
)
from ridelake.sources.scratch import materialize


def publish_audit(messages: DataFrame) -> DataFrame:
    """Count messages, missing offsets, empty and duplicate payloads, and bytes per topic partition.

    Payloads are compared by SHA-256 digest to avoid shuffling the full payloads.
    """
    payload_size = zeroifnull(octet_length("payload"))
    digest = when(payload_size > 0, unhex(sha2("payload", 256)))
    payload_stats = messages.groupBy(
        "topic", "partition_no", digest.alias("digest")
    ).agg(
        count("*").alias("copies"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
        F.sum(payload_size).alias("bytes"),
        F.max("arrived_at").alias("latest"),
    )
    copies = col("copies")
    is_empty = isnull("digest")
    return payload_stats.groupBy("topic", "partition_no").agg(
        F.sum(copies).alias("messages"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.max("last") - F.min("first") + 1 - F.sum(copies)).alias("missing_offsets"),
        F.sum(when(is_empty, copies).otherwise(0)).alias("empty_payloads"),
        F.sum(when(is_empty, 0).otherwise(copies - 1)).alias("repeated_payloads"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("latest").alias("last_arrival"),
    )


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Report message counts, time range and schema conformance per top-level field and JSON type.

    Messages are pre-aggregated by their full field list, since nearly all share a few schemas.
    Payloads that exactly match the declared serialization skip JSON parsing.
    """
    declared_types = {
        name: "string" if name in TEXT_FIELDS else "number" for name in RIDE_FIELDS
    }
    declared = arrays_zip(
        lit(list(declared_types)).alias("field_name"),
        lit(list(declared_types.values())).alias("json_type"),
    )
    schema_stats = (
        messages.withColumn("usual", matches_serialized_schema("payload", RIDE_SCHEMA))
        .withColumn("members", when(~col("usual"), json_members("payload")))
        .groupBy("usual", "members")
        .agg(
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    members = when(col("usual"), declared).otherwise(
        deduplicate_members(col("members"))
    )
    name = col("field_name")
    json_type = col("json_type")
    is_expected = (name.isin(*TEXT_FIELDS) & json_type.isin("string", "null")) | (
        name.isin(*NUMBER_FIELDS) & json_type.isin("number", "null")
    )
    return (
        schema_stats.select("*", inline(members))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("expected", is_expected)
    )


def filter_ride_lines(lines: DataFrame) -> DataFrame:
    """Return the archived CSV data lines, each with its file's ``header``.

    Blank lines and the first line of each file are dropped.
    """
    first_line = F.min(struct("line_no", "line_text"))
    headers, n_files = materialize(
        lines.groupBy("file_name").agg(
            first_line["line_no"].alias("header_no"),
            first_line["line_text"].alias("header"),
        ),
        "headers",
    )
    return (
        lines.join(broadcast_if_small(headers, n_files, row_bytes=256), "file_name")
        .filter((col("line_no") > col("header_no")) & has_text("line_text"))
        .drop("header_no")
    )


def parse_ride_lines(lines: DataFrame) -> DataFrame:
    """Parse the output of ``filter_ride_lines`` into raw ``fields`` and typed ride columns."""
    return (
        filter_ride_lines(lines)
        .withColumn("fields", csv_fields("line_text"))
        .withColumns(
            {
                f.name: parse_csv_value(_field_text(f.name), f.dataType)
                for f in RIDE_SCHEMA
            }
        )
    )


def validate_csv_lines(lines: DataFrame) -> DataFrame:
    """Add each ride line's typed fields and first rejection ``reason``, which is null if valid."""
    has_bad_number = lit(False)
    for name in NUMBER_FIELDS:
        has_bad_number |= isnull(name) & (_field_text(name) != "")
    reason = (
        when(col("line_text") == col("header"), "repeated_header")
        .when(size("fields") < len(RIDE_FIELDS), "too_few_fields")
        .when(size("fields") > len(RIDE_FIELDS), "too_many_fields")
        .when(has_bad_number, "bad_number")
    )
    return with_columns_no_pushdown(parse_ride_lines(lines), reason=reason).drop(
        "fields", "header"
    )


def bronze_silver_reconciliation(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Return bronze keys whose silver row count differs, with status lost, short or multiplied."""
    keyed_lines = with_columns_no_pushdown(
        filter_ride_lines(lines), key=csv_fields("line_text")[0]
    )
    bronze_counts = (
        keyed_lines.filter(has_text("key"))
        .groupBy(xxhash64("key").alias("key_hash"), "key")
        .agg(count("*").alias("bronze_rows"), F.min("file_name").alias("first_file"))
    )
    silver_counts = silver.groupBy(xxhash64("key").alias("key_hash"), "key").agg(
        count("*").alias("silver_rows")
    )
    bronze_rows = col("bronze_rows")
    silver_rows = col("silver_rows")
    status = (
        when(silver_rows == 0, "lost")
        .when(silver_rows < bronze_rows, "short")
        .otherwise("multiplied")
    )
    return (
        bronze_counts.join(silver_counts, ["key_hash", "key"], "left")
        .fillna(0, ["silver_rows"])
        .filter(bronze_rows != silver_rows)
        .select("key", bronze_rows, silver_rows, status.alias("status"), "first_file")
    )


def find_stale_days(reported: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return each processing ``day`` whose weekly reports differ from the recomputed ones.

    ``in_fresh`` flags days present in ``recomputed``. Ride counts must match exactly, revenue to
    the cent, and averages within rounding error. If a week was reported in multiple rows, their
    totals are summed, and the recomputed averages must fall within the range of the reported ones.
    """
    week_keys = [*PROCESS_DAY, "week_of_year"]
    avg_cols = ("avg_ticket", "avg_passenger")
    reported_totals = reported.groupBy(*week_keys).agg(
        F.sum("total_rides").alias("rides"),
        array_repeat(F.sum("total_revenue"), 2).alias("total_revenue_range"),
        *(array(F.min(name), F.max(name)).alias(f"{name}_range") for name in avg_cols),
    )

    def is_in_range(name: str, abs_tolerance: float) -> Column:
        value = col(name)
        bounds = col(f"{name}_range")
        tolerance = abs_tolerance + 1e-12 * F.abs(value)
        within_bounds = value.between(bounds[0] - tolerance, bounds[1] + tolerance)
        return coalesce(within_bounds, value.eqNullSafe(bounds[0]))

    matches = col("rides").eqNullSafe(col("total_rides")) & is_in_range(
        "total_revenue", 0.005
    )
    for name in avg_cols:
        matches &= is_in_range(name, 1e-9)
    return (
        recomputed.join(reported_totals, week_keys, "full")
        .groupBy(process_date().alias("day"))
        .agg(
            bool_and(matches).alias("holds"),
            (count("total_rides") > 0).alias("in_fresh"),
        )
        .filter(~col("holds"))
        .drop("holds")
    )


def _field_text(name: str) -> Column:
    return get("fields", RIDE_FIELDS.index(name))
