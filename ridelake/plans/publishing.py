"""Plans that read from the bronze CSV files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, json_object_keys, substring

from ridelake.functions.measures import ride_measures
from ridelake.functions.times import process_date
from ridelake.jobs import flows, ingestion, publishing, warehouse
from ridelake.operators.events import event_decode
from ridelake.plans.inputs import create_bronze_files
from ridelake.plans.settings import REPLAY_DAY
from ridelake.schema import RIDE_FIELDS, RIDE_SCHEMA, to_string_schema
from ridelake.sources.dataset import load_table
from ridelake.sources.feed import read_feed
from ridelake.sources.lake import read_parquet
from ridelake.sources.replay import replay_csv_files
from ridelake.sources.scratch import new_scratch_path
from ridelake.sources.silver import read_silver
from ridelake.sources.topic import FileTopic
from ridelake.streaming.sinks import read_appended


def publish_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all bronze rides and return each message's JSON field names and decoded values."""
    topic = FileTopic(new_scratch_path(spark, "topic"))
    publishing.publish_rides(spark, create_bronze_files(spark, data_dir), topic)
    field_names = array_join(json_object_keys(col("payload").cast("string")), ",")
    return event_decode(topic.read(spark)).select(
        "topic", "msg_key", field_names.alias("json_fields"), *RIDE_FIELDS
    )


def publish_labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each bronze line as an event with string values and return the decoded feed."""
    feed_path = new_scratch_path(spark, "feed")
    publishing.publish_labelled_events(
        spark, create_bronze_files(spark, data_dir), feed_path
    )
    events = event_decode(read_feed(spark, feed_path), to_string_schema(RIDE_SCHEMA))
    return events.select("event_type", *RIDE_FIELDS)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze lines with strict parsing and return the quarantined lines with their reasons."""
    lake_path = new_scratch_path(spark, "strict-load")
    lines = load_table(spark, data_dir, "bronze_lines")
    publishing.csv_quarantine(lines, f"{lake_path}/rides", f"{lake_path}/quarantine")
    return read_parquet(spark, f"{lake_path}/quarantine")


def publish_then_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and ingest overlapping date ranges on two processing days, then aggregate silver."""
    lake_path = new_scratch_path(spark, "two-runs")
    bronze_path = create_bronze_files(spark, data_dir)
    topic = FileTopic(f"{lake_path}/topic")
    silver = f"{lake_path}/silver"
    checkpoint = f"{lake_path}/checkpoint"
    for start, end, day in (
        ("2023-01-01", "2024-07-01", REPLAY_DAY),
        ("2024-01-01", "2025-01-01", REPLAY_DAY + timedelta(days=1)),
    ):
        flows.publish_then_ingest(
            spark, bronze_path, topic, silver, checkpoint, start, end, as_of=day
        )
    month = substring("pickup_datetime", 1, 7)
    return (
        read_silver(spark, silver)
        .groupBy(process_date().alias("process_date"), month.alias("ride_month"))
        .agg(*ride_measures())
    )


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 2023 and 2024 rides from CSV through the topic into silver, then rank the weeks."""
    lake_path = new_scratch_path(spark, "bronze-to-gold")
    return flows.bronze_to_gold(
        spark,
        create_bronze_files(spark, data_dir),
        FileTopic(f"{lake_path}/topic"),
        silver=f"{lake_path}/silver",
        gold=f"{lake_path}/gold",
        checkpoint=f"{lake_path}/checkpoint",
        start="2023-01-01",
        end="2025-01-01",
        as_of=REPLAY_DAY,
    )


def bronze_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bronze rides into the star schema and return a reconciliation by pickup date."""
    lake_path = new_scratch_path(spark, "bronze-to-star")
    lines = load_table(spark, data_dir, "bronze_lines")
    return warehouse.bronze_to_star(
        lines, f"{lake_path}/silver", f"{lake_path}/rejected", f"{lake_path}/gold"
    )


def stream_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return silver, streaming at most a third of the bronze files per micro-batch."""
    lake_path = new_scratch_path(spark, "backfill")
    lines = load_table(spark, data_dir, "bronze_lines")
    files_per_batch = max(1, lines.select("file_name").distinct().count() // 3)
    for bronze_path in replay_csv_files(lines, f"{lake_path}/bronze"):
        ingestion.stream_backfill(
            spark,
            bronze_path,
            f"{lake_path}/silver",
            f"{lake_path}/checkpoint",
            files_per_batch,
            REPLAY_DAY,
        )
    return read_appended(spark, f"{lake_path}/silver")
