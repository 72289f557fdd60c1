"""Plans that return the output of each step of the main pipeline, in pipeline order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ridelake.jobs import ingestion, publishing
from ridelake.operators import events, filters, revenue
from ridelake.plans.inputs import Replay, create_bronze_files, create_partitioned_silver
from ridelake.plans.settings import REPLAY_DAY, REPORT_DAY
from ridelake.schema import MESSAGE_ID, PROCESS_DAY, RIDE_FIELDS
from ridelake.sources import bronze, lake, silver
from ridelake.sources.dataset import load_ride_topic, load_silver, load_table
from ridelake.sources.replay import replay_feed
from ridelake.sources.scratch import new_scratch_path
from ridelake.sources.topic import FileTopic
from ridelake.streaming.sinks import read_appended

_YEAR_RANGE = ("2024-01-01", "2024-12-31")


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze files with the ride schema, returning one typed ride per line."""
    return bronze.csv_scan_typed(spark, create_bronze_files(spark, data_dir))


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze files by header name, keeping every ride field as a raw string."""
    records = bronze.csv_scan_raw(spark, create_bronze_files(spark, data_dir))
    return records.select(*(col("record")[name].alias(name) for name in RIDE_FIELDS))


def event_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each silver ride to the JSON payload that a producer would send."""
    return events.event_encode(load_silver(spark, data_dir).select(*RIDE_FIELDS))


def event_encode_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each bronze line to a labelled JSON payload with only string values."""
    return events.event_encode_labelled(
        bronze.csv_scan_raw(spark, create_bronze_files(spark, data_dir))
    )


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver to a new topic, as when backfilling a new consumer, and return its rides."""
    topic = FileTopic(new_scratch_path(spark, "topic"))
    publishing.event_publish(event_encode(spark, data_dir), topic)
    return events.event_decode(topic.read(spark)).select("topic", *RIDE_FIELDS)


def event_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ride topic's raw messages into an archive, starting at the earliest offset."""
    return _archive_topic(spark, data_dir, runs=1)


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's archived message count and last offset after two restarts."""
    return (
        _archive_topic(spark, data_dir, runs=3)
        .groupBy("partition_no")
        .agg(count("*").alias("messages"), F.max("msg_offset").alias("last_offset"))
    )


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message in the ride topic. Malformed messages have all ride fields null."""
    return events.event_decode(load_ride_topic(spark, data_dir)).select(
        *MESSAGE_ID, *RIDE_FIELDS
    )


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter silver to rides in 2024, including the whole of the end date."""
    return filters.date_range_filter(
        load_silver(spark, data_dir), *_YEAR_RANGE, mode="calendar"
    )


def date_range_filter_lexical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter silver to 2024 by string comparison, which excludes rides during the end date."""
    return filters.date_range_filter(
        load_silver(spark, data_dir), *_YEAR_RANGE, mode="lexical"
    )


def processing_date_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the processing day that a consumer would partition by to the topic's rides."""
    return filters.processing_date_stamp(event_decode(spark, data_dir), REPLAY_DAY)


def stream_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the labelled feed's rides into a silver table partitioned by date received."""
    base_path = new_scratch_path(spark, "labelled-silver")
    for feed_path in replay_feed(
        load_table(spark, data_dir, "labelled_events"), f"{base_path}/feed"
    ):
        ingestion.ingest_labelled_feed(
            spark, feed_path, f"{base_path}/silver", f"{base_path}/checkpoint"
        )
    return read_appended(spark, f"{base_path}/silver")


def batch_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's rides as one batch to a silver table partitioned by arrival date."""
    table_path = new_scratch_path(spark, "appended-silver")
    rides = ingestion.to_silver_rides(
        events.event_decode(load_ride_topic(spark, data_dir))
    )
    lake.batch_append_sink(rides, table_path, PROCESS_DAY)
    return lake.read_parquet(spark, table_path, rides.schema)


def partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rides processed on 2025-02-03, scanning only that day's partition."""
    return silver.partition_scan(
        spark, create_partitioned_silver(spark, data_dir), REPORT_DAY
    )


def week_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's calendar-year and ISO week keys, which can differ at year boundaries."""
    rides = load_silver(spark, data_dir).select("key", "pickup_datetime")
    return revenue.week_key(revenue.week_key(rides, "calendar_year"), "iso")


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ride measures by the calendar-year week key used in the daily report."""
    return revenue.weekly_revenue(
        revenue.week_key(load_silver(spark, data_dir), "calendar_year")
    )


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the weeks from ``weekly_revenue`` by revenue, then by average passenger count."""
    return revenue.revenue_ranking(weekly_revenue(spark, data_dir))


def rides_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ride measures by pickup date."""
    return revenue.rides_by_time(load_silver(spark, data_dir), "day")


def _archive_topic(spark: SparkSession, data_dir: str, runs: int) -> DataFrame:
    replay = Replay(spark, data_dir, "archive", instalments=runs)
    for topic in replay:
        ingestion.archive_topic(spark, topic, replay.table, replay.checkpoint)
    return replay.appended()
