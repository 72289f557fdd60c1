"""Sequential multi-stage pipelines. Each stage runs only if the previous one succeeded."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ridelake.jobs.ingestion import ingest_rides
from ridelake.jobs.publishing import publish_rides
from ridelake.jobs.reporting import revenue_report
from ridelake.operators.filters import DateMode, date_range_filter
from ridelake.schema import RIDE_SCHEMA
from ridelake.sources.lake import create_empty_df
from ridelake.sources.topic import Topic
from ridelake.streaming.runner import BatchReport


def publish_then_ingest(
    spark: SparkSession,
    bronze: str,
    topic: Topic,
    silver: str,
    checkpoint: str,
    start: str,
    end: str,
    date_mode: DateMode = "lexical",
    as_of: date | None = None,
) -> list[BatchReport]:
    """Publish the bronze rides, then consume all unread messages into silver."""
    # Validate the date range first, because published messages cannot be rolled back.
    date_range_filter(create_empty_df(spark, RIDE_SCHEMA), start, end, date_mode)
    publish_rides(spark, bronze, topic)
    return ingest_rides(spark, topic, silver, checkpoint, start, end, date_mode, as_of)


def bronze_to_gold(
    spark: SparkSession,
    bronze: str,
    topic: Topic,
    silver: str,
    gold: str,
    checkpoint: str,
    start: str,
    end: str,
    date_mode: DateMode = "lexical",
    as_of: date | None = None,
) -> DataFrame:
    """Publish the bronze rides, ingest them into silver and write the gold revenue report.

    The processing day is resolved once up front, so a run can safely cross midnight.
    """
    processing_day = as_of or datetime.now(UTC).date()
    publish_then_ingest(
        spark, bronze, topic, silver, checkpoint, start, end, date_mode, processing_day
    )
    return revenue_report(spark, silver, gold, processing_day, allow_missing=True)
