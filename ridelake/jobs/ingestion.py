"""Ingestion jobs that stream the topic, the labelled feed or stored CSV files into the lake.

Each job resumes from its checkpoint and writes every message exactly once. It stops when it has
caught up, unless ``every`` sets a trigger interval such as ``"1 minute"``.
"""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, when

from ridelake.functions.geo import Box
from ridelake.functions.times import utc_date
from ridelake.operators.areas import validate_filters, route_rides
from ridelake.operators.events import decode_and_validate, event_decode
from ridelake.operators.filters import (
    DateMode,
    date_range_filter,
    filter_with_ride_date,
    location_filter,
    parse_date_range,
    processing_date_stamp,
)
from ridelake.relational import cached
from ridelake.schema import (
    MESSAGE_ID,
    PROCESS_DAY,
    RIDE_EVENT,
    RIDE_FIELDS,
    select_ride_schema,
)
from ridelake.sources import storage
from ridelake.sources.bronze import csv_stream_typed
from ridelake.sources.feed import stream_feed
from ridelake.sources.lake import batch_append_sink
from ridelake.sources.topic import Topic
from ridelake.streaming.runner import BatchReport, await_streams
from ridelake.streaming.sinks import (
    prepare_output_table,
    stream_batch_sink,
    stream_parquet_sink,
)

log = logging.getLogger(__name__)


def event_stream_scan(spark: SparkSession, topic: Topic, *fields: str) -> DataFrame:
    """Read the topic as a stream and decode the given ride fields (all fields by default)."""
    return event_decode(topic.stream(spark), select_ride_schema(*fields))


def ingest_rides(
    spark: SparkSession,
    topic: Topic,
    silver: str,
    checkpoint: str,
    start: str,
    end: str,
    date_mode: DateMode = "lexical",
    as_of: date | None = None,
    every: str | None = None,
) -> list[BatchReport]:
    """Append the topic's rides from ``start`` to ``end`` to silver.

    The processing date is ``as_of``, or today by default. Changing the range affects only unread
    messages; use ``reingest_rides`` to apply it to the whole topic.
    """
    rides = date_range_filter(event_stream_scan(spark, topic), start, end, date_mode)
    dated_rides = processing_date_stamp(rides.select(*RIDE_FIELDS), as_of)
    return await_streams(
        stream_parquet_sink(dated_rides, silver, checkpoint, PROCESS_DAY, every)
    )


def to_silver_rides(messages: DataFrame) -> DataFrame:
    """Convert decoded messages to silver rows with their message ID, dated by arrival."""
    dated_rides = processing_date_stamp(messages, utc_date("arrived_at"))
    return dated_rides.select(*MESSAGE_ID, *RIDE_FIELDS, *PROCESS_DAY)


def ingest_rides_by_batch(
    spark: SparkSession,
    topic: Topic,
    silver: str,
    checkpoint: str,
    start: str,
    end: str,
    date_mode: DateMode = "lexical",
    every: str | None = None,
    on_stored: Callable[[int], object] = lambda batch_id: None,
) -> list[BatchReport]:
    """Ingest rides partitioned by arrival date, with one idempotent append per micro-batch.

    The table is plain Parquet without a sink log, so any engine can read it. ``on_stored`` is
    called with the batch ID after each write, to notify downstream consumers. If it fails, the
    next run replays the batch.
    """
    messages = date_range_filter(event_stream_scan(spark, topic), start, end, date_mode)
    rides = to_silver_rides(messages)
    prepare_output_table(rides, silver, checkpoint)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch_append_sink(batch, silver, PROCESS_DAY, batch_id)
        on_stored(batch_id)

    return await_streams(stream_batch_sink(rides, append_batch, checkpoint, every))


def ingest_by_date_and_place(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    start: str,
    end: str,
    box: Box,
    side: str = "pickup",
    every: str | None = None,
) -> list[BatchReport]:
    """Ingest rides within an inclusive date range and a bounding box, partitioned by ride date."""
    start_date, end_date = parse_date_range(start, end)
    rides = (
        filter_with_ride_date(
            location_filter(event_stream_scan(spark, topic), box, side)
        )
        .filter(col("ride_date").between(start_date, end_date))
        .select(*MESSAGE_ID, "ride_date", *RIDE_FIELDS)
    )
    return await_streams(
        stream_parquet_sink(rides, table, checkpoint, ["ride_date"], every)
    )


def ingest_with_dead_letters(
    spark: SparkSession,
    topic: Topic,
    silver: str,
    dead_letters: str,
    checkpoint: str,
    every: str | None = None,
) -> list[BatchReport]:
    """Write valid rides to silver and dead-letter the rest with their raw payload and reason."""
    is_invalid = isnotnull("reason")
    # Retain payloads only for invalid messages to keep the cached batch small.
    validated = decode_and_validate(topic.stream(spark)).withColumn(
        "payload", when(is_invalid, col("payload"))
    )
    dead_letter_columns = [*MESSAGE_ID, "reason", "payload"]
    prepare_output_table(to_silver_rides(validated), silver, checkpoint)
    prepare_output_table(
        validated.select(*dead_letter_columns), dead_letters, checkpoint
    )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            batch_append_sink(
                to_silver_rides(batch.filter(~is_invalid)),
                silver,
                PROCESS_DAY,
                batch_id,
            )
            batch_append_sink(
                batch.filter(is_invalid).select(*dead_letter_columns),
                dead_letters,
                batch_id=batch_id,
            )

    return await_streams(stream_batch_sink(validated, route_batch, checkpoint, every))


def route_to_consumers(
    spark: SparkSession,
    topic: Topic,
    filters: DataFrame,
    areas: DataFrame,
    deliveries: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Read the topic once and append each consumer's rides to its own ``filter_id=N`` partition.

    Returns the filters as validated at startup; those not ``accepted`` receive no rides.
    """
    validated_filters = validate_filters(filters, areas)
    if rejected_count := validated_filters.filter(~col("accepted")).count():
        log.warning(
            "%d filters have unusable dates, areas or sides and are skipped",
            rejected_count,
        )
    rides = event_stream_scan(spark, topic).select(*MESSAGE_ID, *RIDE_FIELDS)
    routed = route_rides(rides, validated_filters)
    await_streams(
        stream_parquet_sink(routed, deliveries, checkpoint, ["filter_id"], every)
    )
    return validated_filters


def archive_topic(
    spark: SparkSession,
    topic: Topic,
    archive: str,
    checkpoint: str,
    every: str | None = None,
) -> list[BatchReport]:
    """Archive the topic's raw messages to a directory before broker retention expires them.

    The archive can be read as a ``FileTopic``, so any consumer can replay the history.
    """
    messages = topic.stream(spark)
    return await_streams(
        stream_parquet_sink(messages, archive, checkpoint, every=every)
    )


def ingest_labelled_feed(
    spark: SparkSession,
    feed: str,
    silver: str,
    checkpoint: str,
    every: str | None = None,
) -> list[BatchReport]:
    """Append well-formed rides from the all-string feed to silver, partitioned by date received."""
    events = stream_feed(spark, feed).filter(col("event_type") == RIDE_EVENT)
    decoded = event_decode(events, lenient=True).filter("well_formed")
    dated_rides = processing_date_stamp(decoded, utc_date("received_at"))
    rides = dated_rides.select(*RIDE_FIELDS, *PROCESS_DAY)
    return await_streams(
        stream_parquet_sink(rides, silver, checkpoint, PROCESS_DAY, every)
    )


def stream_backfill(
    spark: SparkSession,
    bronze: str,
    silver: str,
    checkpoint: str,
    files_per_batch: int = 100,
    as_of: date | None = None,
) -> list[BatchReport]:
    """Backfill silver in micro-batches, reading each CSV file once, and stop when caught up."""
    rides = processing_date_stamp(
        csv_stream_typed(spark, bronze, files_per_batch), as_of
    )
    rides = rides.observe("rides", count("*").alias("rows"))
    return await_streams(stream_parquet_sink(rides, silver, checkpoint, PROCESS_DAY))


def reingest_rides(
    spark: SparkSession,
    topic: Topic,
    root: str,
    start: str,
    end: str,
    as_of: date | None = None,
) -> str:
    """Make the current silver table under ``root`` hold exactly the topic's rides in a date range.

    Resuming from a checkpoint cannot recover messages dropped by an earlier filter. Each range
    therefore has its own checkpoint and table, and a new range reads from the earliest offset.
    ``get_current_silver_path`` switches to it only once it has caught up. Returns the table's path.
    """
    start_date, end_date = parse_date_range(start, end)
    target = {"range": f"{start_date}_{end_date}"}
    manifest = storage.Manifest(spark, f"{root}/_manifest")
    current = manifest.read()
    if current and current != target:
        log.info(
            "the range changed from %s to %s: rebuilding",
            current["range"],
            target["range"],
        )
    silver, checkpoint = (
        f"{root}/{target['range']}/{name}" for name in ("silver", "checkpoint")
    )
    ingest_rides(spark, topic, silver, checkpoint, start, end, "calendar", as_of)
    if current != target:
        manifest.publish(target)
    return silver


def get_current_silver_path(spark: SparkSession, root: str) -> str:
    """Return the path of the silver table that ``reingest_rides`` last completed."""
    current = storage.Manifest(spark, f"{root}/_manifest").read()
    if not current:
        raise FileNotFoundError(f"nothing has been ingested under {root}")
    return f"{root}/{current['range']}/silver"
