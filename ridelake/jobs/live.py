"""Streaming jobs that maintain near-real-time tables directly from the topic.

Each job resumes from its checkpoint and counts every message exactly once. It stops when it has
caught up, unless ``every`` sets a trigger interval. Append jobs write plain Parquet; upsert jobs
write a ``VersionedTable``. A message is on time if it arrives within ``max_delay`` seconds of its
pickup; ``delay_tradeoff`` shows what each threshold would drop.

Most of these jobs rely on reading messages in arrival order. ``disorder`` is the out-of-order
tolerance: how many seconds a message's arrival may precede that of one read in an earlier batch.
Results are delayed by the same amount. A batch limit selects files or partitions regardless of
arrival order, so it requires an explicit ``disorder``. If the tolerance is exceeded, the job raises
and does not resume.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridelake.functions.times import DAY_SECONDS, utc_date
from ridelake.jobs.ingestion import event_stream_scan
from ridelake.operators.fares import fare_alerts, usual_fares
from ridelake.operators.filters import processing_date_stamp
from ridelake.operators.revenue import week_key, weekly_revenue
from ridelake.relational import create_local_df
from ridelake.schema import COORDINATES, MESSAGE_ID, PROCESS_DAY
from ridelake.sources import storage
from ridelake.sources.feed import read_feed, stream_feed
from ridelake.sources.lake import batch_append_sink
from ridelake.sources.topic import Topic
from ridelake.sources.versioned import VersionedTable
from ridelake.streaming import cleaning, matching, windows
from ridelake.streaming.corrections import (
    CorrectionTracker,
    detect_fare_changes,
    select_keyed_fares,
)
from ridelake.streaming.matching import CLOCK_SCHEMA
from ridelake.streaming.runner import BatchReport, await_streams, limit_state_partitions
from ridelake.streaming.sinks import (
    prepare_output_table,
    stream_batch_sink,
    stream_parquet_sink,
    stream_upsert_sink,
)
from ridelake.streaming.windows import MAX_DELAY_SECONDS

log = logging.getLogger(__name__)

_REVENUE_FIELDS = ("fare_amount", "pickup_datetime", "passenger_count")
_PICKUP_FIELDS = ("pickup_datetime", "pickup_longitude", "pickup_latitude")


def live_revenue(
    spark: SparkSession,
    topic: Topic,
    gold: str,
    checkpoint: str,
    max_delay: int = MAX_DELAY_SECONDS,
    disorder: int | None = None,
    every: str | None = None,
) -> list[BatchReport]:
    """Append each pickup hour's revenue to gold once, when the watermark closes its window."""
    disorder = _resolve_watermark_delay(topic, disorder)
    messages = event_stream_scan(spark, topic, *_REVENUE_FIELDS)
    hourly_revenue = windows.live_revenue(
        messages, max_delay=max_delay, disorder=disorder
    )
    reports = await_streams(
        stream_parquet_sink(
            limit_state_partitions(hourly_revenue), gold, checkpoint, every=every
        )
    )
    log.info(
        "%d untimed, early or late messages were set aside", reports.totals["set_aside"]
    )
    return reports


def live_weekly_revenue(
    spark: SparkSession,
    topic: Topic,
    gold: str,
    checkpoint: str,
    every: str | None = None,
) -> list[BatchReport]:
    """Upsert revenue per ISO week. State is one row per week, so late rides are never dropped."""
    messages = event_stream_scan(spark, topic, *_REVENUE_FIELDS)
    weekly_totals = limit_state_partitions(
        weekly_revenue(week_key(messages), ["iso_week"])
    )
    return await_streams(
        stream_upsert_sink(weekly_totals, gold, checkpoint, ["iso_week"], every=every)
    )


def live_cell_demand(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    max_delay: int = MAX_DELAY_SECONDS,
    disorder: int | None = None,
    every: str | None = None,
) -> list[BatchReport]:
    """Upsert pickups and revenue per grid cell over a one-hour window sliding every 15 minutes."""
    disorder = _resolve_watermark_delay(topic, disorder)
    messages = event_stream_scan(spark, topic, "fare_amount", *_PICKUP_FIELDS)
    demand = windows.live_cell_demand(messages, max_delay=max_delay, disorder=disorder)
    keys = ["window_start", "cell_x", "cell_y"]
    return await_streams(
        stream_upsert_sink(
            demand, table, checkpoint, keys, utc_date("window_start"), every=every
        )
    )


def live_top_areas(
    spark: SparkSession,
    topic: Topic,
    areas: DataFrame,
    board: str,
    checkpoint: str,
    area_kind: str = "district",
    max_delay: int = MAX_DELAY_SECONDS,
    disorder: int | None = None,
    every: str | None = None,
) -> list[BatchReport]:
    """Maintain an hourly leaderboard of the three busiest areas of the given ``area_kind``."""
    disorder = _resolve_watermark_delay(topic, disorder)
    messages = event_stream_scan(spark, topic, *_PICKUP_FIELDS)
    selected_areas = areas.filter(col("area_kind") == area_kind)
    pickups = limit_state_partitions(
        windows.live_area_pickups(messages, selected_areas, max_delay, disorder)
    )
    keys = ["window_start", "area_id", "area_name"]
    window_date = utc_date("window_start")
    return await_streams(
        stream_upsert_sink(
            pickups, board, checkpoint, keys, window_date, windows.leaderboard, every
        )
    )


def live_busy_spells(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    max_delay: int = MAX_DELAY_SECONDS,
    disorder: int | None = None,
    every: str | None = None,
) -> list[BatchReport]:
    """Append each session window of pickups in a grid cell once, when it closes."""
    disorder = _resolve_watermark_delay(topic, disorder)
    messages = event_stream_scan(spark, topic, "fare_amount", *_PICKUP_FIELDS)
    sessions = windows.live_busy_spells(
        messages, max_delay=max_delay, disorder=disorder
    )
    return await_streams(stream_parquet_sink(sessions, table, checkpoint, every=every))


def live_arrival_lag(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    max_delay: int = MAX_DELAY_SECONDS,
    disorder: int | None = None,
    every: str | None = None,
) -> list[BatchReport]:
    """Upsert message volume and lag metrics per arrival hour."""
    disorder = _resolve_watermark_delay(topic, disorder, usually=DAY_SECONDS)
    messages = event_stream_scan(spark, topic, "pickup_datetime")
    lag_metrics = limit_state_partitions(
        windows.live_arrival_lag(messages, max_delay, disorder)
    )
    keys = ["window_start"]
    window_date = utc_date("window_start")
    return await_streams(
        stream_upsert_sink(
            lag_metrics, table, checkpoint, keys, window_date, every=every
        )
    )


def clean_ride_stream(
    spark: SparkSession,
    topic: Topic,
    silver: str,
    rejected: str,
    checkpoint: str,
    disorder: int | None = None,
    any_copy: bool = False,
    every: str | None = None,
) -> list[BatchReport]:
    """Append valid, deduplicated rides to silver and rejected messages to a separate table."""
    disorder = _resolve_watermark_delay(topic, disorder)
    messages = event_stream_scan(spark, topic)
    valid_rides, rejected_messages = cleaning.clean_ride_stream(
        messages, disorder=disorder, any_copy=any_copy
    )
    valid_rides = processing_date_stamp(valid_rides, utc_date("arrived_at"))
    prepare_output_table(valid_rides, silver, f"{checkpoint}/clean")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch_append_sink(batch, silver, PROCESS_DAY, batch_id)

    return await_streams(
        stream_parquet_sink(
            rejected_messages, rejected, f"{checkpoint}/rejected", every=every
        ),
        stream_batch_sink(valid_rides, append_batch, f"{checkpoint}/clean", every),
    )


def live_feed_match(
    spark: SparkSession,
    topic: Topic,
    feed: str,
    table: str,
    checkpoint: str,
    complete_until: datetime | None = None,
    disorder: int | None = None,
    every: str | None = None,
) -> list[BatchReport]:
    """Append, for each ride in the labelled feed, whether the topic has it with the same fare.

    Trailing unmatched events stay in state until later rows arrive on both streams.
    ``complete_until`` asserts that all earlier data has arrived, and flushes them once the job has
    caught up. To reduce skew, hot keys detected on the first run are spread across tasks for the
    lifetime of the checkpoint.
    """
    disorder = _resolve_watermark_delay(
        topic, disorder, usually=matching.DISORDER_SECONDS
    )
    events = stream_feed(spark, feed)
    hot_key_manifest = storage.Manifest(spark, f"{checkpoint}/hot_keys")
    if not hot_key_manifest.read():
        hot_keys = matching.find_hot_keys(read_feed(spark, feed))
        hot_key_manifest.publish({"keys": [*matching.PLACEHOLDER_KEYS, *hot_keys]})
    clock_folder = f"{checkpoint}/clock"
    storage.make_folder(spark, clock_folder)
    clock = spark.readStream.schema(CLOCK_SCHEMA).parquet(clock_folder)
    matches = matching.match_feeds(
        events,
        topic.stream(spark),
        clock,
        disorder=disorder,
        hot_keys=hot_key_manifest.read()["keys"],
    )

    def run_query() -> list[BatchReport]:
        return await_streams(
            stream_parquet_sink(matches, table, f"{checkpoint}/join", every=every)
        )

    reports = run_query()
    if complete_until is not None:
        heartbeat = create_local_df(spark, [(complete_until,)], CLOCK_SCHEMA)
        heartbeat.write.mode("append").parquet(clock_folder)
        reports += run_query()
    return reports


def live_fare_alerts(
    spark: SparkSession,
    topic: Topic,
    silver: DataFrame,
    alerts: str,
    checkpoint: str,
    every: str | None = None,
) -> list[BatchReport]:
    """Append incoming rides whose fare is an outlier against silver rides of similar distance.

    Baseline fares are computed on the first run and stored with the checkpoint, so every batch and
    every restart uses the same baseline.
    """
    baseline_table = VersionedTable(spark, f"{checkpoint}/usual_fares")
    if not baseline_table.parts:
        baseline_table.put("all", usual_fares(silver))
    messages = event_stream_scan(spark, topic, "key", "fare_amount", *COORDINATES)
    outliers = fare_alerts(messages, baseline_table.read()).select(
        *MESSAGE_ID, "key", "fare_amount", "km_band", "usual_fare"
    )
    return await_streams(
        stream_parquet_sink(outliers, alerts, f"{checkpoint}/stream", every=every)
    )


def live_fare_corrections(
    spark: SparkSession,
    topic: Topic,
    changes: str,
    checkpoint: str,
    disorder: int | None = None,
    every: str | None = None,
) -> list[BatchReport]:
    """Append a change record whenever a key reappears within 72 hours with a different fare."""
    disorder = _resolve_watermark_delay(topic, disorder)
    fares = select_keyed_fares(event_stream_scan(spark, topic, "key", "fare_amount"))
    prepare_output_table(
        detect_fare_changes(fares, fares), changes, f"{checkpoint}/stream"
    )
    tracker = CorrectionTracker(
        spark, changes, f"{checkpoint}/last_fares", disorder=disorder
    )
    return await_streams(
        stream_batch_sink(fares, tracker, f"{checkpoint}/stream", every)
    )


def _resolve_watermark_delay(
    topic: Topic, disorder: int | None, usually: int = 0
) -> int:
    if disorder is None and topic.is_limited:
        raise ValueError(
            "a batch limit reads messages out of order: state a disorder in seconds"
        )
    return usually if disorder is None else disorder
