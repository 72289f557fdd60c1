"""Tests for out-of-order input: rate-limited streaming jobs must match an unlimited run or fail explicitly."""

import os
from dataclasses import replace
from datetime import UTC
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ridelake.jobs import live
from ridelake.schema import AREA_SCHEMA
from ridelake.session import map_concurrently
from ridelake.sources.versioned import VersionedTable
from ridelake.streaming.runner import DisorderError
from ridelake.streaming.sinks import read_appended
from tests.building import NOON, make_area, minutes_after_noon, make_df, ride
from tests.comparing import sorted_rows

DAY_MINUTES = 24 * 60
APPEND_MODE_PLANS = (
    "live_revenue",
    "live_busy_spells",
    "clean_ride_stream",
    "live_feed_match",
    "live_fare_corrections",
)
UPDATE_MODE_PLANS = ("live_cell_demand", "live_top_areas", "live_arrival_lag")


def run(
    stage, job: str, table_name: str, files_per_batch: int | None, disorder: int | None
) -> list:
    """Run a streaming job and return the sorted rows of its output table."""
    spark = stage.spark
    table_path = stage.path(table_name)
    job_args = {
        "live_top_areas": [
            make_df(spark, [make_area(1, -75, -73, 40, 42)], AREA_SCHEMA),
            table_path,
        ],
        "clean_ride_stream": [table_path, f"{table_path}-rejected"],
        "live_feed_match": [stage.feed, table_path],
    }.get(job, [table_path])
    end_time_args = (
        [minutes_after_noon(99 * DAY_MINUTES).replace(tzinfo=UTC)]
        if job == "live_feed_match"
        else []
    )
    topic = replace(stage.topic, files_per_batch=files_per_batch)
    getattr(live, job)(
        spark,
        topic,
        *job_args,
        f"{table_path}-checkpoint",
        *end_time_args,
        disorder=disorder,
    )
    if job in APPEND_MODE_PLANS:
        return sorted_rows(read_appended(spark, table_path))
    return sorted_rows(VersionedTable(spark, table_path).read())


@pytest.mark.parametrize("job", APPEND_MODE_PLANS + UPDATE_MODE_PLANS)
def test_batch_limit_does_not_silently_drop_rows(stage, job):
    # The third file's arrival time is six days before the second's; the last file closes all windows.
    for day in (5, 6, 0):
        arrival_time = minutes_after_noon(day * DAY_MINUTES)
        stage.send(
            arrival_time,
            *(ride(key, arrival_time, fare_amount=day + 1) for key in "abc"),
        )
        stage.emit(arrival_time, ride("a"))
    stage.send(
        minutes_after_noon(20 * DAY_MINUTES),
        ride("last", minutes_after_noon(20 * DAY_MINUTES)),
    )
    for offset_seconds, file in enumerate(sorted(Path(stage.topic.path).iterdir())):
        os.utime(file, (NOON.timestamp() + offset_seconds,) * 2)

    def assert_fails_with_insufficient_tolerance() -> None:
        for _ in ("first run", "restart"):
            with pytest.raises(
                (DisorderError, StreamingQueryException), match="greater disorder"
            ):
                run(stage, job, "too-little", 1, 60)

    with pytest.raises(ValueError, match="state a disorder"):
        run(stage, job, "unstated", 1, None)
    scenarios = (
        lambda: run(stage, job, "unlimited", None, None),
        lambda: run(stage, job, "limited", 1, 7 * DAY_MINUTES * 60),
        assert_fails_with_insufficient_tolerance,
    )
    unlimited_rows, limited_rows, _ = map_concurrently(
        stage.spark, lambda scenario: scenario(), scenarios
    )
    assert limited_rows == unlimited_rows and len(limited_rows) >= 3


@pytest.mark.parametrize("job", ["live_fare_corrections", "clean_ride_stream"])
def test_out_of_order_message_for_existing_key_fails_job(stage, job):
    stage.send(minutes_after_noon(2), ride("a"))
    run(stage, job, "table", None, None)
    stage.send(minutes_after_noon(1), ride("b"))
    run(stage, job, "table", None, None)
    stage.send(minutes_after_noon(1), ride("a", fare_amount=5.0))
    with pytest.raises(StreamingQueryException, match="was read after"):
        run(stage, job, "table", None, None)


def test_any_copy_keeps_first_processed_duplicate(spark, stage):
    for minute, passenger_count in ((2, 2), (1, 1)):
        stage.send(
            minutes_after_noon(minute), ride("a", passenger_count=passenger_count)
        )
        paths = (stage.table, stage.path("rejected"), stage.checkpoint)
        live.clean_ride_stream(spark, stage.topic, *paths, any_copy=True)
    assert sorted_rows(stage.appended().select("passenger_count")) == [(2,)]
