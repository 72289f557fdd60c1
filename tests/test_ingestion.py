"""Tests for stream consumers across restarts, crashes and argument changes."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ridelake.jobs import ingestion, keyed
from ridelake.operators.events import event_decode
from ridelake.relational import create_local_df
from ridelake.schema import AREA_SCHEMA, FILTER_SCHEMA, MESSAGE_SCHEMA
from ridelake.sources.silver import read_silver
from ridelake.sources.topic import FileTopic
from ridelake.sources.versioned import VersionedTable
from ridelake.streaming.sinks import stream_parquet_sink
from tests.building import (
    DAY,
    NOON,
    make_area,
    minutes_after_noon,
    make_df,
    message,
    ride,
    make_silver_df,
)
from tests.comparing import assert_rows, column_values

MARCH = ("2025-03-01", "2025-03-31")


def test_ingestion_is_exactly_once_across_restarts_and_crashes(stage):
    stage.send(NOON, ride("a"), ride("a"), ride("too old", "2024-01-01"))
    stage.run(ingestion.ingest_rides, *MARCH, as_of=DAY)
    assert stage.run(ingestion.ingest_rides, *MARCH, as_of=DAY) == []
    stage.send(NOON, ride("b"))
    stage.run(ingestion.ingest_rides, *MARCH, as_of=DAY)
    stage.lose_last_commit()
    stage.run(ingestion.ingest_rides, *MARCH, as_of=DAY)
    assert column_values(stage.appended(), "key") == ["a", "a", "b"]
    assert Path(stage.table, "process_year=2025/process_month=2/process_day=3").is_dir()


def test_stream_with_trigger_interval_keeps_consuming_messages(spark, stage):
    rides_df = ingestion.event_stream_scan(spark, stage.topic)
    query = stream_parquet_sink(
        rides_df, stage.table, stage.checkpoint, every="100 milliseconds"
    )
    try:
        for key in "ab":
            stage.send(NOON, ride(key))
            query.processAllAvailable()
    finally:
        query.stop()
    assert column_values(stage.appended(), "key") == ["a", "b"]


def test_new_checkpoint_is_rejected_for_non_empty_table(spark, stage):
    stage.send(NOON, ride())
    stage.run(ingestion.ingest_rides, *MARCH)
    Path(stage.path("other")).mkdir()
    with pytest.raises(FileExistsError):
        ingestion.ingest_rides(
            spark, stage.topic, stage.table, stage.path("other"), *MARCH
        )


def test_replayed_batch_is_written_once(stage):
    batch_ids = []

    def crash_after_second_batch(batch_id: int) -> None:
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise RuntimeError("made-up crash")

    stage.topic = replace(stage.topic, files_per_batch=1)
    for key in "abc":
        stage.send(NOON, ride(key))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        stage.run(
            ingestion.ingest_rides_by_batch, *MARCH, on_stored=crash_after_second_batch
        )
    stage.run(
        ingestion.ingest_rides_by_batch, *MARCH, on_stored=crash_after_second_batch
    )
    assert batch_ids == [0, 1, 1, 2]
    assert column_values(stage.appended(), "key") == ["a", "b", "c"]


def test_every_message_is_routed_to_silver_or_dead_letter_table(spark, stage):
    # The second payload is corrupted on purpose.
    stage.send(NOON, ride("sound"), b"\xff{", None)
    paths = (stage.table, stage.path("dead"), stage.checkpoint)
    ingestion.ingest_with_dead_letters(spark, stage.topic, *paths)
    stage.lose_last_commit()
    ingestion.ingest_with_dead_letters(spark, stage.topic, *paths)
    assert column_values(stage.appended(), "key") == ["sound"]
    assert_rows(
        stage.appended("dead"), [(0, 1, "malformed", b"\xff{"), (0, 2, "empty", None)]
    )


def test_routing_writes_one_partition_per_consumer(spark, stage):
    areas_df = make_df(spark, [make_area(7, -73.97, -73.96, 40.77, 40.78)], AREA_SCHEMA)
    filter_rows = [
        (1, *MARCH, None, None),
        (2, *MARCH, 7, "Dropoff"),
        (3, *MARCH, 8, "pickup"),
    ]
    filters_df = create_local_df(spark, filter_rows, FILTER_SCHEMA)
    stage.send(NOON, ride("near"), ride("far", dropoff_latitude=41.0))
    for _ in range(2):
        validated_df = ingestion.route_to_consumers(
            spark, stage.topic, filters_df, areas_df, stage.table, stage.checkpoint
        )
    assert column_values(validated_df.filter("accepted"), "filter_id") == [1, 2]
    assert column_values(spark.read.parquet(f"{stage.table}/filter_id=1"), "key") == [
        "far",
        "near",
    ]
    assert column_values(spark.read.parquet(f"{stage.table}/filter_id=2"), "key") == [
        "near"
    ]


def test_backfill_limits_files_per_batch_and_reads_each_once(spark, stage):
    def run_backfill() -> list[int]:
        reports = ingestion.stream_backfill(
            spark, stage.bronze, stage.table, stage.checkpoint, 1
        )
        return sorted(report.rows for report in reports)

    stage.write_csv("one.csv", ride("a"), ride("b"))
    stage.write_csv("two.csv")
    assert run_backfill() == [0, 2]
    stage.write_csv("third + 10%.csv", ride("c"))
    assert run_backfill() == [1]
    assert_rows(
        stage.appended().select("file_name", "key"),
        [("one.csv", "a"), ("one.csv", "b"), ("third + 10%.csv", "c")],
    )


def test_archive_can_be_replayed_as_topic(spark, stage):
    stage.send(NOON, ride("a"), ride("b"))
    ingestion.archive_topic(
        spark, stage.topic, stage.path("archive"), stage.path("archiving")
    )
    stage.topic = FileTopic(stage.path("archive"))
    stage.run(ingestion.ingest_rides, *MARCH)
    assert column_values(stage.appended(), "key") == ["a", "b"]


def test_previous_silver_stays_current_until_reingestion_completes(spark, stage):
    class FailingTopic(FileTopic):
        def stream(self, spark):
            raise ConnectionError("made-up outage")

    def read_current_keys() -> list[str]:
        return column_values(
            read_silver(spark, ingestion.get_current_silver_path(spark, stage.table)),
            "key",
        )

    stage.send(NOON, ride("march"), ride("january", "2025-01-05"))
    ingestion.reingest_rides(spark, stage.topic, stage.table, *MARCH)
    with pytest.raises(ConnectionError):
        ingestion.reingest_rides(
            spark, FailingTopic(""), stage.table, "2025-01-01", "2025-03-31"
        )
    assert read_current_keys() == ["march"]
    ingestion.reingest_rides(
        spark, stage.topic, stage.table, "2025-01-01", "2025-03-31"
    )
    assert read_current_keys() == ["january", "march"]


@pytest.mark.parametrize(
    "untouched", [1, 100], ids=["folded into the base", "folded apart"]
)
def test_upserts_are_idempotent_and_order_independent(spark, stage, untouched):
    unchanged_rides = [ride(f"other {i}") for i in range(untouched)]
    keyed.create_keyed_silver(
        make_silver_df(spark, [ride("known"), ride(" "), *unchanged_rides]), stage.table
    )
    newer = [
        message(2, ride("known", fare_amount=None), minutes_after_noon(2)),
        message(3, ride("new"), minutes_after_noon(2)),
    ]
    older = [message(1, ride("known", fare_amount=99.0), minutes_after_noon(1))]
    table = VersionedTable(spark, stage.table)
    for batch in (newer, older, older):
        decoded_df = event_decode(make_df(spark, batch, MESSAGE_SCHEMA))
        keyed.upsert_messages(decoded_df, table, max_parts=2)
    assert len(table.parts) <= 2
    assert_rows(
        keyed.read_keyed_silver(spark, stage.table).select(
            "key", "fare_amount", "outcome"
        ),
        [("known", None, "updated"), ("new", 10.0, "inserted")]
        + [(row["key"], 10.0, "kept") for row in unchanged_rides],
    )
