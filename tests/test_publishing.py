"""Test reading bronze files and publishing them to the topic. Malformed lines are synthetic."""

from datetime import UTC
from pathlib import Path

import pytest

from ridelake.jobs import flows, ingestion, publishing
from ridelake.operators.audit import publish_audit
from ridelake.operators.events import event_decode
from ridelake.relational import create_local_df
from ridelake.schema import LINE_SCHEMA, MESSAGE_ID, MESSAGE_SCHEMA
from ridelake.session import session_with_settings
from ridelake.sources import bronze
from ridelake.sources.feed import read_feed
from ridelake.sources.topic import (
    FileTopic,
    KafkaTopic,
    PublishReceipt,
    from_kafka_records,
    build_kafka_receipt,
    to_kafka_records,
    open_topic,
)
from tests.building import DAY, HEADER, NOON, ride
from tests.comparing import assert_rows, column_values


def make_lines_df(spark, *lines: str):
    rows = [("rides.csv", line_no, line) for line_no, line in enumerate(lines, start=1)]
    return create_local_df(spark, rows, LINE_SCHEMA)


def test_typed_scan_maps_columns_by_position_and_nulls_unparseable_values(spark, stage):
    stage.write_csv("rides.csv", "a,4.5", "", " b ,n/a", HEADER, ',"7",,,,,,2,surplus')
    rides_df = bronze.csv_scan_typed(spark, stage.bronze)
    assert_rows(
        rides_df.select("key", "fare_amount", "passenger_count"),
        [("a", 4.5, None), (" b ", None, None), ("key", None, None), (None, 7.0, 2.0)],
    )


def test_raw_scan_finds_header_of_file_split_across_tasks(spark, stage):
    keys = [f"ride {i:03d}" for i in range(60)]
    stage.write_csv(
        "rides.csv", *(f"1,{key}" for key in keys), header="fare_amount,key"
    )
    session = session_with_settings(spark, {"spark.sql.files.maxPartitionBytes": 100})
    assert (
        column_values(bronze.csv_scan_raw(session, stage.bronze), "record.key") == keys
    )


def test_restore_splits_large_file_into_parts_with_headers(spark, stage):
    keys = [f"ride {i}" for i in range(10)]
    bronze.restore_csv_files(
        make_lines_df(spark, HEADER, *keys), stage.bronze, lines_per_file=4
    )
    assert len(list(Path(stage.bronze).rglob("*.txt"))) == 3
    assert column_values(bronze.csv_scan_typed(spark, stage.bronze), "key") == keys


def test_publishing_twice_appends_at_new_offsets(spark, stage):
    stage.write_csv("one.csv", ride("a"), ride("b"))
    stage.write_csv("two.csv", ride("c"))
    for _ in range(2):
        receipt = publishing.publish_rides(spark, stage.bronze, stage.topic)
        assert (receipt.to_send, sum(receipt.delivered.values()), receipt.failed) == (
            3,
            3,
            0,
        )
    assert stage.topic.read(spark).select(*MESSAGE_ID).distinct().count() == 6


def test_publish_assigns_contiguous_offsets_without_reading_existing_messages(
    spark, stage
):
    events_df = spark.range(1000, numPartitions=16).selectExpr("string(id) AS payload")
    stage.send(NOON, b"archived")
    publishing.event_publish(events_df, stage.topic)
    original_contents = {
        path: path.read_bytes() for path in Path(stage.topic.path).rglob("*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"unreadable for now")
    publishing.event_publish(events_df, stage.topic)
    for path, content in original_contents.items():
        path.write_bytes(content)
    audit_df = publish_audit(stage.topic.read(spark))
    assert sum(column_values(audit_df, "messages")) == 2001
    assert_rows(audit_df.select("first_offset", "missing_offsets"), [(0, 0)] * 8)


def test_all_readers_treat_tab_only_line_as_record(spark, stage):
    stage.write_csv("one.csv", "\t", "  ", "", "a")
    stage.write_csv("two.csv", "b")
    publishing.publish_rides(spark, stage.bronze, stage.topic)
    publishing.publish_labelled_events(spark, stage.bronze, stage.feed)
    ingestion.stream_backfill(spark, stage.bronze, stage.table, stage.checkpoint)
    decoded_dfs = map(
        event_decode, (stage.topic.read(spark), read_feed(spark, stage.feed))
    )
    for rides_df in (*decoded_dfs, stage.appended()):
        assert column_values(rides_df, "key") == ["\t", "a", "b"]


def test_scan_skips_headers_when_used_in_union(spark, stage):
    for i in range(12):
        stage.write_csv(f"{i}.csv", "a")
    keys_df = bronze.csv_scan_typed(spark, stage.bronze).select("key")
    keys_df.createOrReplaceTempView("bronze_keys")
    union_df = spark.sql("SELECT 'a' AS key UNION ALL FROM bronze_keys").coalesce(1)
    assert column_values(union_df, "key") == ["a"] * 13


def test_csv_headers_reads_one_line_per_file(spark, stage):
    for name in ("one", "two"):
        stage.write_csv(f"{name}.csv", *["a,b"] * 500, header=f"{name},more")
    session = session_with_settings(spark, {"spark.sql.files.maxPartitionBytes": 100})
    headers_df = bronze.csv_headers(session, stage.bronze)
    assert sorted(row.header for row in headers_df.collect()) == [
        ["one", "more"],
        ["two", "more"],
    ]
    scan = headers_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2


def test_consumer_does_not_start_after_delivery_failure(spark, stage):
    class LossyTopic(FileTopic):
        def publish(self, events_df):
            return PublishReceipt(to_send=2, delivered={(self.name, 0): 1})

    stage.write_csv("rides.csv", ride("a"), ride("b"))
    topic = LossyTopic(stage.topic.path)
    with pytest.raises(publishing.DeliveryError, match="1 of 2"):
        flows.publish_then_ingest(
            spark, stage.bronze, topic, stage.table, stage.checkpoint, "2025", "2026"
        )
    assert not Path(stage.checkpoint).exists()


def test_invalid_date_range_fails_before_publishing(spark, stage):
    stage.write_csv("rides.csv", ride())
    with pytest.raises(ValueError):
        flows.publish_then_ingest(
            spark,
            stage.bronze,
            stage.topic,
            stage.table,
            stage.checkpoint,
            "2026",
            "2025",
        )
    assert not Path(stage.topic.path).exists()


def test_bronze_to_gold_ranks_weeks_by_revenue(spark, stage):
    stage.write_csv(
        "rides.csv",
        "new year,10,2012-01-01 08:00:00 UTC,,,,,1",
        "end of year,20,2012-12-30 09:00:00 UTC,,,,,3",
        "first week,5,2012-01-02 00:00:00 UTC,,,,,1",
        "next year's first week,25,2012-12-31 23:30:00 UTC,,,,,5",
        "priced,8,2012-01-31 00:00:00 UTC,,,,,2",
        "unpriced,,2012-01-30 12:00:00 UTC,,,,,4",
        "refund,-2.5,2012-03-05 10:00:00 UTC,,,,,0",
        "unreadable,abc,2012-04-02 10:00:00 UTC",
        "untimed,7",
    )
    locations = (
        stage.bronze,
        stage.topic,
        stage.path("silver"),
        stage.table,
        stage.checkpoint,
    )
    gold_df = flows.bronze_to_gold(
        spark, *locations, "2012-01-01", "2013-01-01", as_of=DAY
    )
    assert [tuple(row) for row in gold_df.collect()] == [
        ("2012-1", 2, 30.0, 15.0, 3.0, 1),
        ("2012-52", 2, 30.0, 15.0, 2.0, 2),
        ("2012-5", 2, 8.0, 8.0, 3.0, 3),
        ("2012-10", 1, -2.5, -2.5, 0.0, 4),
        ("2012-14", 1, None, None, None, 5),
    ]


def test_stored_and_quarantined_counts_reconcile(spark, stage):
    lines_df = make_lines_df(
        spark, HEADER, "a,4.5,,,,,,", " ", HEADER, "b,4.5", "c,,,,,,,,", "d,x,,,,,,"
    )
    counts = publishing.csv_quarantine(lines_df, stage.table, stage.path("quarantine"))
    assert counts == (1, 4)
    assert_rows(
        spark.read.parquet(stage.table).select("key", "fare_amount"), [("a", 4.5)]
    )
    assert_rows(
        spark.read.parquet(stage.path("quarantine")).select("line_no", "reason"),
        [
            (4, "repeated_header"),
            (5, "too_few_fields"),
            (6, "too_many_fields"),
            (7, "bad_number"),
        ],
    )


def test_kafka_consumer_starts_at_earliest_offset():
    topic = open_topic("kafka://broker.example:9092", batch_limit=500)
    assert isinstance(topic, KafkaTopic)
    assert topic.stream_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "taxi-fares",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = create_local_df(
        spark,
        [(None, b"{}", "taxi-fares", 3, 17, NOON.replace(tzinfo=UTC))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    assert from_kafka_records(records_df).schema == MESSAGE_SCHEMA
    assert_rows(
        from_kafka_records(records_df), [("taxi-fares", 3, 17, NOON, None, b"{}")]
    )


def test_kafka_receipt_excludes_records_from_other_publish_runs(spark):
    events_df = spark.range(5).selectExpr("string(id) AS payload")
    sent_df = to_kafka_records(events_df, b"ours").union(
        to_kafka_records(events_df, b"theirs")
    )
    assert [dtype for _, dtype in sent_df.dtypes] == [
        "binary",
        "array<struct<key:string,value:binary>>",
    ]
    stored_df = sent_df.filter("string(value) <> '0'").selectExpr(
        "*",
        "'taxi-fares' AS topic",
        "int(string(value)) DIV 4 AS partition",
        "0L AS offset",
        "now() AS timestamp",
        "binary(NULL) AS key",
    )
    receipt = build_kafka_receipt(stored_df, b"ours", to_send=5)
    assert (receipt.delivered, receipt.failed) == (
        {("taxi-fares", 0): 3, ("taxi-fares", 1): 1},
        1,
    )
