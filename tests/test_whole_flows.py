"""End-to-end tests for multi-layer jobs: bronze to star schema, and streaming net revenue."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ridelake import relational
from ridelake.jobs import keyed, net_revenue, warehouse
from ridelake.relational import create_local_df
from ridelake.schema import LINE_SCHEMA, MESSAGE_SCHEMA
from tests.building import (
    DAY,
    HEADER,
    NOON,
    minutes_after_noon,
    make_df,
    landed,
    message,
    ride,
    make_silver_df,
)
from tests.comparing import assert_rows

TRIP_COORDINATES = "-73.98,40.75,-73.96,40.77"
# The malformed lines are synthetic test data.
INPUT_CSV_FILES = {
    "a.csv": [
        HEADER,
        f"one,5,2024-03-01 10:00:00 UTC,{TRIP_COORDINATES},1",
        "two,7.005,2024-03-01T23:30:00-05:00,40.75,-73.98,-73.96,40.77,2",
        f"dear,1000.01,2024-03-01,{TRIP_COORDINATES},1",
        "untimed,5",
        " ",
    ],
    "b.csv": [
        HEADER,
        f" one ,9,03/02/2024 08:00:00,{TRIP_COORDINATES},4",
        f"two,8,2024-03-02,{TRIP_COORDINATES},0",
    ],
}


def failing(*_, **__):
    raise RuntimeError("stopped for the test")


@pytest.fixture
def load(spark, stage):
    rows = [
        (name, *line)
        for name, lines in INPUT_CSV_FILES.items()
        for line in enumerate(lines, start=1)
    ]
    paths = [stage.path(name) for name in ("silver", "rejected", "gold")]
    return lambda: warehouse.bronze_to_star(
        create_local_df(spark, rows, LINE_SCHEMA), *paths
    )


def test_summary_accounts_for_every_ride_after_rerun(spark, stage, load):
    load()
    assert_rows(
        load(),
        [
            (date(2024, 3, 1), 2, 1, 1, 0, None, None, None),
            (date(2024, 3, 2), 3, 1, 0, 2, 16.01, 8.005, 3.0),
            (None, 1, 1, 0, 0, None, None, None),
        ],
    )
    rejected_df = spark.read.parquet(stage.path("rejected")).select(
        "file_name", "line_no"
    )
    assert_rows(rejected_df, [("a.csv", 4), ("a.csv", 5), ("b.csv", 3)])


def test_summary_is_not_written_if_star_schema_write_fails(stage, load, monkeypatch):
    monkeypatch.setattr(warehouse, "store_star", failing)
    with pytest.raises(RuntimeError):
        load()
    assert not Path(stage.path("gold")).exists()


def test_correction_retracts_previous_revenue_contribution(spark, stage, monkeypatch):
    def run_stream(checkpoint: str = stage.checkpoint):
        paths = (stage.path("keyed"), stage.table, checkpoint)
        net_revenue.live_net_revenue(spark, stage.topic, *paths)
        return net_revenue.read_net_revenue(spark, stage.table)

    monkeypatch.setattr(net_revenue, "MAX_PARTS", 2)
    jan_1, jan_2, jan_3 = (date(2025, 1, day) for day in (1, 2, 3))
    history = [
        ride("moved", str(jan_1)),
        ride("unpriced", str(jan_2), fare_amount=99.0),
        landed(ride("unpriced", str(jan_2)), DAY + timedelta(days=1)),
        ride(" ", str(jan_2)),
    ]
    net_revenue.start_net_revenue(
        make_silver_df(spark, history), stage.path("keyed"), stage.table
    )
    assert_rows(
        run_stream(), [(jan_1, 1, 10.0, 10.0, 1.0), (jan_2, 1, 10.0, 10.0, 1.0)]
    )

    corrections = [
        ride("moved", str(jan_3)),
        ride("unpriced", str(jan_2), fare_amount=None),
    ]
    stage.send(minutes_after_noon(5), *corrections, ride("new", None, fare_amount=-2.0))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(keyed, "upsert_messages", failing)
        run_stream()
    stage.send(NOON, ride("moved", str(jan_1), fare_amount=50.0))
    expected = [(jan_2, 1, None, None, 1.0), (jan_3, 1, 10.0, 10.0, 1.0)]
    expected.append((None, 1, -2.0, -2.0, 1.0))
    assert_rows(run_stream(), expected)
    assert_rows(run_stream(stage.path("from the start")), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, relational.BROADCAST_BYTES])
def test_net_revenue_with_blank_keys_and_tied_messages(
    spark, stage, monkeypatch, broadcast_bytes
):
    paths = (stage.path("keyed"), stage.table)

    def publish_and_process(*payloads):
        tied_messages_df = make_df(
            spark, [message(0, payload) for payload in payloads], MESSAGE_SCHEMA
        )
        tied_messages_df.write.mode("append").parquet(stage.topic.path)
        net_revenue.live_net_revenue(spark, stage.topic, *paths, stage.checkpoint)
        return net_revenue.read_net_revenue(spark, stage.table)

    monkeypatch.setattr(relational, "_MOST_PUSHED_KEYS", 0)
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    net_revenue.start_net_revenue(
        make_silver_df(spark, [ride("a"), ride("a"), ride(None)]), *paths
    )
    # The malformed payload is synthetic test data.
    assert_rows(
        publish_and_process(ride(None), ride(" "), None, b"{"),
        [(NOON.date(), 1, 10.0, 10.0, 1.0)],
    )

    northern_ride = ride("a", pickup_latitude=41.0)
    unpriced_ride = ride("b", fare_amount="NaN")
    expected = [(NOON.date(), 2, 10.0, 10.0, 1.0)]
    assert_rows(
        publish_and_process(
            northern_ride, ride("a", passenger_count=5.0), unpriced_ride, unpriced_ride
        ),
        expected,
    )
    assert_rows(
        publish_and_process(ride("a", passenger_count=6.0), unpriced_ride), expected
    )
    current_df = keyed.read_keyed_silver(spark, paths[0]).select(
        "key", "pickup_latitude", "outcome"
    )
    assert_rows(current_df, [("a", 41.0, "updated"), ("b", 40.755, "inserted")])
