"""Boundary tests for stateful streaming jobs, restarting the query between micro-batches."""

from datetime import UTC

import pyarrow.parquet as pq
from pyspark.sql.functions import input_file_name

from ridelake.jobs import live
from ridelake.schema import AREA_SCHEMA
from ridelake.sources.versioned import VersionedTable
from ridelake.streaming import runner
from tests.building import (
    NOON,
    make_area,
    minutes_after_noon,
    make_df,
    ride,
    make_silver_df,
)
from tests.comparing import assert_rows, column_values

HOUR_MINUTES = 60


def test_hourly_window_is_emitted_once_when_watermark_closes_it(stage):
    stage.send(
        minutes_after_noon(5),
        ride("a"),
        ride("future clock", minutes_after_noon(1000 * HOUR_MINUTES)),
        ride("untimed", None),
    )
    stage.send(minutes_after_noon(179), ride("b", minutes_after_noon(179)))
    reports = stage.run(live.live_revenue)
    assert reports.totals["set_aside"] == 2
    assert stage.appended().isEmpty()

    stage.send(
        minutes_after_noon(179),
        ride("just in time", minutes_after_noon(59), fare_amount=20.0),
        ride("late", minutes_after_noon(58)),
    )
    stage.send(minutes_after_noon(180), ride("c", minutes_after_noon(180)))
    assert stage.run(live.live_revenue)[-1].state_rows == 2
    stage.send(minutes_after_noon(181), ride("after closing", minutes_after_noon(30)))
    stage.run(live.live_revenue)
    assert_rows(stage.appended(), [(NOON, minutes_after_noon(60), 2, 30.0, 15.0, 1.0)])


def test_late_ride_updates_weekly_revenue_exactly_once_despite_crash(stage):
    stage.send(NOON, ride("a", "2023-01-01"), ride("b"), None)
    stage.run(live.live_weekly_revenue)
    stage.send(minutes_after_noon(1), ride("late", "2022-12-26", fare_amount=20.0))
    stage.run(live.live_weekly_revenue)
    stage.lose_last_commit()
    stage.run(live.live_weekly_revenue)
    assert_rows(
        stage.current().select("iso_week", "total_rides", "total_revenue"),
        [("2022-52", 2, 30.0), ("2025-11", 1, 10.0), (None, 1, None)],
    )


def test_closed_demand_windows_are_evicted_from_state_but_kept_in_table(stage):
    stage.send(NOON, ride("a"))
    stage.run(live.live_cell_demand)
    stage.send(
        minutes_after_noon(10 * HOUR_MINUTES),
        ride("b", minutes_after_noon(10 * HOUR_MINUTES)),
    )
    assert stage.run(live.live_cell_demand)[-1].state_rows == 4
    window_starts = [
        minutes_after_noon(pickup - offset)
        for pickup in (0, 10 * HOUR_MINUTES)
        for offset in (0, 15, 30, 45)
    ]
    assert_rows(
        stage.current().select("window_start", "pickups"),
        [(start, 1) for start in window_starts],
    )


def test_unranked_area_enters_top_areas_with_cumulative_count(spark, stage):
    area_rows = [
        make_area(area_id, -74, -73, 40 + area_id, 40.5 + area_id)
        for area_id in range(4)
    ]
    areas_df = make_df(spark, area_rows, AREA_SCHEMA)
    for area_ids in ([0, 0, 1, 1, 2, 2, 3, 3], [3]):
        stage.send(
            NOON, *(ride(pickup_latitude=40.0 + area_id) for area_id in area_ids)
        )
        live.live_top_areas(spark, stage.topic, areas_df, stage.table, stage.checkpoint)
    top_areas_df = stage.current().select("area_rank", "area_id", "pickups")
    assert_rows(top_areas_df, [(1, 3, 3), (2, 0, 2), (3, 1, 2)])


def test_late_pickup_merges_two_session_windows(stage):
    stage.send(
        minutes_after_noon(46),
        ride(when=NOON),
        ride(when=minutes_after_noon(30)),
        ride(when=minutes_after_noon(45.5)),
    )
    stage.run(live.live_busy_spells)
    stage.send(minutes_after_noon(60), ride(when=minutes_after_noon(15)))
    stage.send(minutes_after_noon(164), ride(when=minutes_after_noon(164)))
    stage.run(live.live_busy_spells)
    assert stage.appended().isEmpty()
    stage.send(minutes_after_noon(165), ride(when=minutes_after_noon(165)))
    stage.run(live.live_busy_spells)
    assert_rows(
        stage.appended(), [(-7399, 4075, NOON, minutes_after_noon(30), 3, 30.0)]
    )


def test_deduplicates_across_restarts_and_evicts_expired_state(spark, stage):
    def run_stream():
        paths = (stage.table, stage.path("rejected"), stage.checkpoint)
        return live.clean_ride_stream(spark, stage.topic, *paths)

    stage.send(
        minutes_after_noon(1),
        ride("a", passenger_count=2),
        ride("a"),
        ride("free", fare_amount=0),
    )
    run_stream()
    stage.send(
        minutes_after_noon(72 * HOUR_MINUTES),
        ride("a"),
        ride("b", minutes_after_noon(72 * HOUR_MINUTES)),
    )
    run_stream()
    stage.send(
        minutes_after_noon(73 * HOUR_MINUTES),
        ride("a"),
        ride("c", minutes_after_noon(73 * HOUR_MINUTES)),
    )
    assert run_stream()[-1].state_rows == 2
    assert_rows(
        stage.appended().select("key", "passenger_count"),
        [("a", 2), ("b", 1), ("c", 1)],
    )
    assert column_values(stage.appended("rejected"), "reason") == [
        "arrived_late",
        "bad_fare",
    ]


def test_fare_state_is_retained_for_72_hours_across_restarts_and_crashes(stage):
    def send_fares(minutes: float, key: str, *fares: float) -> None:
        stage.send(
            minutes_after_noon(minutes),
            *(ride(key, fare_amount=fare) for fare in fares),
        )

    send_fares(0, "a", 5, 5, 6)
    send_fares(0, "silent", 5)
    stage.run(live.live_fare_corrections)
    send_fares(72 * HOUR_MINUTES, "a", 7)
    send_fares(72 * HOUR_MINUTES + 1, "silent", 6)
    stage.run(live.live_fare_corrections)
    stage.lose_last_commit("stream")
    send_fares(100 * HOUR_MINUTES, "a", 5)
    stage.run(live.live_fare_corrections)
    assert_rows(
        stage.appended().select("key", "old_fare", "new_fare"),
        [("a", 5.0, 6.0), ("a", 6.0, 7.0), ("a", 7.0, 5.0)],
    )
    state_df = VersionedTable(stage.spark, f"{stage.checkpoint}/last_fares").read()
    assert NOON not in column_values(state_df, "arrived_at")


def test_feed_events_match_messages_within_ten_minutes(spark, stage):
    def run_stream(**options):
        job_args = (stage.feed, stage.table, stage.checkpoint)
        return live.live_feed_match(spark, stage.topic, *job_args, **options)

    stage.emit(minutes_after_noon(55), ride("a"), ride("b"), ride("c"), ride(" "))
    stage.send(minutes_after_noon(45), ride("a"))
    run_stream()
    stage.send(
        minutes_after_noon(65), ride("a", fare_amount=11.0), ride("b", fare_amount="10")
    )
    stage.send(minutes_after_noon(65.01), ride("c"))
    assert (
        run_stream(
            complete_until=minutes_after_noon(24 * HOUR_MINUTES).replace(tzinfo=UTC)
        )[-1].state_rows
        == 0
    )
    assert_rows(
        stage.appended().select("key", "msg_offset", "status"),
        [
            ("a", 0, "agree"),
            ("a", 1, "differ"),
            ("b", 2, "agree"),
            ("c", None, "unmatched"),
        ],
    )


def test_skewed_join_key_is_spread_across_tasks(spark, stage):
    stage.emit(NOON, *[ride("stuck")] * 150)
    stage.send(NOON, *[ride("stuck")] * 20)
    live.live_feed_match(spark, stage.topic, stage.feed, stage.table, stage.checkpoint)
    assert (
        column_values(stage.appended().groupBy("msg_offset").count(), "count")
        == [150] * 20
    )
    rows_per_task = column_values(
        stage.appended().groupBy(input_file_name()).count(), "count"
    )
    assert max(rows_per_task) < 0.6 * 150 * 20


def test_fare_state_part_count_stays_bounded_across_batches(spark, stage):
    for i in range(11):
        stage.send(
            minutes_after_noon(i),
            *(ride(key, fare_amount=i) for key in ("a", f"{i % 5}")),
        )
        stage.run(live.live_fare_corrections)
    assert len(VersionedTable(spark, f"{stage.checkpoint}/last_fares").parts) == 1
    expected = [
        (fare, fare + step) for step in (1, 5) for fare in map(float, range(11 - step))
    ]
    assert_rows(stage.appended().select("old_fare", "new_fare"), expected)


def test_fare_state_has_one_part_per_retained_day(spark, stage):
    for batch in (
        [(0, "a"), (1, "b"), (2, "c"), (3, "d")],
        [(3, "e"), (4, "b"), (5, "c")],
    ):
        for day, key in batch:
            stage.send(
                minutes_after_noon(day * 24 * HOUR_MINUTES), ride(key, fare_amount=day)
            )
        stage.run(live.live_fare_corrections)
    state_table = VersionedTable(spark, f"{stage.checkpoint}/last_fares")
    keys_per_part = [
        sorted(column_values(state_table.read([part]), "key"))
        for part in sorted(state_table.parts)
    ]
    assert keys_per_part == [["c"], ["d", "e"], ["b"], ["c"]]
    corrections_df = stage.appended().select("key", "old_fare", "new_fare")
    assert_rows(corrections_df, [("b", 1.0, 4.0), ("c", 2.0, 5.0)])


def test_fare_state_is_read_once_and_written_in_one_pass(spark, stage, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = VersionedTable.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_and_count(table, parts=None):
        df = original_read(table, parts)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(VersionedTable, "read", read_and_count)
    for batch in ((0, 1, 2), (10, 11, 12)):
        for day in batch:
            stage.send(
                minutes_after_noon(day * 24 * HOUR_MINUTES),
                *(ride(f"{n}-{day % 10}") for n in range(20)),
            )
        stage.run(live.live_fare_corrections)
    assert rows_read.value == 3 * 20

    state_dir = stage.folder / "checkpoint" / "last_fares" / "data"
    assert len(list(state_dir.iterdir())) == 2
    keys_per_file = [
        pq.read_table(file)["key"].to_pylist() for file in state_dir.rglob("*.parquet")
    ]
    assert sum(map(len, keys_per_file)) == 6 * 20 and all(
        keys == sorted(keys) for keys in keys_per_file
    )


def test_fare_corrections_ignore_blank_keys_invalid_fares_and_duplicates(stage):
    # The malformed payload is synthetic.
    invalid_payloads = [
        ride(None),
        ride(" "),
        ride(fare_amount=None),
        ride(fare_amount="NaN"),
        None,
        b"{",
    ]
    for minute, fares in ((0, []), (10, [5, 5]), (20, []), (30, [5, 6, 6]), (40, [6])):
        rides = [
            ride(key, fare_amount=fare) for fare in fares for key in ("a", "", None)
        ]
        stage.send(minutes_after_noon(minute), *invalid_payloads, *rides)
        stage.run(live.live_fare_corrections, disorder=60)
    assert_rows(
        stage.appended().select("key", "old_fare", "new_fare"), [("a", 5.0, 6.0)]
    )


def test_totals_include_evicted_batch_reports(monkeypatch):
    monkeypatch.setattr(runner, "_REPORTS_KEPT", 2)
    reports = runner.ProgressReports()
    for batch_id in range(5):
        reports.add(runner.BatchReport(batch_id, 9, 0, False, {"set_aside": 3}))
    assert ([report.batch_id for report in reports], reports.totals["set_aside"]) == (
        [3, 4],
        15,
    )


def test_fare_alerts_reuse_baseline_from_first_run(spark, stage):
    for baseline_fare in (10.0, 100.0):
        history_df = make_silver_df(spark, [ride(fare_amount=baseline_fare)] * 20)
        stage.send(NOON, *(ride(fare_amount=fare) for fare in (2.49, 2.5, 40.0, 40.01)))
        live.live_fare_alerts(
            spark, stage.topic, history_df, stage.table, stage.checkpoint
        )
    alerts_df = stage.appended().select("msg_offset", "usual_fare")
    assert_rows(alerts_df, [(offset, 10.0) for offset in (0, 3, 4, 7)])
