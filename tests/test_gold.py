"""Tests for reruns, retries and failure handling in gold-layer jobs."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import raise_error

from ridelake.jobs import cleaning, incremental, reporting
from ridelake.operators import star
from ridelake.schema import PROCESS_DAY
from ridelake.sources.lake import write_table
from ridelake.sources.versioned import VersionedTable
from tests.building import DAY, NOON, landed, ride, make_silver_df
from tests.comparing import assert_rows, sorted_rows, column_values

NEXT_DAY = DAY + timedelta(days=1)


def test_report_overwrites_only_target_partition_even_when_empty(spark, stage):
    silver_path = stage.path("silver")
    both_days_df = make_silver_df(spark, [ride("a"), landed(ride("b"), NEXT_DAY)])
    reporting.revenue_report_all_days(both_days_df, stage.table)
    write_table(make_silver_df(spark, [ride("a"), ride("a")]), silver_path, PROCESS_DAY)

    def read_gold():
        return spark.read.parquet(stage.table).select("process_day", "total_rides")

    reporting.revenue_report(spark, silver_path, stage.table, DAY)
    with pytest.raises(reporting.MissingDayError):
        reporting.revenue_report(spark, silver_path, stage.table, NEXT_DAY)
    assert_rows(read_gold(), [(3, 2), (4, 1)])
    reporting.revenue_report(
        spark, silver_path, stage.table, NEXT_DAY, allow_missing=True
    )
    assert_rows(read_gold(), [(3, 2)])


def test_only_days_with_new_rides_are_recomputed(spark, stage):
    rides = [ride("a"), landed(ride("b"), NEXT_DAY)]
    assert reporting.report_stale_days(make_silver_df(spark, rides), stage.table) == [
        DAY,
        NEXT_DAY,
    ]
    updated_df = make_silver_df(spark, [*rides, ride("after the report")])
    assert reporting.report_stale_days(updated_df, stage.table) == [DAY]
    assert reporting.report_stale_days(updated_df, stage.table) == []
    gold_df = reporting.read_revenue_reports(spark, stage.table)
    assert_rows(gold_df.select("process_day", "total_rides"), [(3, 2), (4, 1)])


def test_backfill_overwrites_only_input_partitions(spark, stage):
    reporting.revenue_report_all_days(
        make_silver_df(spark, [landed(ride(), NEXT_DAY)]), stage.table
    )
    for _ in range(2):
        gold_df = reporting.revenue_report_all_days(
            make_silver_df(spark, [ride()]), stage.table
        )
    assert_rows(gold_df.select("process_day", "total_rides"), [(3, 1), (4, 1)])


def test_consolidation_rerun_overwrites_table(spark, stage):
    reporting.consolidate_by_time(
        make_silver_df(spark, [ride("untimed", None)]), stage.table
    )
    daily_df = reporting.consolidate_by_time(
        make_silver_df(spark, [ride()]), stage.table, grain="day"
    )
    assert_rows(daily_df, [(NOON.date(), 1, 10.0, 10.0, 1.0)])


def test_cell_size_is_configurable(spark, stage):
    cells_df = reporting.consolidate_by_location(
        make_silver_df(spark, [ride()]), stage.table, 0.5
    )
    assert_rows(cells_df.select("cell_x", "cell_y"), [(-148, 81)])


def test_refresh_rewrites_only_affected_dates_and_is_idempotent(spark, stage):
    initial_df = make_silver_df(
        spark, [ride("a", "2024-01-01"), ride("b", "2024-01-02")]
    )
    late_df = make_silver_df(spark, [ride("c", "2024-01-02", fare_amount=20.0)])
    incremental.refresh_daily_gold(initial_df, stage.table, "first")
    files_before = set(stage.current().inputFiles())
    assert incremental.refresh_daily_gold(late_df, stage.table, "late")
    assert not incremental.refresh_daily_gold(late_df, stage.table, "late")
    files_after = set(stage.current().inputFiles())
    assert files_before < files_after
    written_df = spark.read.parquet(*(files_after - files_before))
    assert column_values(written_df, "ride_date") == [date(2024, 1, 2)]
    gold_df = incremental.read_daily_gold(spark, stage.table)
    assert_rows(
        gold_df.select("avg_ticket", "refreshed"), [(10.0, False), (15.0, True)]
    )


def test_compaction_preserves_cells_and_applied_load_ids(spark, stage, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_PARTS", 2)
    for load_id, latitude in (
        ("one", 40.0),
        ("two", 40.5),
        ("three", 41.0),
        ("one", 40.0),
    ):
        rides_df = make_silver_df(spark, [ride(pickup_latitude=latitude)])
        incremental.upsert_location_dimension(rides_df, stage.table, load_id)
    assert len(VersionedTable(spark, stage.table).parts) == 1
    cells_df = incremental.read_location_dimension(spark, stage.table)
    assert_rows(
        cells_df.select("location", "visits", "outcome"),
        [
            ("-7399_4000", 1, "kept"),
            ("-7399_4050", 1, "kept"),
            ("-7399_4100", 1, "inserted"),
            ("-7397_4077", 3, "updated"),
        ],
    )


def test_failed_merge_leaves_table_unchanged(spark, stage):
    def read_gold():
        weekly_df = incremental.read_weekly_gold(spark, stage.table)
        return weekly_df.select("total_rides", "avg_ticket", "loads")

    incremental.merge_weekly_gold(
        make_silver_df(spark, [ride()] * 3), stage.table, "first"
    )
    second_load_df = make_silver_df(spark, [ride(fare_amount=30.0)])
    failing_df = second_load_df.filter(raise_error("made-up failure").isNull())
    with pytest.raises(Exception, match="made-up failure"):
        incremental.merge_weekly_gold(failing_df, stage.table, "second")
    assert_rows(read_gold(), [(3, 10.0, 1)])
    incremental.merge_weekly_gold(second_load_df, stage.table, "second")
    assert_rows(read_gold(), [(4, 15.0, 2)])


def test_stale_writer_fails_on_commit_conflict(spark, stage):
    first_writer = VersionedTable(spark, stage.table)
    stale_writer = VersionedTable(spark, stage.table)
    first_writer.put("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.put("numbers", spark.range(2))
    assert column_values(stage.current(), "id") == [0]
    (orphaned_dir,) = first_writer.unused_folders()
    assert spark.read.parquet(orphaned_dir).count() == 2


def test_star_schema_keys_are_stable_and_unresolved_keys_are_detected(spark, stage):
    small_star = reporting.ride_star_schema(
        make_silver_df(spark, [ride("a")]), stage.path("small")
    )
    rides = [ride("a"), ride("b", "2024-01-01 00:00:00 UTC", pickup_latitude=40.0)]
    large_star = reporting.ride_star_schema(
        make_silver_df(spark, rides), stage.path("large")
    )
    assert set(sorted_rows(small_star.dim_date)) < set(sorted_rows(large_star.dim_date))
    assert set(sorted_rows(small_star.dim_location)) < set(
        sorted_rows(large_star.dim_location)
    )
    unresolved_df = star.find_unresolved_keys(
        small_star._replace(fact_rides=large_star.fact_rides)
    )
    assert column_values(unresolved_df, "dimension_key") == ["-7399_4000", "20240101"]


def test_clean_rejected_and_duplicate_counts_reconcile(spark, stage):
    rides = [
        ride("a", passenger_count=6.0),
        landed(ride("a", passenger_count=2.0), NEXT_DAY),
        landed(ride("a", passenger_count=3.0), NEXT_DAY),
        landed(ride("a", None, fare_amount=0.0), NEXT_DAY + timedelta(days=1)),
    ]
    counts = cleaning.clean_silver(
        make_silver_df(spark, rides), stage.table, stage.path("rejected")
    )
    assert counts == cleaning.CleaningCounts(clean=1, rejected=1, dropped_repeats=2)
    assert column_values(spark.read.parquet(stage.table), "passenger_count") == [3]
    rejected_df = spark.read.parquet(stage.path("rejected"))
    assert column_values(rejected_df, "broken_rules") == ["bad_time,bad_fare"]


def test_quality_gate_passes_with_exactly_ten_percent_invalid_rows(spark, stage):
    rides = [ride(None), *[ride()] * 9]
    rides += [landed(row, NEXT_DAY) for row in rides[:9]]
    gate_result = cleaning.daily_quality_gate(make_silver_df(spark, rides), stage.table)
    assert gate_result.failed_days == [NEXT_DAY]
    assert gate_result.report.count() == 2


@pytest.mark.parametrize(
    "changed",
    [
        [ride("a", fare_amount=10.01), ride("b")],
        [ride("a", "2025-03-17"), ride("b")],
        [ride("a", passenger_count=2.0), ride("b")],
        [ride("a", fare_amount=20.0), ride("b", fare_amount=None)],
        [],
    ],
    ids=[
        "a cent more",
        "another week",
        "more passengers",
        "same sum of fewer fares",
        "day gone",
    ],
)
def test_stale_day_is_detected_and_recomputed(spark, stage, changed):
    unchanged_ride = landed(ride("c"), NEXT_DAY)
    initial_df = make_silver_df(spark, [ride("a"), ride("b"), unchanged_ride])
    reporting.revenue_report_all_days(initial_df, stage.table)
    silver_df = make_silver_df(spark, [*changed, unchanged_ride])
    assert reporting.report_stale_days(silver_df, stage.table) == [DAY]
    expected_df = reporting.revenue_report_all_days(silver_df, stage.path("expected"))
    assert_rows(
        reporting.read_revenue_reports(spark, stage.table), sorted_rows(expected_df)
    )
    assert reporting.report_stale_days(silver_df, stage.table) == []
