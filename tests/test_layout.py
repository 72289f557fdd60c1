"""Verify that compaction and repartitioning change the file layout but preserve all rows."""

from datetime import timedelta
from pathlib import Path

import pytest

from ridelake.jobs import ingestion, layout
from ridelake.schema import PROCESS_DAY
from ridelake.sources.lake import batch_append_sink
from ridelake.sources.silver import partition_scan, read_silver, superseded_files
from tests.building import DAY, NOON, generate_city_rides, landed, ride, make_silver_df
from tests.comparing import assert_rows, sorted_rows, column_values
from tests.odd_rows import EDGE_CASE_RIDES


def test_compaction_preserves_rows_and_skips_compacted_partitions(spark, stage):
    for _ in range(2):
        batch_append_sink(
            make_silver_df(spark, EDGE_CASE_RIDES), stage.table, PROCESS_DAY
        )
    rows_before = sorted_rows(read_silver(spark, stage.table))
    file_counts = layout.compact_silver(spark, stage.table)
    assert all(
        files_before > files_after == 1
        for files_before, files_after in file_counts.values()
    )
    compacted_df = read_silver(spark, stage.table)
    assert_rows(compacted_df, rows_before)
    assert spark.read.parquet(stage.table).count() == len(rows_before)

    assert set(layout.compact_silver(spark, stage.table).values()) == {(1, 1)}
    assert set(read_silver(spark, stage.table).inputFiles()) == set(
        compacted_df.inputFiles()
    )


def test_large_partition_is_compacted_into_multiple_files(spark, stage):
    rides_df = (
        make_silver_df(spark, generate_city_rides(3000))
        .filter("process_day = 3")
        .repartition(12)
    )
    batch_append_sink(rides_df, stage.table, PROCESS_DAY)
    files_before, files_after = layout.compact_silver(
        spark, stage.table, file_bytes=30_000
    )[DAY]
    assert 1 < files_after < files_before
    assert partition_scan(spark, stage.table, DAY).count() == 1000


@pytest.mark.parametrize(
    "consumer", [ingestion.ingest_rides, ingestion.ingest_rides_by_batch]
)
def test_consumer_resumes_after_compaction_and_file_cleanup(spark, stage, consumer):
    for expected_count, key in enumerate("abc", start=1):
        stage.send(NOON, ride(key))
        stage.run(consumer, "2025", "2026")
        assert read_silver(spark, stage.table).count() == expected_count
        layout.compact_silver(spark, stage.table)
        for path in column_values(superseded_files(spark, stage.table), "path"):
            Path(path).unlink(missing_ok=True)
    silver_df = read_silver(spark, stage.table)
    assert column_values(silver_df, "key") == ["a", "b", "c"]
    assert len(silver_df.inputFiles()) == 1


def test_compaction_is_not_committed_when_rows_are_missing(spark, stage, monkeypatch):
    for key in "ab":
        batch_append_sink(make_silver_df(spark, [ride(key)]), stage.table, PROCESS_DAY)
    original_rewrite = layout._rewrite
    monkeypatch.setattr(
        layout, "_rewrite", lambda df, *args: original_rewrite(df.limit(1), *args)
    )
    with pytest.raises(layout.IntegrityError):
        layout.compact_silver(spark, stage.table)
    assert column_values(read_silver(spark, stage.table), "key") == ["a", "b"]


def test_partition_scan_prunes_other_partitions(spark, stage):
    rides = [ride("wanted"), landed(ride("other"), DAY + timedelta(days=1))]
    batch_append_sink(make_silver_df(spark, rides), stage.table, PROCESS_DAY)
    partition_df = partition_scan(spark, stage.table, DAY)
    assert column_values(partition_df, "key") == ["wanted"]
    assert all("process_day=3/" in path for path in partition_df.inputFiles())


def test_partition_scan_ignores_manifests_of_other_partitions(spark, stage):
    other_day = DAY + timedelta(days=1)
    for key in "ab":
        rides_df = make_silver_df(spark, [ride(key), landed(ride("other"), other_day)])
        batch_append_sink(rides_df, stage.table, PROCESS_DAY)
    layout.compact_silver(spark, stage.table)
    batch_append_sink(make_silver_df(spark, [ride("later")]), stage.table, PROCESS_DAY)
    [manifest] = Path(stage.table).glob(f"_compaction/days/{other_day}/*.json")
    manifest.write_text("spoiled for the test")
    assert column_values(partition_scan(spark, stage.table, DAY), "key") == [
        "a",
        "b",
        "later",
    ]


def test_repartitioning_preserves_rides_with_null_date(spark, stage):
    rides = [
        ride("first", "2024-01-31"),
        ride("next", "2024-02-01 23:59"),
        ride("none", None),
    ]
    assert layout.organise_by_ride_date(make_silver_df(spark, rides), stage.table) == 3
    filtered_df = layout.read_ride_dates(spark, stage.table, "2024-02-01", "2024-02-01")
    assert column_values(filtered_df, "key") == ["next"]
    with pytest.raises(ValueError):
        layout.read_ride_dates(spark, stage.table, "2024-02-02", "2024-02-01")
