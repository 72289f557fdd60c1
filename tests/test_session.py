import pytest
from pyspark.sql import SparkSession

from ridelake.jobs import ingestion, live, reporting
from ridelake.session import (
    CONCURRENT_WRITER_SETTINGS,
    object_store_settings,
    map_concurrently,
    with_settings,
)
from ridelake.sources.scratch import materialize
from tests.building import NOON, JobHarness, ride, make_silver_df
from tests.comparing import column_values


def test_with_settings_affects_only_returned_dataframe(spark):
    counts_df = spark.range(9).selectExpr("id % 2 AS id").groupBy("id").count()
    overrides = {"spark.sql.shuffle.partitions": 7, "spark.sql.adaptive.enabled": False}
    assert with_settings(counts_df, overrides).rdd.getNumPartitions() == 7
    assert counts_df.rdd.getNumPartitions() == 1


def test_jobs_do_not_modify_session_settings(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.unset(*CONCURRENT_WRITER_SETTINGS)
    original_settings = session.conf.getAll
    harness = JobHarness(session, tmp_path)
    monkeypatch.setattr(
        session.conf, "set", lambda *setting: pytest.fail(f"set {setting}")
    )
    harness.send(NOON, ride())
    harness.run(live.live_revenue)
    paths = (harness.path("silver"), harness.path("ingest"))
    ingestion.ingest_rides(session, harness.topic, *paths, "2025", "2026")
    reporting.consolidate_by_time(
        make_silver_df(session, [ride()]), harness.path("hours")
    )
    assert session.conf.getAll == original_settings
    assert SparkSession.builder.getOrCreate() is spark


def test_object_store_settings_configure_endpoint_without_credentials():
    assert object_store_settings("https://store.example") == {
        "spark.hadoop.fs.s3a.endpoint": "https://store.example",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df, row_count = materialize(spark.range(3), "numbers")
    assert (column_values(df, "id"), row_count) == ([0, 1, 2], 3)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [500, 2, 30]) == [
        500,
        2,
        30,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: 1 / x, [1, 0])
