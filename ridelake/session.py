"""Helpers for building Spark sessions, overriding settings and running steps concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Concurrent writers let a task write to several partitions without sorting its rows first.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

DEFAULT_SETTINGS = {
    **CONCURRENT_WRITER_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # At Spark's default of 128 groups per task, per-cell or per-week sketches would sort all rides.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Capturing the call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Three days of ride keys do not fit on the heap, so streaming state is kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return settings that point ``s3a://`` paths at an S3-compatible store.

    Access keys are left to Hadoop's credential providers, so they never appear on a command line.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with library defaults. ``spark-submit`` sets the master and resources."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    # Spark would otherwise start one listing task per partition directory.
    parallelism = str(spark.sparkContext.defaultParallelism)
    spark.conf.set(
        _LISTING_PARALLELISM_KEY, spark.conf.get(_LISTING_PARALLELISM_KEY, parallelism)
    )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Clone the session with these SQL settings, or return it as is if they already match."""
    if all(
        spark.conf.get(name, None) == str(value) for name, value in settings.items()
    ):
        return spark
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def with_settings(df: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Apply SQL settings to a batch or streaming DataFrame without affecting other queries."""
    return bind_to_session(df, session_with_settings(df.sparkSession, settings))


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return the batch or streaming DataFrame bound to the given session."""
    return (
        df if spark is df.sparkSession else _df_from_plan(spark, df._jdf.logicalPlan())
    )


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> dict[str, object]:
    """Return the defaults whose keys are not already set on the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def first_row_per_partition(df: DataFrame) -> DataFrame:
    """Apply only the ``LocalLimit`` of ``limit(1)``, so each task stops reading after one row."""
    return _df_from_plan(df.sparkSession, df.limit(1)._jdf.logicalPlan().child())


def _df_from_plan(spark: SparkSession, plan: object) -> DataFrame:
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(dataset_cls.ofRows(spark._jsparkSession, plan), spark)


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 6
) -> list:
    """Map ``func`` over items in threads that inherit the caller's job group, preserving order."""
    with_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(with_job_group(func), item) for item in items]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
