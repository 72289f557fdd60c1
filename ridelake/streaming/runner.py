"""Run streaming queries from their checkpoints and report micro-batch progress."""

import logging
import math
from collections import Counter
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from ridelake.session import (
    CONCURRENT_WRITER_SETTINGS,
    is_local,
    get_unset_defaults,
    with_settings,
)
from ridelake.sources import storage

log = logging.getLogger(__name__)

_POLL_SECONDS = 5
_REPORTS_KEPT = 10_000
_CORES_PER_STATE_PARTITION = 32
_MIN_CLUSTER_PARTITIONS = 200
_ORDER_OBSERVATION = "order"
_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


class DisorderError(RuntimeError):
    """Raised when messages are read further out of arrival order than the job tolerates."""


@dataclass(frozen=True)
class BatchReport:
    """Input row count, state size and observed metrics for one micro-batch."""

    batch_id: int
    rows: int
    state_rows: int
    behind_watermark: bool
    observed: dict[str, int]

    @classmethod
    def of(cls, progress: StreamingQueryProgress) -> "BatchReport":
        """Build a report from query progress. An observed ``rows`` metric overrides Spark's count."""
        metrics = dict(progress.observedMetrics)
        has_late_rows = any(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if (
            order_metrics := metrics.pop(_ORDER_OBSERVATION, None)
        ) and order_metrics.earliest is not None:
            watermark = datetime.fromisoformat(progress.eventTime["watermark"])
            has_late_rows |= order_metrics.earliest < math.floor(watermark.timestamp())
        observed = {
            name: value
            for row in metrics.values()
            for name, value in row.asDict().items()
        }
        return cls(
            progress.batchId,
            observed.pop("rows", progress.numInputRows),
            sum(operator.numRowsTotal for operator in progress.stateOperators),
            has_late_rows,
            observed,
        )


class ProgressReports(list[BatchReport]):
    """A run's most recent batch reports, with observed metric ``totals`` across all its batches."""

    def __init__(self) -> None:
        super().__init__()
        self.totals: Counter[str] = Counter()

    def add(self, report: BatchReport) -> None:
        """Append a report, update the totals, and evict the oldest reports beyond the limit."""
        self.totals.update(report.observed)
        self.append(report)
        del self[:-_REPORTS_KEPT]


class ResumedQuery(StreamingQuery):
    """A running streaming query with a manifest for recording data loss."""

    def __init__(self, query: StreamingQuery, loss_manifest: storage.Manifest):
        super().__init__(query._jsq)
        self.losses = loss_manifest


def build_stream_writer(stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
    """Build a stream writer, applying streaming defaults for settings the session has not set."""
    spark = stream_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    # Every state partition commits files in every batch, so one per core is enough. However, the
    # checkpoint fixes the partition count permanently, and a cluster may not have scaled up yet.
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, _MIN_CLUSTER_PARTITIONS)
    )
    defaults = {
        **CONCURRENT_WRITER_SETTINGS,
        "spark.sql.shuffle.partitions": num_partitions,
        # Merge session windows before the shuffle, so a hot key does not send all its rows to one task.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
    }
    if storage.is_local_filesystem(spark, checkpoint):
        # On a local file system, the default manager spawns several processes per committed file.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_MANAGER
        )
    return with_settings(stream_df, get_unset_defaults(spark, defaults)).writeStream


def stream_resume(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
) -> ResumedQuery:
    """Resume a query from its checkpoint, or start from the beginning if the checkpoint is new.

    With a trigger interval in ``every``, such as ``"1 minute"``, it runs until stopped. Otherwise it
    processes the available data and stops. A checkpoint with recorded data loss is rejected.
    """
    loss_manifest = storage.Manifest(spark, f"{checkpoint}/losses")
    if recorded_loss := loss_manifest.read():
        raise _disorder_error(recorded_loss["batch_id"])
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    return ResumedQuery(query, loss_manifest)


def limit_state_partitions(aggregated_df: DataFrame) -> DataFrame:
    """Reduce the state partition count for an aggregation with only a few rows per hour or week.

    Scans and partial aggregation still use every core, but fewer state partitions commit files.
    """
    num_cores = aggregated_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(num_cores / _CORES_PER_STATE_PARTITION)
    return with_settings(
        aggregated_df, {"spark.sql.shuffle.partitions": num_partitions}
    )


def track_late_rows(stream_df: DataFrame, event_time_col: str) -> DataFrame:
    """Track rows behind the watermark as data loss, even if Spark does not drop them."""
    return stream_df.observe(
        _ORDER_OBSERVATION, F.min(unix_seconds(event_time_col)).alias("earliest")
    )


def await_streams(*queries: ResumedQuery) -> ProgressReports:
    """Wait for the queries to terminate, logging each micro-batch. If one fails, all are stopped.

    A batch with rows behind the watermark fails its query permanently, as the output is incomplete.
    """
    reports = ProgressReports()
    active_queries = dict.fromkeys(queries, -1)
    try:
        while active_queries:
            for query, last_batch_id in list(active_queries.items()):
                terminated = query.awaitTermination(_POLL_SECONDS)
                for progress in query.recentProgress:
                    if (
                        progress.batchId > last_batch_id
                        and "addBatch" in progress.durationMs
                    ):
                        active_queries[query] = progress.batchId
                        reports.add(report := BatchReport.of(progress))
                        log.info("stream %s: %s", query.id, report)
                        if report.behind_watermark:
                            query.losses.publish({"batch_id": report.batch_id})
                            raise _disorder_error(report.batch_id)
                if terminated:
                    del active_queries[query]
    finally:
        for query in active_queries:
            query.stop()
    return reports


def _disorder_error(batch_id: int) -> DisorderError:
    return DisorderError(
        f"batch {batch_id} had messages behind the watermark, so the table is incomplete;"
        " rebuild it from a new checkpoint with a greater disorder"
    )
