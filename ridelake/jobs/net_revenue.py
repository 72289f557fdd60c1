"""Daily revenue over stored history and the live topic, counting each ride exactly once.

Keyed silver holds the current ride per key. A newer message retracts the old ride's totals from its
date and adds its own, so corrections are not double-counted. Gold is committed before keyed silver
and records the batch ID, so a retry after a crash between the two commits updates only keyed
silver. Replaying a merged message is a no-op, because it is no longer newer than the stored ride.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ridelake.functions.measures import (
    TOTAL_COLUMNS,
    measures_of_totals,
    ride_totals,
    sum_totals,
)
from ridelake.functions.times import ride_date
from ridelake.jobs import keyed
from ridelake.jobs.ingestion import event_stream_scan
from ridelake.relational import cached
from ridelake.schema import ARRIVAL_ORDER, RIDE_FIELDS
from ridelake.sources.topic import Topic
from ridelake.sources.versioned import VersionedTable
from ridelake.streaming.runner import BatchReport, await_streams
from ridelake.streaming.sinks import stream_batch_sink

# Each batch adds a part with its per-date deltas. At this limit, the parts are compacted into one.
MAX_PARTS = 32
# A cached DataFrame keeps all its shuffle partitions, so coalesce small batches into fewer files.
_ROWS_PER_FILE = 100_000


def start_net_revenue(silver: DataFrame, keyed_silver: str, gold: str) -> None:
    """Create keyed silver if needed, and initialise the daily gold table from its current rides."""
    spark = silver.sparkSession
    gold_table = VersionedTable(spark, gold)
    if gold_table.parts:
        raise FileExistsError(f"there is already a table at {gold}")
    if not VersionedTable(spark, keyed_silver).parts:
        keyed.create_keyed_silver(silver, keyed_silver)
    rides = keyed.read_keyed_silver(spark, keyed_silver)
    gold_table.put("0", _aggregate_signed_totals(rides.withColumn("sign", lit(1))))


def live_net_revenue(
    spark: SparkSession,
    topic: Topic,
    keyed_silver: str,
    gold: str,
    checkpoint: str,
    every: str | None = None,
) -> list[BatchReport]:
    """Incrementally update gold and keyed silver from the topic, regardless of read order."""
    keyed_table = VersionedTable(spark, keyed_silver)
    gold_table = VersionedTable(spark, gold)
    messages = event_stream_scan(spark, topic).select(*ARRIVAL_ORDER, *RIDE_FIELDS)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        commit_metadata = {"checkpoint": checkpoint, "batch_id": batch_id}
        with cached(keyed.get_latest_messages(batch)) as latest_messages:
            message_count = latest_messages.count()
            if gold_table.notes != commit_metadata:
                deltas = _aggregate_signed_totals(
                    keyed.build_changelog(latest_messages, message_count, keyed_table)
                )
                parts_to_compact = (
                    gold_table.parts if len(gold_table.parts) >= MAX_PARTS else []
                )
                next_part = str(max(map(int, gold_table.parts)) + 1)
                gold_table.put_all(
                    {
                        next_part: _sum_by_ride_date(
                            deltas.union(gold_table.read(parts_to_compact))
                        )
                    },
                    parts_to_compact,
                    commit_metadata,
                )
            keyed.upsert_messages(
                latest_messages.coalesce(1 + message_count // _ROWS_PER_FILE),
                keyed_table,
                reduced=True,
            )

    return await_streams(stream_batch_sink(messages, merge_batch, checkpoint, every))


def read_net_revenue(spark: SparkSession, gold: str) -> DataFrame:
    """Return measures for each ride date with current rides, grouping undated rides under null."""
    daily_totals = _sum_by_ride_date(VersionedTable(spark, gold).read()).filter(
        col("rides") > 0
    )
    # If all of a date's fares have been retracted, its revenue is null rather than 0.
    adjusted_totals = daily_totals.withColumn(
        "fare_rest", when(col("fares") > 0, col("fare_rest"))
    )
    return adjusted_totals.select("ride_date", *measures_of_totals())


def _aggregate_signed_totals(rides: DataFrame) -> DataFrame:
    """Compute signed totals by ride date: ``sign`` is 1 for additions and -1 for retractions."""
    totals = rides.groupBy(ride_date().alias("ride_date"), "sign").agg(*ride_totals())
    signed_columns = [(col(name) * col("sign")).alias(name) for name in TOTAL_COLUMNS]
    return totals.select("ride_date", *signed_columns)


def _sum_by_ride_date(totals: DataFrame) -> DataFrame:
    return totals.groupBy("ride_date").agg(*sum_totals())
