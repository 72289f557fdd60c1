"""Keyed silver: one current row per ride key, upserted from the topic.

Corrections are scattered across the table, so copy-on-write would rewrite nearly all of it for each
micro-batch. The table uses merge-on-read instead: each batch is written as a delta part, and reads
select the latest message per key. The merge is idempotent and order-independent, so late and
replayed batches are safe. Delta parts are compacted as they accumulate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from ridelake.functions.times import process_date, utc_date
from ridelake.functions.values import has_text
from ridelake.jobs.ingestion import event_stream_scan
from ridelake.relational import (
    KEY_HASH,
    fits_broadcast,
    max_row_per_key,
    filter_by_batch_keys,
)
from ridelake.schema import ARRIVAL_ORDER, MESSAGE_SCHEMA, RIDE_FIELDS
from ridelake.sources.topic import Topic
from ridelake.sources.versioned import VersionedTable
from ridelake.streaming.runner import BatchReport, await_streams
from ridelake.streaming.sinks import stream_batch_sink

_BASE_PART = "base"
# Rows from silver have null arrival columns, so any message takes precedence over them.
_RECENCY_ORDER = (*ARRIVAL_ORDER, "process_date", *RIDE_FIELDS[1:])
# Rewrite the base once deltas reach this fraction of its rows, which bounds write amplification.
_COMPACTION_RATIO = 0.1


def create_keyed_silver(silver: DataFrame, table: str) -> None:
    """Create the table from silver's latest row per key, breaking ties by greatest field values."""
    keyed_table = VersionedTable(silver.sparkSession, table)
    if keyed_table.parts:
        raise FileExistsError(f"there is already a keyed table at {table}")
    base_rows = silver.filter(has_text("key")).withColumns(
        {
            **{
                name: lit(None).cast(MESSAGE_SCHEMA[name].dataType)
                for name in ARRIVAL_ORDER
            },
            "process_date": process_date(),
            "in_silver": lit(True),
        }
    )
    keyed_table.put(_BASE_PART, _get_latest_per_key(base_rows))


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per key in a decoded batch, as table rows with ``KEY_HASH``."""
    metadata_columns = {"process_date": utc_date("arrived_at"), "in_silver": lit(False)}
    return _get_latest_per_key(
        messages.filter(has_text("key")).withColumns(metadata_columns), keep_hash=True
    )


def upsert_messages(
    messages: DataFrame,
    table: VersionedTable,
    max_parts: int = 32,
    reduced: bool = False,
) -> None:
    """Upsert a batch of decoded messages into the table. A message replaces its key's whole row.

    Set ``reduced`` if the batch has already been deduplicated by ``get_latest_messages``.
    """
    latest_messages = messages if reduced else get_latest_messages(messages)
    next_part = max(map(int, _list_delta_parts(table)), default=0) + 1
    table.put(str(next_part), latest_messages.drop(KEY_HASH))
    if len(table.parts) > max_parts:
        _compact_deltas(table)


def build_changelog(
    latest_messages: DataFrame, message_count: int, table: VersionedTable
) -> DataFrame:
    """Return the rides that an upsert would add (``sign`` 1) and retract (``sign`` -1).

    ``latest_messages`` is the output of ``get_latest_messages``.
    """
    existing = _get_latest_per_key(
        filter_by_batch_keys(table.read(), latest_messages, message_count, unique=True),
        keep_hash=True,
    )
    ride = struct(*_RECENCY_ORDER)
    old = col("old")
    new = col("new")
    signed_changes = explode(create_map(lit(1), new, lit(-1), old)).alias(
        "sign", "ride"
    )
    return (
        latest_messages.select(KEY_HASH, "key", ride.alias("new"))
        .join(
            existing.select(KEY_HASH, "key", ride.alias("old")),
            [KEY_HASH, "key"],
            "left",
        )
        .filter(old.isNull() | (new > old))
        .select(signed_changes)
        .filter(isnotnull("ride"))
        .select("sign", "ride.*")
    )


def upsert_from_topic(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> list[BatchReport]:
    """Stream the topic's new, resent and corrected rides into keyed silver."""
    keyed_table = VersionedTable(spark, table)
    messages = event_stream_scan(spark, topic).select(*ARRIVAL_ORDER, *RIDE_FIELDS)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_messages(batch, keyed_table)

    return await_streams(stream_batch_sink(messages, upsert_batch, checkpoint, every))


def read_keyed_silver(spark: SparkSession, table: str) -> DataFrame:
    """Return the current row per key with its upsert outcome: kept, updated or inserted."""
    outcome = (
        when(isnull("arrived_at"), "kept")
        .when(col("in_silver"), "updated")
        .otherwise("inserted")
    )
    current = _merge_on_read(VersionedTable(spark, table))
    return current.select(*RIDE_FIELDS, "process_date", outcome.alias("outcome"))


def _get_latest_per_key(df: DataFrame, keep_hash: bool = False) -> DataFrame:
    in_silver = bool_or("in_silver").alias("in_silver")
    return max_row_per_key(df, "key", _RECENCY_ORDER, in_silver, keep_hash=keep_hash)


def _list_delta_parts(table: VersionedTable) -> list[str]:
    return [name for name in table.parts if name != _BASE_PART]


def _merge_on_read(table: VersionedTable) -> DataFrame:
    """Merge the deltas with the base, without shuffling it if the delta keys can be broadcast."""
    base = table.read([_BASE_PART])
    deltas = table.read(_list_delta_parts(table))
    if not fits_broadcast(deltas.count(), row_bytes=16):
        return _get_latest_per_key(base.unionByName(deltas))
    delta_hashes = broadcast(deltas.select(xxhash64("key").alias("changed")))
    join_condition = xxhash64("key") == col("changed")
    merged = _get_latest_per_key(
        base.join(delta_hashes, join_condition, "left_semi").unionByName(deltas)
    )
    return base.join(delta_hashes, join_condition, "left_anti").unionByName(merged)


def _compact_deltas(table: VersionedTable) -> None:
    delta_parts = _list_delta_parts(table)
    deltas = table.read(delta_parts)
    if deltas.count() >= _COMPACTION_RATIO * table.read([_BASE_PART]).count():
        table.put(_BASE_PART, _merge_on_read(table), instead_of=delta_parts)
    else:
        table.put(delta_parts[0], _get_latest_per_key(deltas), instead_of=delta_parts)
