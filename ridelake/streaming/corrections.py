"""Detection of fare corrections: rides that are resent with a different fare."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    raise_error,
    unix_seconds,
    when,
    xxhash64,
)

from ridelake.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    seconds_between,
    time_bucket,
)
from ridelake.functions.values import has_text, is_finite
from ridelake.relational import (
    cached,
    max_row_per_key,
    filter_by_batch_keys,
    with_previous_row,
)
from ridelake.schema import ARRIVAL_ORDER, MESSAGE_ID
from ridelake.sources.lake import batch_append_sink
from ridelake.sources.versioned import VersionedTable
from ridelake.streaming.runner import DisorderError

STATE_TTL_SECONDS = 72 * HOUR_SECONDS

# Extra retention beyond the TTL, so that a late message can still be compared with its predecessor.
_GRACE_SECONDS = DAY_SECONDS
_PENDING = "waiting"
_OUT_OF_ORDER_MESSAGE = (
    "a message was read after later ones; rebuild the table with a greater disorder"
)


def select_keyed_fares(messages_df: DataFrame) -> DataFrame:
    """Select the comparison columns from decoded messages that have a key and a finite fare."""
    valid_df = messages_df.filter(has_text("key") & is_finite("fare_amount"))
    return valid_df.select("key", *ARRIVAL_ORDER, "fare_amount")


def detect_fare_changes(
    fares_df: DataFrame, state_df: DataFrame, state_ttl_seconds: int = STATE_TTL_SECONDS
) -> DataFrame:
    """Return new fares that differ from their key's previous fare, which may be in ``state_df``.

    Fails if a new fare precedes one in state, since that fare's change was reported incorrectly.
    """
    history_df = state_df.withColumn("is_new", lit(False)).unionByName(
        fares_df.withColumn("is_new", lit(True))
    )
    with_previous_df = with_previous_row(
        history_df,
        keys=[xxhash64("key"), "key"],
        order=ARRIVAL_ORDER,
        columns=["arrived_at", "fare_amount", "is_new"],
    )
    is_out_of_order = col("previous.is_new") & ~col("is_new")
    is_new = when(is_out_of_order, raise_error(_OUT_OF_ORDER_MESSAGE)).otherwise(
        col("is_new")
    )
    within_ttl = (
        seconds_between("previous.arrived_at", "arrived_at") <= state_ttl_seconds
    )
    old_fare = col("previous.fare_amount")
    new_fare = col("fare_amount")
    return with_previous_df.filter(is_new & within_ttl & (old_fare != new_fare)).select(
        *MESSAGE_ID,
        "key",
        "arrived_at",
        old_fare.alias("old_fare"),
        new_fare.alias("new_fare")
    )


class CorrectionTracker:
    """Appends the fare changes in each micro-batch from ``select_keyed_fares`` to a table.

    Spark's per-key state would run Python for every key and send a hot key to a single task. The
    latest fares are stored in a state table instead, with one partition per retained UTC arrival
    day. A message is buffered until one that arrived ``disorder`` seconds after it has been read.
    """

    def __init__(
        self,
        spark: SparkSession,
        changes_path: str,
        state_path: str,
        state_ttl_seconds: int = STATE_TTL_SECONDS,
        disorder: int = 0,
    ):
        self._changes = changes_path
        self._memory = VersionedTable(spark, state_path)
        self._memory_seconds = state_ttl_seconds
        self._disorder = disorder

    def __call__(self, fares_df: DataFrame, batch_id: int) -> None:
        progress = self._memory.create(fares_df.schema).notes
        # Changes are written before state is committed, so a batch recorded in state can be skipped.
        if batch_id <= progress.get("batch_id", -1):
            return
        arrival = unix_seconds("arrived_at")
        watermark = progress.get("settled", -math.inf)
        with cached(fares_df.union(self._memory.read([_PENDING]))) as input_df:
            row_count, min_arrival, max_arrival = input_df.agg(
                count("*"), F.min(arrival), F.max(arrival)
            ).first()
            if not row_count:
                return
            if min_arrival < watermark - _GRACE_SECONDS:
                raise DisorderError(_OUT_OF_ORDER_MESSAGE)
            watermark = max(watermark, max_arrival - self._disorder)
            ready_df = input_df.filter(arrival <= watermark)
            day_parts = [name for name in self._memory.parts if name != _PENDING]
            # Cache because the comparison scans its input twice: for range bounds, then to shuffle.
            with cached(
                filter_by_batch_keys(self._memory.read(day_parts), ready_df, row_count)
            ) as state_df:
                changes_df = detect_fare_changes(
                    ready_df, state_df, self._memory_seconds
                )
                batch_append_sink(changes_df, self._changes, batch_id=batch_id)

            retention_cutoff = watermark - self._memory_seconds - _GRACE_SECONDS
            cutoff_day = int(retention_cutoff // DAY_SECONDS)
            # Partitions strictly between the cutoff day and the batch's first day need no rewrite.
            unchanged_parts = set(
                map(str, range(cutoff_day + 1, min_arrival // DAY_SECONDS))
            )
            replaced_parts = [name for name in day_parts if name not in unchanged_parts]
            expired_parts = {
                name for name in day_parts if name.isdigit() and int(name) < cutoff_day
            }
            existing_df = self._memory.read(
                [name for name in replaced_parts if name not in expired_parts]
            )
            retained_df = ready_df.union(existing_df).filter(
                arrival >= retention_cutoff
            )
            order = [*ARRIVAL_ORDER, "fare_amount"]
            new_state_df = _with_arrival_day_partition(
                max_row_per_key(retained_df, "key", order, in_key_order=True)
            )
            if watermark < max_arrival:
                pending_df = input_df.filter(arrival > watermark)
                new_state_df = new_state_df.union(
                    pending_df.withColumn("part", lit(_PENDING))
                )
            self._memory.put_all(
                new_state_df,
                instead_of=[_PENDING, *replaced_parts],
                notes={"batch_id": batch_id, "settled": watermark},
            )


def _with_arrival_day_partition(fares_df: DataFrame) -> DataFrame:
    """Add a ``part`` column holding the UTC arrival day as days since the Unix epoch."""
    return fares_df.withColumn(
        "part", time_bucket("arrived_at", DAY_SECONDS).cast("string")
    )
