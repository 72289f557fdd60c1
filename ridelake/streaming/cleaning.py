"""Streaming validation and deduplication of rides before they are written to silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, raise_error, struct, when

from ridelake.functions.times import HOUR_SECONDS
from ridelake.operators.lateness import with_arrival_lag
from ridelake.operators.quality import (
    ride_validation_rules,
    typed_measurements,
    validate_rides,
)
from ridelake.schema import ARRIVAL_ORDER, NUMBER_FIELDS

MAX_ARRIVAL_LAG_SECONDS = 72 * HOUR_SECONDS

_OUT_OF_ORDER_MESSAGE = (
    "the first copy of a ride was read after a later one was stored; see any_copy"
)


def clean_ride_stream(
    messages_df: DataFrame,
    max_lag_seconds: int = MAX_ARRIVAL_LAG_SECONDS,
    disorder: int = 0,
    any_copy: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages into valid rides (typed and deduplicated) and rejected messages.

    A message must arrive within ``max_lag_seconds`` of its pickup. Deduplication state is retained
    for that long plus ``disorder`` seconds. The clean stream must be written in update mode and
    emits each ride once. The query fails if a ride's earliest message is read in a later batch
    than one of its duplicates, unless ``any_copy`` is set, which keeps the record already written.
    """
    lag = col("lag")
    rules = {
        **ride_validation_rules(),
        "arrived_early": lag < 0,
        "arrived_late": lag > max_lag_seconds,
    }
    validated_df = validate_rides(with_arrival_lag(messages_df), rules)
    rejected_df = validated_df.filter(~col("is_valid")).select(
        *ARRIVAL_ORDER, col("broken_rules").alias("reason"), "payload"
    )
    # A row exactly on the watermark counts as late, hence the extra second.
    watermark_delay = f"{max_lag_seconds + disorder + 1} seconds"
    valid_df = validated_df.filter("is_valid").withWatermark(
        "pickup_time", watermark_delay
    )
    deduplicated_df = _deduplicate_keep_first(valid_df, in_order=not any_copy)
    return (
        deduplicated_df.select(
            "key", "pickup_time", *typed_measurements(), "arrived_at"
        ),
        rejected_df,
    )


def _deduplicate_keep_first(valid_df: DataFrame, in_order: bool) -> DataFrame:
    """Keep the earliest message for each key and pickup time.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch and shuffle them all.
    An aggregation picks the earliest and reduces duplicates before the shuffle. It re-emits a ride
    on every new duplicate, so only rides seen in a single batch are output. The timestamp that
    identifies a batch is stored in the checkpoint, so it is stable across retries.
    """
    is_out_of_order = lit(in_order) & (col("first.batch_time") > col("first_batch"))
    is_new = col("first_batch") == col("last_batch")
    return (
        valid_df.withColumn("batch_time", current_timestamp())
        .groupBy("pickup_time", "key")
        .agg(
            F.min(struct(*ARRIVAL_ORDER, "batch_time", *NUMBER_FIELDS)).alias("first"),
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
        .filter(
            when(is_out_of_order, raise_error(_OUT_OF_ORDER_MESSAGE)).otherwise(is_new)
        )
        .select("key", "pickup_time", "first.*")
    )
