"""Stream-stream join that checks whether rides in the labelled feed also reached the topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import DoubleType, StringType, TimestampType

from ridelake.functions.times import time_bucket
from ridelake.functions.values import finite_or_null, has_text
from ridelake.operators.events import event_decode
from ridelake.schema import ARRIVAL_ORDER, MESSAGE_ID, RIDE_EVENT, build_schema

CLOCK_SCHEMA = build_schema(complete_until=TimestampType())
DISORDER_SECONDS = 600
# Placeholder values that meters send instead of a real key.
PLACEHOLDER_KEYS = ("0", "unset", "UNSET")

_KEY_AND_FARE_SCHEMA = build_schema(key=StringType(), fare_amount=DoubleType())
# Bucket width as a multiple of the tolerance. At this width, a third of messages span two buckets.
_TOLERANCES_PER_TIME_BUCKET = 6
_SALT_BUCKETS = 32
_MAX_HOT_KEYS = 100
_HOT_KEY_THRESHOLD = 100


def find_hot_keys(events_df: DataFrame) -> list[str]:
    """Return the feed's most frequent keys that meet the hot key threshold."""
    keyed_df = event_decode(events_df, _KEY_AND_FARE_SCHEMA, lenient=True).filter(
        has_text("key")
    )
    hot_keys_df = (
        keyed_df.groupBy("key").count().filter(col("count") >= _HOT_KEY_THRESHOLD)
    )
    return [
        row.key for row in hot_keys_df.orderBy(desc("count"), "key").take(_MAX_HOT_KEYS)
    ]


def match_feeds(
    events_df: DataFrame,
    messages_df: DataFrame,
    clock_df: DataFrame,
    tolerance_seconds: int = 600,
    disorder: int = DISORDER_SECONDS,
    hot_keys: Sequence[str] = PLACEHOLDER_KEYS,
) -> DataFrame:
    """Left join ride events to the messages with the same key that arrived within the tolerance.

    An unmatched event is emitted and evicted from state once both streams are ``disorder`` seconds
    past it. If they go idle or end, a heartbeat row on ``clock_df`` advances their watermarks.
    The join key includes a time bucket to avoid scanning all the state for a key. To reduce skew,
    events with ``hot_keys`` are also salted by ``received_at`` and ``position``, and their messages
    are replicated to every salt.
    """
    bucket_seconds = _TOLERANCES_PER_TIME_BUCKET * tolerance_seconds
    tolerance = expr(f"INTERVAL {int(tolerance_seconds)} SECONDS")
    arrived_at = col("arrived_at")
    received_at = col("received_at")

    def prepare_join_side(
        stream_df: DataFrame, time_col: str, earliest: Column, latest: Column
    ) -> DataFrame:
        """Return the stream's keyed fares, one row per time bucket from ``earliest`` to ``latest``."""
        fares_df = event_decode(stream_df, _KEY_AND_FARE_SCHEMA, lenient=True).drop(
            "payload"
        )
        heartbeats_df = clock_df.toDF(time_col).withColumn("key", lit(""))
        buckets = sequence(
            time_bucket(earliest, bucket_seconds), time_bucket(latest, bucket_seconds)
        )
        # Drop blank keys via explode. A filter would be pushed below the watermark and hide heartbeats.
        return (
            fares_df.unionByName(heartbeats_df, allowMissingColumns=True)
            .withWatermark(time_col, f"{disorder} seconds")
            .withColumn("slot", explode(when(has_text("key"), buckets)))
        )

    num_salts = when(col("key").isin(*hot_keys), _SALT_BUCKETS).otherwise(1)
    hashed_salt = pmod(F.hash("received_at", "position"), num_salts).alias("salt")
    exploded_salt = explode(sequence(lit(0), num_salts - 1)).alias("salt")
    rides_df = events_df.filter(col("event_type") == RIDE_EVENT)
    feed_df = prepare_join_side(
        rides_df, "received_at", received_at, received_at
    ).select(
        "key",
        "slot",
        hashed_salt,
        "received_at",
        finite_or_null("fare_amount").alias("feed_fare"),
    )
    topic_df = prepare_join_side(
        messages_df, "arrived_at", arrived_at - tolerance, arrived_at + tolerance
    ).select(
        "key",
        "slot",
        exploded_salt,
        *ARRIVAL_ORDER,
        finite_or_null("fare_amount").alias("topic_fare"),
    )
    keys_match = (
        (feed_df.key == topic_df.key)
        & (feed_df.slot == topic_df.slot)
        & (feed_df.salt == topic_df.salt)
    )
    within_tolerance = arrived_at.between(
        received_at - tolerance, received_at + tolerance
    )
    status = (
        when(isnull("msg_offset"), "unmatched")
        .when(col("feed_fare").eqNullSafe(col("topic_fare")), "agree")
        .otherwise("differ")
    )
    return feed_df.join(topic_df, keys_match & within_tolerance, "left").select(
        feed_df.key,
        "received_at",
        "feed_fare",
        *MESSAGE_ID,
        "topic_fare",
        status.alias("status"),
    )
