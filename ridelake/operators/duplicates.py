"""Detect duplicate rides, whether they share a key or have different keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_seconds,
    xxhash64,
)

from ridelake.functions.geo import is_valid_trip
from ridelake.functions.measures import money_sum
from ridelake.functions.times import process_date
from ridelake.functions.values import finite_or_null, has_text, is_finite
from ridelake.operators.filters import filter_with_pickup_time
from ridelake.relational import broadcast_if_small, fits_broadcast
from ridelake.schema import COORDINATES, RIDE_FIELDS
from ridelake.sources.scratch import materialize

# Keys with more rows than this bypass the shuffle to avoid skew.
HOT_KEY_ROW_THRESHOLD = 1_000_000
BLOCK_ROWS = 256


def repeated_key_report(silver: DataFrame) -> DataFrame:
    """Report copies, distinct versions, processing dates and surplus revenue per duplicate key."""
    fare = finite_or_null("fare_amount")
    versions = (
        _find_duplicate_candidates(silver.filter(has_text("key")), ["key"])
        .groupBy(*RIDE_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min(process_date()).alias("first_day"),
            F.max(process_date()).alias("last_day"),
        )
    )
    return (
        versions.groupBy("key")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            (money_sum(fare * col("copies")) - F.max(fare)).alias("surplus_revenue"),
        )
        .filter(col("copies") > 1)
    )


def double_charged_rides(rides: DataFrame, max_seconds: int = 60) -> DataFrame:
    """Find key pairs with the same fare and coordinates, picked up at most ``max_seconds`` apart.

    Rows are deduplicated, then joined only to rows of the same trip in the same or next time
    bucket. The cost therefore scales with the number of matches, not with a trip's frequency.
    """
    trip_cols = ["fare_amount", *COORDINATES]
    valid_rides = rides.filter(
        has_text("key") & is_finite("fare_amount") & is_valid_trip()
    )
    charges, _ = materialize(
        filter_with_pickup_time(_find_duplicate_candidates(valid_rides, trip_cols))
        .select(*trip_cols, "key", unix_seconds("pickup_time").alias("second"))
        .distinct()
        .withColumn("slot", floor(col("second") / (max_seconds + 1))),
        "charges",
    )
    seconds_apart = col("later_second") - col("second")
    return (
        build_candidate_pairs(charges, [*trip_cols, "slot"])
        .filter(
            seconds_apart.between(0, max_seconds) & (col("key") != col("later_key"))
        )
        .groupBy(
            least("key", "later_key").alias("key_a"),
            greatest("key", "later_key").alias("key_b"),
        )
        .agg(F.min(seconds_apart).alias("seconds_apart"))
    )


def build_candidate_pairs(charges: DataFrame, group: list[str]) -> DataFrame:
    """Self-join charges on ``group``, pairing each with those in the same or next ``slot``.

    Skewed groups are salted: the later side is split into blocks, and the earlier side is
    replicated to every block.
    """
    block_counts = charges.groupBy(*group).agg(
        ceil(count("*") / BLOCK_ROWS).alias("blocks")
    )
    skewed_groups = broadcast_if_small(
        *materialize(block_counts.filter(col("blocks") > 1), "crowded")
    )
    num_blocks = coalesce("blocks", lit(1))
    # An explicit partition count prevents AQE coalescing, as a small input can yield many pairs.
    num_partitions = int(charges.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(skewed_groups, group, "left")
            .withColumn("block", salt)
            .drop("blocks")
        )
        return salted.repartition(num_partitions, *group, "block")

    in_both_slots = charges.withColumn("slot", explode(array("slot", col("slot") + 1)))
    earlier = salt_and_repartition(
        in_both_slots, explode(sequence(lit(0), num_blocks - 1))
    )
    later = salt_and_repartition(charges, pmod(xxhash64("key", "second"), num_blocks))
    later = later.withColumnsRenamed({"key": "later_key", "second": "later_second"})
    return earlier.join(later.hint("merge"), [*group, "block"])


def _find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows duplicated on ``columns``. Hash collisions may add false positives.

    Most rows are unique, and counting 8-byte hashes rules them out far more cheaply than shuffling
    full rows. If the duplicate hashes are too large to broadcast, the rows are shuffled once for a
    sort-merge join. Hot keys are joined separately so that they do not overload a task.
    """
    fingerprint = xxhash64(*columns)
    join_cond = fingerprint == col("fingerprint")
    hash_counts = df.groupBy(fingerprint.alias("fingerprint")).count()
    duplicate_hashes, num_hashes = materialize(
        hash_counts.filter(col("count") > 1), "repeated"
    )
    if fits_broadcast(num_hashes, row_bytes=16):
        return df.join(broadcast(duplicate_hashes), join_cond, "left_semi")
    hot_keys = broadcast_if_small(
        duplicate_hashes.filter(col("count") > HOT_KEY_ROW_THRESHOLD), row_bytes=16
    )
    non_hot_rows = df.join(hot_keys, join_cond, "left_anti").join(
        duplicate_hashes.hint("merge"), join_cond, "left_semi"
    )
    return df.join(hot_keys, join_cond, "left_semi").union(non_hot_rows)
