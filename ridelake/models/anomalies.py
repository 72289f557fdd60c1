"""Histogram-based anomaly detection for outlier rides that fixed rules do not cover.

Each ride feature is binned, and the model stores the fraction of rides in bins that are at least
as rare: a nonparametric p-value. A ride's score combines its features' p-values by their harmonic
mean (Wilson, "The harmonic mean p-value", 2019), so a single extreme feature can flag a ride.
A score of 2 corresponds to about one ride in a hundred, and 3 to one in a thousand.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    floor,
    get,
    least,
    lit,
    log10,
    log2,
    pmod,
    posexplode,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ridelake.functions.geo import cell, trip_km, valid_point, is_valid_trip
from ridelake.functions.times import DAY_SECONDS, HOUR_SECONDS, pickup_time, time_bucket
from ridelake.functions.values import finite_or_null
from ridelake.relational import broadcast_if_small, with_columns_no_pushdown

FEATURE_NAMES = (
    "period",
    "hour_of_week",
    "pickup",
    "dropoff",
    "distance",
    "fare",
    "passengers",
)

# Sentinel bin for missing or invalid values.
_UNKNOWN_BIN = -(2**62)
_BINS_PER_DOUBLING = 3


def fit_anomaly_model(rides: DataFrame) -> DataFrame:
    """Compute the p-value (``rarity``) of each feature bin in a single pass over the rides.

    Fare likelihood is conditioned on the distance bin, then ranked across all rides. Window sizes
    are bounded because the date range, service area and range of a double limit the bin count.
    """
    bin_structs = [
        struct(col(f"{name}_given").alias("given"), col(f"{name}_bin").alias("bin"))
        for name in FEATURE_NAMES
    ]
    by_feature = Window.partitionBy("aspect")
    by_group = Window.partitionBy("aspect", "given")
    is_known = col("bin") != _UNKNOWN_BIN
    tail_count = F.sum(when(is_known, col("rides"))).over(
        by_feature.orderBy("likelihood")
    )
    rarity = when(is_known, tail_count / F.sum("rides").over(by_feature))
    return (
        _with_bins(rides)
        .select(posexplode(array(*bin_structs)).alias("position", "pair"))
        .groupBy("position", "pair.given", "pair.bin")
        .agg(count("*").alias("rides"))
        .withColumn("aspect", get(lit(list(FEATURE_NAMES)), "position"))
        .withColumn("likelihood", col("rides") / F.sum("rides").over(by_group))
        .select(
            "aspect",
            "given",
            "bin",
            "rides",
            coalesce(rarity, "likelihood").alias("rarity"),
        )
    )


def score_rides(
    rides: DataFrame, model: DataFrame, review_threshold: float = 2.0
) -> DataFrame:
    """Add ``anomaly_score``, the rarest feature as ``main_reason``, and ``needs_review``."""
    n_bins, n_observations = model.agg(count("*"), zeroifnull(F.sum("rides"))).first()
    unseen_p_value = 1 / (n_observations / len(FEATURE_NAMES) + 1)
    scored = _with_bins(rides)
    for name in FEATURE_NAMES:
        join_keys = [f"{name}_given", f"{name}_bin"]
        lookup = model.filter(col("aspect") == name).select("given", "bin", "rarity")
        lookup = broadcast_if_small(lookup.toDF(*join_keys, f"{name}_rarity"), n_bins)
        scored = scored.join(lookup, join_keys, "left")
    p_values = [
        coalesce(f"{name}_rarity", lit(unseen_p_value)) for name in FEATURE_NAMES
    ]
    score = log10(sum(1 / p_value for p_value in p_values) / len(FEATURE_NAMES))
    rarest_position = array_position(array(*p_values), least(*p_values)).cast("int")
    return scored.select(
        *rides.columns,
        score.alias("anomaly_score"),
        element_at(lit(list(FEATURE_NAMES)), rarest_position).alias("main_reason"),
        (score > review_threshold).alias("needs_review"),
    )


def _with_bins(rides: DataFrame) -> DataFrame:
    """Add ``<feature>_bin`` and its conditioning group, ``<feature>_given``, for each feature."""

    def log_bin(value: Column) -> Column:
        return floor(signum(value) * log2(1 + F.abs(value)) * _BINS_PER_DOUBLING)

    def location_bin(endpoint: str) -> Column:
        return when(valid_point(endpoint), xxhash64(*cell(endpoint)))

    bins = {
        "period": time_bucket("instant", 28 * DAY_SECONDS),
        "hour_of_week": pmod(time_bucket("instant", HOUR_SECONDS), 7 * 24),
        "pickup": location_bin("pickup"),
        "dropoff": location_bin("dropoff"),
        "distance": log_bin(col("km")),
        "fare": log_bin(finite_or_null("fare_amount")),
        "passengers": log_bin(finite_or_null("passenger_count")),
    }
    parsed = rides.withColumns(
        {"instant": pickup_time(), "km": when(is_valid_trip(), trip_km())}
    )
    binned = with_columns_no_pushdown(
        parsed,
        **{
            f"{name}_bin": coalesce(bins[name], lit(_UNKNOWN_BIN))
            for name in FEATURE_NAMES
        },
    )
    default_groups = {f"{name}_given": lit(0).cast("long") for name in FEATURE_NAMES}
    return binned.withColumns({**default_groups, "fare_given": col("distance_bin")})
