"""Approximate aggregations using mergeable sketches whose size does not grow with the input."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    split,
    xxhash64,
)

from ridelake.functions.geo import (
    ROUTE_COLUMNS,
    cell_columns,
    route_columns,
    valid_point,
    is_valid_trip,
)
from ridelake.functions.times import iso_week, process_date, ride_date, week_start
from ridelake.functions.values import has_text
from ridelake.operators.fares import priced

# 2**14 registers: at most 16 kB per sketch, with a standard error under 1%.
_HLL_LOG_REGISTERS = 14
# Route sketches are first merged into this many groups so no single task merges them all.
_MERGE_GROUPS = 512


def key_sketches(silver: DataFrame) -> DataFrame:
    """Compute an exact row count and a HyperLogLog key sketch per processing day and ISO week."""
    return (
        silver.filter(has_text("key"))
        .withColumn("key", xxhash64("key"))
        .groupBy(
            process_date().alias("process_date"),
            week_start(ride_date()).alias("monday"),
        )
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("key", _HLL_LOG_REGISTERS).alias("keys"),
        )
        .select(
            "process_date", iso_week("monday").alias("iso_week"), "row_count", "keys"
        )
    )


def weekly_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate weekly distinct keys by merging ``key_sketches`` across processing days."""
    return sketches.groupBy("iso_week").agg(
        F.sum("row_count").alias("row_count"),
        least(hll_sketch_estimate(hll_union_agg("keys")), F.sum("row_count")).alias(
            "distinct_keys"
        ),
    )


def approx_fare_quantiles(
    rides: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate fare percentiles per pickup cell, with a rank error of at most ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("fare_amount", fractions, math.ceil(1 / rank_error))
    return (
        priced(rides.filter(valid_point("pickup")))
        .groupBy(*cell_columns("pickup"))
        .agg(
            count("*").alias("rides"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_heavy_routes(rides: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return all routes with at least ``min_support`` of the rides, and none below half of that.

    A frequent-items sketch with ``n`` counters has a count error below ``3.5 / n`` of all rides.
    The sketch is sized to keep this error under ``min_support / 4``, and routes are filtered at
    ``0.75 * min_support``.
    """
    max_items_tracked = lit(math.ceil(16 / min_support))
    top_k = lit(math.ceil(2 / min_support))
    partial_sketches = (
        rides.filter(is_valid_trip())
        .select(
            concat_ws(" ", *route_columns()).alias("route"),
            pmod(spark_partition_id(), _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            count("*").alias("rides"),
            call_function(
                "approx_top_k_accumulate", col("route"), max_items_tracked
            ).alias("sketch"),
        )
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    # Group by a constant so empty input, which has no sketch to read, produces no rows.
    top_routes = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rides").alias("rides"),
        call_function("approx_top_k_estimate", merged_sketch, top_k).alias("routes"),
    )
    cell_indices = split("item", " ").cast("array<int>")
    return (
        top_routes.select("rides", inline("routes"))
        .filter(col("count") >= 0.75 * min_support * col("rides"))
        .select(
            *(
                cell_indices[index].alias(name)
                for index, name in enumerate(ROUTE_COLUMNS)
            ),
            col("count").alias("estimated_rides"),
        )
    )
