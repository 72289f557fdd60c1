"""Relational helpers that are robust to data skew."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.functions.values import ColumnOrName

BROADCAST_BYTES = 64 * 2**20
KEY_HASH = "key_hash"
_MOST_PUSHED_KEYS = 200


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def fits_broadcast(rows: int, row_bytes: int = 64) -> bool:
    """Return whether the estimated size of the rows is within the broadcast threshold."""
    return rows * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(
    frame: DataFrame, rows: int | None = None, row_bytes: int = 64
) -> DataFrame:
    """Hint a broadcast join if the row count is small enough, otherwise a sort-merge join."""
    rows = frame.count() if rows is None else rows
    return broadcast(frame) if fits_broadcast(rows, row_bytes) else frame.hint("merge")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def with_columns_no_pushdown(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the expression, so a parsed column
    would be parsed again for each predicate. Filters on a generator's output cannot be pushed
    down, and this generator emits exactly one row per input row. Filters on other columns still
    reach the scan.
    """
    quoted_names = ", ".join(f"`{name}`" for name in columns)
    generator_expr = f"inline(array(struct({quoted_names})))"
    return frame.withColumns(columns).selectExpr(
        f"* EXCEPT ({quoted_names})", generator_expr
    )


def max_row_per_key(
    frame: DataFrame,
    key: str,
    order: Sequence[str],
    *extra_aggs: Column,
    keep_hash: bool = False,
    in_key_order: bool = False,
) -> DataFrame:
    """Return each key's maximum row by ``order`` (null lowest, NaN highest), plus ``extra_aggs``.

    Partial aggregation reduces a hot key to one row per task before the shuffle. Grouping by the
    key's hash first lets the sort compare numbers instead of ride keys with long common prefixes.
    ``keep_hash`` returns the hash as ``KEY_HASH``, so two results can be joined on hash and key
    without another shuffle. ``in_key_order`` skips the hash, so the aggregation's sort also leaves
    each partition sorted by key.
    """
    group_cols = [key] if in_key_order else [xxhash64(key).alias(KEY_HASH), key]
    key_cols = [KEY_HASH, key] if keep_hash else [key]
    max_rows = (
        frame.groupBy(*group_cols)
        .agg(F.max(struct(*order)).alias("greatest"), struct(*extra_aggs).alias("also"))
        .select(*key_cols, "greatest.*", "also.*")
    )
    return max_rows.sortWithinPartitions(key) if in_key_order else max_rows


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, max_batch_rows: int, unique: bool = False
) -> DataFrame:
    """Return the rows of ``table`` whose ``key`` appears in ``batch``.

    ``max_batch_rows`` is an upper bound on the batch size. Small key sets are pushed down to the
    scan, which enables data skipping in sorted files. Larger sets are broadcast if they fit, so
    the table is shuffled only for large batches. Set ``unique`` to skip deduplication when the
    batch has no duplicate keys.
    """
    keys = batch.select("key") if unique else batch.select("key").distinct()
    if max_batch_rows <= _MOST_PUSHED_KEYS:
        return table.where(col("key").isin([row.key for row in keys.collect()]))
    matched_df = table.join(
        broadcast_if_small(keys, max_batch_rows), "key", "left_semi"
    )
    return matched_df.select(*table.columns)


def with_previous_row(
    frame: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null if none.

    A plain ``lag`` would send all rows of a key to one task. Instead, rows are range-partitioned
    into evenly sized blocks and lagged within each block. Only the first and last rows of each
    block share a second window, which fills in the values across block boundaries.
    """
    row_struct = struct(*columns)
    block_window = Window.partitionBy(*keys, "block").orderBy(*order)
    is_interior = lag(lit(True)).over(block_window) & lead(lit(True)).over(block_window)
    boundary_window = Window.partitionBy(*keys, "interior_block").orderBy(*order)
    return (
        frame.repartitionByRange(*keys, *order)
        .withColumn("block", spark_partition_id())
        .withColumns(
            {
                "previous": lag(row_struct).over(block_window),
                "interior_block": when(is_interior, col("block")),
            }
        )
        .withColumn(
            "previous", coalesce("previous", lag(row_struct).over(boundary_window))
        )
        .drop("block", "interior_block")
    )


def value_ranks(frame: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return a row per group and distinct value, for exact order statistics via ``value_at_rank``.

    ``rows_up_to`` counts the group's rows at or below the value, and ``group_rows`` is its total.
    Rows are pre-aggregated by value, so the window only processes a group's distinct values.
    """
    group_window = Window.partitionBy(*keys).orderBy(value)
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        frame.groupBy(*keys, value)
        .agg(count("*").alias("copies"))
        .withColumns(
            {
                "rows_up_to": F.sum("copies").over(cumulative_window),
                "group_rows": F.sum("copies").over(full_window),
            }
        )
    )


def value_at_rank(value: str, rank: Column) -> Column:
    """Aggregate ``value_ranks`` output to the value at the zero-based ``rank`` in each group."""
    return F.min(when(col("rows_up_to") > rank, col(value)))


def lower_median(value: str) -> Column:
    """Aggregate ``value_ranks`` output to the median, or the lower middle value for even counts."""
    return value_at_rank(value, floor((col("group_rows") - 1) / 2))
