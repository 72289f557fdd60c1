"""Aggregations and joins that use salting to handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from ridelake.llm.tables import MaterializedTable, Workspace
from ridelake.relational import fits_broadcast

ROWS_PER_SALT = 256
MAX_SALTS = 16_384
MAX_HOT_KEYS = 4096

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add group aggregates to every row, each specified as ``(F.sum, F.min or F.max, column)``.

    A plain window would send a whole group to one task. Instead, each group is salted into as many
    buckets as there are shuffle partitions, and one row per bucket is used to merge the partial
    aggregates. ``id_cols`` identifies rows within a group, so salting is stable across task retries.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_window = Window.partitionBy(*keys, "_salt")
    merge_window = Window.partitionBy(*keys, "_stays_in")
    merge_salt = when(
        row_number().over(salt_window.orderBy(*id_cols)) > 1, col("_salt")
    )
    is_representative = col("_stays_in").isNull()
    partial_aggs = {
        name: agg_fn(value).over(salt_window)
        for name, (agg_fn, value) in aggregates.items()
    }
    merge_aggs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}
    return (
        df.withColumn("_salt", pmod(xxhash64(*id_cols), lit(num_salts)))
        .withColumns({**partial_aggs, "_stays_in": merge_salt})
        .withColumns(
            {
                name: when(is_representative, agg.over(merge_window))
                for name, agg in merge_aggs.items()
            }
        )
        .withColumns({name: agg.over(salt_window) for name, agg in merge_aggs.items()})
        .drop("_salt", "_stays_in")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting hot keys to spread them across tasks.

    The ``MAX_HOT_KEYS`` most frequent keys are salted by ``id_cols``, and only that key list is
    broadcast. Any other key accounts for less than ``1 / MAX_HOT_KEYS`` of the rows. ``sizes`` gives
    each key's row count as ``members``; if omitted, an extra scan of ``df`` computes it.
    """
    if sizes is None:
        sizes = df.groupBy(*keys).agg(count("*").alias("members"))
    salts_per_key = least(ceil(col("members") / ROWS_PER_SALT), lit(MAX_SALTS))
    hot_keys_df = broadcast(
        sizes.filter(col("members") > ROWS_PER_SALT)
        .orderBy(desc("members"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, salts_per_key.alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_keys_df, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(df, pmod(xxhash64(*id_cols), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    table: MaterializedTable,
    key: str,
    id_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join the table if its row count allows; otherwise use ``salted_join``."""
    if fits_broadcast(table.count):
        return df.join(broadcast(table.rows), key, how)
    return salted_join(df, table.rows, [key], id_cols, how)


def find_duplicate_key_rows(
    df: DataFrame, key: str, id_cols: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Return rows with a duplicate key, adding its row count as ``members``. Scans ``df`` twice."""
    key_counts_df = df.groupBy(key).agg(count("*").alias("members"))
    duplicate_keys_df = workspace.table(
        key_counts_df.filter("members > 1"), "repeated-keys"
    ).rows
    return salted_join(df, duplicate_keys_df, [key], id_cols, sizes=duplicate_keys_df)
