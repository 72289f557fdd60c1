"""Replay recorded tables to streaming jobs in chunks.

Each replay function is a generator that splits its input into ``instalments`` chunks and yields
after writing each one. Running the job to completion at every yield exercises a real stop and
restart from the checkpoint between chunks.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from ridelake.sources.bronze import restore_csv_files
from ridelake.sources.topic import FileTopic

# Repartitioning thresholds. Files below the minimum are not worth the task overhead, and above
# the per-core maximum the scan already has enough parallelism.
_MIN_ROWS_PER_FILE = 5_000
_MAX_ROWS_PER_CORE = 100_000


class _Range(NamedTuple):
    """An inclusive integer range with an estimated row count."""

    first: int
    last: int
    rows: int


def replay_topic(
    messages: DataFrame, path: str, instalments: int = 2
) -> Iterator[FileTopic]:
    """Append recorded messages to a file topic in arrival order, preserving their offsets."""
    for time_range in _split_into_ranges(
        messages.select(unix_micros("arrived_at")), instalments
    ):
        _append_time_range(messages, "arrived_at", time_range, path)
        yield FileTopic(path)


def replay_feed(events: DataFrame, path: str, instalments: int = 2) -> Iterator[str]:
    """Append recorded events to a feed directory in the order received."""
    for time_range in _split_into_ranges(
        events.select(unix_micros("received_at")), instalments
    ):
        _append_time_range(events, "received_at", time_range, path)
        yield path


def replay_topic_and_feed(
    messages: DataFrame,
    events: DataFrame,
    topic_path: str,
    feed_path: str,
    instalments: int = 2,
) -> Iterator[FileTopic]:
    """Replay the topic and the labelled feed together, using the same time ranges for both."""
    arrivals = messages.select(unix_micros("arrived_at"))
    for time_range in _split_into_ranges(
        arrivals.union(events.select(unix_micros("received_at"))), instalments
    ):
        _append_time_range(messages, "arrived_at", time_range, topic_path)
        _append_time_range(events, "received_at", time_range, feed_path)
        yield FileTopic(topic_path)


def replay_csv_files(
    lines: DataFrame, path: str, instalments: int = 2
) -> Iterator[str]:
    """Restore archived CSV files into a directory, in chunks of whole files."""
    file_hash = F.hash("file_name")
    for hash_range in _split_into_ranges(lines.select(file_hash), instalments):
        restore_csv_files(
            lines.filter(file_hash.between(hash_range.first, hash_range.last)), path
        )
        yield path


def _split_into_ranges(values_df: DataFrame, num_ranges: int) -> list[_Range]:
    """Return equal-width ranges covering the integers in a single-column DataFrame."""
    stats_df = values_df.toDF("position").agg(
        F.min("position"), F.max("position"), count("*")
    )
    low, high, row_count = stats_df.first()
    low, high = low or 0, (high or 0) + 1
    bounds = [low + (high - low) * i // num_ranges for i in range(num_ranges + 1)]
    return [
        _Range(start, stop - 1, row_count // num_ranges)
        for start, stop in pairwise(bounds)
    ]


def _append_time_range(
    df: DataFrame, timestamp_col: str, range_micros: _Range, path: str
) -> None:
    start, end = (
        timestamp_micros(lit(bound))
        for bound in (range_micros.first, range_micros.last)
    )
    chunk_df = df.filter(col(timestamp_col).between(start, end))
    # A small input would otherwise produce so few files that most consumer cores would be idle.
    cores = df.sparkSession.sparkContext.defaultParallelism
    if _MIN_ROWS_PER_FILE < range_micros.rows < cores * _MAX_ROWS_PER_CORE:
        num_files = min(cores, math.ceil(range_micros.rows / _MIN_ROWS_PER_FILE))
        chunk_df = chunk_df.repartition(num_files, *df.columns)
    chunk_df.write.mode("append").parquet(path)
