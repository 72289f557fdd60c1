"""Intermediate tables that survive executor loss and are deleted when an operator finishes."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridelake.relational import broadcast_if_small
from ridelake.session import bind_to_session, session_with_settings
from ridelake.sources import storage
from ridelake.sources.lake import write_and_count
from ridelake.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Keep Arrow batches small: both the JVM and the Python worker retain memory for the largest one.
SMALL_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame written to storage and read back, with its row count."""

    rows: DataFrame
    count: int

    def join_side(self, row_bytes: int = 64) -> DataFrame:
        """Return the DataFrame for a broadcast join if it is small enough, else a shuffle join."""
        return broadcast_if_small(self.rows, self.count, row_bytes)


def materialize_for_session(df: DataFrame, label: str) -> MaterializedTable:
    """Write ``df`` to session scratch storage so that returned DataFrames can keep reading it."""
    return MaterializedTable(*materialize(df, label))


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as a ``with`` block."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._writer = session_with_settings(spark, SMALL_ARROW_BATCH_CONFIG)
        self._folder = new_scratch_path(spark, label)
        self._paths = 0

    def __enter__(self) -> "Workspace":
        storage.make_folder(self._spark, self._folder)
        return self

    def __exit__(self, *_) -> None:
        fs, path = storage.get_filesystem_and_path(self._spark, self._folder)
        fs.delete(path, True)

    def path(self, label: str) -> str:
        """Return a new, unique path in the workspace."""
        self._paths += 1
        return f"{self._folder}/{self._paths}-{label}"

    def table(self, df: DataFrame, label: str) -> MaterializedTable:
        """Materialize ``df`` so it is computed only once and its lineage is truncated."""
        path = self.path(label)
        row_count = write_and_count(bind_to_session(df, self._writer), path)
        log.info("%d rows of %s", row_count, label)
        return MaterializedTable(
            self._spark.read.schema(df.schema).parquet(path), row_count
        )
