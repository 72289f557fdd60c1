"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import is_local
from ridelake.sources.lake import read_parquet, write_and_count


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``, grouped by application so that it can be expired.

    Only a local session may go without the setting: executors do not share a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/ridelake-{sc.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Write ``df`` to a scratch path and return the reloaded DataFrame and its row count.

    This truncates the lineage in a way that survives executor loss, and gives the size before a join.
    """
    path = new_scratch_path(df.sparkSession, label)
    row_count = write_and_count(df, path)
    return read_parquet(df.sparkSession, path, df.schema), row_count
