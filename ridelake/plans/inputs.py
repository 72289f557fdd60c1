"""Stage dataset tables as job inputs: CSV files, a partitioned table and a replayed topic."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from ridelake.schema import PROCESS_DAY
from ridelake.sources.bronze import restore_csv_files
from ridelake.sources.dataset import load_silver, load_table
from ridelake.sources.lake import write_table
from ridelake.sources.replay import replay_topic
from ridelake.sources.scratch import new_scratch_path
from ridelake.sources.topic import FileTopic
from ridelake.sources.versioned import VersionedTable
from ridelake.streaming.sinks import read_appended


def create_bronze_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived lines as CSV files in a new directory and return its path."""
    bronze_dir = new_scratch_path(spark, "bronze")
    restore_csv_files(load_table(spark, data_dir, "bronze_lines"), bronze_dir)
    return bronze_dir


def create_partitioned_silver(spark: SparkSession, data_dir: str) -> str:
    """Write silver rides to a new table partitioned by processing day and return its path."""
    table_path = new_scratch_path(spark, "silver")
    write_table(load_silver(spark, data_dir), table_path, PROCESS_DAY)
    return table_path


class Replay:
    """A replayed topic with scratch ``table`` and ``checkpoint`` paths for one streaming job.

    Each iteration publishes the next batch of recorded messages and yields the topic.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, label: str, instalments: int = 2
    ):
        self.folder = new_scratch_path(spark, label)
        self.table = f"{self.folder}/table"
        self.checkpoint = f"{self.folder}/checkpoint"
        self._messages = load_table(spark, data_dir, "ride_messages")
        self._instalments = instalments

    def __iter__(self) -> Iterator[FileTopic]:
        return replay_topic(self._messages, f"{self.folder}/topic", self._instalments)

    def appended(self) -> DataFrame:
        """Read the job's append-only output table."""
        return read_appended(self._messages.sparkSession, self.table)

    def current(self) -> DataFrame:
        """Read the latest snapshot of the job's versioned output table."""
        return VersionedTable(self._messages.sparkSession, self.table).read()
