"""The second producer's feed: labelled JSON events appended to a Parquet directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from ridelake.schema import EVENT_SCHEMA
from ridelake.sources import storage
from ridelake.sources.lake import read_parquet, write_and_count


def append_to_feed(events: DataFrame, path: str) -> int:
    """Append ``(event_type, payload)`` rows with the current timestamp and return the row count."""
    timestamped_df = events.withColumn("received_at", current_timestamp())
    return write_and_count(
        timestamped_df.select(*EVENT_SCHEMA.names), path, mode="append"
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read all events currently in the feed as a batch."""
    return read_parquet(spark, path, EVENT_SCHEMA)


def stream_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed as a stream, adding each event's row index within its file as ``position``."""
    storage.make_folder(spark, path)
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(path)
    return events.withColumn("position", col("_metadata.row_index"))
