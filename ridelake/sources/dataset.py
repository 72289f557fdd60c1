"""Loaders for a dataset directory, which holds one Parquet table per recorded pipeline stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridelake import schema

TABLES = {
    "bronze_lines": schema.LINE_SCHEMA,
    "ride_messages": schema.MESSAGE_SCHEMA,
    "labelled_events": schema.EVENT_SCHEMA,
    "silver_rides": schema.SILVER_SCHEMA,
    "ride_areas": schema.AREA_SCHEMA,
    "consumer_filters": schema.FILTER_SCHEMA,
    "gold_reports": schema.REPORT_SCHEMA,
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver rides as ingested by the consumer, before cleaning."""
    return load_table(spark, data_dir, "silver_rides")


def load_ride_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded messages, filtered to the ride topic."""
    return load_table(spark, data_dir, "ride_messages").filter(
        col("topic") == schema.RIDE_TOPIC
    )
