"""Event log topics, backed by Kafka or by a Parquet directory with the same schema."""

import json
import time
import uuid
from collections import Counter
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    current_timestamp,
    from_json,
    lit,
    spark_partition_id,
    struct,
)

from ridelake.functions.values import row_index_in_partition
from ridelake.relational import cached
from ridelake.schema import MESSAGE_SCHEMA, RIDE_TOPIC
from ridelake.sources import storage
from ridelake.sources.lake import read_parquet


@dataclass(frozen=True)
class PublishReceipt:
    """A publish call's expected message count and its delivered counts by topic and partition."""

    to_send: int
    delivered: dict[tuple[str, int], int]

    @property
    def failed(self) -> int:
        """The number of messages that were not delivered."""
        return max(0, self.to_send - sum(self.delivered.values()))


class Topic(Protocol):
    """A topic whose messages conform to ``MESSAGE_SCHEMA``."""

    @property
    def is_limited(self) -> bool:
        """Whether micro-batch size is capped, in which case messages may be read out of order."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest one not yet checkpointed."""

    def publish(self, events_df: DataFrame) -> PublishReceipt:
        """Send each row's ``payload`` from the executors, with a null message key."""


@dataclass(frozen=True)
class FileTopic:
    """A topic in a Parquet directory that other topics may share; names are matched exactly.

    Each publish call writes a new subdirectory. Concurrent publishers to a topic are not supported.
    """

    path: str
    name: str = RIDE_TOPIC
    partitions: int = 8
    files_per_batch: int | None = None

    @property
    def is_limited(self) -> bool:
        return bool(self.files_per_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        messages_df = read_parquet(
            spark, self.path, MESSAGE_SCHEMA, recursiveFileLookup="true"
        )
        return messages_df.filter(col("topic") == self.name)

    def stream(self, spark: SparkSession) -> DataFrame:
        storage.make_folder(spark, self.path)
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path).filter(col("topic") == self.name)

    def publish(self, events_df: DataFrame) -> PublishReceipt:
        spark = events_df.sparkSession
        output_dir = f"{self.path}/{uuid.uuid4().hex}"
        task_id = spark_partition_id()
        with cached(events_df.select(col("payload").cast("binary"))) as payloads_df:
            rows_per_task = dict(
                payloads_df.select(task_id.alias("task"))
                .groupBy("task")
                .count()
                .collect()
            )
            start_offsets_json = json.dumps(self._reserve_offsets(spark, rows_per_task))
            start_offset = from_json(lit(start_offsets_json), "array<long>")[task_id]
            payloads_df.select(
                lit(self.name).alias("topic"),
                (task_id % self.partitions).cast("long").alias("partition_no"),
                (start_offset + row_index_in_partition()).alias("msg_offset"),
                current_timestamp().alias("arrived_at"),
                lit(None).cast("binary").alias("msg_key"),
                "payload",
            ).write.parquet(output_dir)
        return _build_receipt(
            sum(rows_per_task.values()), read_parquet(spark, output_dir, MESSAGE_SCHEMA)
        )

    def _reserve_offsets(
        self, spark: SparkSession, rows_per_task: dict[int, int]
    ) -> list[int]:
        """Reserve an offset range in each task's topic partition and return the start offsets.

        Ranges are recorded before writing, so a failed publish leaves a gap and no offset is reused.
        """
        manifest = storage.Manifest(spark, f"{self.path}/_offsets/{self.name}")
        state = manifest.read()
        next_offsets = Counter(
            dict(state["next"] if state else self._offsets_in_log(spark))
        )
        start_offsets = []
        for task_id in range(max(rows_per_task, default=-1) + 1):
            start_offsets.append(next_offsets[task_id % self.partitions])
            next_offsets[task_id % self.partitions] += rows_per_task.get(task_id, 0)
        manifest.publish({"next": sorted(next_offsets.items())})
        return start_offsets

    def _offsets_in_log(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Derive each partition's next offset from externally written data, such as an archive."""
        if not storage.exists(spark, self.path):
            return []
        return (
            self.read(spark)
            .groupBy("partition_no")
            .agg(F.max("msg_offset") + 1)
            .collect()
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. The session needs the ``spark-sql-kafka`` package."""

    servers: str
    name: str = RIDE_TOPIC
    messages_per_batch: int | None = None

    @property
    def is_limited(self) -> bool:
        return bool(self.messages_per_batch)

    def stream_options(self) -> dict[str, str]:
        """Return the Kafka source options for a streaming read."""
        options = {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.stream_options())
        )

    def publish(self, events_df: DataFrame) -> PublishReceipt:
        publication_id = uuid.uuid4().bytes
        observation = Observation()
        clock_skew_seconds = 60
        since_ms = int((time.time() - clock_skew_seconds) * 1000)
        records_df = to_kafka_records(
            events_df.observe(observation, F.count("*").alias("rows")), publication_id
        )
        records_df.write.save(format="kafka", topic=self.name, **self._connection())
        recent_df = events_df.sparkSession.read.load(
            format="kafka",
            subscribe=self.name,
            includeHeaders=True,
            startingTimestamp=since_ms,
            startingOffsetsByTimestampStrategy="latest",
            **self._connection(),
        )
        return build_kafka_receipt(recent_df, publication_id, observation.get["rows"])

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers}


def to_kafka_records(events_df: DataFrame, publication_id: bytes) -> DataFrame:
    """Convert events to Kafka sink records, with the publication ID as a header."""
    headers = array(_publication_header(publication_id))
    return events_df.select(
        col("payload").cast("binary").alias("value"), headers.alias("headers")
    )


def build_kafka_receipt(
    records_df: DataFrame, publication_id: bytes, to_send: int
) -> PublishReceipt:
    """Build a receipt from the Kafka source records whose header matches ``publication_id``."""
    delivered_df = records_df.filter(
        array_contains("headers", _publication_header(publication_id))
    )
    return _build_receipt(to_send, from_kafka_records(delivered_df))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Rename and cast Kafka source columns to match ``MESSAGE_SCHEMA``."""
    return records_df.select(
        "topic",
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
    )


def open_topic(
    location: str, name: str = RIDE_TOPIC, batch_limit: int | None = None
) -> Topic:
    """Return the topic at ``kafka://host:port[,host:port]`` or at a directory path.

    ``batch_limit`` caps the micro-batch size: in messages for Kafka, in files for a directory.
    """
    if location.startswith("kafka://"):
        return KafkaTopic(location.removeprefix("kafka://"), name, batch_limit)
    return FileTopic(location, name, files_per_batch=batch_limit)


def _publication_header(publication_id: bytes) -> Column:
    return struct(lit("publication").alias("key"), lit(publication_id).alias("value"))


def _build_receipt(to_send: int, delivered_df: DataFrame) -> PublishReceipt:
    counts = delivered_df.groupBy("topic", "partition_no").count().collect()
    return PublishReceipt(
        to_send, {(topic, partition): count for topic, partition, count in counts}
    )
