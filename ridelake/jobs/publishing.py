"""Publish bronze CSV files to the topic, the labelled feed or a strictly validated table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from ridelake.operators.audit import validate_csv_lines
from ridelake.operators.events import event_encode, event_encode_labelled
from ridelake.schema import RIDE_EVENT, RIDE_FIELDS
from ridelake.sources.bronze import csv_scan_raw, csv_scan_typed
from ridelake.sources.feed import append_to_feed
from ridelake.sources.lake import write_and_count
from ridelake.sources.topic import PublishReceipt, Topic

log = logging.getLogger(__name__)


class DeliveryError(RuntimeError):
    """Some published messages were not delivered to the topic."""


class QuarantineCounts(NamedTuple):
    """Number of lines stored and quarantined after validation."""

    stored: int
    quarantined: int


def event_publish(events: DataFrame, topic: Topic) -> PublishReceipt:
    """Publish events, log delivery counts per topic and partition, and raise if any failed.

    Delivery is at-least-once: a rerun resends every event.
    """
    receipt = topic.publish(events)
    log.info("%d events to send, %d failed deliveries", receipt.to_send, receipt.failed)
    for (topic_name, partition), message_count in sorted(receipt.delivered.items()):
        log.info(
            "delivered %d messages to %s [%d]", message_count, topic_name, partition
        )
    if receipt.failed:
        raise DeliveryError(
            f"{receipt.failed} of {receipt.to_send} messages were not delivered"
        )
    return receipt


def publish_rides(spark: SparkSession, bronze: str, topic: Topic) -> PublishReceipt:
    """Publish each ride in the bronze CSV files as one JSON message, without a shuffle."""
    return event_publish(event_encode(csv_scan_typed(spark, bronze)), topic)


def publish_labelled_events(
    spark: SparkSession, bronze: str, feed: str, event_type: str = RIDE_EVENT
) -> int:
    """Append each bronze CSV line to the feed as an all-string event, and return the count."""
    event_count = append_to_feed(
        event_encode_labelled(csv_scan_raw(spark, bronze), event_type), feed
    )
    log.info("appended %d %s events to %s", event_count, event_type, feed)
    return event_count


def csv_quarantine(
    lines: DataFrame, rides: str, quarantine: str, mode: str = "errorifexists"
) -> QuarantineCounts:
    """Write valid archived lines as typed rides; quarantine the rest with file, line and reason."""
    validated = validate_csv_lines(lines)
    source_location_columns = ["file_name", "line_no"]
    valid_rides = validated.filter(isnull("reason")).select(
        *source_location_columns, *RIDE_FIELDS
    )
    invalid_lines = validated.filter(isnotnull("reason")).select(
        *source_location_columns, "reason", "line_text"
    )
    counts = QuarantineCounts(
        write_and_count(valid_rides, rides, mode),
        write_and_count(invalid_lines, quarantine, mode),
    )
    log.info("stored %d lines and quarantined %d", *counts)
    return counts
