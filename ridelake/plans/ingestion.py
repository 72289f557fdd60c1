"""Plans that consume or audit the recorded topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from ridelake.functions.measures import money_sum
from ridelake.functions.times import ride_date
from ridelake.jobs import ingestion, keyed
from ridelake.operators import audit, events, lateness
from ridelake.plans.inputs import Replay
from ridelake.plans.settings import CITY_CENTRE, REPLAY_DAY
from ridelake.schema import RIDE_EVENT, select_ride_schema
from ridelake.sources.dataset import load_ride_topic, load_silver, load_table
from ridelake.sources.silver import read_silver

_DATE_RANGE = ("2025-03-07", "2025-03-18")


def ingest_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into silver, filtering dates by string comparison, and return the rows."""
    replay = Replay(spark, data_dir, "ingest")
    for topic in replay:
        ingestion.ingest_rides(
            spark,
            topic,
            replay.table,
            replay.checkpoint,
            *_DATE_RANGE,
            as_of=REPLAY_DAY,
        )
    return replay.appended()


def ingest_by_date_and_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest twelve full days of city centre pickups, stored by ride date, and return the rows."""
    replay = Replay(spark, data_dir, "ingest-by-place")
    for topic in replay:
        ingestion.ingest_by_date_and_place(
            spark, topic, replay.table, replay.checkpoint, *_DATE_RANGE, CITY_CENTRE
        )
    return replay.appended()


def reingest_wider_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest three days, reingest the full quarter, and compare silver before and after."""
    replay = Replay(spark, data_dir, "reingest", instalments=1)
    (topic,) = replay

    def reingest_and_aggregate(start_date: str, end_date: str) -> DataFrame:
        ingestion.reingest_rides(
            spark, topic, replay.table, start_date, end_date, REPLAY_DAY
        )
        silver = read_silver(
            spark, ingestion.get_current_silver_path(spark, replay.table)
        )
        return silver.groupBy(ride_date().alias("ride_date")).agg(
            count("*").alias("rides"), money_sum().alias("total_revenue")
        )

    before = reingest_and_aggregate("2025-03-10", "2025-03-12")
    after = reingest_and_aggregate("2025-01-01", "2025-03-31")
    return after.join(before, "ride_date", "left").select(
        "ride_date",
        zeroifnull(before.rides).alias("rides_before"),
        after.rides.alias("rides_after"),
        after.total_revenue,
    )


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid rides and return the dead-letter messages with their rejection reasons."""
    replay = Replay(spark, data_dir, "dead-letters")
    silver_path = f"{replay.folder}/silver"
    for topic in replay:
        ingestion.ingest_with_dead_letters(
            spark, topic, silver_path, replay.table, replay.checkpoint
        )
    return replay.appended()


def route_to_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all consumer filters in a single pass over the topic and return totals per filter."""
    replay = Replay(spark, data_dir, "routing")
    filters = load_table(spark, data_dir, "consumer_filters")
    areas = load_table(spark, data_dir, "ride_areas")
    for topic in replay:
        validated_filters = ingestion.route_to_consumers(
            spark, topic, filters, areas, replay.table, replay.checkpoint
        )
    routed_totals = (
        replay.appended()
        .groupBy("filter_id")
        .agg(count("*").alias("rides"), money_sum().alias("total_revenue"))
    )
    consumers = validated_filters.select("filter_id", "accepted")
    return consumers.join(routed_totals, "filter_id", "left").fillna(0, ["rides"])


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create keyed silver, upsert the topic into it, and return the current row for each key."""
    replay = Replay(spark, data_dir, "upsert", instalments=3)
    keyed.create_keyed_silver(load_silver(spark, data_dir), replay.table)
    for topic in replay:
        keyed.upsert_from_topic(spark, topic, replay.table, replay.checkpoint)
    return keyed.read_keyed_silver(spark, replay.table)


def publish_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, offset gaps, empty payloads and duplicates per topic and partition."""
    return audit.publish_audit(load_table(spark, data_dir, "ride_messages"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed payload fields and JSON types with the ride schema."""
    return audit.payload_schema_drift(load_ride_topic(spark, data_dir))


def delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rides and revenue a streaming report would miss at each allowed lateness."""
    payload_schema = select_ride_schema("fare_amount", "pickup_datetime")
    return lateness.delay_tradeoff(
        events.event_decode(load_ride_topic(spark, data_dir), payload_schema)
    )


def decode_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode rides from the numeric and all-string producers into one typed DataFrame."""
    feed = load_table(spark, data_dir, "labelled_events").filter(
        col("event_type") == RIDE_EVENT
    )
    return events.decode_both_feeds(load_ride_topic(spark, data_dir), feed)
