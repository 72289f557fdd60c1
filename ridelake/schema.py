"""Schemas for ride records and related tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Topic name and event type shared by producers and consumers.
RIDE_TOPIC = "taxi-fares"
RIDE_EVENT = "taxi_event"


def build_schema(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


RIDE_SCHEMA = build_schema(
    key=StringType(),
    fare_amount=DoubleType(),
    pickup_datetime=StringType(),
    pickup_longitude=DoubleType(),
    pickup_latitude=DoubleType(),
    dropoff_longitude=DoubleType(),
    dropoff_latitude=DoubleType(),
    passenger_count=DoubleType(),
)
RIDE_FIELDS = tuple(RIDE_SCHEMA.names)
TEXT_FIELDS = tuple(
    field.name for field in RIDE_SCHEMA if field.dataType == StringType()
)
NUMBER_FIELDS = tuple(
    field.name for field in RIDE_SCHEMA if field.dataType == DoubleType()
)
COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# Partition columns of silver and gold: the day a row was ingested.
PROCESS_DAY = ("process_year", "process_month", "process_day")
SILVER_SCHEMA = StructType(
    [*RIDE_SCHEMA, *build_schema(**dict.fromkeys(PROCESS_DAY, IntegerType()))]
)
REPORT_SCHEMA = build_schema(
    **dict.fromkeys(PROCESS_DAY, IntegerType()),
    week_of_year=StringType(),
    total_rides=LongType(),
    total_revenue=DoubleType(),
    avg_ticket=DoubleType(),
    avg_passenger=DoubleType(),
    revenue_rank=IntegerType(),
)

LINE_SCHEMA = build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

MESSAGE_SCHEMA = build_schema(
    topic=StringType(),
    partition_no=LongType(),
    msg_offset=LongType(),
    arrived_at=TimestampType(),
    msg_key=BinaryType(),
    payload=BinaryType(),
)
MESSAGE_ID = ("partition_no", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *MESSAGE_ID)

EVENT_SCHEMA = build_schema(
    received_at=TimestampType(), event_type=StringType(), payload=StringType()
)

AREA_SCHEMA = build_schema(
    area_id=LongType(),
    area_name=StringType(),
    area_kind=StringType(),
    min_longitude=DoubleType(),
    max_longitude=DoubleType(),
    min_latitude=DoubleType(),
    max_latitude=DoubleType(),
)

FILTER_SCHEMA = build_schema(
    filter_id=LongType(),
    start_date=StringType(),
    end_date=StringType(),
    area_id=LongType(),
    ride_side=StringType(),
)


def select_ride_schema(*field_names: str) -> StructType:
    """Return the ride schema restricted to the given fields, or in full if none are given."""
    return StructType([RIDE_SCHEMA[name] for name in field_names or RIDE_FIELDS])


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same field names, all typed as strings."""
    return build_schema(**dict.fromkeys(schema.names, StringType()))
