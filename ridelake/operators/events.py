"""Encode and decode rides as JSON events. All operators support batch and streaming input."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    exists,
    isnotnull,
    isnull,
    lit,
    octet_length,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from ridelake.functions.json_text import (
    is_whole_payload,
    json_members,
    parse_json_object,
    deduplicate_members,
    parse_leading_object,
)
from ridelake.functions.times import pickup_time
from ridelake.functions.values import NON_FINITE_LITERALS, readable_number
from ridelake.relational import with_columns_no_pushdown
from ridelake.schema import (
    NUMBER_FIELDS,
    RIDE_EVENT,
    RIDE_FIELDS,
    RIDE_SCHEMA,
    TEXT_FIELDS,
    to_string_schema,
)

# Matches the text left when a non-string JSON value is parsed into a string field.
_JSON_LIKE_PATTERN = r'^(?:[\[{"]|(?:true|false|-?\d[\d.]*+(?:[eE][+-]?\d+)?)\z)'


def event_encode(df: DataFrame) -> DataFrame:
    """Serialise each row to a JSON ``payload``, with fields in schema order and nulls omitted."""
    return df.select(
        to_json(struct("*"), {"ignoreNullFields": "true"}).alias("payload")
    )


def event_encode_labelled(
    records: DataFrame, event_type: str = RIDE_EVENT
) -> DataFrame:
    """Serialise each ``record`` from ``csv_scan_raw`` to a labelled, all-string JSON payload."""
    return records.select(
        lit(event_type).alias("event_type"), to_json("record").alias("payload")
    )


def event_decode(
    events: DataFrame, schema: StructType = RIDE_SCHEMA, lenient: bool = False
) -> DataFrame:
    """Parse each JSON ``payload`` into columns and add a ``well_formed`` flag.

    All fields are null if the payload is not a single UTF-8 JSON object, whereas a mistyped number
    nulls only its own field. A quoted number counts as mistyped unless ``lenient`` is set or the
    value is NaN or an infinity, which JSON can only represent as strings.
    """
    for name, expr in _parsing_steps(schema, lenient):
        events = events.withColumn(name, expr)
    fields = {field.name: _decode_field(field, lenient) for field in schema}
    decoded = with_columns_no_pushdown(events, **fields, well_formed=col("well_formed"))
    return decoded.drop("parsed", "plain", "checked")


def decode_and_validate(messages: DataFrame) -> DataFrame:
    """Decode rides and add the first validation failure as ``reason``, or null if valid."""
    reason = (
        when(coalesce(octet_length("payload"), lit(0)) == 0, "empty")
        .when(~col("well_formed"), "malformed")
        .when(_has_wrong_type(), "wrong_type")
        .when(col("pickup_datetime").isNull(), "no_time")
        .when(pickup_time().isNull(), "bad_time")
    )
    return with_columns_no_pushdown(event_decode(messages), reason=reason)


def decode_both_feeds(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Union and decode the topic and labelled feeds, keeping only well-formed rides."""
    topic = messages.select(lit("topic"), "arrived_at", col("payload").cast("string"))
    labelled = events.select(lit("labelled"), "received_at", "payload")
    combined = topic.union(labelled).toDF("feed", "seen_at", "payload")
    decoded = event_decode(combined, lenient=True).filter("well_formed")
    return decoded.select("feed", "seen_at", *RIDE_FIELDS)


@cache
def _parsing_steps(schema: StructType, lenient: bool) -> tuple[tuple[str, Column], ...]:
    """Build the parsing columns. Only payloads that fail the fast path are reparsed strictly."""
    string_schema = to_string_schema(schema)
    return (
        (
            "parsed",
            parse_leading_object("payload", string_schema if lenient else schema),
        ),
        ("plain", is_whole_payload("parsed", "payload")),
        ("checked", when(~col("plain"), parse_json_object("payload", string_schema))),
        ("well_formed", col("plain") | isnotnull("checked")),
    )


@cache
def _decode_field(field: StructField, lenient: bool) -> Column:
    value = when(col("well_formed"), col("parsed")[field.name])
    if field.dataType != DoubleType():
        return value.try_cast(field.dataType)
    if lenient:
        return readable_number(value)
    text = col("checked")[field.name]
    return coalesce(
        value, when(text.isin(*NON_FINITE_LITERALS), text.try_cast("double"))
    )


@cache
def _has_wrong_type() -> Column:
    """Check whether any ride field has the wrong JSON type, inspecting only suspect rows."""
    null_numeric_fields = array_compact(
        array(*(when(isnull(name), name) for name in NUMBER_FIELDS))
    )
    needs_type_check = size(null_numeric_fields) > 0
    for name in TEXT_FIELDS:
        needs_type_check |= col(name).rlike(_JSON_LIKE_PATTERN)

    def is_type_mismatch(member: Column) -> Column:
        name = member["field_name"]
        json_type = member["json_type"]
        string_mismatch = name.isin(*TEXT_FIELDS) & (json_type != "string")
        return (json_type != "null") & (
            string_mismatch | array_contains(null_numeric_fields, name)
        )

    return when(
        needs_type_check,
        exists(deduplicate_members(json_members("payload")), is_type_mismatch),
    )
