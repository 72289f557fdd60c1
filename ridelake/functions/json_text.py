"""Strict parsing of JSON payloads using Spark's built-in parser."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_entries,
    octet_length,
    replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, MapType, StringType, StructType

from ridelake.functions.values import ColumnOrName, as_column, null_as_false
from ridelake.schema import build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

_PLAIN_STRING_PATTERN = r'"[ !#-\[\]-~]*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"


def parse_leading_object(payload: ColumnOrName, schema: StructType) -> Column:
    """Parse the JSON object at the start of the payload, ignoring trailing content.

    Fields with a type mismatch are null. The added corrupt-record field ``flaw`` is set for both
    type mismatches and syntax errors.
    """
    extended_schema = StructType([*schema, *build_schema(flaw=StringType())])
    return from_json(
        as_column(payload).cast("string"), extended_schema, _STRICT_JSON_OPTIONS
    )


def is_whole_payload(parsed: ColumnOrName, payload: ColumnOrName) -> Column:
    """Check whether ``parse_leading_object`` parsed the entire payload without errors.

    The check is cheap but may return false negatives.
    """
    parsed = as_column(parsed)
    text = as_column(payload).cast("string")
    is_valid = parsed.isNotNull() & parsed["flaw"].isNull()
    brace_pos = octet_length(substring_index(text, "}", 1)) + 1
    return null_as_false(
        is_valid & (brace_pos == octet_length(text)) & is_valid_utf8(text)
    )


def parse_json_object(payload: ColumnOrName, schema: StructType | MapType) -> Column:
    """Parse the payload with ``schema``, returning null unless it is exactly one UTF-8 JSON object.

    ``from_json`` ignores content after the first value, so the payload is wrapped in an envelope
    that only passes validation if it contains a single value.
    """
    text = try_validate_utf8(as_column(payload).cast("string"))
    envelope = concat(lit('{"values":['), text, lit('],"closed":true}'))
    envelope_schema = build_schema(
        values=ArrayType(schema), closed=BooleanType(), flaw=StringType()
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["flaw"].isNull() & parsed["closed"] & (size(parsed["values"]) == 1)
        )
        return when(is_valid, get(parsed["values"], 0))

    return _evaluate_once(
        from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def matches_serialized_schema(payload: ColumnOrName, schema: StructType) -> Column:
    """Check whether the payload matches ``to_json`` output for a fully populated ``schema`` row.

    Supports string and numeric fields. This is much faster than parsing, but does not match other
    serializations of the same row.
    """
    members_pattern = ",".join(
        rf'"\Q{field.name}\E":{_PLAIN_STRING_PATTERN if field.dataType == StringType() else _NUMBER_PATTERN}'
        for field in schema
    )
    return null_as_false(
        as_column(payload).cast("string").rlike(rf"^\{{{members_pattern}\}}\z")
    )


def json_members(payload: ColumnOrName) -> Column:
    """Return ``(field_name, json_type)`` per top-level member, in order, or null for a non-object.

    ``5`` and ``"5"`` are indistinguishable when parsed as strings, so a space is inserted after
    every quote. It is harmless between tokens and makes strings the only values that start with
    a space.
    """
    padded_json = replace(as_column(payload).cast("string"), lit('"'), lit('" '))
    members = parse_json_object(padded_json, MapType(StringType(), StringType()))

    def describe_member(member: Column) -> Column:
        name = replace(substr(member["key"], lit(2)), lit('" '), lit('"'))
        first_char = substring(member["value"], 1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == " ", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    return transform(map_entries(members), describe_member)


def deduplicate_members(members: Column) -> Column:
    """Deduplicate members by field name, keeping the last occurrence."""

    def keep_last_occurrences(entries: Column) -> Column:
        reversed_names = reverse(entries["field_name"])
        return F.filter(
            entries,
            lambda member, index: (
                array_position(reversed_names, member["field_name"])
                == size(entries) - index
            ),
        )

    return _evaluate_once(members, keep_last_occurrences)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
