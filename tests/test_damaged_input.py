"""Differential fuzz tests of Spark's JSON and CSV parsing against Python's, on corrupted synthetic input."""

import csv
import json
import random
from collections import Counter

import pytest

from ridelake.functions.values import NON_FINITE_LITERALS
from ridelake.operators.audit import payload_schema_drift
from ridelake.operators.events import decode_and_validate
from ridelake.schema import NUMBER_FIELDS, RIDE_FIELDS, TEXT_FIELDS
from ridelake.sources.bronze import csv_scan_raw, csv_scan_typed
from tests.building import make_messages_df, ride
from tests.comparing import assert_rows

JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


@pytest.fixture(scope="module")
def payloads() -> list[bytes]:
    rng = random.Random(0)
    rides = [
        ride(),
        ride(7, fare_amount="NaN", passenger_count=None, extra={"a": [True, "}"]}),
    ]
    replacements = [
        b"",
        b"\xff",
        b'\\"',
        *(bytes([byte]) for byte in b'{}[]",:\\ \t\n0-+.e/'),
    ]

    def make_corrupted_payload() -> bytes:
        payload = json.dumps(rng.choice(rides), separators=(",", ":")).encode()
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(payload))
            payload = (
                payload[:position]
                + rng.choice(replacements)
                + payload[position + rng.randint(0, 2) :]
            )
        return payload

    return [make_corrupted_payload() for _ in range(20_000)]


def parse_json_object(payload: bytes) -> dict | None:
    try:
        # An unquoted NaN is invalid JSON; parse_constant=int rejects it with a ValueError.
        value = json.loads(payload.decode(), parse_int=float, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_json_decoding_matches_python_parser(spark, payloads):
    def build_expected_row(offset: int, record: dict | None) -> tuple:
        non_null_fields = {
            name: value for name, value in (record or {}).items() if value is not None
        }
        numeric_fields = {
            name: float(value)
            for name, value in non_null_fields.items()
            if isinstance(value, float) or value in NON_FINITE_LITERALS
        }
        has_invalid_number = any(
            name in non_null_fields and name not in numeric_fields
            for name in NUMBER_FIELDS
        )
        has_invalid_text = any(
            not isinstance(non_null_fields.get(name, ""), str) for name in TEXT_FIELDS
        )
        values = map(numeric_fields.get, NUMBER_FIELDS)
        return (
            offset,
            record is not None,
            has_invalid_number or has_invalid_text,
            *values,
        )

    decoded_df = decode_and_validate(make_messages_df(spark, payloads))
    assert_rows(
        decoded_df.selectExpr(
            "msg_offset", "well_formed", "reason <=> 'wrong_type'", *NUMBER_FIELDS
        ),
        [
            build_expected_row(offset, parse_json_object(payload))
            for offset, payload in enumerate(payloads)
        ],
    )


def test_schema_drift_matches_python_parser(spark, payloads):
    field_type_counts = Counter(
        (name, JSON_TYPES.get(type(value), "null"))
        for payload in payloads
        for name, value in (parse_json_object(payload) or {}).items()
    )
    drift_df = payload_schema_drift(make_messages_df(spark, payloads))
    expected = [
        (*field_and_type, count) for field_and_type, count in field_type_counts.items()
    ]
    assert_rows(drift_df.select("field_name", "json_type", "messages"), expected)


def test_csv_fields_match_python_parser(spark, stage):
    rng = random.Random(0)
    fields = [
        "",
        " ",
        "a",
        " b ",
        "c\\",
        "\\",
        "#",
        "'",
        '""',
        '","',
        '" d "',
        '"e\\"',
        '""""',
    ]
    lines = [",".join(rng.choices(fields, k=rng.randint(2, 10))) for _ in range(5000)]
    stage.write_csv("rides.csv", *lines)
    expected_rows = [(*row, *[None] * 8)[:8] for row in csv.reader(lines)]
    raw_df = csv_scan_raw(spark, stage.bronze).select(
        *(f"record.{name}" for name in RIDE_FIELDS)
    )
    assert_rows(raw_df, expected_rows)
    typed_df = csv_scan_typed(spark, stage.bronze).select("key", "pickup_datetime")
    assert_rows(typed_df, [(row[0] or None, row[2] or None) for row in expected_rows])
