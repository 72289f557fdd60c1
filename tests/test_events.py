"""Tests for event encoding and decoding. The malformed payloads are synthetic."""

import json
from math import inf, nan

from ridelake.operators.audit import payload_schema_drift
from ridelake.operators.events import decode_and_validate, event_decode, event_encode
from ridelake.plans import steps
from ridelake.schema import RIDE_FIELDS
from ridelake.sources.dataset import load_silver
from tests.building import make_messages_df, ride, make_silver_df, write_dataset
from tests.comparing import assert_rows


def test_encode_decode_round_trip(spark, awkward_dataset):
    decoded_df = event_decode(steps.event_encode(spark, awkward_dataset)).select(
        *RIDE_FIELDS
    )
    original_df = load_silver(spark, awkward_dataset).select(*RIDE_FIELDS)
    assert sorted(map(repr, decoded_df.collect())) == sorted(
        map(repr, original_df.collect())
    )


def test_encoding_preserves_field_order_and_omits_nulls(spark):
    record = ride(pickup_latitude=None)
    payload = (
        event_encode(make_silver_df(spark, [record]).select(*RIDE_FIELDS))
        .first()
        .payload
    )
    assert list(json.loads(payload).items()) == [
        item for item in record.items() if item[1]
    ]


def test_labelled_events_use_source_file_header(spark, tmp_path):
    files = {
        "a.csv": ["key,fare", " a ,", "", "short"],
        "b.csv": ["fare,key,tip", '"1,5",b,2,x'],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    events_df = steps.event_encode_labelled(
        spark, write_dataset(tmp_path, bronze_lines=lines)
    )
    payloads = [
        '{"key":" a ","fare":""}',
        '{"key":"short","fare":null}',
        '{"fare":"1,5","key":"b","tip":"2"}',
    ]
    assert_rows(events_df, [("taxi_event", payload) for payload in payloads])


def test_payload_is_malformed_unless_single_json_object(spark):
    payloads = [
        None,
        b"",
        b"null",
        b'[{"key":"a"}]',
        b'{"key":"a"',
        b'{"key":"a"}}',
        b'{"key":"a"},{"key":"b"}',
        b'{"key":"a",}',
        b'{"key":"a","fare_amount":NaN}',
        b'{"key":"a","fare_amount":01}',
        b'{"key":"a","other":tru,"fare_amount":1}',
        b'{"key":"\xff"}',
    ]
    decoded_df = event_decode(make_messages_df(spark, payloads)).select(
        "well_formed", *RIDE_FIELDS
    )
    assert_rows(decoded_df, [(False, *[None] * len(RIDE_FIELDS))] * len(payloads))


def test_numeric_type_mismatch_nulls_only_affected_field(spark):
    fares = [4, "4.5", " 4.5 ", "NaN", "-Infinity", "", True, [4]]
    messages_df = make_messages_df(spark, [ride(fare_amount=fare) for fare in fares])
    for lenient, quoted_fare in ((False, None), (True, 4.5)):
        decoded_df = event_decode(messages_df, lenient=lenient)
        expected = [4.0, quoted_fare, quoted_fare, nan, -inf, None, None, None]
        assert_rows(
            decoded_df.select("msg_offset", "fare_amount", "passenger_count"),
            [(offset, fare, 1.0) for offset, fare in enumerate(expected)],
        )


def test_invalid_message_gets_first_matching_rejection_reason(spark):
    cases = [
        (b"", "empty"),
        (b"{", "malformed"),
        (ride(17, None), "wrong_type"),
        (ride(passenger_count="1"), "wrong_type"),
        (b"{}", "no_time"),
        (ride("a", "2025-03-10"), "bad_time"),
        (ride("17", fare_amount="NaN", passenger_count=None, tip="1"), None),
    ]
    payloads, reasons = zip(*cases)
    validated_df = decode_and_validate(make_messages_df(spark, payloads))
    assert_rows(validated_df.select("msg_offset", "reason"), list(enumerate(reasons)))


def test_schema_drift_counts_duplicate_field_once_using_last_value(spark):
    payloads = [
        b'{"key":1,"key":"1","a\\"b":{"c":[]}}',
        b'{ "key" : null }',
        b'{"key":',
    ]
    drift_df = payload_schema_drift(make_messages_df(spark, payloads))
    assert_rows(
        drift_df.select("field_name", "json_type", "messages", "expected"),
        [
            ("key", "string", 1, True),
            ("key", "null", 1, True),
            ('a"b', "object", 1, False),
        ],
    )
