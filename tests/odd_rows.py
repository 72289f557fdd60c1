"""Synthetic rows with boundary and out-of-range values for every rule. Many are deliberately malformed."""

from datetime import date
from math import inf, nan

from ridelake.schema import FILTER_SCHEMA
from tests.building import (
    HEADER,
    make_area,
    minutes_after_noon,
    make_event,
    landed,
    message,
    ride,
)

_KEYS = (
    None,
    "",
    "  ",
    " a",
    "A",
    "\t",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "\N{TAXI}",
)
_FARES = (None, nan, inf, -inf, 0.0, -0.0, -2.5, 0.01, 99.99, 100.0, 1000.0, 1000.01)
_PASSENGERS = (None, nan, inf, 0.0, -1.0, 1.5, 6.0, 7.0, 1e12)
_TIMES = (
    None,
    "",
    "soon",
    "2024-02-30 10:00:00 UTC",
    "2024-02-29 24:00:00 UTC",
    "2024-02-29 23:59:60 UTC",
    "2024-2-9 10:00:00 UTC",
    "  2024-12-30 10:00:00 UTC",
    "2024-12-31 00:00:00 UTC ",
    "2024-12-31",
    "2024-01-01T23:30:00-05:00",
    "2024-01-011",
    "12/31/2024 23:59:59",
    "2023-01-01 00:00:00 UTC",
    "0000-01-01 00:00:00 UTC",
    "1500-06-15 12:00:00 UTC",
    "1969-12-31 23:59:59 UTC",
    "9999-06-15 12:00:00 UTC",
)
_POINTS = (
    (None, 40.7),
    (nan, nan),
    (inf, -inf),
    (0.0, 0.0),
    (1e100, -1e100),
    (40.75, -73.98),
    (-75.0, 40.0),
    (-73.0, 42.0),
    (-75.000001, 41.0),
    (-73.975, 40.62),
    (-74.02, 40.8),
)

EDGE_CASE_RIDES = [
    *(
        landed(ride(key, minutes_after_noon(5 * index)))
        for index, key in enumerate(_KEYS)
    ),
    *(landed(ride("fares", fare_amount=fare)) for fare in _FARES),
    *(
        landed(ride("parties", minutes_after_noon(60), passenger_count=count))
        for count in _PASSENGERS
    ),
    *(landed(ride(f"time {index}", text)) for index, text in enumerate(_TIMES)),
    *(
        landed(ride(f"from {lon}", pickup_longitude=lon, pickup_latitude=lat))
        for lon, lat in _POINTS
    ),
    *(
        landed(ride(f"to {lon}", dropoff_longitude=lon, dropoff_latitude=lat))
        for lon, lat in _POINTS
    ),
    *[landed(ride("copies", minutes_after_noon(120)), date(2025, 3, 5))] * 40,
    landed({}),
]

_PAYLOADS = (
    None,
    b"",
    b" ",
    b"null",
    b"5",
    b"{}",
    b' {"key": "padded"}\n',
    b'[{"key":"listed"}]',
    b'{"key":"cut',
    b'{"key":"twice"}{"key":"twice"}',
    b'{"key":"trailing"} words',
    b'{"key":"bad \xff byte"}',
    b"{'key':'single quotes'}",
    b'{"key":"bare word","fare_amount":oops,"passenger_count":1}',
    b'{"key":"brace } inside","extra":{"fare_amount":3,"list":[1,{}]}}',
    b'{"KEY":"upper case","fare_amount":null,"flag":true}',
    b'{"key":17,"pickup_datetime":false}',
    ride("17"),
    ride('quote " and \\ backslash'),
    ride("quoted", fare_amount="4.5", pickup_latitude=""),
    ride("words", fare_amount="NaN", passenger_count="-Infinity"),
    ride("other words", fare_amount="INF"),
    ride("nested", fare_amount={"amount": 5}, pickup_longitude=[1]),
    *(ride(f"time {index}", text) for index, text in enumerate(_TIMES)),
    *(ride("corrected", fare_amount=fare) for fare in (5.0, 5.0, 6.0, 5.0)),
    *(
        ride("on the edge", minutes_after_noon(-minutes))
        for minutes in (0, 120, 121, 72 * 60, 72 * 60 + 1)
    ),
)

_VALID_CSV_SUFFIX = "2024-03-01 10:00:00 UTC,-73.98,40.75,-73.96,40.77,1"
_LINES = (
    HEADER,
    "",
    "   ",
    "\t\t",
    ",,,,,,,",
    HEADER,
    "short,4.5",
    "semi;4.5;colons",
    f"long,4.5,{_VALID_CSV_SUFFIX},surplus",
    f'"comma, inside","12,50",{_VALID_CSV_SUFFIX}',
    f'"doubled "" quote","4.5",{_VALID_CSV_SUFFIX}',
    f'"",,{_VALID_CSV_SUFFIX}',
    f"#hash and back\\slash,4.5,{_VALID_CSV_SUFFIX}",
    *(
        f" padded ,{fare},{_VALID_CSV_SUFFIX}"
        for fare in (" 4.5 ", "+.5e1", "NaN", "-Infinity", "12d", " ")
    ),
)
_FILES = {
    "odd 100% a+b=c.csv": _LINES,
    "blank header.csv": (" ", f"first ride,4.5,{_VALID_CSV_SUFFIX}"),
}

_FILTERS = (
    (-1, "2025-03-10", "2025-03-10", -1, "BOTH"),
    (-2, "0001-01-01", "9999-12-31", -2, None),
    (-3, "2025-03-10 ", "2025-03-11", None, "pickup"),
    (-4, "2025-03-10", "2025-03-11", None, "middle"),
    (-5, "2025-03-10", "2025-03-11", -3, "either"),
)

EDGE_CASE_TABLES = {
    "silver_rides": EDGE_CASE_RIDES,
    "ride_messages": [
        message(10**12 + n, payload) for n, payload in enumerate(_PAYLOADS)
    ],
    "labelled_events": [
        make_event(ride("17"), minutes_after_noon(10)),
        make_event(ride("17"), minutes_after_noon(-10.001)),
        make_event(ride("quoted", fare_amount=" 4.5 ")),
        make_event(ride("words", fare_amount="")),
        make_event(ride("corrected", fare_amount=6)),
        make_event("{}"),
        make_event('{"key": "cut'),
    ],
    "bronze_lines": [
        {"file_name": name, "line_no": 7 + 3 * index, "line_text": text}
        for name, lines in _FILES.items()
        for index, text in enumerate(lines)
    ],
    "ride_areas": [
        make_area(-1, -180, 180, -90, 90),
        make_area(-2, -73.985, -73.985, 40.755, 40.755),
        make_area(-3, -73.9, -74.0, 40.8, 40.7),
    ],
    "consumer_filters": [dict(zip(FILTER_SCHEMA.names, values)) for values in _FILTERS],
}
