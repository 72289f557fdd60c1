"""Ride dates, pickup times and calendar keys, all in UTC regardless of the session time zone."""

from datetime import date
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    extract,
    floor,
    lit,
    lpad,
    ltrim,
    make_date,
    pmod,
    quarter,
    regexp_replace,
    substring,
    timestamp_seconds,
    trim,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    weekofyear,
    when,
)

from ridelake.functions.values import ColumnOrName, as_column
from ridelake.schema import PROCESS_DAY

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
# (1-based position, seconds per unit) for the hour, minute and second fields of a pickup time.
_TIME_FIELDS = ((12, HOUR_SECONDS), (15, 60), (18, 1))


def parse_strict_date(text: ColumnOrName) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def extract_date_text(text: ColumnOrName = "pickup_datetime") -> Column:
    """Extract the date prefix that ``ride_date`` parses."""
    return substring(ltrim(text), 1, 10)


@cache
def ride_date(column: str = "pickup_datetime") -> Column:
    """Parse the ``yyyy-MM-dd`` prefix after any leading spaces, returning null if invalid."""
    return when(
        col(column).rlike(rf"^ *+{_DATE_PATTERN}"),
        extract_date_text(column).try_cast("date"),
    )


@cache
def pickup_time(column: str = "pickup_datetime") -> Column:
    """Parse a timestamp in exactly ``yyyy-MM-dd HH:mm:ss UTC`` format, returning null if invalid.

    Summing the fields is several times faster than a cast, which looks up the time zone per row.
    """
    text = col(column)
    seconds = unix_date(text.try_cast("date")).cast("long") * DAY_SECONDS
    for position, seconds_per_unit in _TIME_FIELDS:
        seconds += substring(text, position, 2).try_cast("int") * seconds_per_unit
    return when(
        text.rlike(rf"^{_DATE_PATTERN} {_TIME_PATTERN} UTC\z"),
        timestamp_seconds(seconds),
    )


def pickup_time_in_any_form(text: ColumnOrName = "pickup_datetime") -> Column:
    """Parse a timestamp in any supported taxi meter format, assuming UTC if it has no time zone."""
    text = trim(text)
    year_first = regexp_replace(text, r"^(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2")
    text_with_zone = (
        when(
            text.rlike(
                rf"^{_DATE_PATTERN}( {_TIME_PATTERN} UTC|T{_TIME_PATTERN}(Z|[+-]\d\d:\d\d))\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"^{_DATE_PATTERN} {_TIME_PATTERN}\z"), concat(text, lit("Z"))
        )
        .when(
            text.rlike(rf"^\d\d/\d\d/{_YEAR_PATTERN} {_TIME_PATTERN}\z"),
            concat(year_first, lit("Z")),
        )
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), concat(text, lit(" 00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp")


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket(timestamp, HOUR_SECONDS), 24).cast("int")


def process_date() -> Column:
    """Combine the processing year, month and day columns into a date."""
    return make_date(*PROCESS_DAY)


def processed_on(day: date) -> Column:
    """Check whether a row was processed on ``day``.

    Unlike a filter on ``process_date``, this predicate can be pushed down to the scan.
    """
    year, month, day_of_month = map(col, PROCESS_DAY)
    return (year == day.year) & (month == day.month) & (day_of_month == day.day)


def processed_before(day: date) -> Column:
    """Check whether a row was processed before ``day``. Supports predicate pushdown."""
    year, month, day_of_month = map(col, PROCESS_DAY)
    earlier_in_year = (month < day.month) | (month == day.month) & (
        day_of_month < day.day
    )
    return (year < day.year) | (year == day.year) & earlier_in_year


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return iso_weekday(day) >= 6


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the date's week."""
    return trunc(day, "week")


def iso_week_year(day: ColumnOrName) -> Column:
    """Return the date's ISO week-numbering year."""
    return extract(lit("YEAROFWEEK"), as_column(day))


def iso_week(day: ColumnOrName) -> Column:
    """Format a date as its ISO week-year and two-digit week, returning null for null input.

    For example, 2024-12-30 becomes ``2025-01``.
    """
    return concat(
        _zero_pad(iso_week_year(day), 4), lit("-"), _zero_pad(weekofyear(day), 2)
    )


def calendar_year_week(day: ColumnOrName) -> Column:
    """Format a date as its calendar year and unpadded ISO week, returning ``''`` for null input.

    This is the daily revenue report's key. Dates at the start and end of a year can collide: for
    example, 2024-12-30 becomes ``2024-1``.
    """
    return concat_ws("-", F.year(day).cast("string"), weekofyear(day).cast("string"))


def month_label(day: ColumnOrName) -> Column:
    """Format a date as its year and month, such as ``2024-03``."""
    return concat(_zero_pad(F.year(day), 4), lit("-"), _zero_pad(F.month(day), 2))


def quarter_label(day: ColumnOrName) -> Column:
    """Format a date as its year and quarter, such as ``2024-Q1``."""
    return concat(_zero_pad(F.year(day), 4), lit("-Q"), quarter(day).cast("string"))


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
