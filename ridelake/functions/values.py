"""Predicates and conversions for scalar values. None of them raises on invalid data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, rint, trim, when

ColumnOrName = Column | str

# String representations of non-finite doubles in CSV and JSON.
NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")
MAX_PASSENGERS = 6

_DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_NUMBER_PATTERN = rf"^ *+(?:{_DECIMAL_PATTERN}|{'|'.join(NON_FINITE_LITERALS)}) *+\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def row_index_in_partition() -> Column:
    """Return the row's zero-based index within its partition."""
    return monotonically_increasing_id() % 2**33


def has_text(text: ColumnOrName) -> Column:
    """Check whether the string has any non-space characters, returning null for null input."""
    return trim(text) != ""


def is_finite(number: ColumnOrName) -> Column:
    """Check whether the number is neither NaN nor infinite, returning null for null input."""
    return F.abs(number) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def readable_number(text: ColumnOrName) -> Column:
    """Parse a string as a double, returning null if invalid.

    Stricter than a cast, which also accepts ``12d``, ``inf`` and ``0x1p3``.
    """
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def whole_passengers(count: ColumnOrName = "passenger_count") -> Column:
    """Return the count as an int, or null unless it is an integer from 1 to ``MAX_PASSENGERS``."""
    count = as_column(count)
    is_valid = count.between(1, MAX_PASSENGERS) & (count == rint(count))
    return when(is_valid, count.try_cast("int"))
