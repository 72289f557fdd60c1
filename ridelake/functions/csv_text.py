"""CSV line parsing that preserves details Spark's CSV reader discards.

Spark's reader returns null for both empty and missing fields and does not expose the field count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType

from ridelake.functions.values import ColumnOrName, as_column, readable_number

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def csv_fields(line: ColumnOrName) -> Column:
    """Split a comma-separated line into raw string fields, unquoting any quoted fields."""
    line = as_column(line)
    fields = regexp_extract_all(
        concat(lit(","), line), lit(rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)")
    )
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def parse_csv_value(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field as ``data_type``, returning null if it is empty or invalid."""
    if data_type == DoubleType():
        return readable_number(text)
    return when(text != "", text).try_cast(data_type)


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(field)
