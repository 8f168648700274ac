"""CSV line splitting and strict numeric parsing.

Spark's casts accept text such as ``1d``, ``NaN`` or padded digits. These functions return null for
anything but a plain number, so that callers can detect invalid values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions import ColumnOrName, as_column
from dockflow.functions.clock import parse_local_timestamp

_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"?+)?+[^,]*+'


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving quotes. An unclosed quote consumes the rest of the line."""
    line = as_column(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def has_unclosed_quote(line: ColumnOrName) -> Column:
    line = as_column(line)
    return line.contains('"') & line.rlike(
        rf"^(?:{_FIELD_PATTERN},)*+{_QUOTED_TEXT_PATTERN}\z"
    )


def unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'^"((?:[^"]++|"")*+)"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    return F.regexp_extract(text, r"^[+-]?\d+\z", 0).try_cast(data_type)


def parse_digits(text: ColumnOrName) -> Column:
    """Parse a string of digits with no sign as a 64-bit integer."""
    return F.regexp_extract(text, r"^\d+\z", 0).try_cast("bigint")


def parse_finite(text: ColumnOrName) -> Column:
    number = F.regexp_extract(
        text, r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z", 0
    ).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as the given Spark type. Invalid values return null."""
    match data_type:
        case "bigint" | "int":
            return parse_integer(text, data_type)
        case "double":
            return parse_finite(text)
        case "timestamp_ntz":
            return parse_local_timestamp(text)
    return as_column(text).try_cast(data_type)
