"""Rounding and formatting of latitudes and longitudes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.defaults import COORDINATE_DIGITS
from dockflow.functions import ColumnOrName, as_column

_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 40
_SCIENTIFIC_NOTATION_THRESHOLD = 1e-3


def round_coordinate(degrees: ColumnOrName, digits: int = COORDINATE_DIGITS) -> Column:
    """Round half to even. Adding zero normalises -0.0 to 0.0."""
    scale = 10.0**digits
    return F.rint(as_column(degrees) * scale) / scale + 0.0


def format_coordinate(degrees: ColumnOrName) -> Column:
    """Format a coordinate as an unpadded decimal such as ``-0.0005`` or ``3.0``, or ``nan`` for null.

    Casting is faster but uses scientific notation near zero, so only those values go through ``format_number``.
    """
    degrees = as_column(degrees) + 0.0
    formatted = F.call_function("format_number", degrees, F.lit(_PLAIN_DECIMAL_FORMAT))
    near_zero = F.when(F.abs(degrees) < _SCIENTIFIC_NOTATION_THRESHOLD, formatted)
    return F.coalesce(near_zero, degrees.cast("string"), F.lit("nan"))


def format_coordinate_pair(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Join two coordinates with a comma. The router and the station dictionary expect longitude first."""
    return F.concat_ws(",", format_coordinate(first), format_coordinate(second))
