"""Date and time arithmetic on local timestamps (``timestamp_ntz``).

Unlike ``date_trunc`` and ``unix_timestamp``, these functions do not depend on the session time zone, so a
daylight-saving transition in the cluster's zone cannot shift a ride's timestamps.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions import ColumnOrName, as_column

_ISO_TIMESTAMP_PATTERN = r"^(?!0000)(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"


def parse_local_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp as local time, ignoring any UTC offset. Invalid input returns null."""
    return F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def minute_of_day(timestamp: ColumnOrName) -> Column:
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def in_date_range(timestamp: ColumnOrName, start_date: date, days: int) -> Column:
    """True within the ``days`` days from ``start_date``. Uses a plain range comparison to allow predicate pushdown."""
    start, end = (
        F.lit(day.isoformat()).cast("timestamp_ntz")
        for day in (start_date, start_date + timedelta(days))
    )
    timestamp = as_column(timestamp)
    return (timestamp >= start) & (timestamp < end)


def in_week(timestamp: ColumnOrName, week: int, iso_year: int | None = None) -> Column:
    """True in the given ISO week of ``iso_year``, or of any year if it is omitted."""
    check_range("week", week, 1, 53)
    if iso_year is None:
        return F.weekofyear(timestamp) == week
    return in_date_range(timestamp, date.fromisocalendar(iso_year, week, 1), 7)


def on_day(
    timestamp: ColumnOrName, day: int, month: int | None = None, year: int | None = None
) -> Column:
    """True on the given day of the month. An omitted month or year matches any value."""
    check_range("day", day, 1, 31)
    if month is not None and year is not None:
        return in_date_range(timestamp, date(year, month, day), 1)
    condition = F.dayofmonth(timestamp) == day
    if month is not None:
        check_range("month", month, 1, 12)
        condition &= F.month(timestamp) == month
    if year is not None:
        condition &= F.year(timestamp) == year
    return condition


def in_hour(timestamp: ColumnOrName, hour: int) -> Column:
    """True in the given hour of any day."""
    check_range("hour", hour, 0, 23)
    return F.hour(timestamp) == hour


def check_range(name: str, value: int, low: int, high: int) -> None:
    if not isinstance(value, int) or not low <= value <= high:
        raise ValueError(
            f"{name} must be a whole number from {low} to {high}, not {value!r}"
        )
