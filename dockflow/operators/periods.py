"""Filters by week number or day of month that support predicate pushdown.

A source can skip data using a timestamp range, but not ``weekofyear`` or ``dayofmonth``. A filter such as "week 47"
is therefore expanded into one range per year that the table covers. Timestamps outside those years are still checked
row by row, so the years only affect how much data is skipped, never which rows are returned.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import clock

# Maximum distance from the most frequent year, so that an outlier date can't generate thousands of ranges.
_MAX_YEAR_OFFSET = 12
# More ranges than this in one filter would make its generated code too large to compile. The latest are kept.
_MAX_RANGES = 64
_REFERENCE_LEAP_YEAR = 2000


@dataclass(frozen=True)
class Period:
    """A date filter on ISO week, day of month or both. Unset fields match any value.

    ``month`` further restricts ``day``. ``year`` is the ISO year if ``week`` is set, otherwise the calendar year.
    """

    week: int | None = None
    year: int | None = None
    day: int | None = None
    month: int | None = None

    def __post_init__(self) -> None:
        bounds = {
            "week": (1, 53),
            "year": (MINYEAR + 1, MAXYEAR - 2),
            "day": (1, 31),
            "month": (1, 12),
        }
        for name, (low, high) in bounds.items():
            if getattr(self, name) is not None:
                clock.check_range(name, getattr(self, name), low, high)
        if self.year and not (self.week or self.day):
            raise ValueError("a year needs a week or a day")
        if self.month and not self.day:
            raise ValueError("a month needs a day")
        # These calls raise ValueError if the week doesn't exist in the year, or the day doesn't exist in the month.
        if self.week and self.year:
            date.fromisocalendar(self.year, self.week, 1)
        if self.month:
            date(
                self.year if self.year and not self.week else _REFERENCE_LEAP_YEAR,
                self.month,
                self.day,
            )

    def holds(self, day: date) -> bool:
        iso_year, week, _ = day.isocalendar()
        actual = (week, iso_year if self.week else day.year, day.day, day.month)
        return all(
            expected in (None, value)
            for expected, value in zip(
                (self.week, self.year, self.day, self.month), actual
            )
        )

    def meets(self, start: date, end: date) -> bool:
        """Return whether the period overlaps the dates from ``start`` to ``end``, inclusive."""
        if self.year:
            start = max(start, date(self.year - 1, 12, 1))
            end = min(end, date(self.year + 1, 1, 31))
        return any(
            map(
                self.holds,
                map(date.fromordinal, range(start.toordinal(), end.toordinal() + 1)),
            )
        )

    def ranges(self, years: range) -> Iterator[tuple[date, int]]:
        """Yield the start date and length of each run of consecutive matching days in the given calendar years."""
        first_day = date(years.start, 1, 1)
        days = (
            first_day + timedelta(n)
            for n in range((date(years.stop, 1, 1) - first_day).days)
        )
        for is_match, run in groupby(days, self.holds):
            if is_match:
                start, *rest = run
                yield start, 1 + len(rest)

    def select(
        self, df: DataFrame, time_col: str = "started_at", years: range | None = None
    ) -> DataFrame:
        """Filter ``df`` to rows whose ``time_col`` falls within the period.

        If the period has no year, range predicates are generated for ``years``. Pass an empty range if the source
        can't skip data. If omitted, ``years`` is inferred by first scanning only ``time_col``.
        """
        if self == ALL_TIME:
            return df
        if self.year:
            return df.filter(
                _in_any_range(
                    time_col, list(self.ranges(range(self.year - 1, self.year + 2)))
                )
            )
        if years is None:
            years = infer_year_range(
                dict(df.groupBy(F.year(time_col)).count().dropna().collect())
            )
        df = df.filter(clock.in_week(time_col, self.week)) if self.week else df
        df = df.filter(clock.on_day(time_col, self.day, self.month)) if self.day else df
        if not years:
            return df
        ranges = list(self.ranges(years))
        first_day = (
            ranges[-_MAX_RANGES][0]
            if len(ranges) > _MAX_RANGES
            else date(years.start, 1, 1)
        )
        out_of_bounds = ~clock.in_date_range(
            time_col, first_day, (date(years.stop, 1, 1) - first_day).days
        )
        return df.filter(_in_any_range(time_col, ranges[-_MAX_RANGES:]) | out_of_bounds)


ALL_TIME = Period()


def infer_year_range(counts: Mapping[int, int]) -> range:
    """Return the range spanning the years in ``counts``, excluding outliers far from the most frequent year."""
    modal_year = max(sorted(counts), key=counts.get, default=0)
    inliers = [
        year
        for year in counts
        if abs(year - modal_year) <= _MAX_YEAR_OFFSET and MINYEAR <= year < MAXYEAR
    ]
    return range(min(inliers), max(inliers) + 1) if inliers else range(0)


def _in_any_range(time_col: str, ranges: list[tuple[date, int]]) -> Column:
    """Combine the range predicates into a balanced OR tree to limit recursion depth in the query planner."""
    if len(ranges) < 2:
        return clock.in_date_range(time_col, *ranges[0]) if ranges else F.lit(False)
    return _in_any_range(time_col, ranges[: len(ranges) // 2]) | _in_any_range(
        time_col, ranges[len(ranges) // 2 :]
    )
