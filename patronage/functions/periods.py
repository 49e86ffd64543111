"""Month and date range utilities. Months are ``yyyyMM`` strings, and all ranges are inclusive.

Nothing here depends on the system clock or the session time zone, so reports are reproducible.
"""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.codes import as_column

_MONTH_PATTERN = "[0-9]{4}(0[1-9]|1[0-2])"


def add_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping the day to month end and the result to ``date.min``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    if year < date.min.year:
        return date.min
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def format_month(day: date) -> str:
    """Format a date as ``yyyyMM``."""
    return f"{day.year:04d}{day.month:02d}"


def month_start(ym: str) -> date:
    """Return the first day of a month."""
    if not re.fullmatch(_MONTH_PATTERN, ym):
        raise ValueError(f"{ym!r} is not a month in the form yyyyMM")
    return date(int(ym[:4]), int(ym[4:]), 1)


def month_end(ym: str) -> date:
    """Return the last day of a month."""
    return add_months(month_start(ym), 1) - timedelta(days=1)


def shift_month(ym: str, months: int) -> str:
    """Return ``ym`` shifted by the given number of months."""
    return format_month(add_months(month_start(ym), months))


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months, compared as strings so that scans can be pruned."""

    first: str
    last: str

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"month range ends before it starts: {self}")

    @classmethod
    def around(cls, as_of: date, start_offset: int, end_offset: int) -> MonthRange:
        """Create a range from month offsets, where 0 is the month of ``as_of``."""
        return cls(
            format_month(add_months(as_of, start_offset)),
            format_month(add_months(as_of, end_offset)),
        )

    @classmethod
    def ending(cls, last: str, num_months: int) -> MonthRange:
        """Create a range of ``num_months`` months up to and including ``last``."""
        return cls(shift_month(last, 1 - num_months), last)

    @classmethod
    def year(cls, year: int) -> MonthRange:
        """Create a range from January to December of ``year``."""
        return cls(f"{year:04d}01", f"{year:04d}12")

    def spanning(self, other: MonthRange) -> MonthRange:
        """Return the smallest range that covers both this range and ``other``."""
        return MonthRange(min(self.first, other.first), max(self.last, other.last))

    def contains(self, ym: Column | str = "ym") -> Column:
        """Return whether a month column is within the range."""
        return as_column(ym).between(self.first, self.last)

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def __iter__(self) -> Iterator[str]:
        ym = self.first
        while ym <= self.last:
            yield ym
            ym = shift_month(ym, 1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"date range ends before it starts: {self}")

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @classmethod
    def year(cls, year: int) -> DateRange:
        """Create a range covering a calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def trailing(cls, as_of: date, months: int) -> DateRange:
        """Create a range ending on ``as_of`` and starting on the same day ``months`` earlier."""
        return cls(add_months(as_of, -months), as_of)

    @property
    def months(self) -> MonthRange:
        """The months that overlap this range."""
        return MonthRange(format_month(self.start), format_month(self.end))

    def contains(self, day: Column | str) -> Column:
        """Return whether a date column is within the range."""
        return as_column(day).between(date_literal(self.start), date_literal(self.end))

    def contains_time(self, timestamp: Column | str) -> Column:
        """Return whether a local timestamp is within the range. Supports predicate pushdown."""
        timestamp = as_column(timestamp)
        start_inclusive = date_literal(self.start).cast("timestamp_ntz")
        end_exclusive = F.date_add(date_literal(self.end), 1).cast("timestamp_ntz")
        return (timestamp >= start_inclusive) & (timestamp < end_exclusive)


def date_literal(day: date) -> Column:
    """Create a date literal column."""
    return F.lit(day.isoformat()).cast("date")


def in_month_window(
    ym: Column | str, as_of: date, start_offset: int, end_offset: int
) -> Column:
    """Return whether ``ym`` is between the given month offsets from ``as_of``, inclusive."""
    return MonthRange.around(as_of, start_offset, end_offset).contains(ym)


def to_year_month(day: Column | str) -> Column:
    """Format a date column as ``yyyyMM``."""
    return _format_year_month(F.year(day), F.month(day))


def month_to_index(ym: Column | str) -> Column:
    """Convert a month to an index where consecutive months differ by one, or null if invalid."""
    ym = as_column(ym)
    ym_int = ym.try_cast("int")
    month_index = (ym_int / 100).cast("int") * 12 + ym_int % 100 - 1
    return F.when(ym.rlike(rf"\A{_MONTH_PATTERN}\z"), month_index)


def index_to_month(month_index: Column | str) -> Column:
    """Convert a month index to ``yyyyMM``; the inverse of :func:`month_to_index`."""
    month_index = as_column(month_index)
    return _format_year_month(F.floor(month_index / 12), month_index % 12 + 1)


def count_distinct_dates(day: Column | str) -> Column:
    """Count the distinct dates in a group.

    Dates have low cardinality, so the collected set stays small. Unlike ``count_distinct``, this
    needs no extra aggregation step.
    """
    return F.size(F.collect_set(day)).cast("long")


def _format_year_month(year: Column, month: Column) -> Column:
    return F.lpad((year * 100 + month).cast("string"), 6, "0")
