"""Arithmetic on wall-clock timestamps.

The source systems store timestamps without a time zone. These helpers subtract or cast the values
directly, because ``timestampdiff``, ``date_trunc`` and ``date_format`` use the session time zone
and are off by an hour around daylight-saving transitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def format_timestamp(value: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(value.cast("string"), ".", 1)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide numbers or intervals using exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True, eq=False)
class Span:
    """A closed time interval from ``start`` to ``end``, inclusive."""

    start: Column
    end: Column

    @classmethod
    def of(cls, start: str, end: str) -> Span:
        return cls(F.col(start), F.col(end))

    def is_ordered(self) -> Column:
        """Check that ``end >= start``. The result is null if either bound is null."""
        return self.end >= self.start

    def has_length(self) -> Column:
        return self.end > self.start

    def contains(self, column: str) -> Column:
        return F.col(column).between(self.start, self.end)

    def touches(self, period: Span) -> Column:
        """Check that this span is ordered and overlaps ``period``, bounds included."""
        return (
            self.is_ordered() & (self.start <= period.end) & (self.end >= period.start)
        )

    def clipped_to(self, period: Span) -> Span:
        """Clip this span to ``period``. Filter with :meth:`touches` first: null bounds are ignored."""
        return Span(F.greatest(self.start, period.start), F.least(self.end, period.end))

    def calendar_days(self) -> Column:
        """Return end date minus start date: 23:00 to 01:00 is 1, and 01:00 to 23:00 is 0."""
        return F.datediff(self.end, self.start)

    def started_days(self) -> Column:
        """Return full 24-hour days plus one: 23:00 to 01:00 is 1, and exactly 24 hours is 2."""
        return self.whole_days() + 1

    def whole_days(self) -> Column:
        return self._whole("INTERVAL '1' DAY")

    def whole_seconds(self) -> Column:
        return self._whole("INTERVAL '1' SECOND")

    def microseconds(self) -> Column:
        return self._whole("INTERVAL '0.000001' SECOND")

    def hours(self) -> Column:
        """Return the duration in fractional hours."""
        return self.microseconds() / MICROS_PER_HOUR

    def _whole(self, unit: str) -> Column:
        return integer_divide(self.end - self.start, F.expr(unit))
