"""Ranges of consecutive reporting weeks and months.

A period is a closed interval from 00:00:00 on its first day through 23:59:59 on its last.
Timestamps a fraction of a second after that belong to no period. A single period is a range of
length one.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.spans import Span, timestamp_ntz_literal

WEEK = timedelta(weeks=1)


@dataclass(frozen=True)
class Periods(ABC):
    """A range of consecutive periods, defined by the start dates of the first and last period."""

    first: date
    last: date

    label: ClassVar[str]

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The last period, {self.last}, is before the first, {self.first}"
            )
        for day in (self.first, self.last):
            if day != self.opening_day(day):
                raise ValueError(f"{day} is not a {self.label}")

    @staticmethod
    @abstractmethod
    def opening_day(day: date, offset: int = 0) -> date:
        """Return the start date of the period ``offset`` periods after the one containing ``day``."""

    @abstractmethod
    def __len__(self) -> int:
        """Return the number of periods."""

    @abstractmethod
    def index_of(self, value: Column) -> Column:
        """Return the zero-based index of the period containing the date of ``value``."""

    @abstractmethod
    def day_at(self, index: Column) -> Column:
        """Return the start date of the period at ``index``."""

    @classmethod
    def before(cls, as_of: date, count: int = 1):
        """Return the last ``count`` complete periods before ``as_of``."""
        return cls(cls.opening_day(as_of, -count), cls.opening_day(as_of, -1))

    @property
    def start(self) -> datetime:
        return datetime.combine(self.first, time.min)

    @property
    def end(self) -> datetime:
        return datetime.combine(self.opening_day(self.last, 1), time.min) - timedelta(
            seconds=1
        )

    def span(self, since: datetime | None = None) -> Span:
        """Return the range's bounds as timestamp literals, starting at ``since`` if given."""
        return Span(
            timestamp_ntz_literal(since or self.start), timestamp_ntz_literal(self.end)
        )

    def span_at(self, index: Column) -> Span:
        """Return the bounds of the period at ``index``."""
        start, next_start = (
            self.day_at(i).cast("timestamp_ntz") for i in (index, index + 1)
        )
        return Span(start, next_start - F.expr("INTERVAL '1' SECOND"))

    def first_ending_from(self, value: Column) -> Column:
        """Return the index of the first period that ends at or after ``value``.

        Returns ``len(self)`` if there is no such period or ``value`` is null.
        """
        index = self.index_of(value + F.expr("INTERVAL '0.999999' SECOND"))
        return F.when(index < 0, 0).when(index < len(self), index).otherwise(len(self))

    def days(self) -> list[date]:
        """Return the start date of each period."""
        return [self.opening_day(self.first, index) for index in range(len(self))]

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per period, containing its start date."""
        index_df = spark.range(len(self), numPartitions=1)
        return index_df.select(self.day_at(F.col("id").cast("int")).alias(self.label))


class Weeks(Periods):
    """Weeks from Monday to Sunday."""

    label = "week_start"

    @staticmethod
    def opening_day(day: date, offset: int = 0) -> date:
        return day - timedelta(days=day.weekday()) + offset * WEEK

    @classmethod
    def since(cls, start: datetime, as_of: date) -> Weeks:
        """Return the weeks that begin at or after ``start`` and are complete by ``as_of``."""
        just_before = start - timedelta.resolution
        return cls(cls.opening_day(just_before.date(), 1), cls.opening_day(as_of, -1))

    def __len__(self) -> int:
        return (self.last - self.first) // WEEK + 1

    def index_of(self, value: Column) -> Column:
        return F.floor(F.datediff(value, timestamp_ntz_literal(self.first)) / 7).cast(
            "int"
        )

    def day_at(self, index: Column) -> Column:
        return F.date_add(timestamp_ntz_literal(self.first), index * 7)


class Months(Periods):
    """Calendar months."""

    label = "month_start"

    @staticmethod
    def opening_day(day: date, offset: int = 0) -> date:
        year, month = divmod(_to_month_index(day) + offset, 12)
        return date(year, month + 1, 1)

    def __len__(self) -> int:
        return _to_month_index(self.last) - _to_month_index(self.first) + 1

    def index_of(self, value: Column) -> Column:
        return F.year(value) * 12 + F.month(value) - (_to_month_index(self.first) + 1)

    def day_at(self, index: Column) -> Column:
        return F.add_months(timestamp_ntz_literal(self.first), index)


def _to_month_index(day: date) -> int:
    return day.year * 12 + day.month - 1
