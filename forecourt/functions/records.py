"""Predicates for rental records: soft deletes, active status, exclusions and rental-length bands."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.spans import Span

# Reservation statuses: all valid values, those counted by the weekly reports, and those excluded
# by the monthly job.
KNOWN_STATUSES = (
    "PENDING",
    "CONFIRMED",
    "INUSE",
    "RETURNED",
    "CANCELED",
    "DELETED",
    "NOSHOW",
)
ACTIVE_STATUSES = ("CONFIRMED", "INUSE", "RETURNED")
VOID_STATUSES = ("DELETED", "CANCELED")

RENTAL_START = "reservation_start_time"
RENTAL_END = "reservation_end_time"

RENTAL_LENGTH_BANDS = (
    "up_to_1_week",
    "up_to_1_month",
    "months_1_to_3",
    "over_3_months",
)


def is_not_deleted() -> Column:
    """Check that the row has not been soft-deleted."""
    return F.isnull("deleted_at")


def has_active_status() -> Column:
    return F.col("reservation_status").isin(*ACTIVE_STATUSES)


def is_active() -> Column:
    """Check that the reservation version is not soft-deleted and has an active status."""
    return is_not_deleted() & has_active_status()


def is_not_in(column: str, excluded: Sequence[str]) -> Column:
    """Check that the value is non-null and does not exactly match any value in ``excluded``."""
    return F.isnotnull(column) & ~F.col(column).isin(list(excluded))


def rental_span() -> Span:
    return Span.of(RENTAL_START, RENTAL_END)


def band_conditions(band_starts: Sequence[int]) -> dict[str, Column]:
    """Map each rental-length band to a predicate matching the reservation versions in it.

    Length is the difference between calendar dates. Negative and null lengths match no band.
    """
    days = rental_span().calendar_days()
    bounded_bands = [
        days.between(start, next_start - 1)
        for start, next_start in pairwise(band_starts)
    ]
    return dict(
        zip(RENTAL_LENGTH_BANDS, [*bounded_bands, days >= band_starts[-1]], strict=True)
    )
