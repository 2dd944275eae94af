"""Checks for reservations that need manual follow-up: payment issues and overdue rentals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.labels import all_matching_labels
from forecourt.functions.records import RENTAL_END, VOID_STATUSES, is_not_deleted
from forecourt.functions.spans import Span
from forecourt.plans.history import get_current_versions
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, load_table, load_tables


def payment_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find reservations whose non-deleted payments conflict with the current status or each other.

    ``unpaid``: the vehicle was picked up without a payment. ``not_refunded``: the reservation was
    voided but still has a payment. ``paid_twice``: two payments have the same instalment number.
    ``instalment_missing``: the instalment sequence has a gap. ``sent_twice``: rows have the same
    instalment, gateway id and timestamp; these duplicates are counted as one payment.
    """
    tables = load_tables(spark, source, "reservations", "payment")
    payment_summary = (
        tables["payment"]
        .filter(is_not_deleted())
        .groupBy("reservation_id", "reservation_count", "pg_tid", "created_at")
        .agg(F.count("*").alias("sent"))
        .groupBy("reservation_id", F.col("reservation_count").alias("instalment"))
        .agg(F.count("*").alias("payments"), F.max("sent").alias("sent"))
        .groupBy("reservation_id")
        .agg(
            F.expr("sum(payments) AS payment_count"),
            F.expr("bool_or(instalment IS NOT NULL AND payments > 1) AS has_repeat"),
            F.expr("max(instalment) > count_if(instalment > 0) AS has_hole"),
            F.expr("max(sent) > 1 AS has_resend"),
        )
    )
    status = F.col("reservation_status")
    is_paid = F.isnotnull("payment_count")
    findings = all_matching_labels(
        unpaid=status.isin("INUSE", "RETURNED") & ~is_paid,
        not_refunded=status.isin(*VOID_STATUSES) & is_paid,
        paid_twice=F.col("has_repeat"),
        instalment_missing=F.col("has_hole"),
        sent_twice=F.col("has_resend"),
    )
    return (
        get_current_versions(tables["reservations"], "reservation_status")
        .join(payment_summary, "reservation_id", "left")
        .select(
            "reservation_id",
            F.explode(findings).alias("finding"),
            "reservation_status",
            F.zeroifnull("payment_count").alias("payment_count"),
        )
    )


def overdue_rentals(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Find reservations that are still in use but were due back by the end of the week.

    The utilisation reports treat these vehicles as available after their scheduled end time.
    """
    columns = ("group_id", "reservation_status", RENTAL_END)
    overdue_span = Span(F.col(RENTAL_END), settings.week.span().end)
    return (
        get_current_versions(load_table(spark, source, "reservations"), *columns)
        .filter((F.col("reservation_status") == "INUSE") & overdue_span.is_ordered())
        .select(
            "reservation_id",
            "group_id",
            overdue_span.start.alias("due_at"),
            overdue_span.whole_days().alias("days_overdue"),
        )
    )
