"""Reservation lifecycle reports, derived from the version history of reservations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.aggregates import sum_columns
from forecourt.functions.bitsets import BLOCK_BITS, has_bit, range_bits
from forecourt.functions.periods import Periods
from forecourt.functions.records import (
    RENTAL_END,
    RENTAL_START,
    has_active_status,
    is_active,
    is_not_deleted,
)
from forecourt.functions.spans import Span
from forecourt.operators.dedup import keep_first, keep_last, nulls_last_key
from forecourt.operators.quantiles import median, rank_distinct_values
from forecourt.operators.scans import (
    WindowMeasure,
    OrderedGroups,
    group_sum,
    lead_struct,
    lag_struct,
    sum_before,
)
from forecourt.operators.series import fill_missing_periods, explode_by_period
from forecourt.plans.facts import booked_at_agg
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, load_table
from forecourt.storage.files import Path, join_path
from forecourt.storage.scratch import new_scratch_folder
from forecourt.storage.versions import VersionedFolder

VERSION_ORDER = ("created_at", "id")
TRACKED_COLUMNS = ("group_id", "reservation_status", RENTAL_START, RENTAL_END)


def filter_dated_versions(reservations: DataFrame) -> DataFrame:
    """Keep versions with a non-null ``reservation_id`` and ``created_at``, even if deleted."""
    return reservations.filter("reservation_id IS NOT NULL AND created_at IS NOT NULL")


def get_first_versions(reservations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the earliest version of each reservation that has at least one ``created_at``.

    ``extra_aggs`` are computed over all of its rows, including those with a null ``created_at``.
    """
    versions = reservations.filter("reservation_id IS NOT NULL")
    versions = versions.select("reservation_id", *VERSION_ORDER, *TRACKED_COLUMNS)
    earliest = keep_first(
        versions, ["reservation_id"], [nulls_last_key("created_at"), "id"], *extra_aggs
    )
    return earliest.filter("created_at IS NOT NULL")


def get_current_versions(reservations: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest non-deleted version of each reservation.

    A version with a null ``created_at`` is treated as the latest.
    """
    non_deleted = reservations.filter(is_not_deleted() & F.isnotnull("reservation_id"))
    versions = non_deleted.select("reservation_id", *columns, *VERSION_ORDER)
    latest = keep_last(
        versions, ["reservation_id"], [nulls_last_key("created_at"), "id"]
    )
    return latest.drop(*VERSION_ORDER)


def live_periods_bitmask_agg(periods: Periods, where: Column | bool = True) -> Column:
    """Aggregate versions into a bitmask of the periods that ended with a live version.

    A version is live from ``created_at`` until ``deleted_at``. Only those matching ``where`` count.
    """
    start_index, end_index = (
        periods.first_ending_from(F.col(name)) for name in ("created_at", "deleted_at")
    )
    blocks = (
        F.bit_or(
            F.when(F.lit(where), range_bits(start_index, end_index, block)).otherwise(0)
        )
        for block in range(math.ceil(len(periods) / BLOCK_BITS))
    )
    return F.array(*blocks)


def lead_time() -> Span:
    """Return the span from a version's creation to the start of its rental."""
    return Span.of("created_at", RENTAL_START)


def build_version_history(reservations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, merging consecutive versions with identical tracked columns."""
    versions = filter_dated_versions(reservations)
    groups = OrderedGroups.sized_for(versions, ["reservation_id"], VERSION_ORDER)
    one = F.lit(1)
    changes = _filter_changed_versions(
        groups, versions, TRACKED_COLUMNS, place=sum_before(one), size=group_sum(one)
    )
    history = groups.scan(
        changes, earlier=sum_before(one), next=lead_struct("created_at", "place")
    )
    return history.selectExpr(
        "reservation_id",
        "earlier + 1 AS version_no",
        *TRACKED_COLUMNS,
        "created_at AS valid_from",
        "next.created_at AS valid_to",
        "coalesce(next.place, size) - place AS save_count",
    )


def reservation_version_history(
    spark: SparkSession, source: Source, output: Path | None = None
) -> DataFrame:
    """Publish and return ``reservation_history``, with one validity period per tracked change."""
    history = build_version_history(load_table(spark, source, "reservations"))
    history_path = join_path(output or new_scratch_folder(spark), "reservation_history")
    return VersionedFolder(spark, history_path).publish(history)


def reservation_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count reservation status transitions and measure the time spent in the previous status."""
    status_col = "reservation_status"
    versions = filter_dated_versions(load_table(spark, source, "reservations")).filter(
        F.isnotnull(status_col)
    )
    groups = OrderedGroups.sized_for(versions, ["reservation_id"], VERSION_ORDER)
    transitions = groups.scan(
        _filter_changed_versions(groups, versions, [status_col]),
        origin=lag_struct(status_col, "created_at"),
    )
    wait_seconds = Span.of("origin.created_at", "created_at").whole_seconds()
    return (
        transitions.filter("origin IS NOT NULL")
        .groupBy(
            F.col(f"origin.{status_col}").alias("from_status"),
            F.col(status_col).alias("to_status"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("reservation_id").alias("reservation_count"),
            F.avg(wait_seconds).alias("mean_wait_seconds"),
            F.max(wait_seconds).alias("max_wait_seconds"),
        )
    )


def report_restatement(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Compare each week's booking count as of the end of that week with its current count.

    Later cancellations and confirmations cause a rerun to differ from the original report.
    """
    weeks = settings.past_weeks
    # A reservation's booking week is only known after aggregating all of its versions, so collect
    # every week at whose end it was active.
    summary = (
        load_table(spark, source, "reservations")
        .filter("reservation_id IS NOT NULL")
        .groupBy("reservation_id")
        .agg(
            booked_at_agg(settings),
            live_periods_bitmask_agg(weeks, where=has_active_status()).alias(
                "weeks_standing"
            ),
            (F.count_if(is_active()) > 0).alias("stands"),
        )
    )
    bookings, _ = explode_by_period(summary, Span.of("booked_at", "booked_at"), weeks)
    was_active = has_bit(F.col("weeks_standing"), weeks.index_of(F.col("booked_at")))
    counts = (
        bookings.withColumn("stood", was_active)
        .groupBy("week_start")
        .agg(
            F.expr("count_if(stood) AS count_then"),
            F.expr("count_if(stands) AS count_now"),
            F.expr("count_if(stood AND NOT stands) AS dropped_count"),
            F.expr("count_if(stands AND NOT stood) AS added_count"),
        )
    )
    return fill_missing_periods(counts, weeks)


def booking_cohort_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize booking outcomes and median lead time per booking month and dealer group."""
    cohort_keys = ["booking_month", "group_id"]
    outcome = F.max_by("reservation_status", F.struct(*VERSION_ORDER)).alias("outcome")
    bookings = (
        get_first_versions(
            filter_dated_versions(load_table(spark, source, "reservations")), outcome
        )
        .filter("group_id IS NOT NULL")
        .withColumns(
            {
                "booking_month": F.trunc("created_at", "month"),
                "lead": lead_time().hours(),
            }
        )
    )
    ranked_lead_times = rank_distinct_values(
        bookings,
        cohort_keys,
        "lead",
        F.expr("count(*) AS booking_count"),
        F.expr("count_if(outcome = 'RETURNED') AS returned_count"),
        F.expr("count_if(outcome = 'CANCELED') AS canceled_count"),
    )
    return ranked_lead_times.groupBy(*cohort_keys).agg(
        *sum_columns("booking_count", "returned_count", "canceled_count"),
        (F.sum("canceled_count") / F.sum("booking_count")).alias("cancel_rate"),
        median("lead").alias("median_lead_hours"),
    )


def _filter_changed_versions(
    groups: OrderedGroups,
    versions: DataFrame,
    columns: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Keep each reservation's first version and every version in which ``columns`` changed."""
    with_previous = groups.scan(versions, _previous=lag_struct(*columns), **measures)
    return with_previous.filter(
        ~F.struct(*columns).eqNullSafe(F.col("_previous"))
    ).drop("_previous")
