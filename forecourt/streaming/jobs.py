"""Streaming jobs. Each starts a query on streams from :mod:`forecourt.sources.arrivals`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.aggregates import total
from forecourt.functions.periods import Weeks
from forecourt.functions.records import is_not_deleted
from forecourt.functions.spans import timestamp_ntz_literal
from forecourt.operators.dedup import deduplicate_stream
from forecourt.operators.joins import union_by_name
from forecourt.operators.series import compute_running_totals
from forecourt.plans import facts, payments
from forecourt.plans.issues import reported_status, nullify_empty_strings
from forecourt.plans.reserved_days import compute_weekly_deltas
from forecourt.settings import Settings
from forecourt.sources.tables import Source, load_tables
from forecourt.storage.keyed_table import KeyedTable
from forecourt.storage.scratch import new_temporary_folder
from forecourt.streaming.sinks import (
    Destination,
    StreamingJobHandle,
    append_rows,
    maintain_totals,
    upsert_rows,
)

_MODEL_WEEK_KEYS = ("standard_model", "week_start")
_GROUP_WEEK_KEYS = ("group_id", "week_start")


def track_booking_times(
    reservations: DataFrame, destination: Destination, settings: Settings
) -> StreamingJobHandle:
    """Track each reservation's first and last save since go-live; late data can move the first."""
    booking_times_df = (
        reservations.filter("reservation_id IS NOT NULL")
        .filter(F.col("created_at") >= timestamp_ntz_literal(settings.booking_epoch))
        .groupBy("reservation_id")
        .agg(
            F.min("created_at").alias("booked_at"),
            F.max("created_at").alias("last_saved_at"),
            F.count("*").alias("version_count"),
        )
    )
    return upsert_rows(booking_times_df, destination, ["reservation_id"])


def track_reservations_by_model(
    reservations: DataFrame,
    source: Source,
    destination: Destination,
    settings: Settings,
) -> StreamingJobHandle:
    """Maintain booking counts per standard model and booking week as reservation versions arrive.

    Assignments, vehicles and rate plans are loaded from ``source`` once, at startup. The stored
    totals are independent of the reporting week, which :func:`read_reservations_by_model` applies.
    """
    spark = reservations.sparkSession
    calendar = _first_full_week(settings)
    tables = load_tables(spark, source, *facts.ASSIGNMENT_TABLES)
    weights = KeyedTable(spark, new_temporary_folder(spark), ["reservation_id"])
    weights.replace(facts.assignment_weights(tables, settings, "standard_model"))

    def compute_contributions(batch_df: DataFrame) -> DataFrame:
        # A booking in the fractional second after Sunday 23:59:59 is excluded from every weekly
        # count, and first appears in the following week's cumulative total.
        week_index = calendar.index_of(F.expr("booked_at + INTERVAL '0.999999' SECOND"))
        is_in_week = week_index == calendar.index_of(F.col("booked_at"))
        return batch_df.join(
            weights.rows_of(batch_df), "reservation_id", "left"
        ).select(
            "reservation_id",
            "standard_model",
            calendar.day_at(week_index).alias("week_start"),
            F.when(is_in_week, facts.weighted_fact_count()).alias("in_week"),
            facts.weighted_fact_count().alias("facts"),
        )

    saved_at = F.when(
        F.col("created_at") >= timestamp_ntz_literal(settings.booking_epoch),
        F.col("created_at"),
    )
    bookings_df = (
        reservations.filter("reservation_id IS NOT NULL")
        .groupBy("reservation_id")
        .agg(F.min(saved_at).alias("booked_at"), facts.active_version_count_agg())
        .filter("booked_at IS NOT NULL AND versions > 0")
    )
    job = maintain_totals(
        bookings_df,
        destination,
        "reservation_id",
        compute_contributions,
        by=_MODEL_WEEK_KEYS,
    )
    return StreamingJobHandle(
        job.query, lambda: read_reservations_by_model(spark, destination, settings)
    )


def read_reservations_by_model(
    spark: SparkSession, destination: Destination, settings: Settings
) -> DataFrame:
    """Build the bookings-by-model report for the week in ``settings`` from the stored totals."""
    week_start = F.col("week_start")
    report_week_start = F.lit(settings.week.first)
    return (
        destination.table(spark, _MODEL_WEEK_KEYS)
        .read()
        .filter(week_start <= report_week_start)
        .groupBy("standard_model")
        .agg(
            total("in_week", where=week_start == report_week_start).alias("week_count"),
            total("facts").alias("total_count"),
        )
    )


def track_payment_channels(
    reservations: DataFrame,
    payment: DataFrame,
    destination: Destination,
    settings: Settings,
) -> StreamingJobHandle:
    """Track each booking's payment channel, whether the reservation or payment arrives first.

    The two streams are unioned into one aggregation, which keeps three values of state per
    reservation. A stream-stream join would have to retain every row from both sides.
    """
    sales_df = reservations.filter(payments.is_sale(settings))
    channels_df = (
        union_by_name(
            [
                sales_df.withColumn("sold", F.lit(True)),
                payments.filter_initial_payments(payment),
            ]
        )
        .filter("reservation_id IS NOT NULL")
        .groupBy("reservation_id")
        .agg(
            F.bool_or("sold").alias("sold"),
            payments.channel_name(payments.last_paid_online_agg()),
            F.max("payment_seq").alias("payment_seq"),
        )
    )
    return upsert_rows(
        channels_df.filter("sold").drop("sold"), destination, ["reservation_id"]
    )


def track_reserved_days(
    reservations: DataFrame, destination: Destination, settings: Settings
) -> StreamingJobHandle:
    """Maintain weekly reserved days per dealer group as reservation versions arrive.

    The table stores week-over-week deltas, so even a rental that ends decades from now updates
    only four rows. :func:`read_reserved_days` computes running totals up to any reporting week.
    """
    spark = reservations.sparkSession
    sales_df = reservations.filter("group_id IS NOT NULL")
    deltas_df = compute_weekly_deltas(sales_df, _first_full_week(settings), "group_id")
    job = upsert_rows(deltas_df, destination, _GROUP_WEEK_KEYS)
    return StreamingJobHandle(
        job.query, lambda: read_reserved_days(spark, destination, settings)
    )


def read_reserved_days(
    spark: SparkSession, destination: Destination, settings: Settings
) -> DataFrame:
    """Return weekly reserved days per dealer group, from go-live to the week in ``settings``."""
    weeks = settings.past_weeks
    deltas_df = destination.table(spark, _GROUP_WEEK_KEYS).read()
    week_index = weeks.index_of(F.col("week_start"))
    return (
        compute_running_totals(
            deltas_df, ["group_id"], week_index, weeks, ["more_rows", "more_days"]
        )
        .filter("more_rows_so_far > 0")
        .selectExpr(
            *_GROUP_WEEK_KEYS,
            "more_rows_so_far AS row_count",
            "more_days_so_far AS reserved_days",
        )
    )


def track_fleet_size(
    vehicles: DataFrame, destination: Destination
) -> StreamingJobHandle:
    """Count active and deleted vehicles per station, using each vehicle's last-arrived version."""
    latest_vehicles_df = (
        vehicles.filter("vehicle_id IS NOT NULL")
        .groupBy("vehicle_id")
        .agg(
            F.max_by("station_id", "seq").alias("station_id"),
            F.max_by(is_not_deleted(), "seq").alias("is_live"),
        )
    )

    def compute_contributions(batch_df: DataFrame) -> DataFrame:
        return batch_df.selectExpr(
            "vehicle_id",
            "station_id",
            "bigint(is_live) AS vehicle_count",
            "bigint(NOT is_live) AS deleted_count",
        )

    return maintain_totals(
        latest_vehicles_df,
        destination,
        "vehicle_id",
        compute_contributions,
        by=["station_id"],
    )


def log_issue_statuses(
    issues: DataFrame, destination: Destination, settings: Settings
) -> StreamingJobHandle:
    """Append each observed issue status to a log, deduplicated across exports."""
    statuses_df = nullify_empty_strings(issues.select("issue_key", "updated", "status"))
    observations_df = deduplicate_stream(
        statuses_df.filter("issue_key IS NOT NULL")
    ).select(
        "issue_key",
        "updated",
        F.col("status").alias("raw_status"),
        reported_status(settings).alias("status"),
    )
    return append_rows(observations_df, destination)


def _first_full_week(settings: Settings) -> Weeks:
    """Return the first full week after go-live, which is the origin for week indexes."""
    return Weeks(settings.past_weeks.first, settings.past_weeks.first)
