"""Reserved days per week, the numerator of weekly utilisation.

A rental contributes its number of full 24-hour periods within the week plus one, so 1 to 7 days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.aggregates import total
from forecourt.functions.periods import Weeks
from forecourt.functions.records import (
    RENTAL_END,
    RENTAL_START,
    is_active,
    is_not_deleted,
    rental_span,
)
from forecourt.operators.series import fill_missing_periods, explode_by_period
from forecourt.plans import dimensions
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, load_table, load_tables


def compute_reserved_days_in_week(reservations_df: DataFrame, week: Weeks) -> DataFrame:
    """Return active versions overlapping the week, with clipped bounds and ``reserved_days``."""
    rental, week_span = rental_span(), week.span()
    overlap = rental.clipped_to(week_span)
    return reservations_df.filter(is_active() & rental.touches(week_span)).withColumns(
        {
            "reserved_from": overlap.start,
            "reserved_to": overlap.end,
            "reserved_days": overlap.started_days(),
        }
    )


def sum_reserved_days(reservations_df: DataFrame, week: Weeks) -> DataFrame:
    return compute_reserved_days_in_week(reservations_df, week).agg(
        total("reserved_days").alias("reserved_days")
    )


def compute_reserved_days_per_week(
    reservations_df: DataFrame, weeks: Weeks, *group_cols: str
) -> DataFrame:
    """Count active versions and sum their reserved days, grouped by ``group_cols`` and week."""
    exploded_df, overlap = explode_by_period(
        reservations_df.filter(is_active()), rental_span(), weeks
    )
    return exploded_df.groupBy(*group_cols, "week_start").agg(
        F.count("*").alias("row_count"),
        F.sum(overlap.started_days()).alias("reserved_days"),
    )


def compute_weekly_deltas(
    reservations_df: DataFrame, weeks: Weeks, *group_cols: str
) -> DataFrame:
    """Compute week-over-week deltas of :func:`compute_reserved_days_per_week`, with no end date.

    In the running total, a version contributes its clipped days to its first and last weeks, 7 to
    each week in between, and 0 afterwards. Weeks before the start of ``weeks`` are excluded.
    Supports streaming DataFrames.
    """
    rental, days_in_week = rental_span(), F.lit(7)
    # A start time in the fractional second after Sunday 23:59:59 belongs to the next week.
    adjusted_start = rental.start + F.expr("INTERVAL '0.999999' SECOND")
    first_week = F.greatest(weeks.index_of(adjusted_start), F.lit(0))
    last_week = weeks.index_of(rental.end)
    first_week_days, last_week_days = (
        rental.clipped_to(weeks.span_at(week)).started_days()
        for week in (first_week, last_week)
    )
    last_week_days = F.when(last_week > first_week, last_week_days).otherwise(
        days_in_week
    )
    deltas = [
        (first_week, 1, first_week_days),
        (first_week + 1, 0, days_in_week - first_week_days),
        (last_week, 0, last_week_days - days_in_week),
        (last_week + 1, -1, -last_week_days),
    ]
    delta_structs = (
        F.struct(
            week.alias("week"),
            F.lit(row_delta).alias("more_rows"),
            day_delta.alias("more_days"),
        )
        for week, row_delta, day_delta in deltas
    )
    return (
        reservations_df.filter(
            is_active() & rental.is_ordered() & (first_week <= last_week)
        )
        .select(*group_cols, F.inline(F.array(*delta_structs)))
        .groupBy(*group_cols, weeks.day_at(F.col("week")).alias("week_start"))
        .agg(
            F.sum("more_rows").alias("more_rows"), F.sum("more_days").alias("more_days")
        )
    )


def weekly_reserved_days(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return the total reserved days in the reporting week."""
    return sum_reserved_days(load_table(spark, source, "reservations"), settings.week)


def reserved_days_detail(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return the rentals that contribute to the week's reserved days, clipped to the week."""
    rentals_df = compute_reserved_days_in_week(
        load_table(spark, source, "reservations"), settings.week
    )
    return rentals_df.select(
        "id", "reservation_id", "reserved_from", "reserved_to", "reserved_days"
    )


def reserved_days_backfill(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Backfill reserved days for every week since go-live in one pass over the reservations."""
    weeks = settings.past_weeks
    return fill_missing_periods(
        compute_reserved_days_per_week(
            load_table(spark, source, "reservations"), weeks
        ),
        weeks,
    )


def weekly_utilisation_by_dealership(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Compute weekly utilisation per open dealership as reserved days / (7 * fleet size)."""
    tables = load_tables(
        spark, source, "reservations", "rental_vehicles", "vehicles", "locations"
    )
    reservation_days_df = (
        compute_reserved_days_in_week(tables["reservations"], settings.week)
        .select("reservation_id", RENTAL_START, RENTAL_END, "reserved_days")
        .distinct()
        .groupBy("reservation_id")
        .agg(F.sum("reserved_days").alias("days"))
    )
    station_days_df = (
        dimensions.get_assignments(tables)
        .groupBy("reservation_id", F.col("pickup_station_id").alias("station_id"))
        .agg(F.count_distinct("vehicle_id").alias("vehicles"))
        .join(reservation_days_df, "reservation_id")
        .groupBy("station_id")
        .agg(F.expr("sum(days * vehicles) AS reserved_days"))
    )
    fleet_size_df = (
        tables["vehicles"]
        .filter(is_not_deleted() & (F.col("created_at") <= settings.week.span().end))
        .groupBy("station_id")
        .agg(F.count_distinct("vehicle_id").alias("vehicle_count"))
    )
    return (
        dimensions.get_reportable_locations(tables, settings)
        .filter(is_not_deleted())
        .selectExpr("id AS station_id")
        .join(fleet_size_df, "station_id", "left")
        .join(station_days_df, "station_id", "left")
        .fillna(0, ["vehicle_count", "reserved_days"])
        .withColumn(
            "utilisation", F.expr("try_divide(reserved_days, 7 * vehicle_count)")
        )
    )
