"""Weekly job that publishes seven reports as one dated bundle, plus a backfill for missed weeks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.periods import WEEK, Weeks
from forecourt.functions.spans import format_timestamp
from forecourt.operators.joins import union_by_name
from forecourt.operators.series import compute_running_totals
from forecourt.plans import bookings, facts, fleet, payments, reserved_days
from forecourt.session import run_concurrently
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, Tables, load_tables
from forecourt.storage.files import Path, join_path
from forecourt.storage.keyed_table import KeyedTable
from forecourt.storage.reports import publish_bundle
from forecourt.storage.scratch import materialise, new_scratch_folder

WEEKLY_TABLES = (
    *facts.FACT_TABLES,
    "business",
    "country",
    "payment",
    "reservation_short",
)

# Key columns of each report, in sort order. Reports not listed here have a single row.
REPORT_KEYS = {
    "reservations_by_model": ("standard_model",),
    "fleet_by_country_model": fleet.MODEL_KEYS,
    "fleet_by_dealer": fleet.DEALER_KEYS,
    "payment_channel_counts": ("channel",),
    "reservations_by_registration_type": ("registration_type",),
}


def build_weekly_reports(
    tables: Tables, settings: Settings, suffix: str = ""
) -> dict[str, DataFrame]:
    """Build the seven weekly reports, keyed by name and each sorted by its key columns.

    The four booking reports share one summary of reservations and assignments, and the two fleet
    reports share one aggregate of fleet row counts. Both are materialised once, here.
    """
    band_aggs = facts.band_version_count_aggs(settings.rules)
    fleet_keys = dict.fromkeys([*fleet.MODEL_KEYS, *fleet.DEALER_KEYS])

    def build_booking_summary() -> DataFrame:
        summary = payments.build_bookings_with_sales(tables, settings, *band_aggs)
        return summary.join(
            facts.compute_report_weights(tables, settings), "reservation_id", "left"
        )

    def build_fleet_summary() -> DataFrame:
        return fleet.build_fleet_rows(tables, settings).groupBy(*fleet_keys).count()

    spark = tables["reservations"].sparkSession
    builders = [build_booking_summary, build_fleet_summary]
    booking_summary, fleet_summary = run_concurrently(
        spark, lambda build: materialise(build()), builders
    ).values()
    model_bookings = booking_summary.filter("by_model")
    band_bookings = booking_summary.filter(
        F.col("by_model") == settings.rules.bands_need_model
    )
    reports = {
        f"rental_duration_bands{suffix}": band_bookings.agg(
            *bookings.band_count_aggs()
        ),
        "reservations_by_model": bookings.count_by_model(model_bookings),
        "fleet_by_country_model": fleet.count_fleet(
            fleet_summary, fleet.MODEL_KEYS, "count"
        ),
        "fleet_by_dealer": fleet.count_fleet(fleet_summary, fleet.DEALER_KEYS, "count"),
        "payment_channel_counts": payments.count_by_channel(
            payments.get_weekly_channels(booking_summary, tables["payment"])
        ),
        "reservations_by_registration_type": bookings.count_by_registration_type(
            model_bookings, tables["reservation_short"]
        ),
        "weekly_reserved_days": reserved_days.sum_reserved_days(
            tables["reservations"], settings.week
        ),
    }
    return {
        name: df.orderBy(*REPORT_KEYS[name]) if name in REPORT_KEYS else df
        for name, df in reports.items()
    }


def flatten_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the reports into one table of (``report``, ``row_key``, ``measure``, ``value``)."""
    return union_by_name(_flatten_report(name, df) for name, df in reports.items())


def weekly_bundle(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE,
    output: Path | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the seven weekly reports as ``weekly_<run date>`` and return them in long format."""
    reports = build_weekly_reports(load_tables(spark, source, *WEEKLY_TABLES), settings)
    output = output or new_scratch_folder(spark)
    run_date = settings.run_date
    return flatten_reports(
        publish_bundle(reports, output, "weekly", run_date, file_format)
    )


def weekly_bundle_regional(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE,
    output: Path | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the weekly reports under the regional rules and return them in long format.

    The bundle is named ``weekly_regional_<run date>``. It also contains ``inputs``, the row count
    of each source table.
    """
    tables = load_tables(spark, source, *WEEKLY_TABLES)
    reports = build_weekly_reports(
        tables, replace(settings, rules=settings.regional_rules), "_regional"
    )
    datasets = {**reports, "inputs": _count_table_rows(tables)}
    output = output or new_scratch_folder(spark)
    run_date = settings.run_date
    published = publish_bundle(
        datasets, output, "weekly_regional", run_date, file_format
    )
    return flatten_reports({name: published[name] for name in reports})


def count_weekly_bookings_by_model(
    tables: Tables, settings: Settings, weeks: Weeks
) -> DataFrame:
    """Compute the bookings-by-model report for each of ``weeks`` in one pass over the tables."""
    settings = replace(settings, as_of=weeks.last + WEEK)
    # A booking in the sub-second gap after Sunday 23:59:59 belongs to no week. It is first counted
    # in the next week's running total.
    week = weeks.first_ending_from(F.col("booked_at"))
    in_week = F.col("booked_at") >= weeks.span_at(week).start
    weighted_facts = facts.build_facts_per_vehicle(
        tables, settings, week.alias("week"), in_week.alias("in_week")
    )
    fact_counts = weighted_facts.filter("standard_model IS NOT NULL").select(
        "standard_model",
        "week",
        F.when(F.col("in_week"), facts.weighted_fact_count()).alias("week_count"),
        facts.weighted_fact_count().alias("facts"),
    )
    return (
        compute_running_totals(
            fact_counts,
            ["standard_model"],
            F.col("week"),
            weeks,
            ["week_count", "facts"],
        )
        .filter("facts_so_far > 0")
        .selectExpr(
            "week_start", "standard_model", "week_count", "facts_so_far AS total_count"
        )
    )


def weekly_bookings_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE,
    output: Path | None = None,
    first_week: date | None = None,
    last_week: date | None = None,
    rerun: bool = False,
) -> DataFrame:
    """Upsert the bookings-by-model report for past weeks into one table and return that table.

    Weeks are identified by their Monday and default to all weeks since go-live. Weeks already
    stored are skipped, or overwritten if ``rerun`` is set. Weeks outside the range are unchanged.
    """
    weeks = Weeks(
        first_week or settings.past_weeks.first, last_week or settings.week.last
    )
    if weeks.last > settings.week.last:
        # An incomplete week would be stored as processed, and later runs would skip it.
        raise ValueError(
            f"The week of {weeks.last} is not complete on {settings.as_of}"
        )
    table_path = join_path(
        output or new_scratch_folder(spark), "bookings_by_model_weekly"
    )
    table = KeyedTable(spark, table_path, ["week_start"])

    pending_weeks = weeks.frame(spark)
    if table.exists() and not rerun:
        pending_weeks = pending_weeks.join(table.read(), "week_start", "left_anti")
    if not pending_weeks.isEmpty():
        tables = load_tables(spark, source, *facts.FACT_TABLES)
        # A week without bookings is stored as one placeholder row to mark it as processed.
        report = count_weekly_bookings_by_model(tables, settings, weeks)
        table.upsert(pending_weeks.join(report, "week_start", "left"))
    return table.read().filter("standard_model IS NOT NULL")


def _count_table_rows(tables: Tables) -> DataFrame:
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _flatten_report(name: str, report: DataFrame) -> DataFrame:
    keys = REPORT_KEYS.get(name, ())
    dtypes = dict(report.dtypes)
    key_columns = [
        format_timestamp(F.col(key)) if dtypes[key] == "timestamp_ntz" else key
        for key in keys
    ]
    measures = [column for column in report.columns if column not in keys]
    keyed_report = report.select(
        F.lit(name).alias("report"),
        F.concat_ws("|", *key_columns).alias("row_key"),
        *measures,
    )
    return keyed_report.unpivot(["report", "row_key"], measures, "measure", "value")
