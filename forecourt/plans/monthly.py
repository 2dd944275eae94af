"""The monthly job: fleet size, available vehicle time, reserved time and utilisation per region.

The fleet is filtered to reportable locations but reserved time is not, so the utilisation rate
can exceed 1 and is not capped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.aggregates import total, sum_columns
from forecourt.functions.periods import Months
from forecourt.functions.records import (
    RENTAL_END,
    RENTAL_START,
    VOID_STATUSES,
    is_not_deleted,
    is_not_in,
    rental_span,
)
from forecourt.functions.spans import Span
from forecourt.operators.joins import union_by_name
from forecourt.operators.salting import salted_join
from forecourt.operators.series import fill_missing_periods, explode_by_period
from forecourt.settings import EXAMPLE, Region, Settings
from forecourt.sources.schemas import SchemaError, select_schema
from forecourt.sources.tables import Source, SourceError, Tables, load_tables

# Regional databases only need to provide these columns.
MONTHLY_SCHEMAS = {
    "vehicles": select_schema(
        "vehicles", "vehicle_id", "station_id", "created_at", "deleted_at"
    ),
    "locations": select_schema("locations", "id", "name", "deleted_at"),
    "chargevehicle": select_schema("chargevehicle", "vehicle_id", "deleted_at"),
    "reservations": select_schema(
        "reservations", "reservation_status", RENTAL_START, RENTAL_END, "deleted_at"
    ),
}
_FLEET_TABLES = ("vehicles", "locations")


def compute_per_region(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    table_names: Sequence[str],
    transform: Callable[[Tables, Region, Settings], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each region's tables and union the results with a ``region`` column."""
    region_dfs = []
    for region in settings.regions:
        rate_plan_tables = (
            ["chargevehicle"]
            if region.per_rate_plan and "vehicles" in table_names
            else []
        )
        region_source = source if region.source is None else region.source
        try:
            tables = _load_monthly_tables(
                spark,
                region_source,
                [*table_names, *rate_plan_tables],
                settings,
                settings.month,
            )
        except (PySparkException, Py4JJavaError, SchemaError, SourceError) as error:
            raise SourceError(
                f"Cannot read the source of region {region.name}"
            ) from error
        region_df = transform(tables, region, settings)
        region_dfs.append(region_df.select(F.lit(region.name).alias("region"), "*"))
    return union_by_name(region_dfs)


def get_registered_vehicles(tables: Tables, settings: Settings) -> DataFrame:
    """Return non-deleted vehicle versions registered at an open, reportable location by month end."""
    stations_df = (
        tables["locations"]
        .filter(
            is_not_deleted() & is_not_in("name", settings.monthly_excluded_locations)
        )
        .selectExpr("id AS station_id")
    )
    is_registered = settings.month.span(since=settings.fleet_epoch).contains(
        "created_at"
    )
    return (
        tables["vehicles"]
        .filter(is_not_deleted() & is_registered)
        .join(stations_df, "station_id", "left_semi")
    )


def get_uncancelled_reservations(tables: Tables) -> DataFrame:
    """Return non-deleted, uncancelled versions. Unlike the weekly job, this includes pending ones."""
    return tables["reservations"].filter(
        is_not_deleted() & is_not_in("reservation_status", VOID_STATUSES)
    )


def regional_registrations(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return vehicle registration times and availability start times in the month, per region."""
    return compute_per_region(
        spark, source, settings, _FLEET_TABLES, _get_registrations
    )


def monthly_fleet_size(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count the vehicles registered by month end, using each region's counting rule."""
    return monthly_available_time(spark, source, settings).select(
        "region", "vehicle_count"
    )


def monthly_available_time(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Compute each region's fleet size and total available vehicle time for the month."""
    available_df = compute_per_region(
        spark, source, settings, _FLEET_TABLES, _compute_available_time
    )
    return available_df.select("*", _seconds_to_minutes("available"))


def monthly_reserved_time(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Compute each region's total reserved time within the month."""
    reserved_df = compute_per_region(
        spark, source, settings, ["reservations"], _compute_reserved_time
    )
    return reserved_df.select("*", _seconds_to_minutes("reserved"))


def monthly_utilisation(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Compute monthly fleet size, available time, reserved time and utilisation rate per region."""

    def compute_metrics(*region_inputs) -> DataFrame:
        combined_df = union_by_name(
            [
                _compute_available_time(*region_inputs),
                _compute_reserved_time(*region_inputs),
            ]
        )
        return combined_df.agg(*sum_columns(*combined_df.columns))

    metrics_df = compute_per_region(
        spark, source, settings, (*_FLEET_TABLES, "reservations"), compute_metrics
    )
    return metrics_df.select(
        "region",
        "vehicle_count",
        "available_seconds",
        _seconds_to_minutes("available"),
        "reserved_seconds",
        _seconds_to_minutes("reserved"),
        _utilisation_ratio(),
    )


def monthly_utilisation_backfill(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE, months: int = 12
) -> DataFrame:
    """Backfill one source's fleet size and utilisation for the last ``months`` months in one pass."""
    periods = Months.before(settings.as_of, months)
    tables = _load_monthly_tables(
        spark, source, [*_FLEET_TABLES, "reservations"], settings, periods
    )
    in_fleet_span = Span(F.col("created_at"), periods.span().end)
    fleet_df, available_span = explode_by_period(
        get_registered_vehicles(tables, settings), in_fleet_span, periods
    )
    rentals_df, reserved_span = explode_by_period(
        get_uncancelled_reservations(tables), rental_span(), periods
    )
    available_df = fleet_df.select(
        "month_start",
        F.lit(1).alias("vehicle_count"),
        available_span.whole_seconds().alias("available_seconds"),
    )
    reserved_df = rentals_df.select(
        "month_start", reserved_span.whole_seconds().alias("reserved_seconds")
    )
    metrics_df = (
        union_by_name([available_df, reserved_df])
        .groupBy("month_start")
        .agg(*sum_columns("vehicle_count", "available_seconds", "reserved_seconds"))
    )
    return fill_missing_periods(metrics_df, periods).select("*", _utilisation_ratio())


def _load_monthly_tables(
    spark: SparkSession,
    source: Source,
    table_names: Sequence[str],
    settings: Settings,
    months: Months,
) -> Tables:
    """Load the tables, pushing date-range filters for ``months`` down to database sources."""
    pushdown_ranges = [
        ("vehicles", "created_at", settings.fleet_epoch, months.end),
        ("reservations", RENTAL_START, None, months.end),
        ("reservations", RENTAL_END, months.start, None),
    ]
    return load_tables(
        spark, source, *table_names, schemas=MONTHLY_SCHEMAS, needed=pushdown_ranges
    )


def _get_live_offers(tables: Tables) -> DataFrame:
    """Return non-deleted rate-plan offers. The monthly job keeps offers whose plan is deleted."""
    return tables["chargevehicle"].filter(is_not_deleted()).select("vehicle_id")


def _availability_span(settings: Settings) -> Span:
    month_span = settings.month.span()
    return Span(F.greatest("created_at", month_span.start), month_span.end)


def _get_registrations(tables: Tables, region: Region, settings: Settings) -> DataFrame:
    fleet_df = get_registered_vehicles(tables, settings)
    if region.per_rate_plan:
        fleet_df = salted_join([fleet_df, _get_live_offers(tables)], "vehicle_id")
    return fleet_df.select(
        "created_at", _availability_span(settings).start.alias("available_from")
    )


def _compute_available_time(
    tables: Tables, region: Region, settings: Settings
) -> DataFrame:
    available_seconds = _availability_span(settings).whole_seconds()
    agg_exprs = F.count("*").alias("vehicle_count"), total(available_seconds).alias(
        "available_seconds"
    )
    fleet_df = get_registered_vehicles(tables, settings)
    if not region.per_rate_plan:
        return fleet_df.agg(*agg_exprs)
    offer_counts_df = (
        _get_live_offers(tables).groupBy("vehicle_id").agg(F.count("*").alias("offers"))
    )
    per_vehicle_df = (
        fleet_df.groupBy("vehicle_id")
        .agg(*agg_exprs)
        .join(offer_counts_df, "vehicle_id")
    )
    return per_vehicle_df.agg(
        total(F.expr("vehicle_count * offers")).alias("vehicle_count"),
        total(F.expr("available_seconds * offers")).alias("available_seconds"),
    )


def _compute_reserved_time(tables: Tables, _: Region, settings: Settings) -> DataFrame:
    rental = rental_span()
    month_span = settings.month.span()
    rentals_df = get_uncancelled_reservations(tables).filter(rental.touches(month_span))
    return rentals_df.agg(
        total(rental.clipped_to(month_span).whole_seconds()).alias("reserved_seconds")
    )


def _seconds_to_minutes(prefix: str) -> Column:
    return F.expr(f"{prefix}_seconds DIV 60 AS {prefix}_minutes")


def _utilisation_ratio() -> Column:
    return F.round(F.try_divide("reserved_seconds", "available_seconds"), 6).alias(
        "utilisation"
    )
