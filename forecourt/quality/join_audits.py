"""Audits of row loss and fan-out in the report joins.

The cardinality of every intermediate join is derived from per-key counts, so each audit reads its
tables once and never materialises the joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.aggregates import total, sum_columns
from forecourt.functions.labels import first_matching_label
from forecourt.functions.records import is_active, is_not_deleted
from forecourt.operators.joins import skew_join
from forecourt.operators.profiling import compute_stage_counts
from forecourt.plans import dimensions
from forecourt.plans.facts import (
    FACT_TABLES,
    active_version_count_agg,
    booked_at_agg,
    weighted_fact_count,
    build_facts_per_reservation,
)
from forecourt.plans.fleet import FLEET_TABLES, get_all_models, build_fleet_catalogue
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, Tables, load_tables

# Lookup joins from an assigned vehicle to a booking fact, in join order.
_VEHICLE_STAGES = ("vehicle", "local_model", "standard_model", "rate_plan")


def build_reservation_funnel(tables: Tables, settings: Settings) -> DataFrame:
    """Return each reservation's version counts and its rows per version after each join."""
    vehicles = dimensions.get_vehicle_model_pairs(tables, settings.rules)
    model_counts = _count_model_matches(dimensions.get_local_models(tables), tables)
    vehicle_counts = (
        skew_join(vehicles, model_counts, "model_id", how="left")
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("vehicle"),
            F.sum("model").alias("local_model"),
            F.sum("standard_model").alias("standard_model"),
        )
        .join(dimensions.count_rate_plans_per_vehicle(tables), "vehicle_id", "left")
        .withColumn("rate_plan", F.expr("standard_model * plan_count"))
    )
    assignments = dimensions.get_assignments(tables, settings.rules).join(
        dimensions.get_pickup_stations(tables, settings), "pickup_station_id", "left"
    )
    has_station = F.isnotnull("station_name")
    match_counts = (
        skew_join(assignments, vehicle_counts, "vehicle_id", how="left")
        .groupBy("reservation_id")
        .agg(
            F.count("*").alias("assignment"),
            F.count_if(has_station).alias("location"),
            *(
                total(stage, where=has_station).alias(stage)
                for stage in _VEHICLE_STAGES
            ),
        )
    )
    return (
        tables["reservations"]
        .groupBy("reservation_id")
        .agg(
            F.count("*").alias("saves"),
            booked_at_agg(settings),
            active_version_count_agg(),
        )
        .join(match_counts, "reservation_id", "left")
        .fillna(0, ["assignment", "location", *_VEHICLE_STAGES])
    )


def audit_row_counts(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return the row count after each stage from all reservation versions to the booking facts."""
    funnel = build_reservation_funnel(
        load_tables(spark, source, *FACT_TABLES), settings
    )
    is_booked = F.isnotnull("booked_at")
    stages = {
        "reservations": total("saves"),
        "assignments": total(F.expr("saves * greatest(assignment, 1)")),
        "locations": total(F.expr("saves * location")),
        "vehicles": total(F.expr("saves * vehicle")),
        "local_models": total(F.expr("saves * local_model")),
        "standard_models": total(F.expr("saves * standard_model")),
        "rate_plans": total(F.expr("saves * rate_plan")),
        "booking_times": total(F.expr("saves * rate_plan"), where=is_booked),
        "active": total(F.expr("versions * rate_plan"), where=is_booked),
    }
    return compute_stage_counts(funnel, stages)


def dropped_reservation_reasons(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """List active versions missing from all booking reports, each with the join that drops it."""
    tables = load_tables(spark, source, *FACT_TABLES)
    drop_stage = first_matching_label(
        **{
            stage: F.col(stage) == 0
            for stage in ("assignment", "location", *_VEHICLE_STAGES)
        },
        booking_time=F.isnull("booked_at"),
    )
    drop_reasons = build_reservation_funnel(tables, settings).select(
        "reservation_id", drop_stage.alias("lost_at")
    )
    active_versions = (
        tables["reservations"].filter(is_active()).select("id", "reservation_id")
    )
    # A null reservation_id never matches a join key, so the version is dropped at the first stage.
    return (
        skew_join(active_versions, drop_reasons.dropna(), "reservation_id", how="left")
        .withColumn("lost_at", F.nvl2("reservation_id", "lost_at", F.lit("assignment")))
        .filter("lost_at IS NOT NULL")
        .select("id", "reservation_id", "lost_at")
    )


def fact_fanout_audit(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Measure join fan-out per standard model as booking facts per distinct reservation."""
    return (
        build_facts_per_reservation(
            load_tables(spark, source, *FACT_TABLES), settings, "standard_model"
        )
        .filter("standard_model IS NOT NULL")
        .groupBy("standard_model")
        .agg(
            F.sum(weighted_fact_count()).alias("fact_count"),
            F.sum("versions").alias("version_count"),
            F.count("*").alias("reservation_count"),
            F.max(weighted_fact_count()).alias("max_facts"),
        )
        .withColumn("inflation", F.try_divide("fact_count", "reservation_count"))
    )


def audit_fleet_row_counts(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return the row count after each stage from non-deleted dealer groups to the fleet rows."""
    tables = load_tables(spark, source, *FLEET_TABLES)
    catalogue_counts = (
        build_fleet_catalogue(tables)
        .groupBy("model_id")
        .agg(F.count("*").alias("reading"))
    )
    model_counts = _count_model_matches(get_all_models(tables), tables).join(
        catalogue_counts, "model_id", "left"
    )
    station_counts = (
        skew_join(tables["vehicles"], model_counts, "model_id", how="left")
        .groupBy("group_id", "station_id")
        .agg(
            F.count("*").alias("vehicle"),
            *sum_columns("model", "standard_model", "reading"),
            total("reading", where=is_not_deleted()).alias("live"),
        )
    )
    group_counts = (
        dimensions.get_reportable_locations(tables, settings)
        .selectExpr("business_id AS group_id", "id AS station_id", "deleted_at")
        .join(station_counts, ["group_id", "station_id"], "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("location"),
            F.expr("sum(coalesce(vehicle, 1)) AS vehicle"),
            *sum_columns("model", "standard_model", "reading"),
            total("live", where=is_not_deleted()).alias("live"),
        )
    )
    countries = dimensions.get_countries(tables).selectExpr(
        "country_id", "true AS has_country"
    )
    dealer_groups = (
        dimensions.get_dealer_groups(tables)
        .join(group_counts, "group_id", "left")
        .join(countries, "country_id", "left")
    )
    has_country = F.col("has_country")
    # The first two joins are outer joins, so an unmatched row still counts as one row.
    stages = {
        "business": F.count("*"),
        "locations": total(F.expr("coalesce(location, 1)")),
        "vehicles": total(F.expr("coalesce(vehicle, 1)")),
        "models": total("model"),
        "standard_models": total("standard_model"),
        "country": total("standard_model", where=has_country),
        "distinct": total("reading", where=has_country),
        "live": total("live", where=has_country),
    }
    return compute_stage_counts(dealer_groups, stages)


def _count_model_matches(models: DataFrame, tables: Tables) -> DataFrame:
    """Count the rows in ``models`` and their matching standard-model rows per ``model_id``."""
    standard_counts = (
        dimensions.get_standard_models(tables).groupBy("standard_model_id").count()
    )
    return (
        models.join(standard_counts, "standard_model_id", "left")
        .groupBy("model_id")
        .agg(F.count("*").alias("model"), total("count").alias("standard_model"))
    )
