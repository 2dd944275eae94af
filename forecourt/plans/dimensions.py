"""Dimension views over the source tables, shared by several reports.

None has a broadcast hint: Spark automatically broadcasts those it measures to be small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.records import is_not_deleted, is_not_in
from forecourt.settings import STANDARD_RULES, CountingRules, Settings
from forecourt.sources.tables import Tables


def get_reportable_locations(tables: Tables, settings: Settings) -> DataFrame:
    """The named locations that are not internal sites, closed ones included."""
    return tables["locations"].filter(is_not_in("name", settings.excluded_locations))


def get_pickup_stations(tables: Tables, settings: Settings) -> DataFrame:
    locations_df = get_reportable_locations(tables, settings)
    return locations_df.selectExpr("id AS pickup_station_id", "name AS station_name")


def get_dealer_groups(tables: Tables) -> DataFrame:
    """Return non-deleted dealer groups."""
    groups_df = tables["business"].filter(is_not_deleted())
    return groups_df.selectExpr(
        "id AS group_id",
        "name AS dealer_group",
        "created_at AS dealer_group_created_at",
        "country_id",
    )


def get_countries(tables: Tables) -> DataFrame:
    return tables["country"].selectExpr("id AS country_id", "country_name")


def get_assignments(tables: Tables, rules: CountingRules = STANDARD_RULES) -> DataFrame:
    """Return non-deleted assignments of vehicles to reservations."""
    non_deleted_df = tables["rental_vehicles"].filter(is_not_deleted())
    assignments_df = non_deleted_df.select(
        "reservation_id", "vehicle_id", "pickup_station_id"
    )
    return assignments_df.distinct() if rules.distinct_assignments else assignments_df


def get_vehicle_model_pairs(tables: Tables, rules: CountingRules) -> DataFrame:
    """Return one row per vehicle and model it has ever been registered with."""
    vehicles_df = tables["vehicles"]
    if rules.live_vehicles_only:
        vehicles_df = vehicles_df.filter(is_not_deleted())
    return vehicles_df.select("vehicle_id", "model_id").distinct()


def get_local_models(tables: Tables) -> DataFrame:
    """Return each local model once per name and standard model combination in its history."""
    local_models_df = tables["vehicle_models"].filter("is_standard = 0")
    return local_models_df.selectExpr(
        "vehicle_model_id AS model_id",
        "standard_model_id",
        "vehicle_model_name AS local_model",
    ).distinct()


def get_standard_models(tables: Tables) -> DataFrame:
    """Return all standard model rows, including duplicates and deleted rows."""
    standard_models_df = tables["vehicle_models"].filter("is_standard = 1")
    return standard_models_df.selectExpr(
        "standard_model_id", "vehicle_model_name AS standard_model"
    )


def get_model_hierarchy(tables: Tables) -> DataFrame:
    """Join local models to their standard models."""
    return get_local_models(tables).join(
        get_standard_models(tables), "standard_model_id"
    )


def get_rate_plan_offers(tables: Tables) -> DataFrame:
    """Return one ``vehicle_id`` row per non-deleted offer under a non-deleted rate plan."""
    rate_plans_df = (
        tables["charge"].filter(is_not_deleted()).selectExpr("id AS charge_id")
    )
    offers_df = tables["chargevehicle"].filter(is_not_deleted())
    return offers_df.join(rate_plans_df, "charge_id", "left_semi").select("vehicle_id")


def count_rate_plans_per_vehicle(tables: Tables) -> DataFrame:
    return (
        get_rate_plan_offers(tables)
        .groupBy("vehicle_id")
        .agg(F.count("*").alias("plan_count"))
    )
