"""Deduplicated views of the versioned master data: assignments, vehicles, models and rate plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.records import is_not_deleted
from forecourt.operators.dedup import keep_first, keep_last, nulls_last_key
from forecourt.plans import dimensions
from forecourt.sources.tables import Source, load_table, load_tables


def first_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate non-deleted vehicle assignments, keeping the first row by ``seq``."""
    assignments = (
        load_table(spark, source, "rental_vehicles")
        .filter(is_not_deleted())
        .drop("deleted_at")
    )
    return keep_first(
        assignments, ["reservation_id", "vehicle_id", "pickup_station_id"], ["seq"]
    )


def last_vehicle_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version by ``seq`` for each (vehicle, model) pair."""
    return keep_last(
        load_table(spark, source, "vehicles"), ["vehicle_id", "model_id"], ["seq"]
    )


def newest_local_models(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version for each local model, standard model and name.

    A version with a null ``created_at`` is treated as the latest.
    """
    local_models = (
        load_table(spark, source, "vehicle_models")
        .filter("is_standard = 0")
        .drop("is_standard")
    )
    keys = ["vehicle_model_id", "standard_model_id", "vehicle_model_name"]
    return keep_last(local_models, keys, [nulls_last_key("created_at"), "deleted_at"])


def model_mapping(spark: SparkSession, source: Source) -> DataFrame:
    """Map each local model to its standard model, with the join fan-out as ``multiplier``."""
    hierarchy = dimensions.get_model_hierarchy(
        load_tables(spark, source, "vehicle_models")
    )
    return hierarchy.groupBy(
        "model_id", "local_model", "standard_model_id", "standard_model"
    ).agg(F.count("*").alias("multiplier"))


def rate_plans_per_vehicle(spark: SparkSession, source: Source) -> DataFrame:
    """Count the non-deleted rate plans per bookable vehicle, which multiply its booking facts."""
    tables = load_tables(spark, source, "chargevehicle", "charge")
    return dimensions.count_rate_plans_per_vehicle(tables).filter(
        "vehicle_id IS NOT NULL"
    )
