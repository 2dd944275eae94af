"""The bookings-by-model report without the duplicates caused by join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.records import RENTAL_START, is_active, is_not_deleted
from forecourt.operators.as_of import as_of_join
from forecourt.operators.dedup import keep_last, nulls_last_key
from forecourt.operators.joins import skew_join
from forecourt.plans import dimensions, facts
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, Tables, load_tables
from forecourt.storage.scratch import materialise


def distinct_bookings_by_model(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count current-week and total bookings per standard model, counting each reservation once.

    A reservation is attributed to the model of its most recently assigned bookable vehicle, as of
    the rental start in the reservation's latest active version. Reservations that do not resolve
    to a standard model are excluded.
    """
    tables = load_tables(spark, source, *facts.FACT_TABLES)
    recency_key = F.when(is_active(), F.struct(nulls_last_key("created_at"), "id"))
    rental_start = F.max_by(RENTAL_START, recency_key).alias("start")
    pickups_df = (
        facts.build_bookings(tables["reservations"], settings, rental_start)
        .join(_get_latest_bookable_vehicles(tables, settings), "reservation_id")
        .select("reservation_id", "this_week", "vehicle_id", "start")
    )
    vehicle_versions_df = tables["vehicles"].select(
        "vehicle_id", "created_at", "seq", "model_id"
    )
    return (
        as_of_join(
            materialise(pickups_df),
            vehicle_versions_df,
            "vehicle_id",
            "start",
            "created_at",
            "seq",
        )
        .groupBy("version.model_id")
        .agg(F.count_if("this_week").alias("in_week"), F.count("*").alias("in_all"))
        .join(_get_latest_standard_names(tables), "model_id")
        .groupBy("standard_model")
        .agg(F.sum("in_week").alias("week_count"), F.sum("in_all").alias("total_count"))
    )


def _get_latest_bookable_vehicles(tables: Tables, settings: Settings) -> DataFrame:
    stations_df = dimensions.get_pickup_stations(tables, settings)
    bookable_vehicles_df = facts.compute_vehicle_weights(tables, settings).select(
        "vehicle_id"
    )
    assignments_df = (
        tables["rental_vehicles"]
        .filter(is_not_deleted())
        .join(stations_df, "pickup_station_id")
    )
    return (
        skew_join(assignments_df, bookable_vehicles_df, "vehicle_id")
        .groupBy("reservation_id")
        .agg(F.max_by("vehicle_id", "seq").alias("vehicle_id"))
    )


def _get_latest_standard_names(tables: Tables) -> DataFrame:
    """Map each local model to the latest name of the standard model in its latest row."""
    models_df = tables["vehicle_models"]
    local_models_df = models_df.filter("is_standard = 0").selectExpr(
        "vehicle_model_id AS model_id", "standard_model_id", "created_at AS local_at"
    )
    standard_models_df = models_df.filter("is_standard = 1").selectExpr(
        "standard_model_id",
        "created_at AS standard_at",
        "vehicle_model_name AS standard_model",
    )
    order_by = [
        nulls_last_key(name) for name in ("local_at", "standard_at", "standard_model")
    ]
    latest_df = keep_last(
        local_models_df.join(standard_models_df, "standard_model_id"),
        ["model_id"],
        order_by,
    )
    return latest_df.filter("standard_model IS NOT NULL").select(
        "model_id", "standard_model"
    )
