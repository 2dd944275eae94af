"""Booking count reports by rental duration, model, country, registration type and dealership."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.aggregates import total
from forecourt.functions.records import RENTAL_LENGTH_BANDS, is_not_deleted
from forecourt.plans import dimensions
from forecourt.plans.facts import (
    FACT_TABLES,
    RATE_PLAN_TABLES,
    assignment_weights,
    build_bookings,
    build_bookings_per_group,
    weighted_fact_count,
    build_facts_per_reservation,
    build_facts_per_vehicle,
    plan_weights,
    band_version_count_aggs,
)
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, Tables, load_tables


def band_count_aggs() -> list[Column]:
    """Return aggregates for the weighted fact count in each duration band and in total."""
    band_aggs = [
        total(weighted_fact_count(band)).alias(band) for band in RENTAL_LENGTH_BANDS
    ]
    return [*band_aggs, total(weighted_fact_count()).alias("total")]


def count_by_duration_band(tables: Tables, settings: Settings) -> DataFrame:
    weights_fn = assignment_weights if settings.rules.bands_need_model else plan_weights
    bookings_df = build_bookings(
        tables["reservations"], settings, *band_version_count_aggs(settings.rules)
    )
    return bookings_df.join(weights_fn(tables, settings), "reservation_id").agg(
        *band_count_aggs()
    )


def count_by_model(facts_df: DataFrame, *keys: str) -> DataFrame:
    """Count current-week and total facts by ``keys`` and standard model, dropping null keys."""
    keys = (*keys, "standard_model")
    return (
        facts_df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            total(weighted_fact_count(), where=F.col("this_week")).alias("week_count"),
            total(weighted_fact_count()).alias("total_count"),
        )
    )


def count_by_registration_type(
    facts_df: DataFrame, reservation_short_df: DataFrame
) -> DataFrame:
    """Count facts by registration type, once per non-deleted fleet record of the reservation."""
    registration_types_df = (
        reservation_short_df.filter(
            is_not_deleted() & F.isnotnull("reservation_regist_type")
        )
        .selectExpr("reservation_id", "reservation_regist_type AS registration_type")
        .groupBy("reservation_id", "registration_type")
        .agg(F.count("*").alias("records"))
    )
    weighted_count = total(weighted_fact_count() * F.col("records"))
    return (
        facts_df.join(registration_types_df, "reservation_id")
        .groupBy("registration_type")
        .agg(
            weighted_count.alias("reservation_count"),
            weighted_count.alias("booked_at_count"),
        )
    )


def rental_duration_bands(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count all bookings to date in four rental duration bands.

    ``total`` also includes bookings with a negative or unknown duration, which fall in no band.
    """
    table_names = (
        FACT_TABLES
        if settings.rules.bands_need_model
        else ("reservations", *RATE_PLAN_TABLES)
    )
    return count_by_duration_band(load_tables(spark, source, *table_names), settings)


def rental_duration_bands_regional(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Build the rental duration report using the regional counting rules."""
    return rental_duration_bands(
        spark, source, replace(settings, rules=settings.regional_rules)
    )


def duration_bands_by_dealer_group(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Build the rental duration report per dealer group, including its reservation count."""
    tables = load_tables(spark, source, *FACT_TABLES)
    return (
        build_bookings_per_group(
            tables["reservations"], settings, *band_version_count_aggs(settings.rules)
        )
        .filter("group_id IS NOT NULL")
        .join(assignment_weights(tables, settings), "reservation_id")
        .groupBy("group_id")
        .agg(*band_count_aggs(), F.count("*").alias("reservation_count"))
    )


def reservations_by_model(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count current-week and cumulative bookings per standard model."""
    tables = load_tables(spark, source, *FACT_TABLES)
    return count_by_model(build_facts_per_vehicle(tables, settings, "this_week"))


def reservations_by_country_model(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count bookings by standard model and the country of the dealer group that sold them."""
    tables = load_tables(spark, source, *FACT_TABLES, "business", "country")
    group_countries_df = dimensions.get_dealer_groups(tables).join(
        dimensions.get_countries(tables), "country_id"
    )
    facts_df = (
        build_bookings_per_group(tables["reservations"], settings)
        .join(assignment_weights(tables, settings, "standard_model"), "reservation_id")
        .join(group_countries_df, "group_id")
    )
    return count_by_model(facts_df, "country_name")


def reservations_by_registration_type(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count all bookings to date by registration type (app, web, counter and so on)."""
    tables = load_tables(spark, source, *FACT_TABLES, "reservation_short")
    facts_df = build_facts_per_reservation(tables, settings)
    return count_by_registration_type(facts_df, tables["reservation_short"])


def top_dealerships_per_country(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE, places: int = 5
) -> DataFrame:
    """Return each country's top ``places`` dealerships by distinct reservations picked up to date."""
    tables = load_tables(
        spark, source, "reservations", "rental_vehicles", "locations", "business"
    )
    dealerships_df = (
        dimensions.get_reportable_locations(tables, settings)
        .selectExpr("id AS station_id", "name AS dealership", "business_id AS group_id")
        .join(
            dimensions.get_dealer_groups(tables).filter("country_id IS NOT NULL"),
            "group_id",
        )
    )
    station_counts_df = (
        dimensions.get_assignments(tables)
        .selectExpr("reservation_id", "pickup_station_id AS station_id")
        .distinct()
        .join(build_bookings(tables["reservations"], settings), "reservation_id")
        .groupBy("station_id")
        .agg(F.count("*").alias("reservation_count"))
    )
    # These window partitions stay small, with one row per dealership.
    country_window = Window.partitionBy("country_id")
    rank = F.row_number().over(
        country_window.orderBy(F.desc("reservation_count"), "station_id")
    )
    country_share = F.col("reservation_count") / F.sum("reservation_count").over(
        country_window
    )
    ranked_df = station_counts_df.join(dealerships_df, "station_id").select(
        "country_id",
        rank.alias("place"),
        "station_id",
        "dealership",
        "reservation_count",
        country_share.alias("country_share"),
    )
    return ranked_df.filter(F.col("place") <= places)
