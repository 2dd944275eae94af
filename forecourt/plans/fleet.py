"""Reports on the registered fleet.

The reports count *fleet rows*: non-deleted vehicle versions at an open dealership that belongs to
the vehicle's own, non-deleted dealer group. A vehicle with two non-deleted versions, or whose
model has had two names, produces two rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.records import is_not_deleted
from forecourt.operators.joins import skew_join, union_by_name
from forecourt.plans import dimensions
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, Tables, load_tables

FLEET_TABLES = ("vehicles", "locations", "business", "country", "vehicle_models")

MODEL_KEYS = ("country_name", "standard_model")
DEALER_KEYS = (
    "country_name",
    "dealer_group",
    "dealer_group_created_at",
    "dealership",
    "dealership_created_at",
)


def get_all_models(tables: Tables) -> DataFrame:
    """Return all model rows. Unlike bookings, fleet rows may refer directly to a standard model."""
    return tables["vehicle_models"].selectExpr(
        "vehicle_model_id AS model_id",
        "standard_model_id",
        "vehicle_model_name AS model_name",
    )


def build_fleet_catalogue(tables: Tables) -> DataFrame:
    """Return the distinct (name, standard model) combinations for each model."""
    standard_models = dimensions.get_standard_models(tables)
    return get_all_models(tables).join(standard_models, "standard_model_id").distinct()


def build_fleet_rows(tables: Tables, settings: Settings) -> DataFrame:
    """Build the fleet rows. Only the catalogue can add duplicates, so only it is deduplicated."""
    dealerships = (
        dimensions.get_reportable_locations(tables, settings)
        .filter(is_not_deleted())
        .selectExpr(
            "id AS station_id",
            "business_id AS group_id",
            "name AS dealership",
            "created_at AS dealership_created_at",
        )
        .join(dimensions.get_dealer_groups(tables), "group_id")
        .join(dimensions.get_countries(tables), "country_id")
    )
    return (
        tables["vehicles"]
        .filter(is_not_deleted())
        .join(dealerships, ["group_id", "station_id"])
        .join(build_fleet_catalogue(tables), "model_id")
    )


def count_fleet(
    fleet: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Count fleet rows grouped by ``keys``, dropping rows with a null key.

    For pre-aggregated input, ``count_col`` names the column holding each row's fleet row count.
    """
    count_agg = F.sum(count_col) if count_col else F.count("*")
    return (
        fleet.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count_agg.alias("vehicle_count"))
    )


def fleet_by_country_model(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count registered vehicles per country and standard model."""
    return count_fleet(
        build_fleet_rows(load_tables(spark, source, *FLEET_TABLES), settings),
        MODEL_KEYS,
    )


def fleet_by_dealer(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count registered vehicles per country, dealer group and dealership.

    The result includes the creation times of each dealer group and dealership.
    """
    return count_fleet(
        build_fleet_rows(load_tables(spark, source, *FLEET_TABLES), settings),
        DEALER_KEYS,
    )


def fleet_rollup(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Roll up the registered fleet by dealership, dealer group and country, with a grand total."""
    rollup_keys = ("country_id", "business_id", "station_id")
    fleet = build_fleet_rows(
        load_tables(spark, source, *FLEET_TABLES), settings
    ).selectExpr("country_id", "group_id AS business_id", "station_id", "vehicle_id")
    subtotals = fleet.rollup(*rollup_keys).agg(
        F.count("*").alias("vehicle_count"),
        F.count_distinct("vehicle_id").alias("distinct_vehicles"),
    )
    # A rollup over empty input has no grand total row, so union in a row of zeros.
    zero_total = spark.sql("SELECT 0L AS vehicle_count, 0L AS distinct_vehicles")
    rollup_level = (
        F.when(F.isnotnull("station_id"), "dealership")
        .when(F.isnotnull("business_id"), "dealer_group")
        .when(F.isnotnull("country_id"), "country")
        .otherwise("total")
    )
    return (
        union_by_name([subtotals, zero_total])
        .groupBy(rollup_level.alias("rollup_level"), *rollup_keys)
        .agg(*(F.sum(name).alias(name) for name in zero_total.columns))
    )


def rentable_fleet(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Compute the share of the registered fleet that is rentable (has a non-deleted rate plan)."""
    tables = load_tables(spark, source, *FLEET_TABLES, "chargevehicle", "charge")
    fleet = build_fleet_rows(tables, settings).dropna(subset=MODEL_KEYS)
    return (
        skew_join(
            fleet,
            dimensions.count_rate_plans_per_vehicle(tables),
            "vehicle_id",
            how="left",
        )
        .groupBy(*MODEL_KEYS)
        .agg(
            F.count("*").alias("vehicle_count"),
            F.count("plan_count").alias("rentable_count"),
        )
        .withColumn("rentable_share", F.try_divide("rentable_count", "vehicle_count"))
    )
