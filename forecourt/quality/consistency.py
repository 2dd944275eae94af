"""Consistency checks across tables and against the location exclusion list."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.aggregates import total
from forecourt.functions.labels import first_matching_label
from forecourt.functions.records import is_not_deleted
from forecourt.functions.text import fold_ascii
from forecourt.operators.joins import union_by_name
from forecourt.plans import dimensions
from forecourt.plans.history import get_current_versions
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, Tables, load_tables

# Maps each parent key to the foreign key columns that reference it. `standard_models` is the
# subset of `vehicle_models` that holds the standard models.
FOREIGN_KEYS = {
    "business.id": (
        "reservations.group_id",
        "vehicles.group_id",
        "locations.business_id",
    ),
    "reservations.reservation_id": (
        "rental_vehicles.reservation_id",
        "payment.reservation_id",
        "reservation_short.reservation_id",
    ),
    "vehicles.vehicle_id": ("rental_vehicles.vehicle_id", "chargevehicle.vehicle_id"),
    "locations.id": ("rental_vehicles.pickup_station_id", "vehicles.station_id"),
    "vehicle_models.vehicle_model_id": ("vehicles.model_id",),
    "charge.id": ("chargevehicle.charge_id",),
    "country.id": ("business.country_id",),
    "standard_models.standard_model_id": ("vehicle_models.standard_model_id",),
}


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the total, null and orphaned rows for each foreign key.

    Parent and foreign key values are counted in one aggregation instead of being joined, so every
    table is scanned once and a hot key is reduced to one row after the first stage.
    """
    # A column's role is 0 for the parent key, otherwise its 1-based index among the foreign keys.
    column_roles = {
        column: (key, role)
        for key, (parent_key, child_columns) in enumerate(FOREIGN_KEYS.items())
        for role, column in enumerate((parent_key, *child_columns))
    }
    table_names = {column.partition(".")[0] for column in column_roles} - {
        "standard_models"
    }
    tables = dict(load_tables(spark, source, *sorted(table_names)))
    tables["standard_models"] = dimensions.get_standard_models(tables)

    role_count = max(role for _, role in column_roles.values()) + 1
    counts_by_role = F.array(
        *(F.count_if(F.col("role") == role) for role in range(role_count))
    )
    is_orphan = F.expr("value IS NOT NULL AND uses[0] = 0")
    counts = (
        _unpivot_key_columns(tables, column_roles)
        .groupBy("key", "value")
        .agg(counts_by_role.alias("uses"))
        .selectExpr("*", "posexplode(uses) AS (role, rows)")
        .filter("role > 0 AND rows > 0")
        .groupBy("key", "role")
        .agg(
            total("rows").alias("row_count"),
            total("rows", where=F.isnull("value")).alias("null_count"),
            total("rows", where=is_orphan).alias("orphan_count"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )
    values_sql = ", ".join(
        f"('{name}', {key}, {role})"
        for name, (key, role) in column_roles.items()
        if role
    )
    foreign_keys = spark.sql(
        f"VALUES {values_sql} AS pointers(source_column, key, role)"
    )
    return (
        foreign_keys.join(counts, ["key", "role"], "left").drop("key", "role").fillna(0)
    )


def status_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find reservations missing from the core or fleet database, or with mismatched statuses."""
    tables = load_tables(spark, source, "reservations", "reservation_short")
    core = get_current_versions(tables["reservations"], "reservation_status")
    fleet = tables["reservation_short"].filter(
        is_not_deleted() & F.isnotnull("reservation_id")
    )
    statuses = union_by_name(
        [
            core.selectExpr(
                "reservation_id", "reservation_status AS status", "true AS in_core"
            ),
            fleet.selectExpr(
                "reservation_id", "reservation_status AS status", "false AS in_core"
            ),
        ]
    )
    comparison = (
        statuses.groupBy("reservation_id", "status")
        .agg(
            F.expr("bool_or(in_core) AS in_core"),
            F.expr("count_if(NOT in_core) AS fleet_rows"),
        )
        .groupBy("reservation_id")
        .agg(
            F.expr("bool_or(in_core) AS in_core"),
            F.expr("bool_or(in_core AND fleet_rows > 0) AS agreed"),
            F.expr("min(IF(in_core, status, NULL)) AS core_status"),
            F.expr("min(IF(fleet_rows > 0, status, NULL)) AS fleet_status"),
            F.expr("sum(fleet_rows) AS fleet_rows"),
        )
    )
    finding = first_matching_label(
        missing_in_fleet=F.col("fleet_rows") == 0,
        missing_in_core=~F.col("in_core"),
        status_differs=~F.col("agreed"),
    )
    return comparison.filter("NOT agreed").select(
        "reservation_id",
        finding.alias("finding"),
        "core_status",
        "fleet_status",
        "fleet_rows",
    )


def excluded_location_leaks(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Find internal locations that the exclusion list misses due to case or whitespace.

    Each location is returned with its assignment and vehicle row counts.
    """
    tables = load_tables(spark, source, "locations", "rental_vehicles", "vehicles")
    normalised_name = fold_ascii("name")
    name_matches = (
        F.when(normalised_name == fold_ascii(F.lit(name)), name)
        for name in settings.excluded_locations
    )
    locations = dimensions.get_reportable_locations(tables, settings).select(
        F.col("id").alias("station_id"),
        F.col("name").alias("station_name"),
        F.coalesce(*name_matches, F.lit(None).cast("string")).alias("excluded_name"),
    )
    station_id = F.col("pickup_station_id").alias("station_id")
    assignments_by_station = dimensions.get_assignments(tables).groupBy(station_id)
    vehicles_by_station = (
        tables["vehicles"].filter(is_not_deleted()).groupBy("station_id")
    )
    return (
        locations.filter("excluded_name IS NOT NULL")
        .join(
            assignments_by_station.agg(F.count("*").alias("assignment_count")),
            "station_id",
            "left",
        )
        .join(
            vehicles_by_station.agg(F.count("*").alias("vehicle_count")),
            "station_id",
            "left",
        )
        .fillna(0)
    )


def _unpivot_key_columns(
    tables: Tables, column_roles: dict[str, tuple[int, int]]
) -> DataFrame:
    """Unpivot the audited columns into one (``key``, ``role``, ``value``) row per cell."""
    structs_by_table = defaultdict(list)
    for name, (key, role) in column_roles.items():
        table, _, column = name.partition(".")
        structs_by_table[table].append(
            f"struct({key} AS key, {role} AS role, {column} AS value)"
        )
    return union_by_name(
        tables[table].selectExpr(f"inline(array({', '.join(structs)}))")
        for table, structs in structs_by_table.items()
    )
