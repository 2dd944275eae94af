"""Vehicle usage reports: utilisation, idle gaps, double bookings and sharing pools.

A *rental* here is a vehicle assigned to an active reservation version with a positive duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.records import (
    RENTAL_END,
    RENTAL_START,
    is_active,
    is_not_deleted,
    rental_span,
)
from forecourt.functions.spans import MICROS_PER_SECOND, Span, integer_divide
from forecourt.operators import intervals
from forecourt.operators.as_of import as_of_join
from forecourt.operators.components import connected_components
from forecourt.operators.dedup import keep_first
from forecourt.operators.joins import skew_join
from forecourt.operators.salting import salted_join
from forecourt.plans import dimensions
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, Tables, load_table, load_tables
from forecourt.storage.scratch import materialise

RENTAL_TABLES = ("reservations", "rental_vehicles")


def build_rentals(tables: Tables, during: Span | None = None) -> DataFrame:
    """Return rentals as (``reservation_id``, ``start``, ``end``, ``vehicle_id``).

    Overlapping versions of a reservation are merged before the join to its vehicle assignments.
    This covers the same time and avoids join fan-out for reservations with many versions.
    """
    rental = rental_span()
    active_versions = tables["reservations"].filter(is_active() & rental.has_length())
    if during is not None:
        active_versions = active_versions.filter(rental.touches(during))
    spans = active_versions.filter("reservation_id IS NOT NULL").selectExpr(
        "reservation_id", f"{RENTAL_START} AS start", f"{RENTAL_END} AS end"
    )
    vehicles = (
        dimensions.get_assignments(tables)
        .select("reservation_id", "vehicle_id")
        .dropna()
    )
    return skew_join(
        intervals.merge_intervals(spans, ["reservation_id"]),
        vehicles.distinct(),
        "reservation_id",
    )


def vehicle_monthly_utilisation(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Compute each vehicle's monthly utilisation, counting overlapping rental time only once."""
    tables = load_tables(spark, source, *RENTAL_TABLES, "vehicles")
    month = settings.month.span()
    available_span = Span(F.greatest("registered_at", month.start), month.end)
    fleet = (
        tables["vehicles"]
        .filter("vehicle_id IS NOT NULL")
        .groupBy("vehicle_id")
        .agg(
            F.min("created_at").alias("registered_at"),
            F.bool_or(is_not_deleted()).alias("is_live"),
        )
        .filter(F.col("is_live") & (F.col("registered_at") <= month.end))
    )
    disjoint_intervals = intervals.to_disjoint_intervals(
        materialise(build_rentals(tables, during=month)), ["vehicle_id"]
    )
    interval = Span.of("start", "end")
    occupied_time = (
        skew_join(disjoint_intervals, fleet, "vehicle_id")
        .filter(interval.touches(available_span))
        .groupBy("vehicle_id")
        .agg(F.sum(interval.clipped_to(available_span).microseconds()).alias("micros"))
    )
    durations = fleet.join(occupied_time, "vehicle_id", "left").select(
        "vehicle_id",
        available_span.whole_seconds().alias("available_seconds"),
        integer_divide(F.zeroifnull("micros"), MICROS_PER_SECOND).alias(
            "occupied_seconds"
        ),
    )
    return durations.withColumn(
        "utilisation", F.try_divide("occupied_seconds", "available_seconds")
    )


def vehicle_idle_gaps(
    spark: SparkSession, source: Source, min_days: int = 7
) -> DataFrame:
    """Find idle gaps of at least ``min_days`` days between a vehicle's consecutive rentals."""
    rentals = materialise(build_rentals(load_tables(spark, source, *RENTAL_TABLES)))
    return (
        intervals.find_gaps(rentals, ["vehicle_id"])
        .toDF("vehicle_id", "idle_from", "idle_to")
        .withColumn("idle_days", Span.of("idle_from", "idle_to").whole_days())
        .filter(F.col("idle_days") >= min_days)
    )


def double_booked_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Find reservation pairs that overlap on the same vehicle, with the overlap's start and end."""
    rentals = materialise(build_rentals(load_tables(spark, source, *RENTAL_TABLES)))
    return (
        intervals.find_overlapping_pairs(rentals, ["vehicle_id"], "reservation_id")
        .groupBy(
            "vehicle_id",
            F.least("earlier", "later").alias("first_reservation_id"),
            F.greatest("earlier", "later").alias("second_reservation_id"),
        )
        .agg(F.min("start").alias("overlap_start"), F.max("end").alias("overlap_end"))
    )


def booking_conflict_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group double-booked reservations into connected components to be resolved together."""
    rentals = materialise(build_rentals(load_tables(spark, source, *RENTAL_TABLES)))
    edges = intervals.build_overlap_edges(rentals, ["vehicle_id"], "reservation_id")
    return connected_components(edges).toDF(
        "reservation_id", "cluster_id", "cluster_size"
    )


def station_sharing_pools(spark: SparkSession, source: Source) -> DataFrame:
    """Group dealerships into pools that share vehicles, directly or transitively."""
    tables = load_tables(spark, source, "rental_vehicles", "locations")
    stations = tables["locations"].selectExpr("id AS station_id")
    pickups = (
        dimensions.get_assignments(tables)
        .filter("vehicle_id IS NOT NULL")
        .selectExpr("vehicle_id", "pickup_station_id AS station_id")
    )
    vehicle_stations = materialise(
        skew_join(pickups, stations, "station_id", how="left_semi").distinct()
    )
    # Linking a vehicle's stations to one anchor station gives the same components as all pairs.
    anchors = vehicle_stations.groupBy("vehicle_id").agg(
        F.min("station_id").alias("anchor")
    )
    edges = (
        vehicle_stations.join(anchors, "vehicle_id")
        .select("station_id", "anchor")
        .distinct()
    )
    components = connected_components(edges).selectExpr(
        "node AS station_id", "component"
    )
    vehicles_per_anchor = anchors.groupBy(F.col("anchor").alias("station_id")).count()
    members = (
        stations.join(components, "station_id", "left")
        .join(vehicles_per_anchor, "station_id", "left")
        .selectExpr("station_id", "coalesce(component, station_id) AS pool_id", "count")
    )
    pools = members.groupBy("pool_id").agg(
        F.count("*").alias("pool_size"),
        F.zeroifnull(F.sum("count")).alias("pool_vehicles"),
    )
    return members.join(pools, "pool_id").select("station_id", *pools.columns)


def peak_concurrent_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each dealer group's peak concurrent reservation count and when it first occurred."""
    spans = (
        load_table(spark, source, "reservations")
        .filter(is_active() & rental_span().has_length())
        .select("group_id", "reservation_id", RENTAL_START, RENTAL_END)
        .toDF("group_id", "reservation_id", "start", "end")
        .dropna()
    )
    disjoint_intervals = intervals.to_disjoint_intervals(
        spans, ["group_id", "reservation_id"]
    )
    concurrency = intervals.compute_concurrency(disjoint_intervals, ["group_id"])
    peaks = keep_first(concurrency, ["group_id"], [-F.col("running"), "at"])
    return peaks.selectExpr("group_id", "running AS peak_count", "at AS peak_at")


def vehicle_state_at_pickup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the model and home station of each rental's vehicle as of pickup time."""
    tables = load_tables(spark, source, *RENTAL_TABLES, "vehicles")
    active_versions = (
        tables["reservations"]
        .filter(is_active())
        .select("id", "reservation_id", RENTAL_START)
    )
    assignments = tables["rental_vehicles"].filter(is_not_deleted())
    pickups = salted_join([active_versions, assignments], "reservation_id").selectExpr(
        "id", "seq AS assignment_seq", "vehicle_id", RENTAL_START
    )
    vehicle_versions = tables["vehicles"].drop("group_id", "deleted_at")
    joined = as_of_join(
        materialise(pickups),
        vehicle_versions,
        "vehicle_id",
        RENTAL_START,
        "created_at",
        tie_breaker="seq",
    )
    return joined.selectExpr(
        "id",
        "assignment_seq",
        "vehicle_id",
        "version.seq AS vehicle_seq",
        "version.model_id",
        "version.station_id",
    )
