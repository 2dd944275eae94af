"""Extracts that query the operational databases directly."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.joins import union_by_name
from forecourt.plans import dimensions
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.jdbc import SqlTable, timestamp_literal
from forecourt.sources.tables import Source, load_tables


def extract_booking_times(
    spark: SparkSession, reservations: SqlTable, since: datetime, until: datetime
) -> DataFrame:
    """Return each reservation's earliest ``created_at`` between ``since`` and ``until``, inclusive.

    The aggregation is pushed down to the database, so only one row per reservation is transferred.
    Each connection aggregates a disjoint range of reservation ids, so no reservation is aggregated
    twice. Versions with a null id are grouped into one row.
    """
    key_col = reservations.column("reservation_id")
    created_at_col = reservations.column("created_at")
    time_filter = f"{created_at_col} BETWEEN {timestamp_literal(since)} AND {timestamp_literal(until)}"
    # Filter on the id range first: Derby re-parses the time bounds for every row it checks them on.
    partition_dfs = (
        reservations.database.query(
            spark,
            f"SELECT {key_col}, MIN({created_at_col}) AS booked_at FROM {reservations.relation} "
            f"WHERE ({id_range}) AND {time_filter} GROUP BY {key_col}",
        )
        for id_range in reservations.ranges(spark, "reservation_id")
    )
    return (
        union_by_name(partition_dfs)
        .toDF("reservation_id", "booked_at")
        .select(
            F.col("reservation_id").cast("bigint"),
            F.col("booked_at").cast("timestamp_ntz"),
        )
    )


def assignments_per_station(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count non-deleted assignments and their distinct reservations per reportable pickup station.

    Assignments are stored in the core database and stations in the fleet database, so ``source``
    usually maps each of the two tables to its own connection.
    """
    tables = load_tables(spark, source, "rental_vehicles", "locations")
    return (
        dimensions.get_assignments(tables)
        .groupBy("pickup_station_id")
        .agg(
            F.count("*").alias("assignment_count"),
            F.count_distinct("reservation_id").alias("reservation_count"),
        )
        .join(dimensions.get_pickup_stations(tables, settings), "pickup_station_id")
        .selectExpr(
            "pickup_station_id AS station_id",
            "station_name",
            "assignment_count",
            "reservation_count",
        )
    )
