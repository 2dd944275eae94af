"""Vehicles out on rent per station and day.

Exploding each rental into days and deduplicating them would shuffle one row per vehicle and day.
Instead, days are encoded as bitmaps in 63-day blocks, and a bitwise OR merges duplicates and
overlaps before each shuffle. The bitmaps are only exploded into days for the final aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.bitsets import BLOCK_BITS, range_bits
from forecourt.functions.records import RENTAL_END, RENTAL_START, is_active, rental_span
from forecourt.functions.spans import timestamp_ntz_literal
from forecourt.operators.joins import skew_join
from forecourt.plans import dimensions
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, load_tables


def daily_station_occupancy(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count vehicles on rent, pickups and returns per pickup station and day since go-live."""
    tables = load_tables(spark, source, "reservations", "rental_vehicles")
    weeks = settings.past_weeks
    bitmaps_df = _build_rental_calendars(
        tables["reservations"], weeks.first, 7 * len(weeks)
    )
    assignments_df = dimensions.get_assignments(tables).dropna()
    per_vehicle_df = (
        skew_join(assignments_df, bitmaps_df, "reservation_id")
        .groupBy("pickup_station_id", "vehicle_id", "block")
        .agg(
            *(
                F.bit_or(col_name).alias(col_name)
                for col_name in ("out", "pickups", "returns")
            )
        )
    )
    rental_date = F.date_add(
        timestamp_ntz_literal(weeks.first), F.expr(f"int(block * {BLOCK_BITS} + bit)")
    )
    return (
        per_vehicle_df.selectExpr("*", f"explode(sequence(0, {BLOCK_BITS - 1})) AS bit")
        .filter("getbit(out, bit) = 1")
        .groupBy(
            F.col("pickup_station_id").alias("station_id"),
            rental_date.alias("rental_date"),
        )
        .agg(
            F.expr("count(*) AS vehicles_out"),
            F.expr("sum(getbit(pickups, bit)) AS pickup_count"),
            F.expr("sum(getbit(returns, bit)) AS return_count"),
        )
    )


def _build_rental_calendars(
    reservations_df: DataFrame, start_date: date, num_days: int
) -> DataFrame:
    """Build bitmaps of the rental, pickup and return days for each reservation and block of days."""
    start_offset, end_offset = (
        F.datediff(col_name, timestamp_ntz_literal(start_date))
        for col_name in (RENTAL_START, RENTAL_END)
    )
    clipped_start = F.greatest(start_offset, F.lit(0))
    clipped_end = F.least(end_offset, F.lit(num_days - 1))
    blocks = F.sequence(
        F.floor(clipped_start / BLOCK_BITS), F.floor(clipped_end / BLOCK_BITS)
    )
    block = F.col("block")
    return (
        reservations_df.filter(
            is_active() & rental_span().is_ordered() & (clipped_start <= clipped_end)
        )
        .withColumn("block", F.explode(blocks))
        .groupBy("reservation_id", "block")
        .agg(
            F.bit_or(range_bits(clipped_start, clipped_end + 1, block)).alias("out"),
            F.bit_or(range_bits(start_offset, start_offset + 1, block)).alias(
                "pickups"
            ),
            F.bit_or(range_bits(end_offset, end_offset + 1, block)).alias("returns"),
        )
    )
