"""Fleet changes over time, derived from the version history of vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.bitsets import has_bit
from forecourt.operators.scans import OrderedGroups, lag_struct
from forecourt.plans.history import live_periods_bitmask_agg
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, load_table


def weekly_fleet_history(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count each dealer group's distinct vehicles as of the end of every week since go-live.

    The other fleet reports count only currently non-deleted rows, so for past periods they miss
    vehicles that have since been retired or superseded by a new version. This report uses
    point-in-time validity instead.
    """
    weeks = settings.past_weeks
    week_index = F.col("week")
    return (
        load_table(spark, source, "vehicles")
        .dropna(subset=["group_id", "vehicle_id"])
        .groupBy("group_id", "vehicle_id")
        .agg(live_periods_bitmask_agg(weeks).alias("weeks_standing"))
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(len(weeks) - 1))))
        .filter(has_bit(F.col("weeks_standing"), week_index))
        .groupBy("group_id", weeks.day_at(week_index).alias("week_start"))
        .agg(F.count("*").alias("vehicle_count"))
    )


def vehicle_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly vehicle transfers between stations, to explain changes in the dealer report."""
    order_by = ["created_at", "seq"]
    versions = load_table(spark, source, "vehicles").dropna(
        subset=["vehicle_id", "station_id", "created_at"]
    )
    return (
        OrderedGroups.sized_for(versions, ["vehicle_id"], order_by)
        .scan(versions, previous=lag_struct("station_id"))
        .filter("previous.station_id != station_id")
        .groupBy(
            F.trunc("created_at", "month").alias("month_start"),
            F.col("previous.station_id").alias("from_station_id"),
            F.col("station_id").alias("to_station_id"),
        )
        .agg(F.count("*").alias("transfer_count"))
    )
