"""Approximate metrics computed from mergeable sketches whose size does not grow with the data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.periods import Months
from forecourt.functions.records import RENTAL_START, is_active, rental_span
from forecourt.functions.spans import timestamp_ntz_literal
from forecourt.plans import dimensions
from forecourt.sources.tables import Source, Tables, load_table, load_tables
from forecourt.storage.files import Path, join_path
from forecourt.storage.scratch import new_scratch_folder
from forecourt.storage.versions import VersionedFolder

# 2^13 registers: at most 4 KB per sketch, with a standard error of 1.2%.
_HLL_BITS = 13
# The rank error of an approximate quantile is at most 1 / 2,000 of the group's row count.
_QUANTILE_ACCURACY = 2_000
_PERCENTILES = (50, 90, 99)


def build_monthly_vehicle_sketches(tables: Tables) -> DataFrame:
    """Build an assignment count and an HLL sketch of vehicles per dealer group and pickup month."""
    reservation_months = (
        tables["reservations"]
        .filter(is_active() & F.isnotnull("group_id") & F.isnotnull(RENTAL_START))
        .groupBy(
            "reservation_id",
            "group_id",
            F.trunc(RENTAL_START, "month").alias("month_start"),
        )
        .agg(F.count("*").alias("versions"))
    )
    reservation_sketches = (
        dimensions.get_assignments(tables)
        .filter("vehicle_id IS NOT NULL")
        .groupBy("reservation_id")
        .agg(
            F.count("*").alias("assignments"),
            F.hll_sketch_agg("vehicle_id", _HLL_BITS).alias("vehicles"),
        )
    )
    return (
        reservation_months.join(reservation_sketches, "reservation_id")
        .groupBy("group_id", "month_start")
        .agg(
            F.expr("sum(versions * assignments) AS assignment_count"),
            F.hll_union_agg("vehicles").alias("vehicles"),
        )
    )


def estimate_vehicles_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct vehicle counts from the stored sketches alone.

    Each window partition holds only one row per month.
    """
    cumulative_sketch = F.hll_union_agg("vehicles").over(
        Window.partitionBy("group_id").orderBy("month_start")
    )
    return sketches.select(
        "group_id",
        "month_start",
        "assignment_count",
        F.hll_sketch_estimate("vehicles").alias("month_vehicles"),
        F.hll_sketch_estimate(cumulative_sketch).alias("cumulative_vehicles"),
    )


def approx_vehicles_rented(
    spark: SparkSession,
    source: Source,
    output: Path | None = None,
    since: date | None = None,
) -> DataFrame:
    """Estimate the distinct vehicles rented out by each dealer group, monthly and cumulatively.

    The sketches are published as ``vehicle_sketches``. For an incremental run, pass ``since`` to
    recompute from that date's month onward and reuse the stored sketches for earlier months.
    """
    tables = load_tables(spark, source, "reservations", "rental_vehicles")
    folder = VersionedFolder(
        spark, join_path(output or new_scratch_folder(spark), "vehicle_sketches")
    )
    if since and folder.is_published():
        cutoff = Months.opening_day(since)
        recent = tables["reservations"].filter(
            F.col(RENTAL_START) >= timestamp_ntz_literal(cutoff)
        )
        recomputed = build_monthly_vehicle_sketches({**tables, "reservations": recent})
        sketches = (
            folder.read().filter(F.col("month_start") < cutoff).unionByName(recomputed)
        )
    else:
        sketches = build_monthly_vehicle_sketches(tables)
    return estimate_vehicles_from_sketches(folder.publish(sketches))


def approx_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate rental duration percentiles per dealer group, for validating band boundaries."""
    rental = rental_span()
    probabilities = [percent / 100 for percent in _PERCENTILES]
    quantiles = (
        load_table(spark, source, "reservations")
        .filter(is_active() & F.isnotnull("group_id") & rental.is_ordered())
        .groupBy("group_id")
        .agg(
            F.count("*").alias("rental_count"),
            F.percentile_approx(
                rental.whole_seconds(), probabilities, _QUANTILE_ACCURACY
            ).alias("cuts"),
        )
    )
    quantile_exprs = (
        f"cuts[{i}] AS p{percent}_seconds" for i, percent in enumerate(_PERCENTILES)
    )
    return quantiles.selectExpr("group_id", "rental_count", *quantile_exprs)
