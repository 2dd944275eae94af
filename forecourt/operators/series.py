"""Helpers for building weekly and monthly time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.aggregates import alias_columns, sum_columns
from forecourt.functions.periods import Periods
from forecourt.functions.spans import Span


def explode_by_period(
    df: DataFrame, span: Span, periods: Periods
) -> tuple[DataFrame, Span]:
    """Explode each row into one row per period its ``span`` overlaps, adding the period start date.

    Also returns the span clipped to that period. Each input row produces at most ``len(periods)``
    rows, however long its span is.
    """
    full_span = periods.span()
    clipped_span = span.clipped_to(full_span)
    period_indices = F.sequence(
        periods.index_of(clipped_span.start), periods.index_of(clipped_span.end)
    )
    period_index = F.col("_period")
    period_span = periods.span_at(period_index)
    exploded_df = (
        df.filter(span.touches(full_span))
        .withColumn("_period", F.explode(period_indices))
        .filter(span.start <= period_span.end)
        .withColumn(periods.label, periods.day_at(period_index))
    )
    return exploded_df, span.clipped_to(period_span)


def fill_missing_periods(metrics_df: DataFrame, periods: Periods) -> DataFrame:
    """Add a zero-filled row for each missing period. Expects at most one row per period."""
    return (
        periods.frame(metrics_df.sparkSession)
        .join(metrics_df, periods.label, "left")
        .fillna(0)
    )


def compute_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    period_index: Column,
    periods: Periods,
    amount_cols: Sequence[str],
) -> DataFrame:
    """Sum each amount per key for every period, and add its running total as ``<amount>_so_far``.

    ``period_index`` identifies each row's period. Rows before the first period count only towards
    the running totals. Rows after the last are not counted, but their key still appears. Rows are
    pre-aggregated, so the map and the window below hold about one entry per period.
    """
    clamped_index = F.least(F.greatest(period_index, F.lit(-1)), F.lit(len(periods)))
    period_sums_df = df.groupBy(*keys, clamped_index.alias("_slot")).agg(
        *sum_columns(*amount_cols)
    )
    map_entries = F.collect_list(F.struct("_slot", F.struct(*amount_cols)))
    dense_df = (
        period_sums_df.groupBy(*keys)
        .agg(F.map_from_entries(map_entries).alias("_sums"))
        .selectExpr("*", f"explode(sequence(-1, {len(periods) - 1})) AS _slot")
        .selectExpr(
            *keys,
            "_slot",
            *(f"zeroifnull(_sums[_slot].{name}) AS {name}" for name in amount_cols),
        )
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    running_totals = alias_columns(
        {f"{name}_so_far": F.sum(name).over(window) for name in amount_cols}
    )
    return (
        dense_df.select(
            "*", periods.day_at(F.col("_slot")).alias(periods.label), *running_totals
        )
        .filter("_slot >= 0")
        .drop("_slot")
    )
