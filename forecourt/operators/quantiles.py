"""Exact medians and percentiles for groups of any size.

Spark's ``percentile`` and ``median`` hold a group's distinct values in the memory of one task.
This module counts each value first and derives ranks from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.spans import integer_divide
from forecourt.operators.scans import OrderedGroups, group_sum, sum_before
from forecourt.storage.scratch import materialise


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, for :func:`percentile` and :func:`median`.

    ``frequency`` is the number of rows with that value; nulls have frequency 0 and are not ranked.
    ``extra_aggs`` are computed per distinct value in the same aggregation.
    """
    counts_df = materialise(
        df.groupBy(*keys, value_col).agg(
            F.count(value_col).alias("frequency"), *extra_aggs
        )
    )
    frequency = F.col("frequency")
    return OrderedGroups.sized_for(counts_df, keys, [value_col]).scan(
        counts_df, _below=sum_before(frequency), _size=group_sum(frequency)
    )


def percentile(value_col: str, quantile: Fraction) -> Column:
    """Return the nearest-rank percentile: the value at 1-based rank ``ceil(quantile * n)``."""
    rank_numerator = F.col("_size") * quantile.numerator + (quantile.denominator - 1)
    return _value_at_rank(
        value_col, integer_divide(rank_numerator, quantile.denominator)
    )


def median(value_col: str) -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper_median = _value_at_rank(value_col, integer_divide(F.col("_size"), 2) + 1)
    return (percentile(value_col, Fraction(1, 2)) + upper_median) / 2


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.max(F.when(F.col("_below") < rank, F.col(value_col)))
