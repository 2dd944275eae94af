"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed keys.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and the
    next operator does not rely on the join's output partitioning. An upstream aggregation or join
    on the same key violates the first condition, and a downstream aggregation on that key violates
    the second, leaving a hot key in a single task. Adding a hash of the keys as an extra join key
    gives the join its own partitioning, so both conditions hold.

    Returns the same rows as ``left.join(right, keys, how)``. A small side is still broadcast.
    """
    key_hash = F.xxhash64(*keys)
    hashed_left = left.withColumn("_route", key_hash)
    return hashed_left.join(
        right.withColumn("_route", key_hash), [*keys, "_route"], how
    ).drop("_route")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
