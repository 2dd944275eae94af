"""Text column profiling: non-null count, distinct count and most frequent value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import quoted

# 2^14 HyperLogLog registers estimate distinct counts with a standard error of 0.8%.
_HLL_BITS = 14
# A frequent-items sketch of this size has a count error below 0.2% of the row count.
_TRACKED_VALUES = 1_000
# Per-task sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 128


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute an exact profile of each column. Nulls are ignored; ties go to the smallest value."""
    frequencies_df = _unpivot_non_null(df).groupBy("column_name", "value").count()
    profile_df = frequencies_df.groupBy("column_name").agg(
        F.sum("count").alias("value_count"),
        F.count("*").alias("unique_count"),
        F.min(F.struct(-F.col("count"), "value"))["value"].alias("top_value"),
        F.max("count").alias("top_count"),
    )
    return _include_all_columns(df, profile_df).fillna(
        0, ["value_count", "unique_count"]
    )


def approx_profile_text_columns(df: DataFrame) -> DataFrame:
    """Approximate the profile with fixed-size sketches, in one scan and without shuffling rows."""
    merge_group = F.spark_partition_id() % _MERGE_GROUPS
    sketches_df = (
        _unpivot_non_null(df)
        .withColumn("merge_group", merge_group)
        .groupBy("column_name", "merge_group")
        .agg(
            F.count("*").alias("value_count"),
            F.hll_sketch_agg(F.xxhash64("value"), _HLL_BITS).alias("distinct_values"),
            F.expr(f"approx_top_k_accumulate(value, {_TRACKED_VALUES})").alias(
                "frequent_values"
            ),
            F.min("value").alias("any_value"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(frequent_values, {_TRACKED_VALUES}), 1)"
    merged_df = sketches_df.groupBy("column_name").agg(
        F.sum("value_count").alias("value_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias(
            "unique_estimate"
        ),
        F.get(F.expr(top_k_sql), 0).alias("top"),
        F.min("any_value").alias("any_value"),
    )
    # The sketch is empty when there are no heavy hitters, so any value can serve as the top value.
    profile_df = merged_df.selectExpr(
        "column_name",
        "value_count",
        "least(unique_estimate, value_count) AS unique_estimate",
        "coalesce(top.item, any_value) AS top_value",
        "coalesce(top.count, 1) AS top_estimate",
    )
    return _include_all_columns(df, profile_df).fillna(
        0, ["value_count", "unique_estimate"]
    )


def compute_stage_counts(df: DataFrame, stage_aggs: Mapping[str, Column]) -> DataFrame:
    """Evaluate each stage's aggregate in a single pass and return one numbered row per stage."""
    stage_structs = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(stage).alias("stage"),
            count.alias("row_count"),
        )
        for step, (stage, count) in enumerate(stage_aggs.items(), start=1)
    ]
    return df.agg(F.array(*stage_structs).alias("steps")).select(F.inline("steps"))


def _unpivot_non_null(df: DataFrame) -> DataFrame:
    """Unpivot to one (``column_name``, ``value``) row per non-null cell."""
    strings_df = df.selectExpr(
        *(f"string({name}) AS {name}" for name in map(quoted, df.columns))
    )
    return strings_df.unpivot([], None, "column_name", "value").filter(
        "value IS NOT NULL"
    )


def _include_all_columns(df: DataFrame, profile_df: DataFrame) -> DataFrame:
    column_names = F.explode(F.lit(df.columns)).alias("column_name")
    columns_df = df.sparkSession.range(1, numPartitions=1).select(column_names)
    return columns_df.join(profile_df, "column_name", "left")
