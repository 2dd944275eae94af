"""Salted joins that split hot keys based on their output size.

Adaptive query execution splits partitions by input size. A key with 30,000 rows on each side is
far below the skew threshold, yet produces a billion rows in one task. This module gives each such
key a two-dimensional salt grid: left rows are distributed over the grid's rows and replicated
across its columns, and right rows the reverse, so every pair is joined exactly once. The result
matches a plain join for any grid dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import skew_join, union_by_name
from forecourt.storage.scratch import materialise

# Keys that produce at most this many output rows are never salted.
TASK_ROWS_SETTING = "spark.forecourt.joinRowsPerTask"
DEFAULT_TASK_ROWS = 1_000_000

# Maximum number of keys to count exactly. Any other key produces less than 0.1% of the output.
MAX_SKEW_CANDIDATES = 1_000

# Expected number of sampled rows for a key at the skew threshold.
_SAMPLES_PER_CANDIDATE = 20

_SALT_COLUMNS = ("_row", "_column")

SaltGrids = Mapping[int, tuple[int, int]]


def salted_join(
    dfs: Sequence[DataFrame],
    key: str,
    how: str = "inner",
    like: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join ``dfs`` in order on a single integer key, using ``inner`` or ``left`` joins.

    Hot keys are salted so that none produces much more than one task's share of the output. They
    are detected by sampling the inputs; if those are expensive to compute, pass cheaper DataFrames
    with a similar key distribution as ``like``. Without hot keys, inner joins shuffle each input
    once and never shuffle intermediate results.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Cannot split a {how} join")
    joined_df, *right_dfs = dfs
    conf = joined_df.sparkSession.conf
    rows_per_task = int(conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    max_tasks = 8 * int(conf.get("spark.sql.shuffle.partitions"))
    candidate_keys = _find_skew_candidates(like or dfs, len(dfs), key, rows_per_task)

    left_counts = _count_rows_by_key(joined_df, key, candidate_keys)
    for right_df in right_dfs:
        right_counts = _count_rows_by_key(right_df, key, candidate_keys)
        grids = {}
        for key_value, left_count in left_counts.items():
            right_count = right_counts.get(key_value, 1)
            left_counts[key_value] = left_count * right_count
            if (
                num_tasks := min(
                    math.ceil(left_count * right_count / rows_per_task), max_tasks
                )
            ) > 1:
                grid_rows = min(
                    max(round(math.sqrt(num_tasks * left_count / right_count)), 1),
                    num_tasks,
                )
                grids[key_value] = grid_rows, math.ceil(num_tasks / grid_rows)
        joined_df = _join_with_salt_grids(joined_df, right_df, key, how, grids)
    return joined_df


def _find_skew_candidates(
    dfs: Sequence[DataFrame], num_inputs: int, key: str, rows_per_task: int
) -> list[int]:
    """Return keys whose join output, overestimated from a sample, exceeds ``rows_per_task``."""
    min_input_rows = num_inputs * rows_per_task ** (1 / num_inputs)
    sample_rate = min(1.0, _SAMPLES_PER_CANDIDATE / min_input_rows)
    keys_df = union_by_name(
        df.select(key, F.lit(side).alias("side")) for side, df in enumerate(dfs)
    )
    smoothed_counts = (
        F.count_if(F.col("side") == side) + 1.0 for side in range(len(dfs))
    )
    estimates_df = (
        keys_df.sample(sample_rate, seed=0)
        .dropna()
        .groupBy(key)
        .agg((math.prod(smoothed_counts) / sample_rate**num_inputs).alias("rows"))
        .filter(F.col("rows") > rows_per_task)
    )
    return [
        key_value
        for key_value, _ in estimates_df.orderBy(F.desc("rows")).take(
            MAX_SKEW_CANDIDATES
        )
    ]


def _count_rows_by_key(
    df: DataFrame, key: str, key_values: list[int]
) -> dict[int, int]:
    if not key_values:
        return {}
    return dict(df.filter(F.col(key).isin(key_values)).groupBy(key).count().collect())


def _join_with_salt_grids(
    left: DataFrame, right: DataFrame, key: str, how: str, grids: SaltGrids
) -> DataFrame:
    if not grids:
        # A left join keeps rows with a null key, which can also cause skew.
        return (
            skew_join(left, right, key, how=how)
            if how == "left"
            else left.join(right, key)
        )

    is_hot = F.col(key).isin(list(grids)).eqNullSafe(True)
    salted_keys = [key, *_SALT_COLUMNS]
    num_tasks = sum(map(math.prod, grids.values()))
    # Fix the partition count and force a sort-merge join: the input is small, so Spark would
    # otherwise coalesce or broadcast it and run the join in only a few tasks.
    hot_left, hot_right = (
        _add_salt_columns(df.filter(is_hot), key, grids, axis).repartition(
            num_tasks, *salted_keys
        )
        for axis, df in enumerate((left, right))
    )
    result_dfs = [
        _join_with_salt_grids(
            left.filter(~is_hot), right.filter(~is_hot), key, how, {}
        ),
        hot_left.join(hot_right.hint("merge"), salted_keys).drop(*_SALT_COLUMNS),
    ]
    if how == "left":
        right_keys_df = right.filter(is_hot).select(key).distinct()
        result_dfs.append(
            left.filter(is_hot).join(F.broadcast(right_keys_df), key, "left_anti")
        )
    return union_by_name(result_dfs)


def _add_salt_columns(
    df: DataFrame, key: str, grids: SaltGrids, axis: int
) -> DataFrame:
    """Salt rows along one axis of their key's grid and replicate them along the other."""
    map_entries = (
        f"{key_value}L, array({height}, {width})"
        for key_value, (height, width) in grids.items()
    )
    grid_shape = F.expr(f"map({', '.join(map_entries)})")[F.col(key)]
    # Duplicate rows differ only by position, which is non-deterministic, so materialise the salt.
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), grid_shape[axis]).cast(
        "int"
    )
    salted_df = materialise(df.withColumn(_SALT_COLUMNS[axis], salt))
    return salted_df.withColumn(
        _SALT_COLUMNS[1 - axis],
        F.explode(F.sequence(F.lit(0), grid_shape[1 - axis] - 1)),
    )
