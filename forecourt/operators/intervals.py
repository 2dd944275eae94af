"""Sweep-line operations on time intervals: merging, gaps, overlaps and concurrency.

Every function takes a DataFrame with key columns, ``start`` and ``end``. Intervals are half-open,
``[start, end)``, and must have ``start < end``. No function compares all pairs of intervals within
a key. Skewed keys are split by :class:`~forecourt.operators.scans.OrderedGroups`, which reads its
input more than once, so materialise the input if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import skew_join
from forecourt.operators.scans import OrderedGroups, max_before, sum_before
from forecourt.storage.scratch import materialise

# Intervals per block in the overlap self-join. This keeps each interval's array of block numbers
# well below Spark's size limit while producing few non-overlapping candidate pairs.
_PAIR_BLOCK_SIZE = 16


def to_disjoint_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each key's intervals so that they are disjoint but still cover the same time."""
    return (
        _with_previous_max_end(intervals, keys)
        .withColumn("start", F.greatest("start", "reach"))
        .filter("start < end")
        .select(*keys, "start", "end")
    )


def find_gaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximal uncovered ranges between each key's intervals."""
    return (
        _with_previous_max_end(intervals, keys)
        .filter("reach < start")
        .select(*keys, F.col("reach").alias("start"), F.col("start").alias("end"))
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent intervals within each key."""
    groups = OrderedGroups.sized_for(intervals, keys, ["start"])
    is_new_run = F.expr("CAST(reach IS NULL OR reach < start AS INT)")
    scanned_df = groups.scan(
        _with_previous_max_end(intervals, keys, groups), opened=sum_before(is_new_run)
    )
    return (
        scanned_df.groupBy(*keys, (F.col("opened") + is_new_run).alias("_run"))
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("_run")
    )


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return each overlapping pair within a key once, with the overlap's ``start`` and ``end``.

    ``id_col`` distinguishes intervals with the same key and start, and is returned as ``earlier``
    and ``later``. When a key's intervals are numbered by start, the later intervals that overlap
    a given one form a contiguous range, from the next number to the last start before its end.
    The cost is therefore proportional to the number of overlaps, however large the key is.
    """
    # End events sort before start events at the same time, so adjacent intervals do not overlap.
    events = F.expr(
        "inline(array(struct(start AS at, 1 AS opens), struct(end AS at, 0 AS opens)))"
    )
    events_df = intervals.select(*keys, id_col, "start", "end", events)
    groups = OrderedGroups.sized_for(events_df, keys, ["at", "opens", id_col])
    numbered_df = (
        groups.scan(events_df, started=sum_before(F.col("opens")))
        .groupBy(*keys, id_col, "start", "end")
        .agg(
            F.min("started").alias("number"),
            (F.max("started") - 1).alias("last_partner"),
        )
    )
    numbered_df = materialise(numbered_df)

    blocks_sql = f"sequence((number + 1) DIV {_PAIR_BLOCK_SIZE}, last_partner DIV {_PAIR_BLOCK_SIZE})"
    earlier_df = numbered_df.filter("last_partner > number").selectExpr(
        *keys, "struct(*) AS a", f"explode({blocks_sql}) AS block"
    )
    later_df = numbered_df.selectExpr(
        *keys, "struct(*) AS b", f"number DIV {_PAIR_BLOCK_SIZE} AS block"
    )
    # Force a sort-merge join: a broadcast join would generate all of a hot key's pairs in the few
    # tasks that hold its intervals.
    return (
        skew_join(earlier_df, later_df.hint("merge"), *keys, "block")
        .filter("b.number > a.number AND b.number <= a.last_partner")
        .selectExpr(
            *keys,
            f"a.{id_col} AS earlier",
            f"b.{id_col} AS later",
            "b.start AS start",
            "least(a.end, b.end) AS end",
        )
    )


def build_overlap_edges(
    intervals: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Build (``earlier``, ``later``) edges that connect the IDs whose intervals overlap.

    Each interval is linked only to the preceding interval with the latest end. This gives at most
    one edge per interval, but the same connected components as the full set of overlapping pairs.
    """
    groups = OrderedGroups.sized_for(intervals, keys, ["start", id_col])
    return (
        groups.scan(intervals, longest=max_before(F.struct("end", id_col)))
        .filter(f"start < longest.end AND {id_col} != longest.{id_col}")
        .selectExpr(f"longest.{id_col} AS earlier", f"{id_col} AS later")
    )


def compute_concurrency(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's active interval count (``running``) at every time (``at``) it changes."""
    events = F.expr(
        "inline(array(struct(start AS at, 1 AS step), struct(end AS at, -1 AS step)))"
    )
    deltas_df = materialise(
        intervals.select(*keys, events)
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    scanned_df = OrderedGroups.sized_for(deltas_df, keys, ["at"]).scan(
        deltas_df, was=sum_before(F.col("step"))
    )
    return scanned_df.selectExpr(*keys, "at", "was + step AS running")


def _with_previous_max_end(
    intervals: DataFrame, keys: Sequence[str], groups: OrderedGroups | None = None
) -> DataFrame:
    """Keep the longest interval per key and start, adding the max preceding end as ``reach``."""
    groups = groups or OrderedGroups.sized_for(intervals, keys, ["start"])
    if groups.cuts is None:
        # No key is skewed, so the aggregation and the window can share one shuffle.
        intervals = intervals.repartition(*keys)
    longest_df = intervals.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    return groups.scan(longest_df, reach=max_before(F.col("end")))
