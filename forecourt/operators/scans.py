"""Window functions over groups that may be too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. :class:`OrderedGroups` first
estimates the group sizes from a sample. If all groups are small, it uses that plain window.
Otherwise it splits the large groups into contiguous slices, runs the window per slice, and combines
each row's result with aggregates of the group's other slices. Sampling only determines the slice
boundaries: every row is processed, and the result is the same for any boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forecourt.functions.aggregates import alias_columns, total

# Groups with at most this many rows are never split.
SLICE_ROWS_SETTING = "spark.forecourt.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# The slice size grows with the data to keep the slice count within this limit. This bounds the
# size of the sample, the boundary list and the broadcast summaries.
MAX_SLICES = 16_384
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 25

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True, eq=False)
class WindowMeasure:
    """A window function that can be computed per slice and then combined.

    Attributes:
        value: The input expression, evaluated for each row.
        over: The window function. It is applied to the rows of a slice, and again to the
            summaries of a group's slices.
        summarise: Aggregates a slice's values, given their sort key, into a single value.
        combine: Merges the within-slice result with the cross-slice result.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowMeasure:
    """Sum ``value`` over the group's preceding rows; 0 for the first row."""
    return WindowMeasure(
        value,
        lambda values, window: F.zeroifnull(
            F.sum(values).over(_preceding_rows_window(window))
        ),
        lambda values, _: F.sum(values),
        lambda within_slice, cross_slice: within_slice + F.zeroifnull(cross_slice),
    )


def max_before(value: Column) -> WindowMeasure:
    """Take the maximum non-null ``value`` over the group's preceding rows."""
    return WindowMeasure(
        value,
        lambda values, window: F.max(values).over(_preceding_rows_window(window)),
        lambda values, _: F.max(values),
        F.greatest,
    )


def group_sum(value: Column) -> WindowMeasure:
    """Sum ``value`` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        lambda values, window: F.sum(values).over(window.rowsBetween(*unbounded_frame)),
        lambda values, _: F.sum(values),
        lambda within_slice, cross_slice: F.coalesce(cross_slice, within_slice),
    )


def lag_struct(*columns: str) -> WindowMeasure:
    """Take ``columns`` from the previous row as a struct; null for the first row."""
    return WindowMeasure(
        F.struct(*columns),
        lambda values, window: F.lag(values).over(window),
        F.max_by,
        F.coalesce,
    )


def lead_struct(*columns: str) -> WindowMeasure:
    """Take ``columns`` from the next row as a struct; null for the last row."""
    return WindowMeasure(
        F.struct(*columns),
        lambda values, window: F.lead(values).over(window),
        F.min_by,
        F.coalesce,
    )


@dataclass(frozen=True, eq=False)
class SliceBoundaries:
    """Split points for large groups, stored as literals so that task retries are deterministic.

    Attributes:
        points: A sorted array of (keys, order) structs.
        count: The length of that array.
        is_large: Whether a row belongs to a group that is split.
    """

    points: Column
    count: int
    is_large: Column


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls first).

    Rows that tie on both always share a slice, so aggregate duplicates or add a tie-breaker.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: SliceBoundaries | None = None

    @classmethod
    def sized_for(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Detect the large groups in ``df`` and compute their slice boundaries.

        This reads the key columns once, and also the sort columns if any group is large, so ``df``
        should be cheap to read. The result can be reused for any DataFrame derived from ``df``.
        """
        conf = df.sparkSession.conf
        rows_per_slice = int(conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        sample_rate = _sample_rate(rows_per_slice)
        group_sizes_df = (
            df.sample(sample_rate, seed=0)
            .groupBy(*keys)
            .agg(F.count("*").alias("_size"))
        )
        sample_size, max_group_size = group_sizes_df.agg(
            total("_size"), F.zeroifnull(F.max("_size"))
        ).first()

        target_slices = SLICES_PER_PARTITION * int(
            conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_slice = max(
            rows_per_slice,
            int(sample_size / sample_rate / min(target_slices, MAX_SLICES)),
        )
        if max_group_size / sample_rate <= rows_per_slice:
            return cls(keys, order_by)
        return cls(
            keys,
            order_by,
            _compute_slice_boundaries(df, keys, order_by, rows_per_slice),
        )

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure to ``df``, plus the slice index as ``_slice``.

        Subsequent scans by the same instance reuse ``_slice`` and need no additional shuffle.
        """
        sliced_df = self._with_slices(df)
        if self.cuts is None:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return sliced_df.withColumns(
                {n: m.over(m.value, group_window) for n, m in measures.items()}
            )

        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        within_slice_cols = {
            n: m.over(m.value, slice_window) for n, m in measures.items()
        }
        combined_cols = {
            n: m.combine(F.col(n), F.col(f"_rest.{n}")) for n, m in measures.items()
        }
        cross_slice_df = self._across_slices(
            self._with_slices(df.filter(self.cuts.is_large)), measures
        )
        return (
            sliced_df.withColumns(within_slice_cols)
            .join(
                F.broadcast(cross_slice_df),
                F.struct(*self.keys, "_slice") == F.col("_of"),
                "left",
            )
            .select(*sliced_df.columns, *alias_columns(combined_cols))
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: the count of boundaries at or before each row, found by binary search.

        Rows outside the large groups are assigned slice 0.
        """
        if "_slice" in df.columns:
            return df
        df = df.withColumn("_slice", F.lit(0))
        if self.cuts is not None:
            slice_index = F.col("_slice")
            sort_key = F.struct(*self.keys, *self.order)
            for stride in (
                1 << bit for bit in reversed(range(self.cuts.count.bit_length()))
            ):
                reached_boundary = (
                    F.get(self.cuts.points, slice_index + (stride - 1)) <= sort_key
                )
                increment = F.when(
                    self.cuts.is_large & reached_boundary, stride
                ).otherwise(0)
                df = df.withColumn("_slice", slice_index + increment)
        return df

    def _across_slices(
        self, large_groups_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute cross-slice results for each large group's slices; at most two rows per boundary."""
        sort_key = F.struct(*self.order)
        summaries_df = large_groups_df.groupBy("_slice", *self.keys).agg(
            *alias_columns(
                {n: m.summarise(m.value, sort_key) for n, m in measures.items()}
            )
        )
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        cross_slice_cols = alias_columns(
            {n: m.over(F.col(n), group_window) for n, m in measures.items()}
        )
        return summaries_df.select(
            F.struct(*self.keys, "_slice").alias("_of"),
            F.struct(*cross_slice_cols).alias("_rest"),
        )


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_slice: int
) -> SliceBoundaries | None:
    """Pick evenly spaced boundaries from each group's sample. Small groups yield none."""
    key_hash = F.xxhash64(*keys)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    boundaries_df = (
        df.sample(_sample_rate(rows_per_slice), seed=0)
        .select(*keys, F.struct(*keys, *order_by).alias("_point"), rank.alias("_rank"))
        .filter(F.col("_rank") % min(SAMPLES_PER_SLICE, rows_per_slice) == 0)
    )
    points = F.sort_array(F.collect_set("_point"))
    points_json, num_points, large_key_hashes = boundaries_df.agg(
        F.to_json(points, _JSON_OPTIONS), F.size(points), F.collect_set(key_hash)
    ).first()
    if not num_points:
        return None
    points_literal = F.from_json(
        F.lit(points_json),
        ArrayType(boundaries_df.schema["_point"].dataType),
        _JSON_OPTIONS,
    )
    return SliceBoundaries(
        F.sort_array(points_literal), num_points, key_hash.isin(large_key_hashes)
    )


def _sample_rate(rows_per_slice: int) -> float:
    return min(1.0, SAMPLES_PER_SLICE / rows_per_slice)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
