"""Deduplication operators that keep one row per key.

These use aggregates rather than window functions: each task reduces a key to one row before the
shuffle, so even a hot key with billions of rows causes no skew. Null keys compare as equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def nulls_last_key(column: str) -> Column:
    """Return a sort key that orders nulls after all other values instead of before them."""
    return F.struct(F.isnull(column), column)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Order, *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with ``extra_aggs`` added as columns."""
    return _select_row_per_key(F.min_by, df, keys, order_by, extra_aggs)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Order, *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, with ``extra_aggs`` added as columns."""
    return _select_row_per_key(F.max_by, df, keys, order_by, extra_aggs)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, no matter how late the duplicates arrive.

    A streaming ``distinct`` does no partial aggregation before its shuffle, so all duplicates of a
    row would go to one task. Each Arrow batch is therefore deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).distinct()


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduped = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_kept"), *extra_aggs
    )
    # An aggregate with the same name as an input column replaces that column.
    output_cols = dict.fromkeys([*df.columns, *deduped.columns[len(keys) + 1 :]])
    return deduped.select(
        *(name if name in deduped.columns else f"_kept.{name}" for name in output_cols)
    )
