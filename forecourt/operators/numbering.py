"""Consecutive global row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.storage.scratch import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "row_no"
) -> DataFrame:
    """Sort ``df`` by ``order_by`` and prepend a 1-based row number column.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes
    of the preceding partitions. Only those sizes are collected to the driver. The sorted rows are
    checkpointed because the range boundaries are sampled and would change on recomputation.
    """
    # Break ties by input partition ID to spread many equal rows over several range partitions.
    # Unlike a random salt, this is deterministic across task retries.
    sorted_df = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .select(*df.columns, F.monotonically_increasing_id().alias("_place"))
    )
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    row_number = partition_offset + F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.select(row_number.alias(output_col), *df.columns)
