"""Bitsets of day or week indexes, packed into a few integers.

Set union is a bitwise OR, so Spark can partially aggregate before the shuffle in constant space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block ``b`` holds the indexes starting at ``b * BLOCK_BITS``. The sign bit is unused.
BLOCK_BITS = 63


def range_bits(start: Column, stop: Column, block: Column | int) -> Column:
    """Return one block of the bitset for the half-open range ``[start, stop)``."""

    def mask_from(index: Column) -> Column:
        shift = F.least(
            F.greatest(index - block * BLOCK_BITS, F.lit(0)), F.lit(BLOCK_BITS)
        )
        return F.call_function("shiftleft", F.lit(-1).cast("bigint"), shift.cast("int"))

    return mask_from(start).bitwiseAND(F.bitwise_not(mask_from(stop)))


def has_bit(blocks: Column, index: Column) -> Column:
    """Check whether the bit at the non-negative ``index`` is set in an array of blocks."""
    block = F.get(blocks, F.floor(index / BLOCK_BITS).cast("int"))
    return F.getbit(block, index % BLOCK_BITS) == 1
