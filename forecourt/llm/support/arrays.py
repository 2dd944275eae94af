"""Small NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive groups begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """The group of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    heads = np.zeros(len(columns[0]), dtype=bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    heads = run_start_mask(values[order])
    repeated = np.zeros(len(values), dtype=bool)
    repeated[order[~(heads & np.roll(heads, -1))]] = True
    return repeated


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """The number of distinct smaller values, for each value."""
    order = np.argsort(values)
    ranks = np.empty(len(values), dtype=np.int64)
    ranks[order] = np.cumsum(run_start_mask(values[order])) - 1
    return ranks


def composite_sort_key(*columns: np.ndarray) -> np.ndarray:
    """One integer per row that sorts and ties exactly as the rows do, column by column."""
    key = np.zeros(len(columns[0]), dtype=np.int64)
    span = 1
    for column in columns if len(key) else ():
        low = int(column.min())
        width = int(column.max()) - low + 1
        if span * width >= 2**63:
            key, span = dense_ranks(key), len(key)
        if span * width >= 2**63:
            column = dense_ranks(column)
            low = 0
            width = len(key)
        key = key * width + (column - low)
        span = span * width
    return key


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of all ranges, one range after the other."""
    offsets = counts_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_ranges(
    owners: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite each owner's ranges where they touch or overlap; the result is sorted."""
    begins = (owners << 32) + starts
    begins, ends = np.sort(begins), np.sort(begins + lengths)
    opens = begins > np.concatenate([[-1], ends[:-1]])
    begins = begins[opens]
    ends = ends[np.roll(opens, -1)]
    return begins >> 32, begins & 0xFFFFFFFF, ends - begins


def to_list_array(owners: np.ndarray, values: pa.Array, size: int) -> pa.ListArray:
    """``size`` lists of ``values``, whose ``owners`` are sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(size + 1)), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_list_array(lists: pa.ListArray, *fields: str) -> tuple[np.ndarray, ...]:
    """The owner and the given integer fields of every struct in ``lists``; null lists are empty."""
    structs = lists.flatten()
    owners = counts_to_group_ids(pc.list_value_length(lists).fill_null(0).to_numpy())
    return owners, *(structs.field(name).to_numpy().astype(np.int64) for name in fields)
