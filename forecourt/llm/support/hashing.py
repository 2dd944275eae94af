"""Vectorised, non-cryptographic 64-bit hashing of byte strings and sliding windows."""

from __future__ import annotations

import numpy as np

# Odd multipliers with well-distributed bits: the golden ratio and SplitMix64's finaliser constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

CELL_BYTES = 8
_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * n) - 1 for n in range(CELL_BYTES + 1)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    mixed = values.view(np.uint64) ^ (values.view(np.uint64) >> np.uint64(30))
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def combine(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine several columns into one hash per row."""
    combined = mix64(first)
    for column in others:
        combined = mix64(combined + column)
    return combined


def uint64_window_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of every 8-byte window as a little-endian integer."""
    return np.ndarray(max(len(data) - CELL_BYTES + 1, 0), "<u8", data, strides=(1,))


def hash_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the given substrings. Each must be followed by at least seven bytes in ``data``."""
    cells = uint64_window_view(data)
    hashes = combine(
        cells[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, CELL_BYTES)], lengths
    )
    multi_cell_idx = np.flatnonzero(lengths > CELL_BYTES)
    if len(multi_cell_idx):
        tail_counts = (lengths[multi_cell_idx] - 1) // CELL_BYTES
        tail_starts = np.cumsum(tail_counts) - tail_counts
        substring_idx = np.repeat(multi_cell_idx, tail_counts)
        byte_offsets = (
            np.arange(len(substring_idx)) - np.repeat(tail_starts - 1, tail_counts)
        ) * CELL_BYTES
        masks = _LEADING_BYTE_MASKS[
            np.minimum(lengths[substring_idx] - byte_offsets, CELL_BYTES)
        ]
        tail_hashes = combine(
            cells[starts[substring_idx] + byte_offsets] & masks, byte_offsets
        )
        hashes[multi_cell_idx] += np.add.reduceat(tail_hashes, tail_starts)
    return hashes


def rolling_hashes(
    hashes: np.ndarray, width: int, base: np.uint64 = GOLDEN_RATIO_64, step: int = 1
) -> np.ndarray:
    """Compute a polynomial hash of every full window of ``width`` hashes spaced ``step`` apart.

    Windows are built by doubling rather than sliding, which takes O(log width) array passes.
    """
    element_hashes = hashes.view(np.uint64)
    if len(element_hashes) <= (width - 1) * step:
        return hashes[:0]
    window_hashes, current_width = element_hashes, 1
    for bit in bin(width)[3:]:
        shift = current_width * step
        window_hashes = (
            window_hashes[:-shift] * np.uint64(pow(int(base), current_width, 2**64))
            + window_hashes[shift:]
        )
        current_width *= 2
        if bit == "1":
            window_hashes = (
                window_hashes[:-step] * base + element_hashes[current_width * step :]
            )
            current_width += 1
    return window_hashes.view(np.int64)


def byte_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` bytes."""
    if width < CELL_BYTES:
        return rolling_hashes(mix64(data.astype(np.int64) + 1), width)
    cells = mix64(uint64_window_view(data).copy())
    n_cells, remainder = divmod(width, CELL_BYTES)
    window_hashes = rolling_hashes(cells, n_cells, step=CELL_BYTES)
    return (
        mix64(window_hashes[:-remainder]) + cells[width - CELL_BYTES :]
        if remainder
        else window_hashes
    )


def window_hashes_at(
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
    base: np.uint64 = GOLDEN_RATIO_64,
) -> np.ndarray:
    """Compute the same values as :func:`rolling_hashes`, but only for the windows at ``starts``."""
    window_hashes = np.zeros(len(starts), dtype=np.uint64)
    for offset in range(width):
        window_hashes *= base
        window_hashes += hashes.view(np.uint64)[offset:][starts]
    return window_hashes.view(np.int64)
