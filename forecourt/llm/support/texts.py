"""Batches of texts as flat byte arrays, so that a task handles words without Python loops."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.llm.support.arrays import (
    expand_ranges,
    counts_to_offsets,
    counts_to_group_ids,
    run_start_mask,
)
from forecourt.llm.support.hashing import CELL_BYTES, hash_substrings

# Whole texts are worked on in pieces of about this size, which keeps the arrays in the CPU's cache.
CHUNK_BYTES = 1 << 19

# A word with its space. Used only to choose a number of buckets.
TYPICAL_WORD_BYTES = 6

# Which bytes belong to a word, as tables for bytes.translate. All bytes beyond ASCII do.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


class TextBuffer:
    """UTF-8 texts in one buffer, each between line breaks. A null text is empty."""

    def __init__(self, texts: Iterable[bytes | None]) -> None:
        texts = [text or b"" for text in texts]
        self.buffer = b"\n".join([b"", *texts, b"\n" * CELL_BYTES])
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = counts_to_offsets(self.lengths + 1)[:-1] + 1

    def __len__(self) -> int:
        return len(self.lengths)

    def data(self, lower: bool = False) -> np.ndarray:
        """The buffer as an array; ``lower`` folds A to Z and nothing else."""
        return np.frombuffer(self.buffer.lower() if lower else self.buffer, np.uint8)

    def without(
        self, owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[list[bytes]]:
        """The parts of each text outside sorted, disjoint ranges of the buffer."""
        parts: list[list[bytes]] = [[] for _ in range(len(self))]
        resume = self.starts.tolist()
        for owner, start, end in zip(
            owners.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            parts[owner].append(self.buffer[resume[owner] : start])
            resume[owner] = end
        for owner, end in enumerate((self.starts + self.lengths).tolist()):
            parts[owner].append(self.buffer[resume[owner] : end])
        return parts


class Words:
    """The words of all :class:`Texts`, numbered through.

    Attributes:
        inside: Whether each byte of the buffer belongs to a word.
        starts: Each word's first byte in the buffer.
        ends: The byte after each word.
        firsts: The number of each text's first word.
        counts: How many words each text has.
    """

    def __init__(self, texts: TextBuffer, word_bytes: bytes = NON_SPACE) -> None:
        self._texts = texts
        self.inside = np.frombuffer(texts.buffer.translate(word_bytes), bool)
        edges = np.flatnonzero(self.inside[1:] != self.inside[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.firsts = np.searchsorted(self.starts, texts.starts)
        self.counts = np.diff(self.firsts, append=len(self.starts))

    def hashes(self, lower: bool = False) -> np.ndarray:
        return hash_substrings(
            self._texts.data(lower), self.starts, self.ends - self.starts
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every run of ``width`` words inside one text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return counts_to_group_ids(counts), expand_ranges(self.firsts, counts)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[TextBuffer, pa.RecordBatch]]:
    """Batches with a binary column ``text``, cut between rows into pieces of a handy size."""
    for batch in batches:
        for rows in _chunk_slices(batch["text"]):
            yield TextBuffer(batch["text"][rows].to_pylist()), batch[rows]


def apply_to_texts(
    kernel: Callable[..., pa.Array], return_type: str, text: Column, *others: Column
) -> Column:
    """The column that ``kernel(texts, *others)`` computes piece by piece, one value per row."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            kernel(
                TextBuffer(columns[0][rows].to_pylist()),
                *(other[rows] for other in columns[1:]),
            )
            for rows in _chunk_slices(columns[0])
        )

    # Declared so, the function is not copied into a later filter and run a second time.
    function = F.arrow_udf(apply, return_type).asNondeterministic()
    return function(text.cast("binary"), *others)


def _chunk_slices(texts: pa.Array) -> list[slice]:
    before = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(run_start_mask(before // CHUNK_BYTES)).tolist()
    return [slice(start, end) for start, end in pairwise([*cuts, len(texts)])]
