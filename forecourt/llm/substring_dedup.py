"""Remove all occurrences of long duplicated word sequences, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences give every residue. For
any two positions there is thus a shift, less than the period, that moves both onto the cover.
Two equal windows therefore share an *anchor*: a shorter window that starts on the cover in both.
Only anchors are hashed and shuffled for the whole corpus, about one for every four words.
Duplicated anchors are extended to their enclosing windows, which are then compared in full.
Occurrences are never enumerated pairwise, so heavily repeated passages cause no quadratic blowup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.support.arrays import (
    expand_ranges,
    flatten_list_array,
    to_struct_array,
)
from forecourt.llm.support.documents import (
    KEY,
    to_keyed_rows,
    to_keyed_texts,
    take_keys,
    restore_rows,
    count_text_bytes,
)
from forecourt.llm.support.hashing import MIX_MULTIPLIER_1, window_hashes_at, mix64
from forecourt.llm.support.marks import (
    SPANS_SCHEMA,
    find_repeated_spans,
    screening_hashes,
)
from forecourt.llm.support.parcels import Arrays, Exchange
from forecourt.llm.support.texts import (
    TYPICAL_WORD_BYTES,
    TextBuffer,
    Words,
    apply_to_texts,
)
from forecourt.storage.scratch import Workspace

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


def remove_repeated_words(
    docs: DataFrame, window: int = 35, keep_layout: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including the first and those within a single document. Duplicates are detected on
    the original input, before any removal.

    Returns the rows of ``docs`` (``doc_id``, ``text``, ...) with ``n_words``, ``n_removed``,
    ``removed`` (spans, as 0-based word offsets) and ``kept_text``; input columns with these names
    are replaced. If ``keep_layout`` is false, the remaining words are joined by single spaces.

    Null text has no words, and no words are removed from text shorter than the window. Ids may be
    null or non-unique, and identical rows count as duplicates. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = docs.sparkSession
    texts = to_keyed_texts(docs)
    cover = _DifferenceCover.for_window(window)
    with Workspace(spark) as workspace:
        estimated_anchors = count_text_bytes(docs) / TYPICAL_WORD_BYTES * cover.density
        exchange = Exchange.sized_for(spark, estimated_anchors)
        candidate_spans = workspace.store(
            find_repeated_spans(texts, cover.anchors, exchange)
        )
        n_windows = (
            candidate_spans.select(F.inline("spans")).agg(F.sum("length")).first()[0]
            or 0
        )
        candidates, exchange = texts.join(
            candidate_spans, list(KEY)
        ), Exchange.sized_for(spark, n_windows)
        repeated_spans = workspace.keep(
            find_repeated_spans(candidates, cover.extend, exchange)
        )

    dedup_result = apply_to_texts(
        partial(_remove_word_spans, keep_layout=keep_layout),
        "n_words bigint, n_removed bigint, kept binary",
        F.col("row.text"),
        F.col("spans"),
    )
    return restore_rows(
        to_keyed_rows(docs)
        .join(repeated_spans, list(KEY), "left")
        .withColumn("cut", dedup_result),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        removed=F.coalesce("spans", F.array().cast(SPANS_SCHEMA)),
        kept_text=F.col("cut.kept").cast("string"),
    )


@dataclass(frozen=True)
class _DifferenceCover:
    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> _DifferenceCover:
        """Return the sparsest cover whose anchors span at least a third of the window.

        Shorter anchors would produce too many false positives.
        """
        return cls(
            window, max(p for p in DIFFERENCE_COVERS if p == 1 or 3 * p <= 2 * window)
        )

    @property
    def density(self) -> float:
        return len(DIFFERENCE_COVERS[self.period]) / self.period

    def anchors(self, texts: TextBuffer, batch: pa.RecordBatch) -> Iterator[Arrays]:
        """Emit one record per anchor, spanning the start positions of the windows containing it."""
        words = Words(texts)
        width = self.window - self.period + 1
        text_indices, first_words = words.windows(width)
        positions = first_words - words.firsts[text_indices]
        on_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        mask = (
            on_cover[positions % self.period]
            & (words.counts >= self.window)[text_indices]
        )
        text_indices = text_indices[mask]
        first_words = first_words[mask]
        positions = positions[mask]
        min_starts = np.maximum(positions - self.period + 1, 0)
        max_starts = np.minimum(positions, words.counts[text_indices] - self.window)
        yield {
            **screening_hashes(window_hashes_at(words.hashes(), first_words, width)),
            **take_keys(batch, text_indices),
            "start": min_starts,
            "length": max_starts - min_starts + 1,
        }

    def extend(self, texts: TextBuffer, batch: pa.RecordBatch) -> Iterator[Arrays]:
        """Emit one record per full window around a shared anchor, with two independent hashes."""
        words = Words(texts)
        hashes = words.hashes()
        text_indices, starts, lengths = flatten_list_array(
            batch["spans"], "start", "length"
        )
        text_indices = np.repeat(text_indices, lengths)
        positions = expand_ranges(starts, lengths)
        first_words = words.firsts[text_indices] + positions
        yield {
            "route": mix64(
                window_hashes_at(hashes, first_words, self.window, MIX_MULTIPLIER_1)
            ),
            "key": window_hashes_at(hashes, first_words, self.window),
            **take_keys(batch, text_indices),
            "start": positions,
            "length": np.full(len(positions), self.window),
        }


def _remove_word_spans(
    texts: TextBuffer, spans: pa.ListArray, keep_layout: bool
) -> pa.StructArray:
    words = Words(texts)
    text_indices, starts, lengths = flatten_list_array(spans, "start", "length")
    first_words = words.firsts[text_indices] + starts
    parts = texts.without(
        text_indices, words.starts[first_words], words.ends[first_words + lengths - 1]
    )
    kept_texts = [
        b"".join(part) if keep_layout else b" ".join(b"".join(part).split())
        for part in parts
    ]
    return to_struct_array(
        n_words=words.counts,
        n_removed=np.bincount(text_indices, lengths, len(texts)).astype(np.int64),
        kept=pa.array(kept_texts, pa.binary()),
    )
