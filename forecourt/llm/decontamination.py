"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Benchmark items and documents are normalized the same way: A to Z are lowercased, and each run of
ASCII punctuation and whitespace collapses to one space. The automaton holds every word n-gram of
every item, padded with spaces so that only whole words match. It is broadcast, each text is scanned
once without a shuffle, and matches are mapped back to the original text by word index.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.support.arrays import (
    flatten_list_array,
    merge_ranges,
    to_list_array,
    to_struct_array,
)
from forecourt.llm.support.documents import restore_rows, count_text_bytes
from forecourt.llm.support.texts import ALPHANUMERIC, TextBuffer, Words, apply_to_texts
from forecourt.storage.scratch import Workspace

# Bytes of benchmark text per automaton. Each byte of text needs about 500 bytes of memory.
AUTOMATON_TEXT_BYTES = 500_000

_NORMALIZATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
).lower()
_CONTAMINATION_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,"
    " hits: array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>>"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    item_columns: Sequence[str] = ("text",),
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Find document spans that match ``window`` consecutive words of a benchmark item.

    Each of the ``item_columns`` in ``benchmark_df``, such as a question and an answer, is matched
    separately and reported under the row's ``item_id``. An item text shorter than ``window`` is
    matched in full; one with no words matches nothing. A benchmark larger than
    ``automaton_text_bytes`` is split into shards, each requiring one scan of the corpus.

    Returns ``docs_df`` with these columns, which replace any of the same name:
    ``n_words``; ``n_hit``, the number of matched words; ``item_ids``, distinct and sorted as
    strings; and ``hits``, the maximal spans of matched words, whose ``start`` and ``end`` are
    zero-based code point offsets into the original text.

    A null text has no words. Rows are processed independently, so ids may be null or duplicated.
    An item with a null id still matches but is omitted from ``item_ids``. Either input may be empty.
    """
    matches_df = _with_contamination_matches(
        docs_df, benchmark_df, window, item_columns, automaton_text_bytes
    )
    output_columns = ("n_words", "n_hit", "item_ids", "hits")
    return restore_rows(
        matches_df, **{name: F.col(f"found.{name}") for name in output_columns}
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    item_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, that have no :func:`find_contamination` matches."""
    matches_df = _with_contamination_matches(
        docs_df, benchmark_df, window, item_columns, AUTOMATON_TEXT_BYTES
    )
    return restore_rows(matches_df.filter("found.n_hit = 0"))


def _with_contamination_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int,
    columns: Sequence[str],
    shard_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = docs_df.sparkSession
    item_texts = F.array(*columns).cast("array<binary>")
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), F.explode(item_texts).alias("text")
    )
    items_df = items_df.distinct()
    n_shards = count_text_bytes(items_df) // shard_bytes + 1

    def match_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        patterns = spark.sparkContext.broadcast(
            _build_automaton(shard_df.collect(), window)
        )
        scan = partial(_scan_texts, patterns=patterns)
        return df.withColumn(
            "found",
            apply_to_texts(
                scan, _CONTAMINATION_SCHEMA, F.col("row.text"), F.col("found")
            ),
        )

    df = docs_df.select(
        F.struct("*").alias("row"),
        F.lit(None).cast(_CONTAMINATION_SCHEMA).alias("found"),
    )
    with Workspace(spark) as workspace:
        for shard in reversed(range(1, n_shards)):
            materialize = workspace.store if shard > 1 else workspace.keep
            previous_df, df = df, materialize(match_shard(df, shard))
            workspace.release(previous_df)
    return match_shard(df, 0)


def _build_automaton(
    items: Iterable[tuple[str | None, bytes | None]], window: int
) -> tuple[ahocorasick.Automaton, np.ndarray, list[set[str]]]:
    """Build the automaton and return it with each pattern's word count and item ids."""
    ids_by_pattern = defaultdict(set)
    for item_id, text in items:
        words = bytes(text or b"").translate(_NORMALIZATION_TABLE).split()
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            ids_by_pattern[b" %b " % b" ".join(words[start : start + window])].add(
                item_id
            )

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, pattern in enumerate(ids_by_pattern):
        automaton.add_word(pattern.decode("latin-1"), pattern_id)
    automaton.make_automaton()
    pattern_lengths = np.array(
        [pattern.count(b" ") - 1 for pattern in ids_by_pattern], np.int64
    )
    return automaton, pattern_lengths, [ids - {None} for ids in ids_by_pattern.values()]


def _find_matches(
    automaton: ahocorasick.Automaton,
    pattern_lengths: np.ndarray,
    texts: TextBuffer,
    words: Words,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each match's document index, first word index in that document, and pattern id."""
    normalized = np.frombuffer(texts.buffer.translate(_NORMALIZATION_TABLE), np.uint8)
    stream = b" " + normalized[words.inside | np.roll(words.inside, 1)].tobytes()
    matches = automaton.iter(stream.decode("latin-1")) if len(pattern_lengths) else ()
    ends, pattern_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T

    last_words = np.searchsorted(np.cumsum(words.ends - words.starts + 1), ends)
    doc_indices = np.searchsorted(words.firsts, last_words, "right") - 1
    first_words = (
        last_words - pattern_lengths[pattern_ids] + 1 - words.firsts[doc_indices]
    )
    within_one_doc = first_words >= 0
    return (
        doc_indices[within_one_doc],
        first_words[within_one_doc],
        pattern_ids[within_one_doc],
    )


def _scan_texts(
    texts: TextBuffer, earlier: pa.StructArray, patterns: Broadcast
) -> pa.StructArray:
    """Scan texts with one automaton and merge its matches with those from earlier shards."""
    automaton, pattern_lengths, ids_by_pattern = patterns.value
    words = Words(texts, ALPHANUMERIC)
    doc_indices, first_words, pattern_ids = _find_matches(
        automaton, pattern_lengths, texts, words
    )
    _, _, earlier_ids, earlier_hits = earlier.flatten()

    item_ids = [set(ids or ()) for ids in earlier_ids.to_pylist()]
    for doc_index, pattern_id in set(
        zip(doc_indices.tolist(), pattern_ids.tolist(), strict=True)
    ):
        item_ids[doc_index] |= ids_by_pattern[pattern_id]

    new_spans = (doc_indices, first_words, pattern_lengths[pattern_ids])
    old_spans = flatten_list_array(earlier_hits, "first_word", "n_words")
    doc_indices, first_words, counts = merge_ranges(
        *map(np.concatenate, zip(new_spans, old_spans, strict=True))
    )
    word_indices = words.firsts[doc_indices] + first_words
    byte_offsets = np.stack(
        [
            texts.starts[doc_indices],
            words.starts[word_indices],
            words.ends[word_indices + counts - 1],
        ]
    )
    continuation_bytes = np.flatnonzero(texts.data() & 0xC0 == 0x80)
    doc_starts, starts, ends = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    hits = to_struct_array(
        first_word=first_words,
        n_words=counts,
        start=starts - doc_starts,
        end=ends - doc_starts,
    )
    return to_struct_array(
        n_words=words.counts,
        n_hit=np.bincount(doc_indices, counts, len(texts)).astype(np.int64),
        item_ids=pa.array([sorted(ids) for ids in item_ids], pa.list_(pa.string())),
        hits=to_list_array(doc_indices, hits, len(texts)),
    )
