"""Exact substring deduplication with a suffix array, keeping the first occurrence of each repeat.

Suffixes that share a prefix are adjacent in a suffix array, so comparing adjacent prefixes finds
every repeated substring. All occurrences except the earliest are removed.

Sorting shuffles dozens of bytes per input byte, so the input is losslessly pruned first. Each
substring has a *minimiser*: its fixed-length, shorter window with the smallest hash. Consecutive
substrings that share a minimiser form a *segment*. Equal substrings have equal minimisers, so:

* among identical segments only the earliest is sorted, and the rest are known duplicates;
* a segment that shares its minimiser with no different segment cannot match, and is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.suffix_array import visit_sorted_suffixes
from forecourt.llm.support.arrays import (
    expand_ranges,
    flatten_list_array,
    is_repeated,
    merge_ranges,
    composite_sort_key,
    run_start_mask,
    to_list_array,
    to_struct_array,
)
from forecourt.llm.support.documents import (
    KEY,
    to_keyed_rows,
    to_keyed_texts,
    take_keys,
    deduplicate_by_key,
    restore_rows,
    count_text_bytes,
)
from forecourt.llm.support.hashing import byte_window_hashes, combine, mix64
from forecourt.llm.support.marks import (
    POSITION_FIELDS,
    SPANS_SCHEMA,
    partition_marks,
    merge_spans_per_document,
    route_to_documents,
)
from forecourt.llm.support.parcels import (
    PACKED_SCHEMA,
    Arrays,
    Exchange,
    get_records_per_bucket,
    buffer_arrays,
    parcel,
    map_buckets,
    take,
)
from forecourt.llm.support.texts import TextBuffer, apply_to_texts, iter_text_chunks
from forecourt.storage.scratch import Workspace

# Values of a mark's ``kind``. Both kinds cover substring start positions.
_REPEATED, _TO_SORT = 0, 1

# Bucket for the first and last run of each sorted range, since runs can cross range boundaries.
_RANGE_BOUNDARY_BUCKET = -1

# Compute minimisers in chunks of this many positions, so an index fits in the low bits of a hash.
_CHUNK_POSITIONS = 1 << 15
_INDEX_MASK = (1 << 20) - 1
MAX_LENGTH = _INDEX_MASK - _CHUNK_POSITIONS


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, as_text: bool = True
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller ``doc_id``, or starts at a lower
    offset in the same document. Substrings may overlap, never cross document boundaries, and are
    matched against the original input.

    Returns the rows of ``docs`` (``doc_id``, ``text``, ...) with ``n_bytes``, ``n_removed``,
    ``removed`` (maximal spans, as zero-based byte offsets) and ``kept``, replacing any input
    columns with those names. With ``as_text``, ``kept`` is a string and partially removed
    characters are dropped; otherwise it contains exactly the remaining bytes.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Null ids sort
    last. Duplicate rows count as one document, so neither is earlier and both get the same result.
    Empty input produces empty output.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"length must be from 1 to {MAX_LENGTH}")
    removal_result = apply_to_texts(
        partial(_remove_byte_spans, length=length, as_text=as_text),
        f"n_bytes bigint, n_removed bigint, removed {SPANS_SCHEMA}, kept binary",
        F.col("row.text"),
        F.col("spans"),
    )
    repeats = _find_repeat_starts(to_keyed_texts(docs), length)
    return restore_rows(
        to_keyed_rows(docs)
        .join(repeats, list(KEY), "left")
        .withColumn("cut", removal_result),
        n_bytes=F.col("cut.n_bytes"),
        n_removed=F.col("cut.n_removed"),
        removed=F.col("cut.removed"),
        kept=F.col("cut.kept").cast("string" if as_text else "binary"),
    )


def _find_repeat_starts(texts: DataFrame, length: int) -> DataFrame:
    """Return ``spans`` of the start positions of substrings that also occur earlier.

    The result has one row per document that contains such a substring.
    """
    spark = texts.sparkSession
    substrings_per_segment = (length - _minimiser_length(length) + 2) / 2
    exchange = Exchange.sized_for(
        spark, count_text_bytes(texts) / substrings_per_segment
    )
    with Workspace(spark) as workspace:
        segments = partition_marks(
            texts, partial(_emit_segments, length=length), exchange
        )
        classified_segments = map_buckets(
            segments, partial(_deduplicate_segments, exchange=exchange)
        )
        doc_spans = workspace.store(
            merge_spans_per_document(classified_segments, exchange)
        )
        suffix_repeats = _sort_and_compare(
            texts, doc_spans.filter(F.col("kind") == _TO_SORT), length, workspace
        )
        return workspace.keep(
            doc_spans.filter(F.col("kind") == _REPEATED)
            .union(suffix_repeats)
            .groupBy(*KEY)
            .agg(F.flatten(F.collect_list("spans")).alias("spans"))
        )


def _sort_and_compare(
    texts: DataFrame, candidates: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Build a suffix array over the candidate positions and return the spans that start a repeat."""
    spark = texts.sparkSession
    n_spans, n_suffixes = (
        candidates.select(F.inline("spans"))
        .agg(F.count("*"), F.zeroifnull(F.sum("length")))
        .first()
    )
    if not n_spans:
        return candidates
    exchange = Exchange.sized_for(spark, n_suffixes)
    pack = partial(_pack_blocks, length=length, size=2 * get_records_per_bucket(spark))
    compared = visit_sorted_suffixes(
        workspace.store(
            deduplicate_by_key(texts, *KEY)
            .join(candidates, list(KEY))
            .mapInArrow(pack, PACKED_SCHEMA)
        ),
        n_bytes=n_suffixes + n_spans * (length - 1),
        n_suffixes=n_suffixes,
        depth=length,
        describe=partial(_describe_suffixes, length=length),
        visit=partial(_compare_adjacent, exchange=exchange),
        workspace=workspace,
    )
    compared = workspace.store(compared)
    is_boundary = F.col("bucket") == _RANGE_BOUNDARY_BUCKET
    boundary_repeats = map_buckets(
        compared.filter(is_boundary),
        partial(_compare_range_boundaries, exchange=exchange),
    )
    return merge_spans_per_document(
        compared.filter(~is_boundary).union(boundary_repeats), exchange
    )


def _minimiser_length(length: int) -> int:
    """Return about two thirds of ``length``, rounded down to whole 8-byte cells if above 32."""
    width = -(-2 * length // 3)
    return width - width % 8 if width > 32 else width


def _emit_segments(
    texts: TextBuffer, batch: pa.RecordBatch, length: int
) -> Iterator[Arrays]:
    """Yield one mark per segment, routed by its minimiser and keyed by a hash of all its bytes."""
    data = texts.data()
    width = _minimiser_length(length)
    start_limits = texts.starts + np.maximum(texts.lengths - length + 1, 0)
    boundaries = np.concatenate([texts.starts, start_limits])
    for offset in range(1, len(data) - length, _CHUNK_POSITIONS):
        hashes = byte_window_hashes(
            data[offset : offset + _CHUNK_POSITIONS + length - 1], width
        )
        minima = _sliding_minimum(
            hashes & ~_INDEX_MASK | np.arange(len(hashes)), length - width + 1
        )
        is_segment_start = run_start_mask(minima)
        is_segment_start[
            boundaries[(boundaries >= offset) & (boundaries < offset + len(minima))]
            - offset
        ] = True
        starts = np.flatnonzero(is_segment_start)
        counts = np.diff(starts, append=len(minima))
        row_idx = np.searchsorted(texts.starts, starts + offset, "right") - 1
        in_bounds = starts + offset < start_limits[row_idx]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        row_idx = row_idx[in_bounds]

        minimisers = hashes[minima[starts] & _INDEX_MASK]
        middle_starts = starts + length - width
        yield {
            "route": mix64(minimisers),
            "minimiser": minimisers << 32 >> 32,
            "key": combine(
                hashes[starts],
                hashes[middle_starts],
                hashes[middle_starts + counts - 1],
                counts,
            ),
            **take_keys(batch, row_idx),
            "start": starts + offset - texts.starts[row_idx],
            "length": counts,
        }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values


def _deduplicate_segments(
    _: int, segments: Arrays, exchange: Exchange
) -> pa.RecordBatch:
    """Flag duplicate segments as repeats, and select distinct ones sharing a minimiser for sorting."""
    segments = take(segments, is_repeated(segments["minimiser"]))
    segments = take(segments, np.argsort(segments["key"]))
    is_run_start = run_start_mask(segments["key"])
    is_duplicate = _is_later_occurrence(segments, is_run_start)
    shares_minimiser = is_repeated(segments["minimiser"][is_run_start])[
        np.cumsum(is_run_start) - 1
    ]
    selected = is_duplicate | shares_minimiser
    kinds = np.where(is_duplicate[selected], _REPEATED, _TO_SORT)
    return route_to_documents(take(segments, selected), exchange, kinds)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], length: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate the candidate substrings into blocks. No candidate crosses an excerpt boundary."""
    excerpts = (
        excerpt
        for chunk in iter_text_chunks(batches)
        for excerpt in _extract_excerpts(*chunk, length, size)
    )
    for index, block in enumerate(buffer_arrays(excerpts, size)):
        yield parcel((TaskContext.get().partitionId() << 20) + index, block)


def _extract_excerpts(
    texts: TextBuffer, batch: pa.RecordBatch, length: int, size: int
) -> Iterator[Arrays]:
    row_idx, starts, counts = flatten_list_array(batch["spans"], "start", "length")
    buffer_starts = texts.starts[row_idx] + starts
    data = texts.data()
    for offset in range(0, len(data), size):
        low = np.maximum(buffer_starts, offset)
        high = np.minimum(buffer_starts + counts, offset + size)
        selected = np.flatnonzero(low < high)
        low, substring_counts = low[selected], (high - low)[selected]
        byte_positions = expand_ranges(
            *merge_ranges(row_idx[selected], low, substring_counts + length - 1)[1:]
        )
        suffix_mask = np.zeros(len(byte_positions), dtype=np.int8)
        suffix_mask[
            expand_ranges(np.searchsorted(byte_positions, low), substring_counts)
        ] = 1
        yield {
            "bytes": data[byte_positions].view(np.int8),
            "wanted": suffix_mask,
            **take_keys(batch, row_idx[selected]),
            "start": low - texts.starts[row_idx[selected]],
            "length": substring_counts,
        }


def _describe_suffixes(_: int, block: Arrays, at: np.ndarray, length: int) -> Arrays:
    """Return each suffix's corpus position and a fingerprint of its first ``length`` bytes."""
    return {
        **{name: np.repeat(block[name], block["length"]) for name in KEY},
        "start": expand_ranges(block["start"], block["length"]),
        "prefix": byte_window_hashes(block["bytes"].astype(np.uint8), length)[at],
    }


def _compare_adjacent(
    number: int, suffixes: Arrays, exchange: Exchange
) -> pa.RecordBatch:
    """Emit the repeats in one suffix array range, and forward its boundary runs for comparison."""
    is_duplicate = _is_later_occurrence(suffixes, run_start_mask(suffixes["prefix"]))
    boundaries = take(suffixes, np.flatnonzero(~is_duplicate)[[0, -1]])
    boundary_row = parcel(
        _RANGE_BOUNDARY_BUCKET,
        {**boundaries, "order": np.array([2 * number, 2 * number + 1])},
    )
    return pa.concat_batches(
        [_emit_repeats(suffixes, is_duplicate, exchange), boundary_row]
    )


def _compare_range_boundaries(
    _: int, ends: Arrays, exchange: Exchange
) -> pa.RecordBatch:
    ends = take(ends, np.argsort(ends["order"]))
    return _emit_repeats(
        ends, _is_later_occurrence(ends, run_start_mask(ends["prefix"])), exchange
    )


def _emit_repeats(
    suffixes: Arrays, is_duplicate: np.ndarray, exchange: Exchange
) -> pa.RecordBatch:
    marks = {
        **take(suffixes, is_duplicate),
        "length": np.ones(is_duplicate.sum(), dtype=np.int64),
    }
    return route_to_documents(marks, exchange, _REPEATED)


def _is_later_occurrence(records: Arrays, is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the records that occur later in the corpus than the earliest in their run."""
    position_keys = composite_sort_key(*(records[name] for name in POSITION_FIELDS))
    return (
        position_keys
        > np.minimum.reduceat(position_keys, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )


def _remove_byte_spans(
    texts: TextBuffer, spans: pa.ListArray, length: int, as_text: bool
) -> pa.StructArray:
    row_idx, starts, counts = flatten_list_array(spans, "start", "length")
    row_idx, starts, lengths = merge_ranges(row_idx, starts, counts + length - 1)
    buffer_starts = texts.starts[row_idx] + starts
    remaining_parts = texts.without(row_idx, buffer_starts, buffer_starts + lengths)
    for row in np.unique(row_idx).tolist() if as_text else ():
        remaining_parts[row] = [
            part.decode(errors="ignore").encode() for part in remaining_parts[row]
        ]
    return to_struct_array(
        n_bytes=texts.lengths,
        n_removed=np.bincount(row_idx, lengths, len(texts)).astype(np.int64),
        removed=to_list_array(
            row_idx, to_struct_array(start=starts, length=lengths), len(texts)
        ),
        kept=pa.array([b"".join(parts) for parts in remaining_parts], pa.binary()),
    )
