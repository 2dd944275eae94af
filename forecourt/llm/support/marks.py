"""Find the spans of a corpus whose hash occurs more than once.

A *mark* is a span (``start``, ``length``) of a document (``doc``, ``variant``). For comparison it
also has two content hashes: ``route`` is the partition key that selects its bucket, and ``key``
identifies it within that bucket. Bucket size is bounded, so the collision probability per mark
does not grow with the corpus: about 2 in 10^14 for a 64-bit key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.support.arrays import (
    is_repeated,
    merge_ranges,
    composite_sort_key,
    run_start_mask,
    to_list_array,
    to_struct_array,
)
from forecourt.llm.support.hashing import combine, mix64
from forecourt.llm.support.parcels import (
    PACKED_SCHEMA,
    Arrays,
    Exchange,
    get_records_per_bucket,
    buffer_arrays,
    map_buckets,
    take,
)
from forecourt.llm.support.texts import TextBuffer, iter_text_chunks

POSITION_FIELDS = ("doc", "variant", "start")
SPANS_SCHEMA = "array<struct<start: bigint, length: bigint>>"

MarkGenerator = Callable[[TextBuffer, pa.RecordBatch], Iterable[Arrays]]


def find_repeated_spans(
    texts: DataFrame, generate_marks: MarkGenerator, exchange: Exchange
) -> DataFrame:
    """Return the ``spans`` covered by marks with duplicate hashes, one row per affected document."""

    def filter_repeated(_: int, marks: Arrays) -> pa.RecordBatch:
        return route_to_documents(take(marks, is_repeated(marks["key"])), exchange)

    repeated = map_buckets(
        partition_marks(texts, generate_marks, exchange), filter_repeated
    )
    return merge_spans_per_document(repeated, exchange).drop("kind")


def partition_marks(
    texts: DataFrame, generate_marks: MarkGenerator, exchange: Exchange
) -> DataFrame:
    """Generate marks from keyed texts and partition them into packed rows, salting hot keys.

    Marks that share a route within a task go to a salted bucket. At most two representatives also
    go to the route's unsalted bucket: the earliest marks with the minimum and the maximum key.
    Every bucket can therefore still detect whether a route repeats, and whether its keys differ.
    """
    size = get_records_per_bucket(texts.sparkSession)

    def emit_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark_batches = (
            marks
            for chunk in iter_text_chunks(batches)
            for marks in generate_marks(*chunk)
        )
        return (
            _route_with_salting(marks, exchange)
            for marks in buffer_arrays(mark_batches, size)
        )

    return exchange.deliver(texts.mapInArrow(emit_marks, PACKED_SCHEMA))


def route_to_documents(
    marks: Arrays, exchange: Exchange, kind: np.ndarray | int = 0
) -> pa.RecordBatch:
    """Partition marks by document key into packed rows for :func:`merge_spans_per_document`."""
    records = {name: marks[name] for name in (*POSITION_FIELDS, "length")}
    records["kind"] = np.broadcast_to(kind, len(marks["doc"]))
    return exchange.send(
        combine(marks["doc"], marks["variant"]) % exchange.buckets, records
    )


def merge_spans_per_document(packed_df: DataFrame, exchange: Exchange) -> DataFrame:
    """Merge marks into maximal ``spans``, returning one row per document and ``kind``."""

    def merge_spans(_: int, marks: Arrays) -> pa.RecordBatch:
        group_keys = {name: marks[name] for name in ("doc", "variant", "kind")}
        _, first_idx, group_ids = np.unique(
            composite_sort_key(*group_keys.values()),
            return_index=True,
            return_inverse=True,
        )
        group_ids, starts, lengths = merge_ranges(
            group_ids, marks["start"], marks["length"]
        )
        return pa.record_batch(
            {
                "doc": group_keys["doc"][first_idx],
                "variant": group_keys["variant"][first_idx].astype(np.int32),
                "kind": group_keys["kind"][first_idx],
                "spans": to_list_array(
                    group_ids,
                    to_struct_array(start=starts, length=lengths),
                    len(first_idx),
                ),
            }
        )

    schema = f"doc bigint, variant int, kind bigint, spans {SPANS_SCHEMA}"
    return map_buckets(exchange.deliver(packed_df), merge_spans, schema)


def screening_hashes(hashes: np.ndarray) -> Arrays:
    """Return a route and a 32-bit key for a prefilter pass, where false positives only cost time."""
    return {"route": mix64(hashes), "key": hashes >> 32}


def _route_with_salting(marks: Arrays, exchange: Exchange) -> pa.RecordBatch:
    routes, keys = marks.pop("route"), marks["key"]
    hot_idx = np.flatnonzero(is_repeated(routes))
    position_keys = composite_sort_key(
        *(marks[name][hot_idx] for name in POSITION_FIELDS)
    )
    hot_idx = hot_idx[np.lexsort((position_keys, keys[hot_idx], routes[hot_idx]))]
    earliest_idx = hot_idx[run_start_mask(routes[hot_idx], keys[hot_idx])]
    is_route_start = run_start_mask(routes[earliest_idx])
    representative_idx = earliest_idx[is_route_start | np.roll(is_route_start, -1)]

    # Duplicate rows produce identical marks; two copies are enough to detect the repeat.
    is_first_copy = run_start_mask(
        routes[hot_idx],
        keys[hot_idx],
        *(marks[name][hot_idx] for name in POSITION_FIELDS),
    )
    retained_idx = np.delete(
        np.arange(len(routes)), hot_idx[~(is_first_copy | np.roll(is_first_copy, 1))]
    )

    salted_routes = routes.copy()
    salted_routes[hot_idx] = combine(
        routes[hot_idx], int(routes.sum()), int(marks["doc"].sum())
    )
    destinations = (
        np.concatenate([salted_routes[retained_idx], routes[representative_idx]])
        % exchange.buckets
    )
    return exchange.send(
        destinations, take(marks, np.concatenate([retained_idx, representative_idx]))
    )
