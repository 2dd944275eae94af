"""Compact shuffles for workloads with several records per word of a corpus, at a few bytes each.

A Spark row costs at least eight bytes per field plus twelve bytes of overhead. A *packed row*
(parcel) instead holds all of a task's records for one bucket, as named integer arrays downcast to
the narrowest type. Spark groups packed rows by bucket like any other rows, and each task processes
one bucket at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.support.arrays import run_start_mask
from forecourt.llm.support.hashing import mix64

PACKED_SCHEMA = "bucket bigint, arrays map<string, binary>"

# Approximate number of records a task holds in memory. Affects the plan but never the result.
BUCKET_RECORDS_SETTING = "spark.forecourt.bucketRecords"
DEFAULT_BUCKET_RECORDS = 400_000

# Approximate minimum number of records per packed row, used to limit the fan-out.
_RECORDS_PER_PACKED_ROW = 200
_MIN_FAN_OUT = 24

Arrays = dict[str, np.ndarray]


def get_records_per_bucket(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_RECORDS_SETTING, str(DEFAULT_BUCKET_RECORDS)))


def compute_bucket_count(spark: SparkSession, n_records: float) -> int:
    """Return a bucket count large enough to bound the bucket size and use every core."""
    return max(
        int(n_records // get_records_per_bucket(spark)) + 1,
        2 * spark.sparkContext.defaultParallelism,
    )


def take(records: Arrays, indexer: np.ndarray | slice) -> Arrays:
    return {name: values[indexer] for name, values in records.items()}


def buffer_arrays(parts: Iterable[Arrays], size: int) -> Iterator[Arrays]:
    """Concatenate consecutive parts, flushing once the first array has at least ``size`` values."""
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(next(iter(part.values())))
        if n_buffered >= size:
            yield _concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _concatenate(buffer)


def parcel(bucket: int, arrays: Arrays) -> pa.RecordBatch:
    """Build a single packed row for ``bucket``. The arrays may differ in length."""
    return _pack_batch(
        [bucket], [{name: _downcast(values) for name, values in arrays.items()}]
    )


@dataclass(frozen=True)
class Exchange:
    """A multi-hop shuffle that routes records to their buckets.

    A task writing directly to a million buckets would produce packed rows of one record each.
    Instead it writes to at most ``fan_out`` groups of buckets, and each subsequent shuffle splits
    the groups by another factor of ``fan_out``.
    """

    buckets: int
    fan_out: int

    @classmethod
    def sized_for(cls, spark: SparkSession, n_records: float) -> Exchange:
        fan_out = max(
            get_records_per_bucket(spark) // _RECORDS_PER_PACKED_ROW, _MIN_FAN_OUT
        )
        return cls(compute_bucket_count(spark, n_records), fan_out)

    def send(
        self, destinations: np.ndarray, records: Arrays, hop: int = 1
    ) -> pa.RecordBatch:
        """Pack records into rows that :meth:`deliver` routes to their destination buckets."""
        n_groups = self.fan_out**hop
        if n_groups >= self.buckets:
            return _pack_by_bucket(destinations, records)
        return _pack_by_bucket(
            mix64(destinations) % n_groups, {**records, "destination": destinations}
        )

    def deliver(self, packed_df: DataFrame) -> DataFrame:
        """Reshuffle the output of :meth:`send` until each packed row targets a single bucket."""
        hop = 1
        size = get_records_per_bucket(packed_df.sparkSession)
        while self.fan_out**hop < self.buckets:
            hop += 1
            rebalanced_df = packed_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            packed_df = rebalanced_df.mapInArrow(
                partial(self._relay, hop=hop, size=size), PACKED_SCHEMA
            )
        return packed_df

    def _relay(
        self, batches: Iterator[pa.RecordBatch], hop: int, size: int
    ) -> Iterator[pa.RecordBatch]:
        unpacked = (
            _unpack([arrays.as_py()]) for batch in batches for arrays in batch["arrays"]
        )
        for records in buffer_arrays(unpacked, size):
            yield self.send(records.pop("destination"), records, hop)


def map_buckets(
    packed_df: DataFrame,
    func: Callable[[int, Arrays], pa.RecordBatch],
    schema: str = PACKED_SCHEMA,
) -> DataFrame:
    """Group packed rows by bucket and apply ``func`` to each bucket, concatenating arrays by name."""

    def apply(key: tuple, table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [func(key[0].as_py(), _unpack(table["arrays"].to_pylist()))]
        )

    return packed_df.groupBy("bucket").applyInArrow(apply, schema)


def map_packed_rows(
    packed_df: DataFrame,
    func: Callable[[int, Arrays], pa.RecordBatch],
    schema: str = PACKED_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each packed row without a shuffle."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, arrays in zip(batch["bucket"], batch["arrays"], strict=True):
                yield func(bucket.as_py(), _unpack([arrays.as_py()]))

    return packed_df.mapInArrow(apply, schema)


def _pack_by_bucket(buckets: np.ndarray, records: Arrays) -> pa.RecordBatch:
    order = np.argsort(_downcast(buckets), kind="stable")
    buckets = buckets[order]
    records = {name: _downcast(values)[order] for name, values in records.items()}
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    bounds = pairwise([*bucket_starts.tolist(), len(buckets)])
    return _pack_batch(
        buckets[bucket_starts], [take(records, slice(*bound)) for bound in bounds]
    )


def _concatenate(parts: list[Arrays]) -> Arrays:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _downcast(values: np.ndarray) -> np.ndarray:
    signed_bound = min(int(values.min(initial=0)), -1 - int(values.max(initial=0)))
    return values.astype(np.min_scalar_type(signed_bound).newbyteorder("<"), copy=False)


def _pack_batch(buckets: Iterable[int], payloads: list[Arrays]) -> pa.RecordBatch:
    """Build packed rows, serialising each array as its raw bytes followed by a one-byte item size."""
    packed = [
        [
            (name, values.tobytes() + bytes([values.itemsize]))
            for name, values in arrays.items()
        ]
        for arrays in payloads
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(buckets, pa.int64()),
            "arrays": pa.array(packed, pa.map_(pa.string(), pa.binary())),
        }
    )


def _unpack(packed: Iterable[Iterable[tuple[str, bytes]]]) -> Arrays:
    parts = defaultdict(list)
    for arrays in packed:
        for name, data in arrays:
            parts[name].append(
                np.frombuffer(data, f"<i{data[-1]}", (len(data) - 1) // data[-1])
            )
    return {
        name: np.concatenate(values, dtype=np.int64) for name, values in parts.items()
    }
