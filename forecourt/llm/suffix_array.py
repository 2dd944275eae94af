"""Distributed suffix array construction using the difference cover algorithm (DC3).

The input is a set of *blocks*, each an integer string stored in one packed row. Each recursion level:

1. sorts the symbol triples starting at positions 1 and 2 modulo 3, and names them by rank;
2. recurses on the strings of names to rank the suffixes at those sampled positions;
3. merges in the remaining suffixes. Any two suffixes both reach sampled positions within two
   steps, so two symbols and a rank are enough for every comparison.

Both sorts are sample sorts across all blocks: Spark range-partitions the records by sampled
splitters, and each task sorts one range (Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array
construction", 2006; Kulla and Sanders, "Scalable parallel suffix array construction", 2007).
Suffixes are only sorted to a given depth, so the recursion terminates after a few levels.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from forecourt.llm.support.arrays import dense_ranks, composite_sort_key
from forecourt.llm.support.parcels import (
    Arrays,
    Exchange,
    compute_bucket_count,
    parcel,
    map_buckets,
    map_packed_rows,
    take,
)
from forecourt.storage.scratch import Workspace

# Cap the range count to bound the sample and the broadcast splitters. Past it, ranges get larger.
MAX_RANGES = 1 << 18
SAMPLES_PER_RANGE = 16

# Each range reserves names for this multiple of its expected size. At the sample size above, the
# probability of overflow is below 10^-30.
_NAME_HEADROOM = 8

# Prefixes of up to this many symbols are sorted directly, without further recursion.
_DIRECT_DEPTH = 4

_MERGE_FIELDS = ("residue", "symbol0", "symbol1", "rank0", "rank1", "rank2")

DescribeFn = Callable[[int, Arrays, np.ndarray], Arrays]
VisitFn = Callable[[int, Arrays], pa.RecordBatch]
ReadFn = Callable[[Arrays], tuple[np.ndarray, np.ndarray]]


def visit_sorted_suffixes(
    blocks: DataFrame,
    n_bytes: int,
    n_suffixes: int,
    depth: int,
    describe: DescribeFn,
    visit: VisitFn,
    workspace: Workspace,
) -> DataFrame:
    """Sort suffixes by at least their first ``depth`` bytes and call ``visit`` on each range.

    Args:
        blocks: A materialised table with one packed row per block. ``bytes`` holds the text,
            ``wanted`` is 1 at each suffix to sort, and any other arrays are for ``describe``.
        n_bytes: The total length of the blocks. A slight overestimate is fine.
        n_suffixes: The number of suffixes to sort.
        depth: Suffixes that share this many leading bytes end up adjacent, in arbitrary order.
        describe: Takes a block's id, arrays and selected positions, and returns the payload to
            attach to those suffixes.
        visit: Takes a range's id and its suffix payloads in sorted order, and returns packed
            rows. Range ids increase with suffix order.
        workspace: Holds the intermediate tables that the result depends on.
    """
    exchange = Exchange.sized_for(blocks.sparkSession, n_bytes)
    level = _RecursionLevel(
        blocks, _read_bytes, n_bytes, n_suffixes, exchange, alphabet=257
    )
    return _sort_level(level, depth, describe, visit, workspace)[0]


@dataclass(frozen=True)
class _RecursionLevel:
    """The input strings of one recursion level. Symbols are positive; 0 is the end sentinel.

    Attributes:
        read: Returns a block's symbols and a mask of the suffixes to sort.
        alphabet: An upper bound on the symbols, set only if it is small enough to pack a triple
            directly into its name.
    """

    blocks: DataFrame
    read: ReadFn
    n_symbols: float
    n_wanted: float
    exchange: Exchange
    alphabet: int | None = None


def _sort_level(
    level: _RecursionLevel,
    depth: int,
    describe: DescribeFn,
    visit: VisitFn,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Run one DC3 level. Return the output of ``visit`` and the materialised table it depends on."""
    reduced = _build_reduced_level(level, workspace)
    reduced_depth = -(-depth // 3)
    if reduced_depth <= _DIRECT_DEPTH:
        ranks, source = _rank_directly(reduced, reduced_depth), reduced.blocks
    else:
        send_ranks = partial(_send_ranks_to_blocks, exchange=level.exchange)
        rank_rows, source = _sort_level(
            reduced, reduced_depth, _describe_location, send_ranks, workspace
        )
        ranks = level.exchange.deliver(rank_rows)
    ranked_blocks = workspace.store(
        map_buckets(level.blocks.union(ranks), _attach_ranks)
    )
    workspace.release(
        *(table for table in (source, reduced.blocks) if table is not level.blocks)
    )
    return _merge_suffixes(level, ranked_blocks, describe, visit), ranked_blocks


def _build_reduced_level(
    level: _RecursionLevel, workspace: Workspace
) -> _RecursionLevel:
    """Build the next recursion level by replacing each block with the names of its sampled triples."""
    read, alphabet = level.read, level.alphabet
    reduced = replace(
        level,
        n_symbols=level.n_symbols * 2 / 3,
        n_wanted=level.n_wanted * 2 / 3,
        alphabet=None,
    )

    def extract_triples(block: Arrays) -> list[np.ndarray]:
        symbols, _ = read(block)
        return _lookahead_values(symbols, _sampled_positions(len(symbols)), 3)

    def read_packed(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
        first, second, third = extract_triples(block)
        return (
            first * alphabet + second
        ) * alphabet + third + 1, _required_sample_mask(read(block)[1])

    def build_reduced_block(block: Arrays, names: np.ndarray) -> Arrays:
        return {"symbols": names, "wanted": _required_sample_mask(read(block)[1])}

    if alphabet:
        return replace(reduced, read=read_packed)
    named_blocks = _name_tuples(
        level, extract_triples, 3, reduced.n_symbols, build_reduced_block
    )
    return replace(reduced, blocks=workspace.store(named_blocks), read=_read_names)


def _rank_directly(level: _RecursionLevel, depth: int) -> DataFrame:
    """Rank each suffix by the name of its short prefix. This is the base case of the recursion."""
    read = level.read

    def extract_prefixes(block: Arrays) -> list[np.ndarray]:
        symbols, suffix_mask = read(block)
        return _lookahead_values(symbols, np.flatnonzero(suffix_mask), depth)

    def build_rank_records(block: Arrays, names: np.ndarray) -> Arrays:
        return {"at": np.flatnonzero(read(block)[1]), "rank": names}

    return _name_tuples(
        level, extract_prefixes, depth, level.n_symbols, build_rank_records
    )


def _name_tuples(
    level: _RecursionLevel,
    extract_tuples: Callable[[Arrays], list[np.ndarray]],
    width: int,
    n_tuples: float,
    build_output: Callable[[Arrays, np.ndarray], Arrays],
) -> DataFrame:
    """Assign each tuple a positive integer name that preserves order and equality across blocks.

    A tuple equal to a splitter gets the first name of its range without being shuffled. Frequent
    tuples are almost certain to be splitters, which prevents skewed ranges.
    """
    blocks, exchange = level.blocks, level.exchange
    splitters, range_size = _sample_splitters(blocks, extract_tuples, width, n_tuples)
    stride = _NAME_HEADROOM * range_size
    fields = [f"symbol{index}" for index in range(width)]

    def partition_by_range(number: int, block: Arrays) -> pa.RecordBatch:
        columns = extract_tuples(block)
        range_ids, is_splitter = _search_splitters(splitters.value, columns)
        positions = np.flatnonzero(~is_splitter)
        records = take(dict(zip(fields, columns, strict=True)), positions)
        return exchange.send(
            range_ids[positions],
            {**records, **_describe_location(number, block, positions)},
        )

    def assign_names(number: int, records: Arrays) -> pa.RecordBatch:
        ranks = (
            dense_ranks(composite_sort_key(*(records[field] for field in fields))) + 1
        )
        if ranks.max() >= stride:
            raise OverflowError(
                f"Range {number} holds more than {stride} distinct tuples"
            )
        names = {"at": records["at"], "name": number * stride + ranks}
        return exchange.send(records["block"], names)

    def assemble_block(number: int, block: Arrays) -> pa.RecordBatch:
        columns = extract_tuples(block)
        names = np.zeros(len(columns[0]), dtype=np.int64)
        if "name" in block:
            names[block["at"]] = block["name"]
        unshuffled = np.flatnonzero(names == 0)
        names[unshuffled] = (
            _search_splitters(
                splitters.value, [column[unshuffled] for column in columns]
            )[0]
            * stride
        )
        return parcel(number, build_output(block, names))

    name_rows = map_buckets(
        exchange.deliver(map_packed_rows(blocks, partition_by_range)), assign_names
    )
    return map_buckets(blocks.union(exchange.deliver(name_rows)), assemble_block)


def _merge_suffixes(
    level: _RecursionLevel,
    ranked_blocks: DataFrame,
    describe: DescribeFn,
    visit: VisitFn,
) -> DataFrame:
    """Sort all selected suffixes using the ranks of the sampled suffixes.

    Splitters are suffixes at positions 1 modulo 3. Sampled suffixes are compared with them by
    rank, and unsampled suffixes by their first symbol and the rank of the next position.
    """
    read, exchange = level.read, level.exchange

    def extract_splitter_keys(block: Arrays) -> list[np.ndarray]:
        _, suffixes = _build_suffix_records(block, read)
        is_candidate = suffixes["residue"] == 1
        return [
            suffixes[field][is_candidate] for field in ("symbol0", "rank1", "rank0")
        ]

    splitters, _ = _sample_splitters(
        ranked_blocks, extract_splitter_keys, 3, level.n_wanted, share=1 / 3
    )

    def partition_by_range(number: int, block: Arrays) -> pa.RecordBatch:
        positions, suffixes = _build_suffix_records(block, read)
        range_ids = np.searchsorted(
            np.sort(splitters.value[2]), suffixes["rank0"], "right"
        )
        unsampled = np.flatnonzero(suffixes["residue"] == 0)
        keys = [suffixes["symbol0"][unsampled], suffixes["rank1"][unsampled]]
        range_ids[unsampled] = _search_splitters(splitters.value[:2], keys)[0]
        return exchange.send(
            range_ids, {**suffixes, **describe(number, block, positions)}
        )

    def merge_range(number: int, records: Arrays) -> pa.RecordBatch:
        order = _compute_merge_order(*(records.pop(field) for field in _MERGE_FIELDS))
        return visit(number, take(records, order))

    return map_buckets(
        exchange.deliver(map_packed_rows(ranked_blocks, partition_by_range)),
        merge_range,
    )


def _compute_merge_order(
    residue: np.ndarray,
    symbol0: np.ndarray,
    symbol1: np.ndarray,
    rank0: np.ndarray,
    rank1: np.ndarray,
    rank2: np.ndarray,
) -> np.ndarray:
    """Return the sort order, inserting each unsampled suffix after all smaller sampled suffixes."""
    one_step_key = composite_sort_key(symbol0, rank1)
    two_step_key = composite_sort_key(symbol0, symbol1, rank2)
    sampled = np.flatnonzero(residue != 0)
    unsampled = np.flatnonzero(residue == 0)
    sampled = sampled[np.argsort(rank0[sampled])]
    unsampled = unsampled[np.argsort(one_step_key[unsampled])]
    n_smaller = np.searchsorted(
        np.sort(one_step_key[residue == 1]), one_step_key[unsampled]
    )
    n_smaller += np.searchsorted(
        np.sort(two_step_key[residue == 2]), two_step_key[unsampled]
    )
    return np.insert(sampled, n_smaller, unsampled)


def _sample_splitters(
    blocks: DataFrame,
    extract_keys: Callable[[Arrays], list[np.ndarray]],
    width: int,
    n_records: float,
    share: float = 1.0,
) -> tuple[Broadcast, int]:
    """Sample splitters and return them as sorted broadcast columns, with the expected range size.

    ``share`` is the fraction of the records for which ``extract_keys`` returns keys.
    """
    spark = blocks.sparkSession
    n_ranges = min(compute_bucket_count(spark, n_records), MAX_RANGES)
    range_size = int(max(n_records / n_ranges, SAMPLES_PER_RANGE / share)) + 1
    sample_rate = SAMPLES_PER_RANGE / share / range_size
    fields = [f"key{index}" for index in range(width)]

    def sample_keys(number: int, block: Arrays) -> pa.RecordBatch:
        keys = extract_keys(block)
        is_sampled = (
            np.random.default_rng([number, range_size]).random(len(keys[0]))
            < sample_rate
        )
        return pa.record_batch([column[is_sampled] for column in keys], names=fields)

    sample = map_packed_rows(
        blocks, sample_keys, ", ".join(f"{field} bigint" for field in fields)
    ).toArrow()
    columns = [column.to_numpy() for column in sample.columns]
    splitter_idx = np.lexsort(columns[::-1])[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    return (
        spark.sparkContext.broadcast([column[splitter_idx] for column in columns]),
        range_size,
    )


def _search_splitters(
    splitters: list[np.ndarray], keys: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's range id (the number of splitters <= it) and whether it equals a splitter."""
    range_ids = np.searchsorted(splitters[0], keys[0], "right")
    is_splitter = np.concatenate([[-1], splitters[0]])[range_ids] == keys[0]
    tied = np.flatnonzero(is_splitter)
    n_splitters = len(splitters[0])
    sort_keys = composite_sort_key(
        *(
            np.r_[splitter, key[tied]]
            for splitter, key in zip(splitters, keys, strict=True)
        )
    )
    range_ids[tied] = np.searchsorted(
        sort_keys[:n_splitters], sort_keys[n_splitters:], "right"
    )
    is_splitter[tied] = (
        np.concatenate([[-1], sort_keys[:n_splitters]])[range_ids[tied]]
        == sort_keys[n_splitters:]
    )
    return range_ids, is_splitter


def _build_suffix_records(block: Arrays, read: ReadFn) -> tuple[np.ndarray, Arrays]:
    """Return a ranked block's selected positions and the fields needed to compare their suffixes."""
    symbols, suffix_mask = read(block)
    ranks = np.zeros(len(symbols) + 1, dtype=np.int64)
    ranks[_sampled_positions(len(symbols))[_required_sample_mask(suffix_mask)]] = block[
        "rank"
    ]
    positions = np.flatnonzero(suffix_mask)
    columns = [
        positions % 3,
        *_lookahead_values(symbols, positions, 2),
        *_lookahead_values(ranks, positions, 3),
    ]
    return positions, dict(zip(_MERGE_FIELDS, columns, strict=True))


def _sampled_positions(length: int) -> np.ndarray:
    """Return positions 1 modulo 3, then 2 modulo 3.

    The last triple of the first group always includes the end sentinel.
    """
    return np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length, 3)])


def _required_sample_mask(suffix_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the sampled suffixes that start at most two positions after a selected one."""
    padded = np.pad(suffix_mask, (2, 1))
    return (padded[2:] | padded[1:-1] | padded[:-2])[
        _sampled_positions(len(suffix_mask))
    ]


def _lookahead_values(
    values: np.ndarray, positions: np.ndarray, count: int
) -> list[np.ndarray]:
    padded = np.pad(values, (0, count))
    return [padded[step:][positions] for step in range(count)]


def _read_bytes(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
    return (block["bytes"] & 0xFF) + 1, block["wanted"] != 0


def _read_names(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
    return block["symbols"], block["wanted"] != 0


def _describe_location(number: int, _: Arrays, at: np.ndarray) -> Arrays:
    return {"block": np.full(len(at), number), "at": at}


def _send_ranks_to_blocks(
    number: int, suffixes: Arrays, exchange: Exchange
) -> pa.RecordBatch:
    ranks = (number << 32) + 1 + np.arange(len(suffixes["at"]))
    return exchange.send(suffixes["block"], {"at": suffixes["at"], "rank": ranks})


def _attach_ranks(number: int, block: Arrays) -> pa.RecordBatch:
    empty = np.zeros(0, dtype=np.int64)
    order = np.argsort(block.pop("at", empty))
    return parcel(number, {**block, "rank": block.get("rank", empty)[order]})
