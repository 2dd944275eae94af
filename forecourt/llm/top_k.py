"""Exact top-k inner-product search using the no-random-access (NRA) algorithm.

Each candidate block is indexed as one sorted list per dimension. The lists are scanned sequentially
from both ends, since query weights may be positive or negative. Unread entries lie between a list's
two cursors, which gives a lower and an upper bound on every candidate's score. A query terminates
early once no candidate outside its top k has an upper bound that can beat the k-th lower bound.
Exact scores are then computed for the top k (Fagin, Lotem and Naor, "Optimal aggregation
algorithms for middleware", 2003).

Spark pairs every query block with every candidate block and merges the per-block results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.storage.scratch import materialise

# Number of vector components per block. A task needs about 150 bytes per component.
BLOCK_COMPONENTS = 1 << 19

# Fraction of each list that is still unread at each bounds check.
_CHECKPOINT_UNREAD_FRACTIONS = (1 / 4, 1 / 8, 1 / 16, 0)

# Queries are batched so that their bounds can be computed as matrix products.
_QUERY_BATCH_SIZE = 16


def quantise(vector: Column, scale: float) -> Column:
    """Compute ``floor(scale * x)`` per component, clamped to bigint; null unless all are finite."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    all_finite = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(scaled, lambda x: F.floor(x)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``.
    With ``exclude_self``, candidates with the same id as the query are skipped.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Scores
    that overflow a bigint are ranked by their unclamped value and clamped in the output. Duplicate
    candidates are ranked separately; queries are deduplicated by id, keeping the smallest vector.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialise(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = materialise(
        _filter_valid_vectors(candidates).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    num_query_blocks = _compute_block_count(queries, block_components)
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        _compute_block_count(candidates, block_components),
        math.ceil(num_cores / num_query_blocks),
    )

    query_side = queries.select(
        F.pmod(F.hash("vec_id"), F.lit(num_query_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))).alias("shard"),
        "vec_id",
        "vector",
    )
    candidate_side = candidates.select(
        F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1))).alias("block"),
        F.pmod(F.hash("serial"), F.lit(num_shards)).alias("shard"),
        "vec_id",
        "vector",
    )
    # This stage is CPU-bound even on little data, so small partitions must not be coalesced.
    max_tasks = max(
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        4 * num_cores,
    )
    num_tasks = min(2 * num_query_blocks * num_shards, max_tasks)
    query_side, candidate_side = (
        side.repartition(num_tasks, "block", "shard").groupBy("block", "shard")
        for side in (query_side, candidate_side)
    )
    local_top_k = query_side.cogroup(candidate_side).applyInArrow(
        lambda block, shard: _search_block(block, shard, k, exclude_self),
        "query_id bigint, vec_id bigint, score bigint, excess double",
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), F.desc("excess"), "vec_id"
    )
    return local_top_k.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class SortedLists:
    """Per-dimension sorted lists over a block of candidates, given in tie-breaking order."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._knowledge = list(self._read_in_order(vectors))

    def top_k(
        self, queries: np.ndarray, k: int, allowed_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, candidate indices and scores resolved at each bounds check.

        ``allowed_mask`` marks the eligible candidates for each query.
        """
        pending = np.arange(len(queries))
        candidate_rows = np.arange(len(self._vectors))
        lower_weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        upper_weights = np.roll(lower_weights, queries.shape[1], axis=1)
        active_mask = allowed_mask
        for bounds in self._knowledge:
            bounds = (
                bounds if len(candidate_rows) == len(bounds) else bounds[candidate_rows]
            )
            lower = lower_weights[pending] @ bounds.T
            upper = upper_weights[pending] @ bounds.T
            active_mask = _prune_candidates(lower, upper, active_mask, k)

            resolved = np.count_nonzero(active_mask, axis=1) <= k
            query_idx, match_idx = np.nonzero(active_mask[resolved])
            query_idx = pending[resolved][query_idx]
            match_idx = candidate_rows[match_idx]
            yield query_idx, match_idx, (
                queries[query_idx] * self._vectors[match_idx]
            ).sum(axis=1)
            if resolved.all():
                return
            pending = pending[~resolved]
            active_mask = active_mask[~resolved]
            is_active = active_mask.any(axis=0)
            candidate_rows = candidate_rows[is_active]
            active_mask = active_mask[:, is_active]

    @staticmethod
    def _read_in_order(vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the lower and upper bounds of every vector component at each bounds check."""
        size = len(vectors)
        dims = np.arange(vectors.shape[1])
        sorted_idx = np.argsort(vectors, axis=0)
        sorted_values = vectors[sorted_idx, dims]
        seen = np.zeros_like(vectors)
        is_seen = np.zeros(vectors.shape, dtype=bool)
        depth = 0
        for unread_fraction in _CHECKPOINT_UNREAD_FRACTIONS:
            prev_depth = depth
            depth = math.ceil(size * (1 - unread_fraction) / 2)
            for scan_slice in (
                slice(prev_depth, depth),
                slice(size - depth, size - prev_depth),
            ):
                seen[sorted_idx[scan_slice], dims] = sorted_values[scan_slice]
                is_seen[sorted_idx[scan_slice], dims] = True
            cursors = sorted_values[depth - 1], sorted_values[size - depth]
            yield np.hstack([np.where(is_seen, seen, cursor) for cursor in cursors])


def _prune_candidates(
    lower: np.ndarray, upper: np.ndarray, active_mask: np.ndarray, k: int
) -> np.ndarray:
    """Prune candidates guaranteed to rank below k others, by score and then by position."""
    if lower.shape[1] <= k:
        return active_mask
    lower = np.where(active_mask, lower, -np.inf)
    cutoff = np.partition(lower, -k, axis=1)[:, [-k]]
    active_mask = active_mask & (upper >= cutoff)
    tied = np.flatnonzero(
        (active_mask & (upper == cutoff) & (lower == cutoff)).any(axis=1)
    )
    at_cutoff = lower[tied] == cutoff[tied]
    num_ahead = (
        (lower[tied] > cutoff[tied]).sum(axis=1, keepdims=True)
        + at_cutoff.cumsum(axis=1)
        - at_cutoff
    )
    active_mask[tied] &= (upper[tied] > cutoff[tied]) | (num_ahead < k)
    return active_mask


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    empty = np.zeros(0, dtype=np.int64)
    results = [(empty, empty, *_split_scores(empty))]
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        query_matrix, candidate_matrix = _to_exact_matrices(
            queries["vector"], candidates["vector"]
        )
        index = SortedLists(candidate_matrix)
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            allowed_mask = (query_ids[batch, None] != candidate_ids) | (
                not exclude_self
            )
            for query_idx, match_idx, scores in index.top_k(
                query_matrix[batch], k, allowed_mask
            ):
                results.append(
                    (
                        query_ids[batch][query_idx],
                        candidate_ids[match_idx],
                        *_split_scores(scores),
                    )
                )
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score", "excess"])


def _split_scores(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each score into its value clamped to the bigint range and the overflow."""
    clamped = np.clip(scores, -(2**63), 2**63 - 1)
    return clamped.astype(np.int64), (scores - clamped).astype(np.float64)


def _to_exact_matrices(*vector_cols: pa.ChunkedArray) -> list[np.ndarray]:
    """Pad queries and candidates to the same width, using the fastest dtype with exact bounds."""
    arrays = [col.combine_chunks() for col in vector_cols]
    lengths = [vectors.value_lengths().to_numpy() for vectors in arrays]
    dims = np.arange(max(1, *(length.max() for length in lengths)))
    matrices = [
        np.zeros((len(vectors), len(dims)), dtype=np.int64) for vectors in arrays
    ]
    for matrix, vectors, length in zip(matrices, arrays, lengths, strict=True):
        matrix[dims < length[:, None]] = vectors.flatten().to_numpy()

    abs_queries, abs_candidates = (
        np.abs(matrix.astype(np.float64)) for matrix in matrices
    )
    score_bound = max(abs_queries.sum(axis=1).max(), 1) * max(abs_candidates.max(), 1)
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("vector").cast("array<bigint>")
    # The explode blocks predicate pushdown, so a derived vector column is evaluated only once.
    projected = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.explode(F.array(vector)).alias("vector"),
    )
    return projected.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _compute_block_count(vectors: DataFrame, block_components: int) -> int:
    num_vectors, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(num_vectors * (max_dim or 1) / block_components))
