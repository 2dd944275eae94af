"""Connected components by iterative graph contraction.

Each pass shuffles the edges by node, merges the locally connected nodes within each task, and
continues with the edges between the merged nodes. The root node is chosen by a hash that is
reseeded on every pass, so the graph shrinks by a constant factor on average regardless of id
order (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). A path of
any length therefore takes a logarithmic number of passes over progressively less data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import skew_join
from forecourt.storage.scratch import materialise

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_BLOCK = 2_000_000

# Once the remaining edges fit in this fraction of a block, a single task runs the final pass.
_LAST_PASS_SHARE = 0.01

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Find the connected components of an undirected graph given as two columns of integer ids.

    Returns ``node``, ``component`` (the smallest node id in the component) and ``component_size``
    for every node that has an edge to another node.
    """
    edges = (
        edges.toDF("a", "b")
        .selectExpr("bigint(a) AS a", "bigint(b) AS b")
        .filter("a != b")
    )
    edges, roots_by_pass = materialise(edges), []
    while (num_edges := edges.count()) or not roots_by_pass:
        is_last_pass = num_edges <= block_links * _LAST_PASS_SHARE
        roots, edges = _contract_graph(
            edges, len(roots_by_pass), block_links, is_last_pass
        )
        roots_by_pass.append(roots)

    final_roots = roots_by_pass.pop()
    for prev_roots in reversed(roots_by_pass):
        root_lookup = final_roots.selectExpr("node AS root", "root AS final_root")
        final_roots = skew_join(prev_roots, root_lookup, "root", how="left").selectExpr(
            "node", "coalesce(final_root, root) AS root"
        )
    if roots_by_pass:
        final_roots = materialise(final_roots)
    components = final_roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(final_roots, components, "root").drop("root")


def _contract_graph(
    edges: DataFrame, seed: int, block_links: int, is_last_pass: bool
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction pass; return each node's root and the remaining edges between roots."""
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    # Rebalancing co-locates each node's edges, but splits high-degree nodes across several tasks.
    partitioned = (
        symmetric_edges.coalesce(1)
        if is_last_pass
        else symmetric_edges.hint("rebalance", "a")
    )
    ranked = partitioned.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_rank", f"xxhash64({seed}, b) AS b_rank"
    )
    # The merge depends on each task's input order, so materialise it to keep later reads stable.
    local_roots = materialise(
        ranked.mapInArrow(
            _make_block_merger(block_links), "node bigint, seen bigint, at_home boolean"
        )
    )
    if is_last_pass:
        return local_roots.selectExpr("node", "seen AS root"), edges.limit(0)
    roots = (
        local_roots.filter("at_home").groupBy("node").agg(F.min("seen").alias("root"))
    )
    remaining_edges = (
        local_roots.join(roots, "node")
        .filter("seen != root")
        .selectExpr("least(seen, root) AS a", "greatest(seen, root) AS b")
        .distinct()
    )
    return roots, materialise(remaining_edges)


def _make_block_merger(block_links: int) -> Callable[[Batches], Batches]:
    """Build the per-task union-find as a closure, so executors do not need this package."""

    def merge_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, a_rank, b_rank = (
            col.to_numpy() for col in pa.Table.from_batches(block).columns
        )
        nodes, first_idx, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.r_[a_rank, b_rank][first_idx])
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
        is_source = np.bincount(endpoints[0], minlength=len(nodes)) > 0

        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            {"node": nodes, "seen": nodes[parent], "at_home": is_source}
        )

    def merge_blocks(batches: Batches) -> Batches:
        block, num_rows = [], 0
        for batch in batches:
            block.append(batch)
            num_rows += batch.num_rows
            if num_rows >= block_links:
                yield merge_block(block)
                block, num_rows = [], 0
        if num_rows:
            yield merge_block(block)

    return merge_blocks
