"""Exact Jaccard similarity self-join on word shingles, via T-occurrence search in a sharded index.

1. Documents with identical shingle sets form an equivalence *class*, represented by one set.
2. A prefilter drops sets that share too few shingles with the rest of the corpus.
3. The remaining sets are partitioned into bounded-size index shards, co-locating likely matches.
4. Each set is routed as a query to the shards that share one of its rarest shingles, where
   :mod:`~forecourt.llm.divide_skip` finds the sets that reach the required overlap.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.divide_skip import InvertedIndex
from forecourt.llm.support.arrays import (
    expand_ranges,
    counts_to_offsets,
    counts_to_group_ids,
    run_start_mask,
    to_struct_array,
)
from forecourt.llm.support.documents import (
    KEY,
    key_columns,
    to_keyed_rows,
    to_keyed_texts,
    take_keys,
    deduplicate_by_key,
    restore_rows,
)
from forecourt.llm.support.hashing import mix64, rolling_hashes
from forecourt.llm.support.marks import find_repeated_spans, screening_hashes
from forecourt.llm.support.parcels import (
    Arrays,
    Exchange,
    compute_bucket_count,
    get_records_per_bucket,
)
from forecourt.llm.support.texts import TextBuffer, Words, apply_to_texts
from forecourt.operators.components import connected_components
from forecourt.operators.joins import skew_join
from forecourt.storage.scratch import Workspace

# A set's weight is its shingle count plus this overhead, which also bounds the sets per shard.
_SET_OVERHEAD = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A shingle is
    ``shingle_words`` consecutive words; a shorter text forms a single shingle. A null text, or one
    without words, has an empty shingle set and never matches.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))


DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``class_id`` is the
    smallest id with the same shingle set; either may be the row's own id. Null ids sort last,
    duplicate rows get identical results, other columns are ignored, and empty input produces empty
    output.
    """
    return _assign_groups(docs, similarity).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "first.doc_id AS class_id",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group of near-duplicates.

    Documents without words are all kept. Exact duplicate rows are reduced to one.
    """
    grouped = _assign_groups(docs, similarity)
    canonical_keys = (
        grouped.filter("doc = leader.doc AND variant = leader.variant")
        .select(*KEY)
        .distinct()
    )
    return restore_rows(
        deduplicate_by_key(to_keyed_rows(docs), *KEY).join(canonical_keys, list(KEY))
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return all matching class pairs as ``left_id``, ``right_id``, ``n_common`` and ``jaccard``.

    The ids are the ``class_id`` values from :func:`find_near_duplicate_groups`. Use that function
    for deduplication: unlike this one, its output is not quadratic in the size of a group of
    near-duplicates.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(docs, similarity, workspace)
        edges = join.search(join.homes, join.visits(join.homes), all_links=True)
        for side in "ab":
            nodes = join.sets.selectExpr(
                f"node AS {side}", f"struct(first, size) AS set_{side}"
            )
            edges = skew_join(edges, nodes, side)
        return workspace.keep(
            edges.selectExpr(
                "least(set_a.first, set_b.first).doc_id AS left_id",
                "greatest(set_a.first, set_b.first).doc_id AS right_id",
                "n_common",
                "n_common / (set_a.size + set_b.size - n_common) AS jaccard",
            )
        )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, shingle count and group representatives.

    ``first`` is the smallest member of the row's class, and ``leader`` that of its component.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(docs, similarity, workspace)
        matched_sets = join.sets.select("node", "digest", "first").join(
            join.components(), "node"
        )
        leaders = matched_sets.groupBy("component").agg(F.min("first").alias("leader"))
        leader_by_digest = skew_join(matched_sets, leaders, "component").select(
            "digest", "leader"
        )
        classes = join.classes.join(leader_by_digest, "digest", "left")
        row_key = F.struct(*KEY, "doc_id")
        return workspace.keep(
            skew_join(join.members, classes, "digest", how="left").select(
                *KEY,
                "doc_id",
                "n_shingles",
                F.coalesce("first", row_key).alias("first"),
                F.coalesce("leader", "first", row_key).alias("leader"),
            )
        )


class _SimilarityJoin:
    """The intermediate DataFrames of a similarity self-join.

    Attributes:
        members: The key, ``n_shingles`` and shingle set ``digest`` of each input row.
        classes: The smallest member (``first``) for each digest of a non-empty set.
        sets: The ``node`` id, ``size`` and ``shingles`` of each class that passed the prefilter.
        prefixes: Each node's rarest shingles, limited to those that also occur in another node.
        homes: The home ``shard`` that indexes each node, with the node id as its ``label``.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, workspace: Workspace
    ) -> None:
        self._spark = docs.sparkSession
        self._similarity = similarity
        self._store = workspace.store
        self._shard_weight = get_records_per_bucket(self._spark)
        summary = self._of_text(
            _digest_shingle_sets, "n_shingles bigint, digest binary"
        ).alias("summary")
        self.members = self._store(
            docs.select(*key_columns(), "doc_id", summary).select(
                *KEY, "doc_id", "summary.*"
            )
        )
        self.classes = self._store(
            self.members.filter("n_shingles > 0")
            .groupBy("digest", F.col("n_shingles").alias("size"))
            .agg(F.min(F.struct(*KEY, "doc_id")).alias("first"))
        )
        self.sets = self._store(self._screened_sets(to_keyed_texts(docs)))
        self.prefixes = self._store(self._rarest_shingles())
        self.homes = self._store(self._deal_into_shards())

    def components(self) -> DataFrame:
        """Return ``node`` and ``component`` for every set that has a match.

        Pairs within a known component are skipped, so a group of near-duplicates costs about one
        search per member. The first pass searches only each set's home shard, which also indexes
        the set's anchor node (``guide``). The second checks all candidates across components.
        """
        anchors = self.homes.selectExpr("guide AS node", "shard", "guide AS label")
        home_shards = self.homes.select("node", "shard", "label")
        local_edges = self._store(
            self.search(home_shards.union(anchors).distinct(), home_shards)
        )
        components = self._connect(local_edges)

        assignments = home_shards.join(components, "node", "left").withColumn(
            "label", F.coalesce("component", "node")
        )
        probes = self.visits(assignments)
        if (
            probes.isEmpty()
            or (cross_edges := self._store(self.search(assignments, probes))).isEmpty()
        ):
            return components
        return self._connect(local_edges.union(cross_edges))

    def visits(self, assignments: DataFrame) -> DataFrame:
        """Return the shards where each node shares a prefix shingle with a lower-labelled node."""
        postings = self.prefixes.join(
            assignments.select("node", "shard", "label"), "node"
        )
        label_ranges = postings.groupBy("token").agg(
            F.min("label").alias("least"), F.max("label").alias("greatest")
        )
        cross_label_postings = self._store(
            skew_join(postings, label_ranges.filter("least < greatest"), "token")
        )
        shard_min_labels = cross_label_postings.groupBy("token", "shard").agg(
            F.min("label").alias("host")
        )
        query_postings = cross_label_postings.filter("label > least").select(
            "token", "node", "label"
        )
        candidates = skew_join(query_postings, shard_min_labels, "token").filter(
            "host < label"
        )
        return self._store(candidates.select("node", "shard", "label").distinct())

    def search(
        self, indexed: DataFrame, probes: DataFrame, all_links: bool = False
    ) -> DataFrame:
        """Return edges (``a``, ``b``, ``n_common``) from probes to lower-labelled indexed nodes.

        To handle skew, a shard with too many probes is replicated, and its probes are split across
        the replicas.
        """
        sets = self.sets.select("node", "size", "shingles")
        similarity = self._similarity
        replica_counts = self._store(
            probes.join(sets, "node").groupBy("shard").agg(self._parts_needed())
        )
        queries = skew_join(probes, replica_counts, "shard").withColumn(
            "part", _node_partition_id()
        )
        replicas = indexed.join(replica_counts, "shard").withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )

        def search_partition(rows: pa.Table) -> pa.Table:
            return _search_shard(rows, similarity, all_links)

        columns = "shard", "part", "node", "label"
        return (
            replicas.select(*columns, F.lit(False).alias("is_query"))
            .union(queries.select(*columns, F.lit(True)))
            .join(sets.drop("size"), "node")
            .groupBy("shard", "part")
            .applyInArrow(search_partition, "a bigint, b bigint, n_common bigint")
        )

    def _screened_sets(self, texts: DataFrame) -> DataFrame:
        """Return the sets that may have a match, using a prefix filter in hash order.

        At threshold t, matching sets share at least a fraction t of the larger set. If each is
        truncated to its first 1 - 3t/4, the prefixes still share at least t/4 of either set.
        """
        percent = self._similarity.percent
        total_shingles = self.members.agg(F.sum("n_shingles")).first()[0] or 0
        exchange = Exchange.sized_for(
            self._spark, total_shingles * (400 - 3 * percent) / 400
        )
        emit_prefixes = partial(_emit_prefix_shingles, similarity=self._similarity)
        n_shared = F.expr("aggregate(spans.length, 0L, (sum, length) -> sum + length)")
        candidates = self._store(
            find_repeated_spans(texts, emit_prefixes, exchange)
            .select(*KEY, n_shared.alias("n_shared"))
            .join(self.classes.select("*", "first.doc", "first.variant"), list(KEY))
            .filter(400 * F.col("n_shared") >= percent * F.col("size"))
        )
        shingle_lists = self._of_text(_compute_shingle_lists, "array<bigint>").alias(
            "shingles"
        )
        return (
            deduplicate_by_key(texts, *KEY)
            .join(candidates, list(KEY))
            .select("digest", "first", "size", shingle_lists)
            .withColumn("node", F.monotonically_increasing_id())
        )

    def _rarest_shingles(self) -> DataFrame:
        """Return each set's prefix in ascending frequency order, omitting unshared shingles.

        The prefix is one longer than the number of shingles a match may lack, so matching sets
        always share a prefix shingle.
        """
        postings = self.sets.select(
            "node", "size", F.explode("shingles").alias("token")
        )
        shared_tokens = postings.groupBy("token").count().filter("count > 1")
        node_window = Window.partitionBy("node").orderBy(F.desc("count"), "token")
        n_rarer = F.col("size") - F.row_number().over(node_window)
        return (
            skew_join(postings, shared_tokens, "token")
            .withColumn("rarer", n_rarer)
            .filter(
                100 * F.col("rarer") <= (100 - self._similarity.percent) * F.col("size")
            )
            .select("node", "token")
        )

    def _deal_into_shards(self) -> DataFrame:
        """Shard nodes by their anchor (``guide``), the smallest node sharing a prefix shingle.

        An anchor's group is salted into several parts if it would exceed the shard weight limit.
        """
        token_anchors = self.prefixes.groupBy("token").agg(
            F.min("node").alias("guide"), F.count("*").alias("holders")
        )
        node_anchors = self._store(
            skew_join(self.prefixes, token_anchors.filter("holders > 1"), "token")
            .groupBy("node")
            .agg(F.min("guide").alias("guide"))
            .join(self.sets.select("node", "size"), "node")
        )
        total_weight = (
            node_anchors.agg(F.sum(F.col("size") + _SET_OVERHEAD)).first()[0] or 0
        )
        n_shards = F.lit(compute_bucket_count(self._spark, 2 * total_weight))
        part_counts = node_anchors.groupBy("guide").agg(self._parts_needed())
        return skew_join(node_anchors, part_counts, "guide").select(
            "node",
            "guide",
            F.pmod(F.xxhash64("guide", _node_partition_id()), n_shards).alias("shard"),
            F.col("node").alias("label"),
        )

    def _connect(self, edges: DataFrame) -> DataFrame:
        return self._store(
            connected_components(edges.select("a", "b")).select("node", "component")
        )

    def _parts_needed(self) -> Column:
        return F.ceil(F.sum(F.col("size") + _SET_OVERHEAD) / self._shard_weight).alias(
            "parts"
        )

    def _of_text(self, kernel: Callable[..., pa.Array], return_type: str) -> Column:
        width = self._similarity.shingle_words
        return apply_to_texts(partial(kernel, width=width), return_type, F.col("text"))


def _node_partition_id() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("parts"))


def _compute_shingle_sets(
    texts: TextBuffer, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    words = Words(texts)
    hashes = words.hashes(lower=True)
    window_hashes = rolling_hashes(hashes, width)
    parts = [
        (
            np.sort(window_hashes[start : start + count - width + 1])
            if count >= width
            else mix64(rolling_hashes(hashes[start : start + count], max(count, 1)))
        )
        for start, count in zip(
            words.firsts.tolist(), words.counts.tolist(), strict=True
        )
    ]
    shingles = np.concatenate(parts)
    text_ids = counts_to_group_ids([len(part) for part in parts])
    distinct_mask = run_start_mask(text_ids, shingles)
    return shingles[distinct_mask], np.bincount(
        text_ids[distinct_mask], minlength=len(texts)
    )


def _compute_shingle_lists(texts: TextBuffer, width: int) -> pa.ListArray:
    shingles, sizes = _compute_shingle_sets(texts, width)
    return pa.ListArray.from_arrays(counts_to_offsets(sizes), shingles)


def _digest_shingle_sets(texts: TextBuffer, width: int) -> pa.StructArray:
    """Return the size and a 128-bit digest of each text's shingle set."""
    shingles, sizes = _compute_shingle_sets(texts, width)
    offsets = counts_to_offsets(sizes)
    mixed = mix64(shingles)
    sums = np.stack(
        [np.diff(counts_to_offsets(terms)[offsets]) for terms in (mixed, mix64(mixed))],
        axis=1,
    )
    return to_struct_array(
        n_shingles=sizes, digest=pa.array(map(bytes, sums), pa.binary())
    )


def _emit_prefix_shingles(
    texts: TextBuffer, batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Arrays]:
    shingles, sizes = _compute_shingle_sets(texts, similarity.shingle_words)
    prefix_lengths = -(-sizes * (400 - 3 * similarity.percent) // 400)
    text_ids = counts_to_group_ids(prefix_lengths)
    starts = counts_to_offsets(sizes)[:-1]
    prefix_indices = expand_ranges(starts, prefix_lengths)
    yield {
        **screening_hashes(mix64(shingles[prefix_indices])),
        **take_keys(batch, text_ids),
        "start": prefix_indices - starts[text_ids],
        "length": np.ones(len(prefix_indices), dtype=np.int64),
    }


def _search_shard(
    rows: pa.Table, similarity: SimilarityConfig, all_links: bool
) -> pa.Table:
    """Run all queries against one shard, skipping already connected sets unless ``all_links``."""
    rows = rows.sort_by([("is_query", "ascending"), ("label", "ascending")])
    nodes = rows["node"].to_numpy()
    labels = rows["label"].to_numpy()
    shingles = rows["shingles"].combine_chunks()
    indexed = slice(np.count_nonzero(~rows["is_query"].to_numpy()))
    sizes = shingles[indexed].value_lengths().to_numpy().astype(np.int64)
    index = InvertedIndex(shingles[indexed].flatten().to_numpy(), sizes)

    bitmaps = _build_parity_bitmaps(shingles)
    components, edges = labels.copy(), []
    for probe in range(index.n_sets, len(nodes)):
        query = shingles[probe].values.to_numpy()
        required = similarity.required_overlap(len(query), sizes)
        eligible = (labels[indexed] < labels[probe]) & (
            components[indexed] != components[probe]
        )
        eligible &= required <= np.minimum(sizes, len(query))
        min_distance = np.bitwise_count(
            bitmaps[indexed][eligible] ^ bitmaps[probe]
        ).sum(axis=1)
        eligible[eligible] = (
            min_distance <= (sizes + len(query) - 2 * required)[eligible]
        )
        if not eligible.any():
            continue
        for candidate, overlap in index.search(
            query, int(required[eligible].min()), eligible
        ):
            if overlap >= required[candidate]:
                edges.append((nodes[probe], nodes[candidate], overlap))
                if not all_links:
                    components[components == components[candidate]] = components[probe]
                    eligible &= components[indexed] != components[probe]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 3).T), ["a", "b", "n_common"]
    )


def _build_parity_bitmaps(sets: pa.ListArray) -> np.ndarray:
    """Build a parity bitmap for each set, in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference. This lets a search prune the near misses in a large group, which appear in almost
    all of the query's posting lists.
    """
    shingles = sets.flatten().to_numpy()
    n_bits = max(64, 1 << (4 * len(shingles) // len(sets)).bit_length())
    parity = np.zeros(len(sets) * n_bits, dtype=np.uint8)
    bit_indices = counts_to_group_ids(sets.value_lengths().to_numpy()) * n_bits + (
        shingles & n_bits - 1
    )
    np.bitwise_xor.at(parity, bit_indices, np.uint8(1))
    return np.packbits(parity).view(np.uint64).reshape(len(sets), -1)
