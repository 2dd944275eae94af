"""Test the generic operators against brute force, on data with a hot key, nulls and duplicates."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from forecourt.operators import intervals, quantiles, scans
from forecourt.operators.as_of import as_of_join
from forecourt.operators.components import connected_components
from forecourt.operators.dedup import keep_first, keep_last, nulls_last_key
from forecourt.operators.joins import skew_join
from forecourt.operators.numbering import add_row_numbers
from forecourt.operators.profiling import profile_text_columns
from forecourt.session import temporary_conf
from tests.helpers import to_multiset, get_executed_plan, frame, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SKEWED_KEYS = [1] * 8 + [None] * 4 + list(range(2, 10))


def group_rows(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups.items()


def brute_force_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def spans(rng):
    starts = [
        (rng.choice(SKEWED_KEYS[:8] + SKEWED_KEYS[12:]), rng.randrange(400))
        for _ in range(250)
    ]
    return [
        (key, start, start + rng.choice([1, 1, 2, 3, 5, 8] * 9 + [120]), owner)
        for owner, (key, start) in enumerate(starts)
    ]


@pytest.fixture
def span_frame(spark, spans):
    return frame(spark, "key int, start int, end int, owner int", spans)


@pytest.mark.parametrize("slice_rows", ["1", "60", "100000"])
def test_scan_results_are_independent_of_slice_size(spark, rng, slice_rows):
    data = [
        (rng.choice(SKEWED_KEYS), position, rng.choice([None, *range(-3, 50)]))
        for position in range(300)
    ]
    df = frame(spark, "key int, place int, value int", data)
    value = F.col("value")
    with temporary_conf(spark, {scans.SLICE_ROWS_SETTING: slice_rows}):
        groups = scans.OrderedGroups.sized_for(df, ["key"], ["place"])
    assert (groups.cuts is None) == (slice_rows == "100000")
    result = groups.scan(
        df,
        summed=scans.sum_before(value),
        highest=scans.max_before(value),
        overall=scans.group_sum(value),
        previous=scans.lag_struct("value"),
        following=scans.lead_struct("value"),
    )

    expected = []
    for key, rows in group_rows(data):
        values = [value for _, value in rows]
        padded = [None, *((value,) for value in values), None]
        for index, row in enumerate(rows):
            preceding = [value for value in values[:index] if value is not None]
            aggregates = (
                sum(preceding),
                max(preceding, default=None),
                sum(filter(None, values)),
            )
            expected.append((key, *row, *aggregates, padded[index], padded[index + 2]))
    assert to_multiset(result.drop("_slice")) == to_multiset(expected)


def test_scan_splits_skewed_group_into_small_slices(spark):
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    with temporary_conf(spark, {scans.SLICE_ROWS_SETTING: "1000"}):
        groups = scans.OrderedGroups.sized_for(df, ["key"], ["id"])
    hot_key_df = groups.scan(df, place=scans.sum_before(F.lit(1))).filter("key = -1")
    assert hot_key_df.filter("place * 3 != id").isEmpty()
    assert (
        max(size for _, size in collect_rows(hot_key_df.groupBy("_slice").count()))
        < 10_000
    )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, -1, id) AS key", "xxhash64(id) AS value"
    )
    counts_df = df.groupBy("key").count()
    conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_conf(spark, conf):
        plain_join_df, skew_join_df = (
            joined_df.groupBy("key").agg(F.max("value"), F.sum("count"))
            for joined_df in (
                df.join(counts_df, "key"),
                skew_join(df, counts_df, "key"),
            )
        )
        assert "skew=true" not in get_executed_plan(plain_join_df)
        assert "skew=true" in get_executed_plan(skew_join_df)
        assert to_multiset(skew_join_df) == to_multiset(plain_join_df)


def test_add_row_numbers_sorts_rows_and_spreads_duplicates_across_partitions(spark):
    df = spark.range(3_000, numPartitions=8).selectExpr(
        "IF(id % 4 > 0, 7, nullif(id, 8)) AS n"
    )
    numbered_df = add_row_numbers(df, [F.desc_nulls_last("n")])
    values = sorted((n for (n,) in collect_rows(df) if n is not None), reverse=True)
    assert collect_rows(numbered_df) == list(enumerate([*values, None], start=1))
    assert (
        numbered_df.select("n", F.spark_partition_id())
        .filter("n = 7")
        .distinct()
        .count()
        > 1
    )


def test_keep_first_and_keep_last_deduplicate_by_key(spark):
    data = [(1, 5, "a"), (1, None, "b"), (1, 9, None), (None, 2, "c"), (None, 3, "d")]
    df = frame(spark, "key int, at int, value string", data)
    assert to_multiset(keep_first(df, ["key"], ["at"])) == to_multiset(
        [(1, None, "b"), (None, 2, "c")]
    )
    assert to_multiset(keep_last(df, ["key"], ["at"])) == to_multiset(
        [(1, 9, None), (None, 3, "d")]
    )
    latest_df = keep_last(
        df, ["key"], [nulls_last_key("at")], F.count("*").alias("versions")
    )
    assert to_multiset(latest_df) == to_multiset([(1, None, "b", 3), (None, 3, "d", 2)])


def test_disjoint_intervals_merged_intervals_and_gaps_match_brute_force(
    spans, span_frame
):
    covered = {
        (key, point) for key, start, end, _ in spans for point in range(start, end)
    }
    starts = sorted(
        (key, point) for key, point in covered if (key, point - 1) not in covered
    )
    ends = sorted(
        (key, point + 1) for key, point in covered if (key, point + 1) not in covered
    )
    merged = [
        (key, start, end) for (key, start), (_, end) in zip(starts, ends, strict=True)
    ]

    disjoint = collect_rows(intervals.to_disjoint_intervals(span_frame, ["key"]))
    assert to_multiset(
        (key, t) for key, start, end in disjoint for t in range(start, end)
    ) == to_multiset(covered)
    assert to_multiset(intervals.merge_intervals(span_frame, ["key"])) == to_multiset(
        merged
    )
    gaps = [(a[0], a[2], b[1]) for a, b in pairwise(merged) if a[0] == b[0]]
    assert to_multiset(intervals.find_gaps(span_frame, ["key"])) == to_multiset(gaps)


def test_overlaps_match_brute_force(spans, span_frame):
    sorted_spans = sorted(spans, key=lambda span: (span[1], span[3]))
    pairs = [
        (a[0], a[3], b[3], b[1], min(a[2], b[2]))
        for a, b in combinations(sorted_spans, 2)
        if a[0] == b[0] and b[1] < a[2]
    ]
    assert to_multiset(
        intervals.find_overlapping_pairs(span_frame, ["key"], "owner")
    ) == to_multiset(pairs)

    edges = collect_rows(intervals.build_overlap_edges(span_frame, ["key"], "owner"))
    assert set(edges) <= {pair[1:3] for pair in pairs}
    assert len({dst for _, dst in edges}) == len(edges)
    assert to_multiset(brute_force_components(edges)) == to_multiset(
        brute_force_components(pair[1:3] for pair in pairs)
    )


def test_concurrency_matches_brute_force(spans, span_frame):
    concurrency = Counter(
        (key, point) for key, start, end, _ in spans for point in range(start, end)
    )
    endpoints = {(key, point) for key, start, end, _ in spans for point in (start, end)}
    changes = [
        (k, t, concurrency[k, t])
        for k, t in endpoints
        if concurrency[k, t] != concurrency[k, t - 1]
    ]
    assert to_multiset(
        intervals.compute_concurrency(span_frame, ["key"])
    ) == to_multiset(changes)


def test_as_of_join_matches_brute_force(spark, rng):
    times = [None, *range(12)]
    probes = [(rng.choice(SKEWED_KEYS), rng.choice(times)) for _ in range(200)]
    versions = [(rng.choice(SKEWED_KEYS), rng.choice(times), seq) for seq in range(60)]

    def get_version_as_of(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (since, seq) for k, since, seq in versions if k == key and since is not None
        ]
        return max(
            (version for version in candidates if version[0] <= time), default=None
        )

    result = as_of_join(
        frame(spark, "key int, at int", probes),
        frame(spark, "key int, since int, seq int", versions),
        "key",
        "at",
        "since",
        tie_breaker="seq",
    )
    assert to_multiset(result) == to_multiset(
        (*probe, get_version_as_of(*probe)) for probe in probes
    )


def test_quantiles_match_brute_force(spark, rng):
    data = [
        (rng.choice(SKEWED_KEYS), rng.choice([None, *range(40)])) for _ in range(400)
    ] + [(0, None)]
    ranked_df = quantiles.rank_distinct_values(
        frame(spark, "key int, value int", data), ["key"], "value"
    )
    result = ranked_df.groupBy("key").agg(
        quantiles.median("value"), quantiles.percentile("value", Fraction(9, 10))
    )
    expected = [(0, None, None)]
    for key, rows in group_rows(row for row in data if row[1] is not None):
        values = sorted(value for (value,) in rows)
        expected.append(
            (key, statistics.median(values), values[(9 * len(values) - 1) // 10])
        )
    assert to_multiset(result) == to_multiset(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark, rng):
    chain_edges = list(pairwise(range(1_000, 1_600)))
    star_edges = [(-(2**63), leaf) for leaf in range(2_000, 2_300)]
    random_edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *random_edges[:20],
        (5_000, 5_000),
    ]
    with temporary_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        df = frame(spark, "a bigint, b bigint", [*edges, (None, 1)])
        assert to_multiset(connected_components(df, block_links=200)) == to_multiset(
            brute_force_components(edges)
        )


def test_profile_text_columns(spark):
    data = [("a", "y", None), ("a", "x", None), ("b", None, None), (None, None, None)]
    df = frame(spark, "common string, tied string, unused string", data)
    assert to_multiset(profile_text_columns(df)) == to_multiset(
        [("common", 3, 2, "a", 2), ("tied", 2, 2, "x", 1), ("unused", 0, 0, None, None)]
    )
