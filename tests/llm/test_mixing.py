import math
import random
from collections import Counter, defaultdict

import pytest

from forecourt.llm.mixing import (
    MixConfig,
    cyclic_weights,
    fixed_weights,
    mix_documents,
    plan_mix,
)
from forecourt.session import temporary_conf
from tests.helpers import to_multiset, frame

CORPUS_SCHEMA = "doc_id bigint, text string, source string"


def make_corpus_df(spark, sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, "w\t" * size, source) for doc_id, (source, size) in enumerate(pairs)
    ]
    return frame(spark, CORPUS_SCHEMA, rows)


def group_by_source(plan):
    groups = defaultdict(list)
    for row in plan:
        groups[row.source].append(row)
    return groups


def test_caps_targets_and_redistributes_excess(spark):
    # In code point order, B, a, b and null get weights 1, 2, 3 and 1. Source b is capped first;
    # null only reaches its cap once b's excess has been redistributed.
    sizes = {"a": [10] * 30, "B": [10] * 35 + [0], "b": [10], None: [30, 10]}
    plan = group_by_source(
        plan_mix(
            make_corpus_df(spark, sizes), MixConfig(cyclic_weights([1, 2, 3]))
        ).collect()
    )
    targets = {source: rows[0].target for source, rows in plan.items()}
    assert targets == pytest.approx({"B": 550 / 3, "a": 1100 / 3, "b": 30, None: 120})
    sampled_sizes = {
        source: sum(r.copies * r.size for r in rows) for source, rows in plan.items()
    }
    assert sampled_sizes == {"B": 180, "a": 370, "b": 30, None: 120}


@pytest.mark.usefixtures("like_a_cluster")
def test_sampling_rates_follow_exponential_tilt_and_meet_targets(spark):
    rng = random.Random(0)
    doc_counts = {"hot": 200, "up": 60, "down": 80, "out": 10}
    docs_df = make_corpus_df(
        spark,
        {
            s: [int(rng.lognormvariate(3, 1)) + 1 for _ in range(n)]
            for s, n in doc_counts.items()
        },
    )
    config = MixConfig(fixed_weights({"hot": 5, "up": 4, "down": 1}))
    plan = plan_mix(docs_df, config).collect()

    groups = group_by_source(plan)
    assert not any(row.copies for row in groups.pop("out"))
    for rows in groups.values():
        target = rows[0].target
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-5
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            target, rel=0.02
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        smallest = min(rows, key=lambda row: row.size)
        expected_rates = [
            min(3, smallest.rate ** (row.size / smallest.size)) for row in rows
        ]
        assert [row.rate for row in rows] == pytest.approx(expected_rates, rel=1e-5)
    assert to_multiset(plan_mix(docs_df.repartition(7), config)) == to_multiset(plan)


def test_mix_upsamples_whole_rows_and_handles_edge_cases(spark):
    rows = [
        (1, "a " * 200_000, "long"),
        (2, "b c", None),
        (2, "b c", None),
        (None, "d", ""),
        (3, None, ""),
        (4, " ", "blank"),
    ]
    docs_df = frame(spark, CORPUS_SCHEMA, rows).selectExpr(
        "*", "7 AS copies", "8 AS stratum", "9 AS copy"
    )
    mixed_df = mix_documents(
        docs_df, MixConfig(cyclic_weights([1]), share=5, max_copies=2)
    )
    assert mixed_df.columns == ["doc_id", "text", "source", "copies", "stratum", "copy"]
    actual = mixed_df.collect()
    assert Counter(row[:3] for row in actual) == {rows[0]: 2, rows[1]: 4, rows[3]: 2}
    assert sorted(row[3:] for row in actual if row.doc_id == 2) == [
        (7, 8, n) for n in (1, 2, 3, 4)
    ]


def test_rounding_meets_targets_regardless_of_shuffle_partitions(spark):
    docs_df = make_corpus_df(spark, {"hot": [1, 2, 3] * 400, "small": [2] * 303})
    plans = []
    for num_partitions in ("1", "16"):
        with temporary_conf(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            plans.append(plan_mix(docs_df, MixConfig(cyclic_weights([1]))).collect())
    assert to_multiset(plans[0]) == to_multiset(plans[1])
    sampled_sizes = {
        s: sum(row.copies * row.size for row in rows)
        for s, rows in group_by_source(plans[0]).items()
    }
    # Both targets are 1503. The last document is included if at least half of it fits the target.
    assert sampled_sizes["hot"] in (1503, 1504)
    assert sampled_sizes["small"] == 1504
