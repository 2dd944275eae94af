import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm.top_k import SortedLists, quantise, top_k_inner_products
from tests.helpers import to_multiset, collect_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, max(min(-negated_score, 2**63 - 1), -(2**63))


@pytest.mark.parametrize(
    ("reach", "k"), [(1, 7), (30, 20), (10**5, 1), (2 * 10**9, 9), (3, 999)]
)
def test_top_k_matches_brute_force(spark, reach, k):
    rng = random.Random(reach)
    vectors = [[rng.randint(-reach, reach) for _ in range(8)] for _ in range(200)]
    vectors += [vectors[0]] * 100 + [[0] * 8, [], [reach]]
    candidates = list(zip(rng.sample(range(10**4), len(vectors)), vectors))
    queries = candidates[::3] + candidates[-2:]
    candidates += candidates[:4]
    invalid_rows = [(None, [1]), (-1, None), (-2, [1, None])]

    input_dfs = (
        spark.createDataFrame(rows + invalid_rows, VECTORS_SCHEMA)
        for rows in (queries, candidates)
    )
    input_dfs = (
        df.selectExpr("*", "1 AS block", "2 AS serial").coalesce(2) for df in input_dfs
    )
    result_df = top_k_inner_products(*input_dfs, k, block_components=800)
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(queries, candidates, k)
    )


def test_scan_stops_early_when_no_unseen_candidate_can_qualify():
    vectors = np.random.default_rng(0).integers(-5, 6, (500, 4)).astype(float)
    vectors[[17, 400]] = [[90, 90, 0, 1], [80, 80, 1, 0]]
    query = np.array([[1.0, 1, 1, -1]])
    (result_batch,) = SortedLists(vectors).top_k(query, 2, np.ones((1, 500), bool))
    assert [column.tolist() for column in result_batch] == [
        [0, 0],
        [17, 400],
        [179, 161],
    ]


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.03, -1e30],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
    ]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "v array<float>"
    )
    actual = [
        vector
        for (vector,) in collect_rows(vectors_df.select(quantise(F.col("v"), 64)))
    ]
    assert actual == [[32, -1, 1, -(2**63)], [], None, None, None, None]
