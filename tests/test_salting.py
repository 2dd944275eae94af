import random
from functools import reduce

import pytest
from pyspark.sql import functions as F

from forecourt.operators.salting import TASK_ROWS_SETTING, salted_join
from forecourt.plans.facts import reservation_facts
from forecourt.plans.sql.bookings import RESERVATION_FACTS
from forecourt.session import temporary_conf
from tests.helpers import assert_matches_sql, to_multiset, frame, collect_rows

SPARK_DEFAULTS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    rng = random.Random(0)
    keys_by_table = {
        "a": [1] * 30 + [2] * 60 + [3, 4, 5] + [None] * 60,
        "b": [1] * 20 + [3] * 70 + [4, 6] + [None] * 60,
        "c": [1, 1, 2, 3, 5],
    }
    dfs = [
        frame(
            spark, f"key bigint, {name} int", [(key, rng.randint(0, 2)) for key in keys]
        )
        for name, keys in keys_by_table.items()
    ]
    with temporary_conf(spark, {TASK_ROWS_SETTING: "50"}):
        salted_df = salted_join(dfs, "key", how)
    assert to_multiset(salted_df) == to_multiset(
        reduce(lambda left, right: left.join(right, "key", how), dfs)
    )


def test_key_with_small_input_and_high_fanout_is_spread_across_partitions(spark):
    skewed_df = spark.range(6_000, numPartitions=1).selectExpr(
        "if(id < 5000, 0, id) AS key"
    )
    with temporary_conf(spark, SPARK_DEFAULTS):
        joined_df = salted_join([skewed_df, skewed_df], "key").select(
            F.spark_partition_id().alias("task")
        )
        partition_sizes = [
            size for _, size in collect_rows(joined_df.groupBy("task").count())
        ]
    assert sum(partition_sizes) == 5_000**2 + 1_000
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_reservation_facts_match_reference_sql_with_salted_hot_keys(
    spark, awkward_source
):
    with temporary_conf(spark, {TASK_ROWS_SETTING: "200"}):
        facts_df = reservation_facts(spark, awkward_source)
    assert any("scratch-" in file for file in facts_df.inputFiles())
    assert_matches_sql(facts_df, awkward_source, RESERVATION_FACTS)
