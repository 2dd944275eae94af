"""Test that sketch-based estimates stay within their error bounds."""

import math
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from forecourt.operators.profiling import approx_profile_text_columns
from forecourt.plans import estimates
from forecourt.plans.issues import approx_issue_profile
from forecourt.plans.sql.common import (
    ACTIVE_CTE,
    ASSIGNED_CTE,
    MICROS_PER_SECOND,
    micros_between,
)
from forecourt.sources.tables import load_tables
from forecourt.storage.versions import VersionedFolder
from tests.helpers import to_multiset, collect_rows, run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request, test_data, awkward_source, empty_source):
    sources = {
        "large": str(test_data / "sf0.1"),
        "awkward": awkward_source,
        "empty": empty_source,
    }
    return sources[request.param]


def test_approx_vehicles_rented_is_within_error_bounds(spark, source, tmp_path):
    exact_rows = run_sql(
        source,
        f"""
        WITH {ACTIVE_CTE}, {ASSIGNED_CTE}
        SELECT DISTINCT group_id, date_trunc('month', starts)::DATE AS month,
               count(*) OVER this, count(DISTINCT vehicle_id) OVER this,
               count(DISTINCT vehicle_id) OVER (PARTITION BY group_id ORDER BY month)
        FROM active JOIN assigned USING (reservation_id)
        WHERE group_id IS NOT NULL AND starts IS NOT NULL AND vehicle_id IS NOT NULL
        WINDOW this AS (PARTITION BY group_id, month) ORDER BY ALL
        """,
    ).fetchall()
    approx_rows = sorted(
        collect_rows(estimates.approx_vehicles_rented(spark, source, tmp_path))
    )
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)

    sketches_df = VersionedFolder(spark, tmp_path / "vehicle_sketches").read()
    assert to_multiset(
        estimates.estimate_vehicles_from_sketches(sketches_df)
    ) == to_multiset(approx_rows)


def test_approx_duration_quantiles_are_within_error_bounds(spark, source):
    query = f"""
        WITH {ACTIVE_CTE} SELECT group_id, list_sort(list({micros_between("starts", "ends")} // {MICROS_PER_SECOND}))
        FROM active WHERE group_id IS NOT NULL AND ends >= starts GROUP BY ALL"""
    durations = dict(run_sql(source, query).fetchall())
    approx_rows = collect_rows(estimates.approx_duration_quantiles(spark, source))
    assert {row[0]: row[1] for row in approx_rows} == {
        group_id: len(durations[group_id]) for group_id in durations
    }
    for group_id, count, *quantiles in approx_rows:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert (
                durations[group_id][min_rank - 1]
                <= quantile
                <= durations[group_id][max_rank - 1]
            )


def test_approx_issue_profile_is_within_error_bounds(spark, source):
    columns = pq.read_table(f"{source}/issues.parquet").to_pydict()
    profile_rows = collect_rows(approx_issue_profile(spark, source))
    assert sorted(row[0] for row in profile_rows) == sorted(columns)
    for name, count, distinct_count, top_value, frequency in profile_rows:
        value_counts = Counter(filter(None, columns[name]))
        assert count == value_counts.total()
        if value_counts:
            assert distinct_count == pytest.approx(len(value_counts), rel=0.05, abs=2)
            assert value_counts[top_value] >= max(
                max(value_counts.values()) - 0.01 * count, 1
            )
            assert abs(frequency - value_counts[top_value]) <= 0.01 * count
        else:
            assert (distinct_count, top_value, frequency) == (0, None, None)


def test_profile_finds_heavy_hitter_in_high_cardinality_column(spark):
    df = spark.range(300_000, numPartitions=6).selectExpr(
        "string(id) AS unique", "IF(id % 70 = 0, 'common', string(id)) AS mixed"
    )
    profile = {
        name: stats for name, *stats in collect_rows(approx_profile_text_columns(df))
    }
    assert profile["unique"][:2] == [300_000, pytest.approx(300_000, rel=0.05)]
    assert profile["unique"][2].isdigit() and profile["unique"][3] <= 3_000
    assert profile["mixed"][2:] == ["common", pytest.approx(300_000 / 70, abs=3_000)]


def test_incremental_run_reuses_stored_sketches_for_earlier_months(
    spark, awkward_source, tmp_path
):
    expected = to_multiset(
        estimates.approx_vehicles_rented(spark, awkward_source, tmp_path)
    )
    tables = dict(load_tables(spark, awkward_source, "reservations", "rental_vehicles"))
    tables["reservations"] = tables["reservations"].filter(
        "reservation_start_time >= '2021-03-01'"
    )
    assert (
        to_multiset(
            estimates.approx_vehicles_rented(spark, tables, tmp_path, date(2021, 3, 9))
        )
        == expected
    )
