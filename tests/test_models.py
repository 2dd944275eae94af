"""Test that the models beat simple baselines on holdout data, without data leakage."""

from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.models.bookings import (
    REGISTRATION_TYPES,
    cancellation_risk_model,
    registration_type_model,
)
from forecourt.models.demand import (
    WEEKLY_DECAY,
    forecast_network_trend,
    weekly_demand_forecast,
)
from forecourt.models.issue_types import issue_type_classifier
from forecourt.models.segments import SHARE_COLUMNS, dealership_segments
from forecourt.plans.sql.common import ACTIVE_CTE, ASSIGNED_CTE, EXPORTED_CTE
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import load_tables
from tests.awkward_tables import write_tables
from tests.helpers import assert_matches_sql, ts, to_multiset, collect_rows, run_sql

MODELS = [
    cancellation_risk_model,
    registration_type_model,
    weekly_demand_forecast,
    issue_type_classifier,
    dealership_segments,
]

FIRST_VERSIONS_CTE = """
WITH firsts AS (
    SELECT * FROM reservations WHERE reservation_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY created_at, id) = 1
)"""

CANCELED = f"""{FIRST_VERSIONS_CTE}
SELECT reservation_id, count(*) FILTER (r.reservation_status = 'CANCELED') > 0 AS canceled
FROM firsts f JOIN reservations r USING (reservation_id)
WHERE f.created_at >= '2021-07-01' GROUP BY ALL"""

KNOWN_TYPES_SQL = f"""{FIRST_VERSIONS_CTE}
SELECT f.reservation_id, min(reservation_regist_type) AS known_type
FROM firsts f LEFT JOIN reservation_short s
  ON s.reservation_id = f.reservation_id AND s.deleted_at IS NULL
 AND reservation_regist_type IN {REGISTRATION_TYPES}
GROUP BY 1, f.created_at HAVING known_type IS NULL OR f.created_at >= '2021-07-01'"""

ACTUAL_COUNTS_SQL = f"""{FIRST_VERSIONS_CTE}
SELECT group_id, week_start,
       count(*) FILTER (date_trunc('week', created_at) = week_start) AS actual_count
FROM firsts, (SELECT DATE '2021-09-06' + 7 * range::INT AS week_start FROM range(4))
WHERE group_id IS NOT NULL GROUP BY 1, 2 HAVING min(created_at) < '2021-09-06'"""

ISSUES_TO_CLASSIFY_SQL = f"""WITH {EXPORTED_CTE}
SELECT issue_key, min(issue_type) AS issue_type FROM exported WHERE issue_key IS NOT NULL
GROUP BY 1 HAVING min(summary) IS NOT NULL AND (count(issue_type) = 0 OR 0 = count(*) FILTER (
    created[:10] ~ '[0-9]{{4}}(-[0-9][0-9]){{2}}' AND try_cast(created[:10] AS DATE) < '2021-07-01'
))"""


def load_tables_with_override(spark, source, table, column, value, condition):
    tables = dict(load_tables(spark, source, *SCHEMAS))
    tables[table] = tables[table].withColumn(
        column, F.when(condition, value).otherwise(F.col(column))
    )
    return tables


def is_in(column, values):
    return F.expr(f"{column} IN ({', '.join(map(repr, values))})")


def gain_over_majority_baseline(pairs):
    labeled = [(actual, predicted) for actual, predicted in pairs if actual is not None]
    majority_count = max(Counter(actual for actual, _ in labeled).values())
    return (
        sum(actual == predicted for actual, predicted in labeled) - majority_count
    ) / len(labeled)


def test_cancellation_risk(spark, sample_source):
    result = cancellation_risk_model(spark, sample_source)
    assert_matches_sql(result.drop("risk"), sample_source, CANCELED)

    ids, canceled, risk = map(np.array, zip(*collect_rows(result), strict=True))
    roc_auc = (np.sign(risk[canceled][:, None] - risk[~canceled]).mean() + 1) / 2
    assert roc_auc >= 0.65
    assert abs(risk.mean() - canceled.mean()) <= 0.05

    is_holdout = is_in("reservation_id", ids.tolist())
    relabeled_tables = load_tables_with_override(
        spark,
        sample_source,
        "reservations",
        "reservation_status",
        "CANCELED",
        is_holdout,
    )
    rerun_risk = dict(
        collect_rows(
            cancellation_risk_model(spark, relabeled_tables), "reservation_id", "risk"
        )
    )
    assert [rerun_risk[key] for key in ids] == pytest.approx(risk, abs=1e-9)


def test_registration_type(spark, sample_source):
    result = registration_type_model(spark, sample_source)
    assert_matches_sql(result.drop("predicted_type"), sample_source, KNOWN_TYPES_SQL)
    assert (
        gain_over_majority_baseline(
            collect_rows(result, "known_type", "predicted_type")
        )
        >= 0.10
    )

    predictions = dict(collect_rows(result, "reservation_id", "predicted_type"))
    is_holdout = is_in("reservation_id", predictions)
    masked_tables = load_tables_with_override(
        spark,
        sample_source,
        "reservation_short",
        "reservation_regist_type",
        "",
        is_holdout,
    )
    rerun_result = registration_type_model(spark, masked_tables)
    assert (
        dict(collect_rows(rerun_result, "reservation_id", "predicted_type"))
        == predictions
    )


def test_issue_types(spark, sample_source):
    result = issue_type_classifier(spark, sample_source)
    assert (
        gain_over_majority_baseline(
            collect_rows(result, "issue_type", "predicted_type")
        )
        >= 0.20
    )

    predictions = dict(collect_rows(result, "issue_key", "predicted_type"))
    is_holdout = is_in("issue_key", predictions)
    masked_tables = load_tables_with_override(
        spark, sample_source, "issues", "issue_type", "", is_holdout
    )
    rerun_result = issue_type_classifier(spark, masked_tables)
    assert (
        dict(collect_rows(rerun_result, "issue_key", "predicted_type")) == predictions
    )


def test_issue_classifier_uses_full_summary_and_ignores_case(spark, tmp_path):
    training = [
        ("Bug", "page crashes"),
        ("Bug", "export crashes"),
        ("Support", "help with export"),
    ]
    expected = {
        "  HELP ": "Support",
        "crashes": "Bug",
        "1 " * 50_000 + "help": "Support",
        " ": "Bug",
    }
    issues = [
        *(
            {
                "issue_key": summary,
                "summary": summary,
                "issue_type": label,
                "created": "2021-01-01",
            }
            for label, summary in training
        ),
        *(
            {"issue_key": str(index), "summary": summary}
            for index, summary in enumerate(expected)
        ),
    ]
    result = issue_type_classifier(spark, write_tables(tmp_path, {"issues": issues}))
    assert [label for _, _, label in sorted(collect_rows(result))] == list(
        expected.values()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_naive_last_week_baseline(spark, test_data, scale):
    source = str(test_data / scale)
    weekly_sql = f"{FIRST_VERSIONS_CTE} SELECT group_id, date_trunc('week', created_at)::DATE FROM firsts"
    counts = Counter(run_sql(source, weekly_sql).fetchall())
    rows = collect_rows(weekly_demand_forecast(spark, source))

    groups = {
        group for group, week in counts if group is not None and week < date(2021, 9, 6)
    }
    weeks = [date(2021, 9, 6) + timedelta(weeks=offset) for offset in range(4)]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (g, w, counts[g, w]) for g in groups for w in weeks
    )
    error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
    assert error < sum(
        abs(actual - counts[g, date(2021, 8, 30)]) for g, _, actual, _ in rows
    )


def test_forecast_does_not_leak_holdout_weeks(spark, sample_source):
    is_holdout = F.expr("created_at >= '2021-09-06'")
    with_holdout, without_holdout = (
        to_multiset(weekly_demand_forecast(spark, source).drop("actual_count"))
        for source in (
            sample_source,
            load_tables_with_override(
                spark, sample_source, "reservations", "reservation_id", None, is_holdout
            ),
        )
    )
    assert with_holdout == without_holdout


def expected_forecast(history, horizon):
    """Return the trend forecast for a history of weekly booking counts, ordered oldest first."""
    ages = np.arange(len(history), 0, -1)
    decayed_counts = np.array(history) * WEEKLY_DECAY**ages
    return forecast_network_trend(
        len(history), decayed_counts.sum(), (decayed_counts * ages).sum(), horizon
    )


def test_trend_is_linear_and_clipped_at_zero():
    assert expected_forecast(range(60, 100, 2), 2) == pytest.approx([100, 102], abs=0.3)
    assert expected_forecast(range(95, -5, -5), 2) == [0, 0]
    assert expected_forecast([7], 2) == pytest.approx([7, 7])
    assert expected_forecast([0], 2) == [0, 0]


@pytest.mark.parametrize(
    ("weeks", "horizon"), [(2, 4), (8, 4), (9, 4), (40, 26), (500, 4)]
)
def test_trend_matches_ridge_regression_for_any_history_length(weeks, horizon):
    history = np.random.default_rng(weeks).integers(50, 99, weeks)
    design = np.c_[np.ones(weeks), np.arange(-weeks, 0)]
    weighted = design.T * WEEKLY_DECAY ** -design[:, 1]
    intercept, slope = np.linalg.solve(
        weighted @ design + np.diag([0, horizon**2]), weighted @ history
    )
    assert expected_forecast(history, horizon) == pytest.approx(
        intercept + slope * np.arange(horizon)
    )


def test_forecast_includes_bookings_of_any_age(spark, source):
    bookings = [
        (1, "2021-08-30"),
        (2, "2020-07-13"),
        (3, "0001-01-01"),
        (1, "9999-12-31"),
    ]
    tables = source(
        reservations=[
            {"reservation_id": index, "group_id": group, "created_at": ts(day)}
            for index, (group, day) in enumerate(bookings)
        ]
    )
    first_week_df = weekly_demand_forecast(spark, tables).filter(
        "week_start = '2021-09-06'"
    )
    forecast = dict(collect_rows(first_week_df, "group_id", "forecast_count"))
    assert forecast[2] / forecast[1] == pytest.approx(WEEKLY_DECAY**59, rel=1e-3)
    assert forecast[3] == 0


def test_issue_classifier_supports_high_cardinality_labels(spark, source):
    labels = ["".join(letters) for letters in product("abcdefghi", repeat=3)][:600]
    training = [
        {"issue_key": x, "issue_type": x, "summary": x, "created": "2021-01-01"}
        for x in labels
    ]
    unlabeled = [
        {"issue_key": f"new {label}", "summary": f"{label} again"} for label in labels
    ]
    result = issue_type_classifier(spark, source(issues=training + unlabeled))
    assert to_multiset(result) == to_multiset(
        (f"new {label}", None, label) for label in labels
    )


def test_undated_cancellation_sets_label_but_not_booking_date(spark, source):
    undated = {"reservation_status": "CANCELED", "created_at": None}
    tables = source(reservations=[undated, {}, {**undated, "reservation_id": 2}])
    assert collect_rows(
        cancellation_risk_model(spark, tables), "reservation_id", "canceled"
    ) == [(1, True)]


def test_ground_truth_matches_sql_on_edge_case_tables(spark, awkward_source):
    for model, expected_sql in (
        (cancellation_risk_model, CANCELED),
        (registration_type_model, KNOWN_TYPES_SQL),
        (weekly_demand_forecast, ACTUAL_COUNTS_SQL),
        (issue_type_classifier, ISSUES_TO_CLASSIFY_SQL),
    ):
        result = model(spark, awkward_source)
        assert_matches_sql(
            result.drop(result.columns[-1]), awkward_source, expected_sql
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_variance_and_match_nearest_centroid(spark, test_data, scale):
    source = str(test_data / scale)
    result = dealership_segments(spark, source)
    shares_sql = f"""
        WITH {ACTIVE_CTE}, {ASSIGNED_CTE}
        SELECT station_id, avg((days < 7)::INT) AS week_share,
               avg((days BETWEEN 7 AND 29)::INT) AS month_share,
               avg((days BETWEEN 30 AND 89)::INT) AS quarter_share,
               avg((days >= 90)::INT) AS longer_share
        FROM (SELECT DISTINCT r.id, days, l.id AS station_id
              FROM active r JOIN assigned USING (reservation_id)
              JOIN locations l ON l.id = pickup_station_id WHERE days >= 0)
        GROUP BY ALL"""
    assert_matches_sql(result.drop("segment"), source, shares_sql)

    matrix = np.array(collect_rows(result, *SHARE_COLUMNS, "segment"))
    features = matrix[:, :-1]
    segments = matrix[:, -1].astype(int)
    assert set(segments) == {0, 1, 2}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(3)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= (
        (features - features.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("lengths", [[1], [1, 1, 10], [1] * 60 + [10, 40]])
def test_few_distinct_feature_vectors_get_separate_segments(spark, tmp_path, lengths):
    start = ts("2021-01-01")
    stations = [
        {
            **dict.fromkeys(
                ["id", "seq", "reservation_id", "pickup_station_id"], index
            ),
            "reservation_status": "RETURNED",
            "reservation_start_time": start,
            "reservation_end_time": start + timedelta(days),
        }
        for index, days in enumerate(lengths)
    ]
    tables = dict.fromkeys(["reservations", "rental_vehicles", "locations"], stations)
    result = dealership_segments(spark, write_tables(tmp_path, tables))
    segments = [
        segment for _, segment in sorted(collect_rows(result, "station_id", "segment"))
    ]
    assert segments == [sorted(set(lengths)).index(days) for days in lengths]


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_source, empty_source, model
):
    predictions = [row[-1] for row in collect_rows(model(spark, awkward_source))]
    assert predictions and None not in predictions
    assert collect_rows(model(spark, empty_source)) == []


def test_models_return_defaults_without_training_data(spark, tmp_path):
    source = write_tables(
        tmp_path,
        {
            "reservations": [
                {"id": 1, "reservation_id": 1, "created_at": ts("2021-08-01")}
            ],
            "issues": [{"issue_key": "TASK-1", "summary": "help"}],
        },
    )
    assert collect_rows(cancellation_risk_model(spark, source)) == [(1, False, 0.0)]
    assert collect_rows(registration_type_model(spark, source)) == [(1, None, "APP")]
    assert collect_rows(issue_type_classifier(spark, source)) == [
        ("TASK-1", None, None)
    ]
