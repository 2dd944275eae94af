"""Check that each report returns the same rows as its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pytest

from forecourt.catalog import JOBS
from forecourt.ingest import sql as ingest_sql
from forecourt.plans.sql import (
    bookings,
    fleet,
    history,
    issues,
    payments,
    utilisation,
    vehicle_use,
    weekly,
)
from forecourt.quality import sql as quality_sql
from forecourt.session import temporary_conf
from forecourt.settings import EXAMPLE
from tests.helpers import CLUSTER_LIKE_CONF, assert_matches_sql, run_sql

REPORT_SQL_MODULES = (
    bookings,
    fleet,
    history,
    issues,
    payments,
    utilisation,
    vehicle_use,
    weekly,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in (*REPORT_SQL_MODULES, ingest_sql, quality_sql)
    if hasattr(module, name.upper())
}


def test_only_approximate_and_model_jobs_lack_reference_sql():
    # The payment extract reads a table missing from these sources, so it is tested separately
    # against hand-computed results.
    for name in JOBS.keys() - STATEMENTS.keys() - {"payment_extract"}:
        assert name.startswith("approx_") or ".models." in JOBS[name].__module__


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Return a future per selected report's SQL comparison, run concurrently to save time."""
    source = request.getfixturevalue(f"{request.param}_source")
    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    report_names = dict.fromkeys(
        test.callspec.params["name"] for test in selected_tests
    )

    def compare_report(name):
        assert request.param == "empty" or run_sql(source, STATEMENTS[name]).fetchall()
        assert_matches_sql(JOBS[name](spark, source), source, STATEMENTS[name])

    conf = CLUSTER_LIKE_CONF if request.param == "awkward" else {}
    with temporary_conf(spark, conf), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_report, name) for name in report_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_reference_sql(comparisons, name):
    comparisons[name].result()


# Date literals in the reference SQL that derive from `as_of`: week start, week end, month start,
# month end, and the start of the twelve-month window.
EXAMPLE_PERIOD_DATES = (
    "2021-09-27",
    "2021-10-03",
    "2021-09-01",
    "2021-09-30",
    "2020-10-01",
)
PERIOD_DATES_BY_AS_OF = {
    date(2021, 1, 6): (
        "2020-12-28",
        "2021-01-03",
        "2020-12-01",
        "2020-12-31",
        "2020-01-01",
    ),
    date(2022, 3, 6): (
        "2022-02-21",
        "2022-02-27",
        "2022-02-01",
        "2022-02-28",
        "2021-03-01",
    ),
}


@pytest.mark.parametrize(
    ("name", "as_of"),
    [
        ("weekly_bundle", date(2021, 1, 6)),
        ("vehicle_monthly_utilisation", date(2021, 1, 6)),
        ("monthly_utilisation_backfill", date(2022, 3, 6)),
        ("weekly_fleet_history", date(2022, 3, 6)),
        ("daily_station_occupancy", date(2022, 3, 6)),
    ],
)
def test_report_matches_reference_sql_for_other_as_of_dates(
    spark, awkward_source, name, as_of
):
    statement = STATEMENTS[name]
    for old_date, new_date in zip(
        EXAMPLE_PERIOD_DATES, PERIOD_DATES_BY_AS_OF[as_of], strict=True
    ):
        statement = statement.replace(old_date, new_date)
    result_df = JOBS[name](spark, awkward_source, replace(EXAMPLE, as_of=as_of))
    assert_matches_sql(result_df, awkward_source, statement)
