"""Test the output written by the publishing jobs, including after a failure or a rerun."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt.ingest.snapshot import open_snapshot, source_snapshot
from forecourt.plans import weekly
from forecourt.plans.bookings import reservations_by_model
from forecourt.plans.history import reservation_version_history
from forecourt.plans.issues import issue_status_report
from forecourt.plans.sql.weekly import (
    WEEKLY_BOOKINGS_BACKFILL,
    WEEKLY_BUNDLE,
    WEEKLY_BUNDLE_REGIONAL,
)
from forecourt.quality.validation import reservation_validation
from forecourt.settings import EXAMPLE
from forecourt.sources.schemas import SCHEMAS, SchemaError
from forecourt.sources.tables import SourceError, load_table, load_tables
from forecourt.storage.reports import read_bundle
from forecourt.storage.versions import VersionedFolder
from tests.helpers import assert_matches_sql, to_multiset, collect_rows, run_sql

RUN_DATE = EXAMPLE.run_date


@pytest.fixture
def tables(spark, awkward_source):
    return dict(load_tables(spark, awkward_source, *SCHEMAS, keep_extra=True))


def read_in_file_order(directory: Path, columns) -> list[tuple]:
    files = sorted(directory.glob("*.parquet"))
    parts = (pq.read_table(file, columns=list(columns)) for file in files)
    return [tuple(row.values()) for part in parts for row in part.to_pylist()]


@pytest.mark.usefixtures("like_a_cluster")
def test_rerun_in_same_week_replaces_bundle(
    spark, awkward_source, empty_source, tmp_path
):
    weekly.weekly_bundle(spark, empty_source, output=tmp_path)
    sunday_settings = replace(EXAMPLE, as_of=date(2021, 10, 10))
    written_df = weekly.weekly_bundle(spark, awkward_source, sunday_settings, tmp_path)
    assert_matches_sql(written_df, awkward_source, WEEKLY_BUNDLE)

    bundle = read_bundle(spark, tmp_path, "weekly", RUN_DATE)
    assert len(bundle) == 7
    assert to_multiset(weekly.flatten_reports(bundle)) == to_multiset(written_df)
    for report, keys in weekly.REPORT_KEYS.items():
        rows = read_in_file_order(
            tmp_path / "weekly_2021-10-04" / "v000002" / report, keys
        )
        assert rows and rows == sorted(rows)


def test_missing_column_fails_before_any_write(spark, tables, tmp_path):
    tables["payment"] = tables["payment"].drop("pg_tid")
    for job in (weekly.weekly_bundle, weekly.weekly_bundle_regional, source_snapshot):
        with pytest.raises(SchemaError, match="payment.*pg_tid is missing"):
            job(spark, tables, output=tmp_path)
    assert list(tmp_path.iterdir()) == []


def test_regional_job_records_input_row_counts(spark, awkward_source, tables, tmp_path):
    written_df = weekly.weekly_bundle_regional(
        spark, tables, output=tmp_path, file_format="csv"
    )
    assert_matches_sql(written_df, awkward_source, WEEKLY_BUNDLE_REGIONAL)
    row_counts = dict(
        collect_rows(
            read_bundle(spark, tmp_path, "weekly_regional", RUN_DATE, "csv")["inputs"]
        )
    )
    assert row_counts == {
        name: str(tables[name].count()) for name in weekly.WEEKLY_TABLES
    }


def test_backfill_adds_missing_weeks_and_overwrites_only_rerun_weeks(
    spark, awkward_source, empty_source, tmp_path
):
    def run_backfill(source, **options):
        return to_multiset(
            weekly.weekly_bookings_backfill(spark, source, output=tmp_path, **options)
        )

    all_rows = run_sql(awkward_source, WEEKLY_BOOKINGS_BACKFILL).fetchall()
    week = date(2021, 3, 29)
    assert run_backfill(awkward_source, last_week=week) == to_multiset(
        r for r in all_rows if r[0] <= week
    )
    assert run_backfill(awkward_source) == to_multiset(all_rows)

    other_week_rows = to_multiset(row for row in all_rows if row[0] != week)
    assert (
        run_backfill(empty_source, first_week=week, last_week=week, rerun=True)
        == other_week_rows
    )
    assert run_backfill({}) == other_week_rows
    assert len(list((tmp_path / "bookings_by_model_weekly").iterdir())) == 3

    next_monday_settings = replace(EXAMPLE, as_of=date(2021, 4, 5))
    weekly_report_df = reservations_by_model(
        spark, awkward_source, next_monday_settings
    )
    assert to_multiset(weekly_report_df) == to_multiset(
        row[1:] for row in all_rows if row[0] == week
    )


def test_backfill_rejects_incomplete_week(spark, empty_source, tmp_path):
    with pytest.raises(ValueError, match="not complete"):
        weekly.weekly_bookings_backfill(
            spark, empty_source, output=tmp_path, last_week=RUN_DATE
        )


def test_resumed_snapshot_copies_only_missing_tables(spark, tables, tmp_path):
    names = ("reservations", "country", "issues")
    failing_df = tables["issues"].filter(
        F.assert_true(F.col("status") == "New").isNull()
    )
    with pytest.raises(PySparkException):
        source_snapshot(
            spark, {**tables, "issues": failing_df}, output=tmp_path, names=names
        )
    with pytest.raises(SourceError, match="no complete snapshot"):
        open_snapshot(spark, tmp_path, RUN_DATE)

    only_issues = {"issues": tables["issues"]}
    manifest = to_multiset(
        source_snapshot(spark, only_issues, output=tmp_path, names=names)
    )
    assert {row[:2] for row in manifest} == {
        (name, tables[name].count()) for name in names
    }
    assert (
        to_multiset(source_snapshot(spark, {}, output=tmp_path, names=names))
        == manifest
    )
    snapshot = open_snapshot(spark, tmp_path, RUN_DATE)
    for name in names:
        assert to_multiset(
            load_table(spark, snapshot, name, keep_extra=True)
        ) == to_multiset(tables[name])


def test_validation_accepts_or_quarantines_each_row_once_unmodified(
    spark, tables, tmp_path
):
    violations = collect_rows(
        reservation_validation(spark, tables, output=tmp_path), "id", "reason"
    )
    bundle = read_bundle(spark, tmp_path, "reservation_validation", RUN_DATE)
    written_rows = to_multiset(bundle["accepted"]) + to_multiset(
        bundle["quarantine"].drop("reasons")
    )
    assert written_rows == to_multiset(tables["reservations"])
    quarantined = collect_rows(bundle["quarantine"], "id", "reasons")
    assert to_multiset(
        (key, reason) for key, reasons in quarantined for reason in reasons
    ) == to_multiset(violations)


@pytest.mark.usefixtures("like_a_cluster")
def test_issue_report_writes_sorted_output_and_quarantine(spark, tables, tmp_path):
    issue_status_report(spark, tables, output=tmp_path)
    row_numbers = read_in_file_order(
        tmp_path / "issue_status_2021-10-04" / "v000001" / "report", ["row_no"]
    )
    assert row_numbers == [(number,) for number in range(1, len(row_numbers) + 1)]
    quarantine_df = read_bundle(spark, tmp_path, "issue_status", RUN_DATE)["quarantine"]
    assert len(row_numbers) + quarantine_df.count() == tables["issues"].count()


def test_rerun_replaces_version_history(spark, awkward_source, empty_source, tmp_path):
    assert reservation_version_history(spark, awkward_source, tmp_path).count() > 0
    reservation_version_history(spark, empty_source, tmp_path)
    assert VersionedFolder(spark, tmp_path / "reservation_history").read().isEmpty()
