"""Test the query plan properties that determine whether jobs scale to large tables."""

import re
from dataclasses import replace

import pytest

from forecourt.plans import bookings, monthly, payments, reserved_days, weekly
from forecourt.plans.facts import booking_times, reservation_facts
from forecourt.quality import join_audits, validation
from forecourt.session import temporary_conf
from forecourt.settings import EXAMPLE
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import load_tables
from tests.helpers import get_executed_plan, collect_rows

NUM_COPIES = 200_000


def get_initial_plan(df):
    """Return the physical plan before execution, without truncated metadata."""
    with temporary_conf(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_booking_times_pushes_down_date_filters(spark, sample_source):
    pushed_filters = re.search(
        r"PushedFilters: (.*)", get_initial_plan(booking_times(spark, sample_source))
    )[1]
    assert "GreaterThanOrEqual(created_at,2020-09-20T22:00)" in pushed_filters
    assert "LessThanOrEqual(created_at,2021-10-03T23:59:59)" in pushed_filters


@pytest.mark.usefixtures("like_a_cluster")
def test_reservation_facts_shuffles_each_input_once_per_join_key(spark, sample_source):
    plan = get_initial_plan(reservation_facts(spark, sample_source))
    for key in ("reservation_id", "vehicle_id"):
        assert (
            len(re.findall(rf"Exchange hashpartitioning\({key}#\w+, (\d|_route)", plan))
            == 3
        )


def test_payment_channel_detail_filters_to_report_week_before_shuffle(
    spark, sample_source
):
    plan = get_initial_plan(payments.payment_channel_detail(spark, sample_source))
    shuffle_inputs = plan.split("Exchange hashpartitioning(reservation_id")[1:]
    assert len(shuffle_inputs) == 2
    assert all(
        re.search("BroadcastHashJoin.*LeftSemi", subplan) for subplan in shuffle_inputs
    )


def test_validation_shuffles_free_text_only_for_duplicate_candidates(
    spark, sample_source
):
    tables = load_tables(
        spark, sample_source, "reservations", "business", keep_extra=True
    )
    assert "hashpartitioning" not in get_initial_plan(
        validation.with_rejection_reasons(*tables.values())
    )
    plan = get_initial_plan(validation.find_duplicate_ids(tables["reservations"]))
    _, shuffle_input = re.split("Exchange hashpartitioning.*memo", plan)
    assert "LeftSemi" in shuffle_input


def test_bundle_reports_reuse_shared_aggregates(spark, awkward_source):
    tables = load_tables(spark, awkward_source, *weekly.WEEKLY_TABLES)
    reports = weekly.build_weekly_reports(
        tables, replace(EXAMPLE, rules=EXAMPLE.regional_rules)
    )
    del reports["weekly_reserved_days"]
    input_files = " ".join(
        file for report in reports.values() for file in report.inputFiles()
    )
    assert not re.search(r"(reservations|vehicles)\.parquet", input_files)


def test_reserved_days_pushes_down_filters_and_prunes_columns(spark, sample_source):
    with temporary_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            reserved_days.weekly_reserved_days(spark, sample_source)
        )
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert "IsNull(deleted_at)" in pushed_filters
    assert "In(reservation_status" in pushed_filters
    assert (
        "LessThanOrEqual(reservation_start_time,2021-10-03T23:59:59)" in pushed_filters
    )
    assert "GreaterThanOrEqual(reservation_end_time,2021-09-27T00:00)" in pushed_filters
    assert read_schema.count(":") == 4


@pytest.mark.parametrize(
    "report",
    [
        bookings.rental_duration_bands,
        bookings.reservations_by_country_model,
        payments.payment_channel_backfill,
        monthly.monthly_utilisation_backfill,
        join_audits.audit_row_counts,
    ],
)
def test_reservations_are_scanned_once_with_free_text_pruned(
    spark, awkward_source, report
):
    with temporary_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(report(spark, awkward_source)).partition(
            "== Initial Plan =="
        )[2]
    assert plan.count("/reservations.parquet") == 1
    assert "memo" not in plan


def test_counts_are_correct_when_join_fan_out_is_too_large_to_materialize(
    spark, awkward_source
):
    def make_duplicate_rows(columns):
        return spark.range(NUM_COPIES).selectExpr(
            "id", "id AS seq", "NULL AS deleted_at", *columns
        )

    tables = dict(load_tables(spark, awkward_source, *SCHEMAS))
    tables |= {
        "reservations": make_duplicate_rows(
            [
                "1 AS reservation_id",
                "1 AS group_id",
                "'INUSE' AS reservation_status",
                "NULL AS reservation_start_time",
                "NULL AS reservation_end_time",
                "DATE '2021-09-28' AS created_at",
            ]
        ),
        "rental_vehicles": make_duplicate_rows(
            ["1 AS reservation_id", "1 AS vehicle_id", "1 AS pickup_station_id"]
        ),
        "chargevehicle": make_duplicate_rows(["1 AS vehicle_id", "id AS charge_id"]),
        "charge": make_duplicate_rows([]),
    }
    tables["locations"] = tables["locations"].replace(["Test", "Headquarters"], "Open")
    fan_out_names = ("reservations", "rental_vehicles", "charge")
    single_row_tables = {name: tables[name].filter("id = 0") for name in fan_out_names}

    baseline = collect_rows(
        bookings.reservations_by_model(spark, tables | single_row_tables)
    )
    expected = {model: total * NUM_COPIES**3 for model, _, total in baseline}
    result = bookings.reservations_by_model(spark, tables)
    assert (
        expected
        and dict(collect_rows(result, "standard_model", "total_count")) == expected
    )
    fact_count = (
        reservation_facts(spark, tables | single_row_tables).count() * NUM_COPIES**3
    )
    assert collect_rows(join_audits.audit_row_counts(spark, tables))[-1] == (
        9,
        "active",
        fact_count,
    )
