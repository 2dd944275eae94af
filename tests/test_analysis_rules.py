"""Test the business rules of the analyses and audits against hand-computed expected rows.

Each test overrides some tables from :mod:`tests.small_source`. All rows are synthetic.
"""

from datetime import date

import pytest

from forecourt.plans import fleet, history, payments
from forecourt.plans.distinct_bookings import distinct_bookings_by_model
from forecourt.plans.fleet_history import weekly_fleet_history
from forecourt.plans.issue_trends import issue_backlog_weekly
from forecourt.plans.occupancy import daily_station_occupancy
from forecourt.plans.reserved_days import weekly_utilisation_by_dealership
from forecourt.plans.vehicle_use import vehicle_monthly_utilisation
from forecourt.quality import follow_ups, join_audits
from forecourt.quality.consistency import status_reconciliation
from forecourt.quality.timeliness import late_arrivals
from forecourt.settings import EXAMPLE
from forecourt.sources.schemas import SchemaError
from forecourt.storage.reports import read_bundle
from tests.helpers import ts, to_multiset, frame, collect_rows
from tests.small_source import DELETED, EARLIER, RENAMED_MODEL, STANDARD_MODEL

LAST_WEEK = date(2021, 9, 20)
THIS_WEEK = date(2021, 9, 27)
CANCELED = {"reservation_status": "CANCELED"}


def of(reservation, *changes, **values):
    """Build a row for a reservation ID, parsing ``*_at`` keyword arguments as timestamps."""
    timestamps = {
        name: text and ts(text) for name, text in values.items() if name.endswith("_at")
    }
    overrides = {name: value for change in changes for name, value in change.items()}
    return {"reservation_id": reservation, **overrides, **values, **timestamps}


def make_rental(start, end):
    return {
        "reservation_start_time": start and ts(start),
        "reservation_end_time": end and ts(end),
    }


def test_restatement_compares_end_of_week_and_current_counts(spark, source):
    versions = [
        of(1),
        of(2, deleted_at="2021-10-04"),
        of(3, deleted_at="2021-10-03 23:59:59"),
        of(4, reservation_status="PENDING"),
        of(4, created_at="2021-10-05"),
        of(5, created_at="2021-09-26 23:59:59.5"),
    ]
    weekly_rows = collect_rows(
        history.report_restatement(spark, source(reservations=versions))
    )
    assert len(weekly_rows) == 54
    assert [row for row in weekly_rows if any(row[1:])] == [(THIS_WEEK, 2, 2, 1, 1)]


def test_cohorts_use_first_version_group_and_latest_dated_status(spark, source):
    versions = [
        of(1, make_rental("2021-09-28 10:00", None)),
        of(1, CANCELED, created_at="2021-10-01", group_id=2),
        of(2, make_rental("2021-09-27 23:00", None), reservation_status="RETURNED"),
        of(2, CANCELED, created_at=None),
        of(3, make_rental(None, None)),
        of(4, group_id=None),
    ]
    cohorts_df = history.booking_cohort_outcomes(spark, source(reservations=versions))
    assert to_multiset(cohorts_df) == to_multiset(
        [(date(2021, 9, 1), 1, 3, 1, 1, 1 / 3, 4.5)]
    )


def test_occupancy_counts_each_vehicle_once_per_calendar_day(spark, source):
    tables = source(
        reservations=[
            of(1, make_rental("2021-10-01 23:00", "2021-10-02 01:00")),
            of(1, make_rental("2021-10-02 09:00", "2099-01-01")),
            of(2, make_rental("2021-10-02 12:00", "2021-10-02 12:00")),
            of(2, make_rental("2021-10-01 12:00", "2021-10-01 11:00")),
        ],
        rental_vehicles=[
            of(1),
            of(1),
            of(2, vehicle_id=2),
            of(2, DELETED, vehicle_id=3),
        ],
    )
    assert sorted(collect_rows(daily_station_occupancy(spark, tables))) == [
        (1, date(2021, 10, 1), 1, 1, 0),
        (1, date(2021, 10, 2), 2, 2, 2),
        (1, date(2021, 10, 3), 1, 0, 0),
    ]


def test_vehicle_utilisation_merges_overlaps_and_clips_to_creation_time(spark, source):
    tables = source(
        reservations=[
            make_rental("2021-09-01", "2021-09-30 23:58:29.6"),
            make_rental("2021-09-30 23:58:25", "2021-09-30 23:58:39.6"),
            make_rental("2021-09-30 23:59:54.4", "2021-10-09"),
        ],
        vehicles=[
            {"created_at": ts("2021-09-30 23:58:19"), **DELETED},
            {"created_at": ts("2021-10-02")},
            {"vehicle_id": 2, "created_at": ts("2021-09-30 23:59:59")},
            {"vehicle_id": 3, **DELETED},
        ],
    )
    result_df = vehicle_monthly_utilisation(spark, tables)
    assert to_multiset(result_df) == to_multiset([(1, 100, 25, 0.25), (2, 0, 0, None)])


def test_fleet_history_counts_vehicles_active_at_end_of_week(spark, source):
    vehicles = [
        {
            "created_at": ts("2021-09-26 23:59:59"),
            "deleted_at": ts("2021-10-03 23:59:59"),
        },
        {"vehicle_id": 2, "created_at": ts("2021-09-26 23:59:59.5")},
        {"vehicle_id": 2, "created_at": ts("2021-09-28")},
        {
            "vehicle_id": 3,
            "created_at": ts("2021-09-28"),
            "deleted_at": ts("2021-10-04"),
        },
        {"vehicle_id": 4, "created_at": None},
    ]
    result_df = weekly_fleet_history(spark, source(vehicles=vehicles))
    assert to_multiset(result_df) == to_multiset([(1, LAST_WEEK, 1), (1, THIS_WEEK, 2)])


def test_dealership_utilisation_deduplicates_rentals_and_is_not_capped(spark, source):
    long_rental = make_rental("2021-09-01", "2099-01-01")
    tables = source(
        reservations=[
            long_rental,
            long_rental,
            make_rental("2021-09-28", "2021-09-29"),
        ],
        locations=[{}, {}, {"name": "Test"}, DELETED],
        vehicles=[{}, {}, {"vehicle_id": 2, "created_at": ts("2021-10-04")}],
    )
    result_df = weekly_utilisation_by_dealership(spark, tables)
    assert to_multiset(result_df) == to_multiset([(1, 1, 9, 9 / 7), (2, 0, 0, None)])


def test_backlog_carries_over_old_issues_and_clamps_resolution_to_creation(
    spark, source
):
    columns = ("issue_key", "security_level", "status", "created", "updated")
    export_rows = [
        ("A", "R1", "New", "2019-01-01 08:00", "2021-09-28"),
        ("B", "R2", "Closed", "2021-09-26 23:59", "2021-09-26"),
        ("B", "R1", "Done", "2021-09-27", "2021-09-27"),
        ("C", "R1", "Done", "2021-09-28", "2021-01-01"),
        ("D", "R1", "New", "2021-02-30", ""),
        ("E", "", "New", "2021-09-28", ""),
    ]
    issues = [dict(zip(columns, row, strict=True)) for row in export_rows]
    weekly_rows = sorted(
        collect_rows(issue_backlog_weekly(spark, source(issues=issues)))
    )
    assert [row[2:] for row in weekly_rows[:-2]] == [(0, 0, 1)] * 52
    assert weekly_rows[-2:] == [("R1", LAST_WEEK, 1, 0, 2), ("R1", THIS_WEEK, 1, 2, 1)]


def test_statuses_reconcile_if_any_fleet_row_matches_latest_version(spark, source):
    null_status = {"reservation_status": None}
    padded_status = {"reservation_status": "CONFIRMED "}
    tables = source(
        reservations=[
            of(1, CANCELED, created_at=None),
            of(1),
            of(2),
            of(3, null_status),
            of(4),
        ],
        reservation_short=[
            of(1, CANCELED),
            of(1, padded_status),
            of(2, padded_status),
            of(2, null_status),
            of(3, null_status),
            of(4, DELETED),
            of(5, CANCELED),
            of(None),
        ],
    )
    assert sorted(collect_rows(status_reconciliation(spark, tables))) == [
        (2, "status_differs", "CONFIRMED", "CONFIRMED ", 2),
        (4, "missing_in_fleet", "CONFIRMED", None, 0),
        (5, "missing_in_core", None, "CANCELED", 1),
    ]


def test_drop_reason_is_first_stage_with_no_remaining_match(spark, source):
    tables = source(
        reservations=[
            *map(of, range(1, 8)),
            of(8, created_at="2020-01-01"),
            of(9, CANCELED),
        ],
        rental_vehicles=[
            of(1),
            of(2, DELETED),
            of(3, pickup_station_id=2),
            *(of(n, vehicle_id=n) for n in range(4, 8)),
            of(7, vehicle_id=4),
            of(8),
        ],
        locations=[DELETED, {"name": "Test"}],
        vehicles=[
            {},
            *({"vehicle_id": n, "model_id": n} for n in (5, 6)),
            {"vehicle_id": 7},
        ],
        vehicle_models=[
            {},
            STANDARD_MODEL,
            {"vehicle_model_id": 6, "standard_model_id": None},
        ],
    )
    stages = "assignment location vehicle local_model standard_model rate_plan booking_time".split()
    result_df = join_audits.dropped_reservation_reasons(spark, tables)
    assert sorted(collect_rows(result_df)) == [
        (n, n, stage) for n, stage in enumerate(stages, start=2)
    ]


def test_fleet_audit_reports_dropped_rows_and_join_fan_out(spark, source):
    tables = source(
        business=[{}, {"country_id": 7}, {}, DELETED],
        locations=[{}, {"business_id": 2}, {}, {"name": "Test"}],
        vehicles=[{}, DELETED, {"model_id": 5}, {"group_id": 2, "station_id": 2}],
        vehicle_models=[{}, RENAMED_MODEL, STANDARD_MODEL, STANDARD_MODEL],
    )
    steps = sorted(collect_rows(join_audits.audit_fleet_row_counts(spark, tables)))
    assert [count for _, _, count in steps] == [3, 4, 6, 6, 12, 8, 4, 2]


def test_rollup_row_counts_are_additive_but_distinct_counts_are_not(spark, source):
    tables = source(
        locations=[{}, {}],
        country=[{"country_name": None}],
        vehicles=[
            {},
            {"station_id": 2},
            {"station_id": 2, "vehicle_id": None},
            DELETED,
        ],
    )
    assert to_multiset(fleet.fleet_rollup(spark, tables)) == to_multiset(
        [
            ("dealership", 1, 1, 1, 1, 1),
            ("dealership", 1, 1, 2, 2, 1),
            ("dealer_group", 1, 1, None, 3, 1),
            ("country", 1, None, None, 3, 1),
            ("total", None, None, None, 3, 1),
        ]
    )


def test_overdue_rentals_require_latest_version_in_use(spark, source):
    in_use = {"reservation_status": "INUSE"}
    versions = [
        of(1, in_use),
        of(2, in_use, make_rental(None, "2021-10-03 23:59:59")),
        of(3, in_use, make_rental(None, "2021-10-04")),
        of(4, in_use, make_rental(None, None)),
        of(5, in_use),
        of(5, reservation_status="RETURNED"),
    ]
    assert sorted(
        collect_rows(follow_ups.overdue_rentals(spark, source(reservations=versions)))
    ) == [
        (1, 1, ts("2021-09-30 09:00"), 3),
        (2, 1, ts("2021-10-03 23:59:59"), 0),
    ]


def test_payment_audit_distinguishes_duplicate_records_from_double_payments(
    spark, source
):
    desk_payment = of(3, pg_tid=None)
    tables = source(
        reservations=[of(1), of(2), of(3)],
        payment=[
            *[of(1)] * 2,
            of(2),
            of(2, pg_tid="T2"),
            *[desk_payment] * 2,
            {**desk_payment, "created_at": EARLIER},
        ],
    )
    assert sorted(
        collect_rows(follow_ups.payment_audit(spark, tables).drop("reservation_status"))
    ) == [
        (1, "sent_twice", 1),
        (2, "paid_twice", 2),
        (3, "paid_twice", 2),
        (3, "sent_twice", 2),
    ]


def test_future_dated_row_does_not_mark_other_rows_late(spark, source):
    days = ["2021-09-10", "2099-01-01", "2021-09-20", "2021-09-19", "2021-09-01"]
    tables = source(
        reservations=[of(1, created_at=day) for day in days], payment=[], vehicles=[]
    )
    assert sorted(collect_rows(late_arrivals(spark, tables))) == [
        ("reservations", date(2021, 9, 1), 4, 2, 1, 2, 19 * 86_400, 0),
        ("reservations", date(2099, 1, 1), 1, 0, 0, 0, 0, 1),
    ]


def test_distinct_bookings_are_counted_once_under_model_at_pickup(spark, source):
    estate_model = {
        "vehicle_model_id": 2,
        "standard_model_id": 8,
        "vehicle_model_name": "Estate",
    }
    tables = source(
        reservations=[
            of(1),
            of(1),
            of(2, make_rental("2021-08-20", None), created_at="2021-08-01"),
            of(3, make_rental("2021-08-01", None)),
        ],
        rental_vehicles=[of(1), of(1), of(1, vehicle_id=99), of(2), of(3)],
        vehicles=[DELETED, {"model_id": 2, "created_at": ts("2021-09-01")}],
        vehicle_models=[
            {},
            STANDARD_MODEL,
            estate_model,
            {**estate_model, "is_standard": 1},
        ],
        chargevehicle=[{}, {}],
    )
    result_df = distinct_bookings_by_model(spark, tables)
    assert sorted(collect_rows(result_df)) == [("Estate", 1, 1), ("Hatch", 0, 1)]


def test_payment_job_publishes_both_extracts(spark, source, tmp_path):
    tables = source(
        payment=[of(1), of(1, pg_tid=None), of(2, DELETED), of(None)],
        reservation_short=[of(1), of(1, DELETED), of(2), of(None)],
    )
    tables["payment_history"] = frame(
        spark, "booking bigint", [(1,)] * 3 + [(2,), (None,)]
    )
    with pytest.raises(SchemaError, match="payment_history.*reservation_id is missing"):
        payments.payment_extract(spark, tables, output=tmp_path)

    tables["payment_history"] = tables["payment_history"].toDF("reservation_id")
    result_df = payments.payment_extract(spark, tables, output=tmp_path)
    assert to_multiset(result_df) == to_multiset(
        [(1, 2, 3, 2, 6, 6), (None, 1, 0, 0, 1, 0)]
    )
    bundle = read_bundle(spark, tmp_path, "payment_extract", EXAMPLE.run_date)
    assert to_multiset(bundle["paid_reservations"]) == to_multiset([(1,), (None,)])
