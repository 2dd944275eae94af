"""Test the business rules on cases small enough to verify by hand.

Each case overrides some tables from :mod:`tests.small_source`. All test data is synthetic.
"""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from forecourt.plans import bookings, fleet, issues, monthly, payments, reserved_days
from forecourt.settings import EXAMPLE, REGIONAL_RULES, Region
from forecourt.sources.tables import SourceError
from tests.helpers import ts, to_multiset, collect_rows
from tests.small_source import DELETED, EARLIER, RENAMED_MODEL, STANDARD_MODEL

REGIONAL_SETTINGS = replace(EXAMPLE, rules=REGIONAL_RULES)


def make_rental(start, end):
    return {
        "reservation_start_time": ts(start),
        "reservation_end_time": end and ts(end),
    }


def sum_column(df, column):
    return sum(value for (value,) in collect_rows(df, column))


COUNTING_CASES = {
    "usual": ({}, 1, 1, 1),
    "two rate plans": ({"chargevehicle": [{}, {}]}, 2, 2, 1),
    "deleted rate plan": ({"charge": [DELETED]}, 0, 0, 1),
    "repeated assignment": ({"rental_vehicles": [{}, {}]}, 2, 1, 1),
    "standard model used directly": ({"vehicles": [{"model_id": 9}]}, 0, 0, 1),
    "deleted vehicle": ({"vehicles": [DELETED]}, 1, 0, 0),
    "closed dealership": ({"locations": [DELETED]}, 1, 1, 0),
    "internal site": ({"locations": [{"name": "Test"}]}, 0, 0, 0),
    "renamed model": ({"vehicle_models": [{}, RENAMED_MODEL, STANDARD_MODEL]}, 2, 2, 2),
    "standard model saved twice": (
        {"vehicle_models": [{}, *[STANDARD_MODEL] * 2]},
        2,
        2,
        1,
    ),
}


@pytest.mark.parametrize("case", COUNTING_CASES)
def test_booking_and_vehicle_counting_rules(spark, source, case):
    overrides, *expected = COUNTING_CASES[case]
    tables = source(**overrides)
    assert [
        sum_column(bookings.reservations_by_model(spark, tables), "total_count"),
        sum_column(
            bookings.reservations_by_model(spark, tables, REGIONAL_SETTINGS),
            "total_count",
        ),
        sum_column(fleet.fleet_by_country_model(spark, tables), "vehicle_count"),
    ] == expected


def test_duration_band_boundaries(spark, source):
    start = ts("2021-09-29 23:00")
    ends = [
        ts("2021-09-29 01:00") + timedelta(days)
        for days in (-1, 0, 6, 7, 28, 29, 30, 89, 90)
    ]
    versions = [
        {"reservation_start_time": start, "reservation_end_time": end}
        for end in [*ends, None]
    ]
    tables = source(reservations=versions)
    assert collect_rows(bookings.rental_duration_bands(spark, tables)) == [
        (2, 3, 2, 1, 10)
    ]
    assert collect_rows(bookings.rental_duration_bands_regional(spark, tables)) == [
        (2, 2, 3, 1, 10)
    ]


def test_soft_deleted_first_version_still_sets_booking_date(spark, source):
    tables = source(reservations=[{"created_at": ts("2021-09-01"), **DELETED}, {}])
    assert collect_rows(bookings.reservations_by_model(spark, tables)) == [
        ("Hatch", 0, 1)
    ]
    assert collect_rows(payments.payment_channel_detail(spark, tables)) == []


def test_version_before_go_live_is_counted_but_does_not_set_booking_date(spark, source):
    tables = source(reservations=[{"created_at": ts("2020-09-01")}, {}])
    assert collect_rows(bookings.reservations_by_model(spark, tables)) == [
        ("Hatch", 2, 2)
    ]


def test_latest_initial_payment_determines_channel(spark, source):
    cases = [
        ("Offline", []),
        ("Offline", [{"pg_tid": None}]),
        ("Online", [{"pg_tid": ""}]),
        ("Offline", [{"reservation_count": 2}]),
        ("Offline", [{}, {"pg_tid": None}]),
        ("Online", [{}, {"pg_tid": None, **DELETED}]),
    ]
    tables = source(
        reservations=[{"reservation_id": i} for i in range(len(cases))] * 2,
        payment=[
            {**row, "reservation_id": i}
            for i, (_, payment_rows) in enumerate(cases)
            for row in payment_rows
        ],
    )
    expected = [(channel, i) for i, (channel, _) in enumerate(cases)]
    assert to_multiset(payments.payment_channel_detail(spark, tables)) == to_multiset(
        expected
    )


def test_payment_extract_fans_out_on_history_and_detail_joins(source):
    tables = source(
        payment=[{}, DELETED, {"reservation_id": None}], reservation_short=[{}] * 3
    )
    payment_df = tables["payment"]
    detail_df = tables["reservation_short"]
    extract_df = payments.build_channel_extract(
        payment_df, history=payment_df, detail=detail_df
    )
    assert to_multiset(extract_df) == to_multiset(
        [(1, 1, "Online")] * 6 + [(3, None, "Online")]
    )


def test_registration_type_excludes_soft_deleted_and_null_type_records(spark, source):
    tables = source(
        reservation_short=[{}, {}, DELETED, {"reservation_regist_type": None}]
    )
    assert collect_rows(bookings.reservations_by_registration_type(spark, tables)) == [
        ("APP", 2, 2)
    ]


def test_reserved_days(spark, source):
    tables = source(
        reservations=[
            make_rental("2021-09-01", "2021-11-01"),
            make_rental("2021-09-27 23:00", "2021-09-28 01:00"),
            make_rental("2021-09-27 10:00", "2021-09-28 10:00"),
            make_rental("2021-09-20", "2021-09-27"),
            make_rental("2021-10-03 23:59:59.5", "2021-10-05"),
            make_rental("2021-09-29", "2021-09-28"),
            make_rental("2021-09-29", None),
        ]
    )
    detail_df = reserved_days.reserved_days_detail(spark, tables)
    assert dict(collect_rows(detail_df, "id", "reserved_days")) == {
        1: 7,
        2: 1,
        3: 2,
        4: 1,
    }
    assert collect_rows(reserved_days.weekly_reserved_days(spark, tables)) == [(11,)]


def test_monthly_utilisation(spark, source):
    tables = source(
        vehicles=[{}, {"vehicle_id": 2, "created_at": ts("2021-09-30")}],
        chargevehicle=[{}] * 3,
        reservations=[
            {"reservation_status": "PENDING"},
            {"reservation_status": "CANCELED"},
        ],
    )
    assert to_multiset(monthly.monthly_utilisation(spark, tables)) == to_multiset(
        [
            ("A", 2, 2_591_999 + 86_399, 44_639, 82_800, 1_380, 0.030914),
            ("B", 3, 3 * 2_591_999, 129_599, 82_800, 1_380, 0.010648),
        ]
    )


def test_regional_registrations_use_per_region_sources_across_year_boundary(
    spark, source
):
    regional_source = source(
        vehicles=[{"created_at": ts("2021-12-31")}, {"created_at": ts("2022-01-01")}]
    )
    regions = [Region("shared"), Region("own", source=regional_source)]
    settings = replace(EXAMPLE, as_of=date(2022, 1, 15), regions=regions)
    assert to_multiset(
        monthly.regional_registrations(spark, source(), settings)
    ) == to_multiset(
        [
            ("shared", EARLIER, ts("2021-12-01")),
            ("own", ts("2021-12-31"), ts("2021-12-31")),
        ]
    )


def test_missing_regional_source_error_includes_region_name(spark, source, tmp_path):
    regions = [Region("here"), Region("gone", source=tmp_path / "nothing")]
    with pytest.raises(SourceError, match="region gone"):
        monthly.monthly_fleet_size(spark, source(), replace(EXAMPLE, regions=regions))


def test_issues_are_numbered_by_key_and_only_done_issues_have_resolved_date(
    spark, source
):
    tables = source(
        issues=[
            {"issue_key": "TASK-10", "status": "Closed", "reporter": "user7"},
            {
                "issue_key": "TASK-2",
                "status": "New",
                "reporter": "user11",
                "updated": "never",
            },
            {"issue_key": "TASK-x"},
            {"status": "Done", "created": "2021-02-30", "updated": "never"},
        ]
    )
    report_df = issues.issue_status_report(spark, tables)
    assert sorted(
        collect_rows(report_df.drop("region", "issue_type", "description"))
    ) == [
        (1, "TASK-2", "user11", "In review", "01-Sep-2021", None),
        (2, "TASK-10", "ORG_3", "Done", "01-Sep-2021", "05-Sep-2021"),
    ]
    assert dict(
        collect_rows(issues.rejected_issues(spark, tables), "issue_key", "reasons")
    ) == {
        "TASK-x": "malformed_key",
        "TASK-1": "malformed_created,malformed_updated",
    }
