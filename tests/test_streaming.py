"""Test streaming jobs, restarting each from its checkpoint after every batch of input files."""

from dataclasses import replace
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.plans.bookings import reservations_by_model
from forecourt.plans.sql.bookings import RESERVATIONS_BY_MODEL
from forecourt.settings import EXAMPLE
from forecourt.sources.arrivals import (
    read_export_stream,
    read_file_stream,
    read_table_stream,
)
from forecourt.sources.tracker import HEADERS
from forecourt.storage.files import Folder
from forecourt.storage.keyed_table import KeyedTable
from forecourt.storage.scratch import get_checkpoint_folder
from forecourt.streaming import jobs
from forecourt.streaming.archive import archive_exports, read_rejected_exports
from forecourt.streaming.sinks import Destination
from tests.awkward_tables import make_arrow_table
from tests.helpers import assert_matches_sql, ts, to_multiset, collect_rows

NEXT_WEEK_SETTINGS = replace(EXAMPLE, as_of=date(2021, 10, 11))


class InputFolder:
    """Input directory for one table's Parquet file stream."""

    def __init__(self, spark, root, table):
        self.table = table
        self.folder = root / table
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_table_stream(spark, self.folder, table)

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / f"{next(self.numbers)}.parquet",
        )


@pytest.fixture
def destination(tmp_path):
    return Destination(tmp_path / "output")


@pytest.fixture
def reservations(spark, tmp_path):
    return InputFolder(spark, tmp_path, "reservations")


def run_with_crash(monkeypatch, start_job, when):
    """Run a job with a failure injected just before or just after it upserts a batch."""
    original_upsert = KeyedTable.upsert

    def failing_upsert(*args):
        if when == "after":
            original_upsert(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        start_job().wait()


def make_reservation_version(reservation_id, created_date, **values):
    defaults = {"reservation_status": "CONFIRMED", "created_at": ts(created_date)}
    return {"reservation_id": reservation_id, **defaults, **values}


def test_late_arriving_version_backdates_booking_time(
    reservations, destination, monkeypatch
):
    def start_job():
        return jobs.track_booking_times(reservations.stream, destination, EXAMPLE)

    reservations.deliver(
        make_reservation_version(1, "2021-09-28"),
        make_reservation_version(2, "2020-01-01"),
        make_reservation_version(None, "2021-09-28"),
    )
    assert to_multiset(start_job().wait()) == to_multiset(
        [(1, ts("2021-09-28"), ts("2021-09-28"), 1)]
    )

    reservations.deliver(make_reservation_version(1, "2020-10-01"))
    run_with_crash(monkeypatch, start_job, "after")
    reservations.deliver(make_reservation_version(1, "2021-01-01"))
    assert to_multiset(start_job().wait()) == to_multiset(
        [(1, ts("2020-10-01"), ts("2021-09-28"), 3)]
    )


@pytest.mark.parametrize("when", ["before", "after"])
def test_vehicle_move_is_applied_exactly_once(
    spark, tmp_path, destination, monkeypatch, when
):
    vehicles = InputFolder(spark, tmp_path, "vehicles")

    def start_job():
        return jobs.track_fleet_size(vehicles.stream, destination)

    def make_vehicle(seq, vehicle_id, station_id, deleted_at=None):
        return {
            "seq": seq,
            "vehicle_id": vehicle_id,
            "station_id": station_id,
            "deleted_at": deleted_at,
        }

    vehicles.deliver(
        make_vehicle(2, 1, 10),
        make_vehicle(3, 2, 20),
        make_vehicle(4, 3, 30),
        make_vehicle(5, 4, 40),
    )
    assert to_multiset(start_job().wait()) == to_multiset(
        [(10, 1, 0), (20, 1, 0), (30, 1, 0), (40, 1, 0)]
    )

    retired_vehicle = make_vehicle(8, 3, 30, ts("2021-01-01"))
    vehicles.deliver(
        make_vehicle(6, 1, 20),
        make_vehicle(1, 2, 10),
        make_vehicle(7, 4, None),
        retired_vehicle,
    )
    run_with_crash(monkeypatch, start_job, when)
    assert to_multiset(start_job().wait()) == to_multiset([(20, 2, 0), (30, 0, 1)])


def test_payments_can_arrive_before_or_after_reservations(
    spark, tmp_path, reservations, destination
):
    payments = InputFolder(spark, tmp_path, "payment")

    def run_job():
        streams = reservations.stream, payments.stream
        return to_multiset(
            jobs.track_payment_channels(*streams, destination, EXAMPLE).wait()
        )

    def make_payment(seq, reservation_id, gateway_id):
        single_payment_fields = {"pg_tid": gateway_id, "reservation_count": 0}
        return {"seq": seq, "reservation_id": reservation_id, **single_payment_fields}

    reservations.deliver(
        make_reservation_version(1, "2021-09-28"),
        make_reservation_version(3, "2021-09-28"),
    )
    payments.deliver(
        make_payment(5, 2, ""), make_payment(6, 3, None), make_payment(7, 4, "T")
    )
    assert run_job() == to_multiset([(1, "Offline", None), (3, "Offline", 6)])

    reservations.deliver(make_reservation_version(2, "2021-09-28"))
    payments.deliver(make_payment(8, 1, "T"), make_payment(1, 3, "T"))
    assert run_job() == to_multiset(
        [(1, "Online", 8), (2, "Online", 5), (3, "Offline", 6)]
    )


def test_reserved_days_accumulate_across_batches(reservations, destination):
    rental_period = {
        "reservation_start_time": ts("2021-09-25"),
        "reservation_end_time": ts("2099-01-01"),
    }
    for batch_count in (1, 2):
        ungrouped_version = make_reservation_version(2, "2021-09-01", **rental_period)
        reservations.deliver(
            make_reservation_version(1, "2021-09-01", group_id=7, **rental_period),
            ungrouped_version,
        )
        totals_df = jobs.track_reserved_days(
            reservations.stream, destination, EXAMPLE
        ).wait()
        assert to_multiset(totals_df) == to_multiset(
            (7, ts(week_start).date(), batch_count, days * batch_count)
            for week_start, days in [("2021-09-20", 2), ("2021-09-27", 7)]
        )

    restarted_job = jobs.track_reserved_days(
        reservations.stream, destination, NEXT_WEEK_SETTINGS
    )
    assert max(collect_rows(restarted_job.wait())) == (7, date(2021, 10, 4), 2, 14)
    assert not any(
        progress["numInputRows"] for progress in restarted_job.query.recentProgress
    )


def test_streaming_report_converges_to_batch_report(
    awkward_source, reservations, destination
):
    versions = pq.read_table(f"{awkward_source}/reservations.parquet")
    newest_first = versions.sort_by([("created_at", "descending")]).to_pylist()
    for batch in (newest_first[:250], newest_first[250:]):
        reservations.deliver(*batch)
        report_df = jobs.track_reservations_by_model(
            reservations.stream, awkward_source, destination, EXAMPLE
        ).wait()
    assert_matches_sql(report_df, awkward_source, RESERVATIONS_BY_MODEL)

    next_week_df = jobs.read_reservations_by_model(
        report_df.sparkSession, destination, NEXT_WEEK_SETTINGS
    )
    expected_df = reservations_by_model(
        report_df.sparkSession, awkward_source, NEXT_WEEK_SETTINGS
    )
    assert (
        to_multiset(next_week_df) == to_multiset(expected_df) != to_multiset(report_df)
    )


def test_issue_statuses_are_deduplicated_across_exports(spark, tmp_path, destination):
    folder = tmp_path / "exports"
    folder.mkdir()

    def ingest_export(filename, *records, header=tuple(HEADERS)):
        (folder / filename).write_text("\n".join([",".join(header), *records]))
        export_stream = read_export_stream(spark, folder)
        return to_multiset(
            jobs.log_issue_statuses(export_stream, destination, EXAMPLE).wait()
        )

    initial_rows = [("A", "2021-09-05", "New", "In review"), ("B", None, None, None)]
    assert ingest_export(
        "1.csv", 'A,,,"two\nlines",,New,,2021-09-05', "B,,,,,,,", ",,,,,New,,"
    ) == to_multiset(initial_rows)
    assert ingest_export(
        "2.csv", "A,,,,,New,,2021-09-05", 'B,,,,,"",,', "A,,,,,Closed,,2021-09-06"
    ) == to_multiset([*initial_rows, ("A", "2021-09-06", "Closed", "Done")])
    wide_header = ["Comment", "Comment", *sorted(HEADERS)]
    assert ingest_export(
        "3.csv", "x,y,,,C,,,Done,,2021-09-07", "x,y,,,B,,,,,", header=wide_header
    ) == to_multiset(
        [
            *initial_rows,
            ("A", "2021-09-06", "Closed", "Done"),
            ("C", "2021-09-07", "Done", "Done"),
        ]
    )
    with pytest.raises(
        StreamingQueryException, match=r"4\.csv lacks the columns \['Updated'\]"
    ):
        ingest_export("4.csv", "1,2,3,4,5,6,7", header=list(HEADERS)[:-1])


def test_archive_handles_schema_drift_and_quarantines_invalid_exports(
    spark, tmp_path, destination, monkeypatch
):
    folder = tmp_path / "exports"
    folder.mkdir()

    def start_job():
        return archive_exports(read_file_stream(spark, folder), destination)

    (folder / "1.csv").write_text(
        ",".join([*HEADERS, "Tag", "Tag"]) + "\nA,,,,,New,,,x,y" * 2
    )
    start_job().wait()
    (folder / "2.csv").write_text(
        ",".join(["Tag", *HEADERS]) + "\nx,A,,,,,Done,,\nz,,,,,,,,"
    )
    (folder / "3.csv").write_text(",".join(list(HEADERS)[:-1]) + "\nA,,,,,Lost,")
    run_with_crash(monkeypatch, start_job, "after")

    expected_cells = [("Status", 1, "New", 2), ("Status", 1, "Done", 1)]
    expected_cells += [("Tag", 1, "x", 3), ("Tag", 2, "y", 2)]
    assert to_multiset(start_job().wait()) == to_multiset(
        ("A", None, *cell) for cell in expected_cells
    )
    ((rejected_path, missing_columns),) = collect_rows(
        read_rejected_exports(spark, destination)
    )
    assert rejected_path.endswith("3.csv") and missing_columns == ["Updated"]


def test_most_duplicates_are_dropped_before_stateful_deduplication(
    spark, tmp_path, destination
):
    issues = InputFolder(spark, tmp_path, "issues")
    issues.deliver(*[{"issue_key": "A"}] * 50_000)
    job = jobs.log_issue_statuses(issues.stream, destination, EXAMPLE)
    assert to_multiset(job.wait()) == to_multiset([("A", None, None, None)])
    state_metrics = job.query.lastProgress["stateOperators"][0]
    assert state_metrics["customMetrics"]["numDroppedDuplicateRows"] < 50


def test_long_running_query_updates_state_once_per_batch(
    spark, reservations, destination
):
    num_batches = 15
    scratch_folder = Folder(spark, get_checkpoint_folder(spark))
    entries_before = set(scratch_folder.names())
    for i in range(num_batches):
        reservations.deliver(
            make_reservation_version(1, "2021-09-28"),
            make_reservation_version(i + 2, "2021-09-28"),
        )
    rate_limited_stream = read_table_stream(
        spark, reservations.folder, "reservations", files_per_batch=1
    )
    job = jobs.track_booking_times(rate_limited_stream, destination, EXAMPLE)

    version_counts = dict(collect_rows(job.wait(), "reservation_id", "version_count"))
    assert version_counts == {1: num_batches} | dict.fromkeys(
        range(2, num_batches + 2), 1
    )
    assert len(list((destination.folder / "table").glob("*-full-*"))) == 2
    updated_row_counts = [
        progress["stateOperators"][0]["numRowsUpdated"]
        for progress in job.query.recentProgress
    ]
    assert updated_row_counts == [2] * num_batches
    assert set(scratch_folder.names()) <= entries_before
