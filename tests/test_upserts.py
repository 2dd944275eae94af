import pyarrow.parquet as pq

from forecourt.ingest.upserts import merge_issue_export, merge_reservations
from forecourt.storage.versions import VersionedFolder
from tests.helpers import ts, to_multiset, collect_rows, make_table_df


def make_reservation_version(version_id, reservation_id, day):
    created_at = day and ts(f"2021-09-{day:02d}")
    return {
        "id": version_id,
        "reservation_id": reservation_id,
        "created_at": created_at,
        "memo": "kept",
    }


def test_merge_keeps_latest_reservation_version_and_earliest_created_at(
    spark, tmp_path
):
    def merge(batch_name, *versions):
        current_df = merge_reservations(
            make_table_df(spark, "reservations", versions), tmp_path, batch_name
        )
        return to_multiset(
            collect_rows(current_df, "reservation_id", "id", "first_created_at")
        )

    merge(
        "first",
        make_reservation_version(1, 1, 10),
        make_reservation_version(2, 2, 10),
        make_reservation_version(3, 3, 10),
        make_reservation_version(4, 4, 10),
    )
    second_batch = [
        make_reservation_version(5, 1, 5),
        make_reservation_version(6, 2, 10),
        make_reservation_version(7, 3, None),
        make_reservation_version(8, 5, None),
        make_reservation_version(9, None, 1),
    ]
    sept_10 = ts("2021-09-10")
    expected = to_multiset(
        [
            (1, 1, ts("2021-09-05")),
            (2, 6, sept_10),
            (3, 7, sept_10),
            (4, 4, sept_10),
            (5, 8, None),
        ]
    )
    assert merge("second", *second_batch) == expected
    assert merge("second", *second_batch) == expected

    version_folders = sorted((tmp_path / "current_reservations").iterdir())
    assert [pq.read_table(folder).num_rows for folder in version_folders] == [4, 4, 0]
    quarantined_df = VersionedFolder(
        spark, tmp_path / "reservations_set_aside" / "second"
    ).read()
    assert collect_rows(quarantined_df, "id", "memo") == [(9, "kept")]


def test_stale_export_does_not_overwrite_newer_records(spark, tmp_path):
    def merge(batch_name, *issues):
        records = [
            dict(zip(("issue_key", "updated", "status"), row, strict=True))
            for row in issues
        ]
        current_df = merge_issue_export(
            make_table_df(spark, "issues", records), tmp_path, batch_name
        )
        return to_multiset(
            collect_rows(current_df, "issue_key", "updated_at", "status")
        )

    merge(
        "new",
        ("A", "2021-09-05 10:11", "Done"),
        ("B", "2021-09-05", "Done"),
        ("C", "soon", "X"),
    )
    older_rows = [
        ("A", "2021-09-05", "New"),
        ("B", "2021-09-05 00:00", "New"),
        ("C", "2020-01-01", ""),
    ]
    assert merge("old", *older_rows, ("", "2021-09-05", "New")) == to_multiset(
        [
            ("A", ts("2021-09-05 10:11"), "Done"),
            ("B", ts("2021-09-05"), "New"),
            ("C", ts("2020-01-01"), None),
        ]
    )
    assert (
        VersionedFolder(spark, tmp_path / "issues_set_aside" / "old").read().count()
        == 1
    )


def test_replayed_version_does_not_undo_soft_delete(spark, tmp_path):
    active_row = make_reservation_version(1, 1, 10)
    deleted_row = {**active_row, "deleted_at": ts("2021-09-11")}
    for i, row in enumerate([active_row, deleted_row, active_row]):
        current_df = merge_reservations(
            make_table_df(spark, "reservations", [row]), tmp_path, "x"
        )
        assert collect_rows(current_df, "deleted_at") == [
            (deleted_row["deleted_at"] if i else None,)
        ]
