"""Tests for diffing published bundles and source snapshots. All data is synthetic."""

from datetime import date

import pytest

from forecourt.cli import main
from forecourt.ingest.change_feed import snapshot_change_feed
from forecourt.plans.weekly import REPORT_KEYS
from forecourt.quality.bundle_changes import weekly_bundle_changes
from forecourt.settings import EXAMPLE
from forecourt.sources.tables import SourceError
from forecourt.storage.reports import (
    dated_path,
    publish_bundle,
    read_bundle,
    read_report,
)
from tests.helpers import to_multiset, frame
from tests.small_source import DELETED, EARLIER

RUN_DATE = EXAMPLE.run_date


def publish(spark, output_dir, run_date, by_model_rows, without=None):
    reports = {
        name: frame(spark, "".join(f"{key} string, " for key in keys) + "n bigint", [])
        for name, keys in {**REPORT_KEYS, "rental_duration_bands": ()}.items()
    }
    reports["weekly_reserved_days"] = frame(spark, "n bigint", [(0,)])
    reports["reservations_by_model"] = frame(
        spark, "standard_model string, n bigint", by_model_rows
    )
    reports.pop(without, None)
    publish_bundle(reports, output_dir, "weekly", run_date)
    return dated_path(output_dir, "weekly", run_date)


def test_flags_changes_above_20_percent(spark, tmp_path):
    previous_path = publish(
        spark, tmp_path, date(2021, 9, 27), [("a", 15), ("b", 15), ("gone", 1)]
    )
    current_path = publish(
        spark, tmp_path, RUN_DATE, [("a", 18), ("b", 11), ("new", 1)]
    )
    options = f"--previous {previous_path} --current {current_path} --output {tmp_path} --run-date {RUN_DATE}"
    main(f"compare bundles {options}".split())
    changes_df = read_report(spark, tmp_path, "weekly_bundle_changes", RUN_DATE)
    assert to_multiset(changes_df.drop("report", "measure")) == to_multiset(
        [
            ("a", 15, 18, 3, 0.2, False),
            ("b", 15, 11, -4, -4 / 15, True),
            ("gone", 1, None, -1, -1.0, True),
            ("new", None, 1, 1, None, True),
            ("", 0, 0, 0, None, False),
        ]
    )


def test_missing_or_incomplete_bundle_raises_descriptive_error(spark, tmp_path):
    incomplete_path = publish(spark, tmp_path, RUN_DATE, [], without="fleet_by_dealer")
    with pytest.raises(SourceError, match="weekly_2021-10-04 lacks.*fleet_by_dealer"):
        weekly_bundle_changes(spark, incomplete_path, incomplete_path)
    with pytest.raises(FileNotFoundError, match="nowhere"):
        weekly_bundle_changes(spark, tmp_path / "nowhere", incomplete_path)


def test_change_feed_matches_rows_by_key_or_falls_back_to_multiset_diff(
    spark, source, tmp_path
):
    unassigned = {"vehicle_id": None}
    previous = source(
        charge=[{}] * 3, chargevehicle=[{}] * 3 + [unassigned], country=[]
    )
    current = source(
        charge=[{}, DELETED, {"id": 4}],
        chargevehicle=[{}, DELETED, unassigned],
        country=[],
    )
    table_names = ["charge", "chargevehicle", "country"]
    counts_df = snapshot_change_feed(
        spark, previous, current, output=tmp_path, names=table_names
    )
    assert to_multiset(counts_df) == to_multiset(
        [("charge", 1, 1, 1, 1), ("chargevehicle", 1, 2, 0, 2), ("country", 0, 0, 0, 0)]
    )
    feed = read_bundle(spark, tmp_path, "changes", RUN_DATE)
    assert to_multiset(feed["charge"]) == to_multiset(
        [("updated", 2, EARLIER), ("removed", 3, None), ("inserted", 4, None)]
    )
    removed_row = ("removed", 1, 1, None)
    assert to_multiset(feed["chargevehicle"]) == to_multiset(
        [removed_row, removed_row, ("inserted", 1, 1, EARLIER)]
    )

    del current["charge"]
    with pytest.raises(SourceError, match="no table charge"):
        snapshot_change_feed(spark, previous, current, names=table_names)
