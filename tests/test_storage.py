import random
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt.session import run_concurrently, temporary_conf
from forecourt.storage.files import Folder
from forecourt.storage.keyed_table import KeyedTable
from forecourt.storage.reports import (
    publish_bundle,
    publish_report,
    read_bundle,
    read_report,
)
from forecourt.storage.scratch import (
    CHECKPOINT_SETTING,
    Workspace,
    get_checkpoint_folder,
    new_scratch_folder,
)
from forecourt.storage.versions import SUPERSEDED_MARKER, VersionedFolder
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.helpers import ts, to_multiset, frame, collect_rows

RUN_DATE = date(2021, 10, 4)


def make_failing_df(df):
    """Return a DataFrame that fails at execution time, to simulate a failed write."""
    return df.repartition(1).filter(F.assert_true(F.spark_partition_id() < 0).isNull())


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        folder.read()
    folder.publish(spark.range(1))
    with pytest.raises(PySparkException):
        folder.publish(make_failing_df(spark.range(2)))
    assert folder.read().count() == 1
    folder.publish(spark.range(3))
    assert folder.read().count() == 3


def test_bundle_is_replaced_atomically(spark, tmp_path):
    def get_row_counts():
        return {
            name: df.count()
            for name, df in read_bundle(spark, tmp_path, "b", RUN_DATE).items()
        }

    publish_bundle({"x": spark.range(1), "y": spark.range(1)}, tmp_path, "b", RUN_DATE)
    with pytest.raises(PySparkException):
        publish_bundle(
            {"x": spark.range(2), "y": make_failing_df(spark.range(2))},
            tmp_path,
            "b",
            RUN_DATE,
        )
    assert get_row_counts() == {"x": 1, "y": 1}
    publish_bundle({"x": spark.range(3), "z": spark.range(0)}, tmp_path, "b", RUN_DATE)
    assert get_row_counts() == {"x": 3, "z": 0}
    active_versions = [
        path.name
        for path in tmp_path.glob("b_*/v*")
        if not (path / SUPERSEDED_MARKER).exists()
    ]
    assert active_versions == ["v000003"]


def test_csv_reports_preserve_text_and_timestamps(spark, tmp_path):
    timestamp = ts("2021-03-28 02:30:00.000001")
    texts = [text for text in EDGE_CASE_TEXTS if text]
    report_df = frame(
        spark, "text string, time timestamp_ntz", [(text, timestamp) for text in texts]
    )
    assert "r_2021-10-04" in publish_report(report_df, tmp_path, "r", RUN_DATE, "csv")
    assert to_multiset(
        read_report(spark, tmp_path, "r", RUN_DATE, "csv")
    ) == to_multiset((t, str(timestamp)) for t in texts)


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, tmp_path):
    batches = [
        {1: ["a", "b"], 2: ["a"], 3: [None]},
        {1: ["c"]},
        {},
        {1: ["d", "d"], 4: ["a"]},
        {2: ["e"]},
        {3: ["f"]},
    ]
    expected = {}
    for batch in batches:
        changes = [(key, value) for key, values in batch.items() for value in values]
        table = KeyedTable(spark, tmp_path, ["key"], max_changes=3)
        table.upsert(frame(spark, "key int, value string", changes))
        expected.update(batch)
        assert to_multiset(table.read()) == to_multiset(
            (key, value) for key in expected for value in expected[key]
        )
    version_types = [path.name.split("-")[1] for path in sorted(tmp_path.iterdir())]
    assert version_types == ["full", "changes", "changes", "changes", "full", "changes"]


def test_single_key_lookup_and_upsert_touch_only_one_file(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], max_changes=1, rows_per_file=100)
    table.upsert(spark.range(1_000).selectExpr("id", "0 AS edits"))
    files_before = set(table.read().inputFiles())
    key_df = spark.range(555, 556)
    assert (len(files_before), len(table.rows_of(key_df).inputFiles())) == (10, 1)

    for edit_count in range(1, 7):
        table.upsert(key_df.selectExpr("id", f"{edit_count} AS edits"))
    files_after = set(table.read().inputFiles())
    assert (len(files_before & files_after), len(files_after)) == (9, 10)
    assert to_multiset(table.read()) == to_multiset(
        (row_id, 6 * (row_id == 555)) for row_id in range(1_000)
    )
    assert len(list(tmp_path.iterdir())) == 4


def test_lookup_finds_string_keys_after_compaction(spark, tmp_path):
    rng, expected = random.Random(0), {}
    keys = [
        prefix + str(i) for prefix in ("", "Z", "é", "\U0001f697") for i in range(20)
    ]
    for batch_id, size in enumerate([30, 3, 2, 9]):
        table = KeyedTable(
            spark, tmp_path, ["key"], max_changes=0, rows_per_file=5 + 20 * batch_id
        )
        changes = dict.fromkeys(rng.sample(keys, size), batch_id)
        table.upsert(frame(spark, "key string, batch int", changes.items()))
        expected |= changes
    for lookup_keys in (keys[start : start + 4] for start in range(0, len(keys), 4)):
        matched_df = table.rows_of(
            frame(spark, "key string", [(key,) for key in lookup_keys])
        )
        assert to_multiset(matched_df) == to_multiset(
            (key, expected[key]) for key in lookup_keys if key in expected
        )


def test_workspace_cleanup_preserves_only_retained_data(spark):
    scratch_folder = Folder(spark, get_checkpoint_folder(spark))
    entries_before = set(scratch_folder.names())
    with Workspace(spark) as workspace:
        retained_df = workspace.keep(workspace.store(spark.range(3)))
        workspace.release(retained_df)
    assert (
        len(set(scratch_folder.names()) - entries_before) == 1
        and retained_df.count() == 3
    )


def test_writer_removes_only_its_own_outdated_versions(spark, tmp_path):
    KeyedTable(spark, tmp_path, ["id"]).replace(spark.range(1))
    table = KeyedTable(spark, tmp_path, ["id"])
    for size in range(2, 6):
        table.replace(spark.range(size))
    retained_versions = sorted(path.name for path in tmp_path.iterdir())
    assert retained_versions == ["v000001-full-0", "v000004-full-3", "v000005-full-4"]
    assert table.read().count() == 5


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(spark.range(1), batch=0)
    with pytest.raises(PySparkException):
        table.upsert(make_failing_df(spark.range(5)), batch=1)
    assert (table.has_batch(0), table.has_batch(1), collect_rows(table.read())) == (
        True,
        False,
        [(0,)],
    )
    table.upsert(spark.range(5), batch=1)
    assert table.read().count() == 5
    with pytest.raises(ValueError, match="does not belong"):
        table.has_batch(0)


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    first_path = new_scratch_folder(spark)
    second_path = new_scratch_folder(spark)
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get(CHECKPOINT_SETTING, "") in first_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_folder(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_concurrent_actions_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "weekly")
    try:
        results = run_concurrently(spark, lambda _: sc.getLocalProperty("owner"), "abc")
    finally:
        sc.setLocalProperty("owner", None)
    assert results == dict.fromkeys("abc", "weekly")


def test_temporary_conf_restores_previous_settings(spark):
    with temporary_conf(
        spark, {"spark.sql.shuffle.partitions": "77", "spark.forecourt.x": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
    assert spark.conf.get("spark.sql.shuffle.partitions") != "77"
    assert spark.conf.get("spark.forecourt.x", None) is None
