from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.catalog import JOBS
from forecourt.cli import main
from forecourt.config import ConfigError, load_deployment
from forecourt.plans.sql.fleet import FLEET_BY_DEALER
from forecourt.settings import EXAMPLE
from forecourt.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS
from forecourt.sources.tracker import HEADERS, TrackerExport
from forecourt.storage.keyed_table import KeyedTable
from forecourt.storage.reports import read_bundle, read_report
from tests.awkward_tables import make_arrow_table
from tests.helpers import assert_matches_sql, collect_rows
from tests.small_source import DEFAULT_ROWS

EXAMPLE_FILE = Path(__file__).parents[1] / "examples" / "deployment.toml"
RUN_DATE = date(2022, 2, 1)


def command(command_line):
    main(f"{command_line} --run-date {RUN_DATE}".split())


def test_loads_example_config(monkeypatch):
    # Dummy credentials for this test only.
    for database in ("CORE", "FLEET"):
        monkeypatch.setenv(f"{database}_DB_USER", "reporting")
        monkeypatch.setenv(f"{database}_DB_PASSWORD", "hunter2")
    deployment = load_deployment(EXAMPLE_FILE)

    production = deployment.source("production")
    assert production.keys() == {*SCHEMAS, *OPTIONAL_SCHEMAS}
    assert (
        production["vehicle_models"].qualified_name
        == "`model-catalogue`.`vehicle_models`"
    )
    assert production["payment"].database.options["password"] == "hunter2"
    assert isinstance(production["issues"], TrackerExport)
    assert deployment.settings.regions[0].source is deployment.source("region_a")
    assert deployment.settings.regional_rules.distinct_assignments
    assert deployment.settings.status_labels == EXAMPLE.status_labels
    assert "hunter2" not in repr(deployment)


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("exluded_locations = []", "exluded_locations"),
        ('[databases.core]\nurl = "${FORECOURT_UNSET}"', "FORECOURT_UNSET"),
        ('[sources.main]\ncharge = { database = "nowhere" }', "nowhere"),
    ],
)
def test_config_error_identifies_invalid_entry(tmp_path, text, message):
    (tmp_path / "wrong.toml").write_text(text)
    with pytest.raises(ConfigError, match=message):
        load_deployment(tmp_path / "wrong.toml")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_runs_report_on_snapshot(spark, awkward_source, tmp_path):
    command(f"run source_snapshot --source {awkward_source} --output {tmp_path}")
    command(
        f"run fleet_by_dealer --snapshot {tmp_path} --output {tmp_path} "
        "--excluded-locations Test Headquarters"
    )
    report_df = read_report(spark, tmp_path, "fleet_by_dealer", RUN_DATE)
    assert_matches_sql(report_df, awkward_source, FLEET_BY_DEALER)


def test_reports_and_merges_tracker_export(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    config_path = tmp_path / "labels.toml"
    export_path.write_text(",".join(HEADERS) + "\nTASK-1,,,,user1,New,,\n")
    config_path.write_text('[reporter_labels]\nuser1 = "Sales"')
    command(
        f"run issue_status_report --export {export_path} --config {config_path} --output {tmp_path}"
    )
    report_df = read_bundle(spark, tmp_path, "issue_status", RUN_DATE)["report"]
    assert collect_rows(report_df, "row_no", "reporter", "status") == [
        (1, "Sales", "In review")
    ]

    command(
        f"merge issues --export {export_path} --output {tmp_path} --extract-name monday"
    )
    current_df = KeyedTable(spark, tmp_path / "current_issues", ["issue_key"]).read()
    assert collect_rows(current_df, "issue_key", "status") == [("TASK-1", "New")]


def test_stream_processes_available_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    vehicles = make_arrow_table(
        "vehicles", [{"seq": 1, "vehicle_id": 1, "station_id": 10}]
    )
    pq.write_table(vehicles, tmp_path / "in" / "1.parquet")
    command(
        f"stream fleet_size --vehicles {tmp_path / 'in'} --output {tmp_path / 'out'}"
    )
    counts_df = KeyedTable(spark, tmp_path / "out" / "table", ["station_id"]).read()
    assert collect_rows(counts_df) == [(10, 1, 0)]


def test_reads_report_from_stream_output_as_of_date(spark, tmp_path):
    (tmp_path / "in").mkdir()
    reservations = make_arrow_table("reservations", [DEFAULT_ROWS["reservations"]])
    pq.write_table(reservations, tmp_path / "in" / "1.parquet")
    job_dir = tmp_path / "job"
    command(f"stream reserved_days --reservations {tmp_path / 'in'} --output {job_dir}")
    command(
        f"read reserved_days --stream {job_dir} --as-of 2021-10-04 --output {tmp_path}"
    )
    report_df = read_report(spark, tmp_path, "reserved_days", RUN_DATE)
    assert collect_rows(report_df) == [(1, date(2021, 9, 27), 1, 1)]
