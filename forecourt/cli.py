"""Command-line interface to run jobs, merge extracts, start and read streams, and compare outputs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.catalog import JOBS
from forecourt.config import ConfigError, Deployment, load_deployment
from forecourt.ingest.change_feed import snapshot_change_feed
from forecourt.ingest.snapshot import open_snapshot, open_snapshot_path
from forecourt.ingest.upserts import merge_issue_export, merge_reservations
from forecourt.quality.bundle_changes import weekly_bundle_changes
from forecourt.session import build_session
from forecourt.sources.arrivals import (
    read_export_stream,
    read_file_stream,
    read_table_stream,
)
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import Source, load_table
from forecourt.sources.tracker import TrackerExport
from forecourt.storage.formats import WRITE_OPTIONS
from forecourt.storage.reports import publish_report
from forecourt.streaming import jobs as streams
from forecourt.streaming.archive import archive_exports
from forecourt.streaming.sinks import Destination

MERGE_JOBS = {"reservations": merge_reservations, "issues": merge_issue_export}

STREAMING_JOBS = {
    "booking_times": streams.track_booking_times,
    "reservations_by_model": streams.track_reservations_by_model,
    "payment_channels": streams.track_payment_channels,
    "reserved_days": streams.track_reserved_days,
    "fleet_size": streams.track_fleet_size,
    "issue_statuses": streams.log_issue_statuses,
    "export_archive": archive_exports,
}

STREAM_REPORTS = {
    "reservations_by_model": streams.read_reservations_by_model,
    "reserved_days": streams.read_reserved_days,
}

COMPARISON_JOBS = {"bundles": weekly_bundle_changes, "snapshots": snapshot_change_feed}

# Supported streaming inputs: a table's data files, or raw export files.
_STREAM_INPUTS = (*SCHEMAS, "exports")

_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Settings that can be passed on the command line to override the configuration file.
_SETTING_OPTIONS = {
    "as_of": {
        **_DATE_ARGUMENT,
        "help": "report on the last complete period before this day (today, UTC)",
    },
    "run_date": {
        **_DATE_ARGUMENT,
        "help": "the date in the names of the output (today, UTC)",
    },
    "excluded_locations": {
        "nargs": "*",
        "metavar": "NAME",
        "help": "left out of weekly jobs",
    },
    "monthly_excluded_locations": {
        "nargs": "*",
        "metavar": "NAME",
        "help": "and of monthly ones",
    },
}

# Job-specific parameters. Each job exposes only the options that appear in its signature.
_JOB_OPTIONS = {
    "first_week": {**_DATE_ARGUMENT, "help": "Monday of the first week"},
    "last_week": {**_DATE_ARGUMENT, "help": "Monday of the last week"},
    "since": {**_DATE_ARGUMENT, "help": "recount only from this day's month on"},
    "rerun": {"action": "store_true", "help": "replace weeks that are stored already"},
    "reporter": {"required": True, "help": "the tracker user name"},
    "months": {"type": int, "help": "how many months to go back"},
    "weeks": {"type": int, "help": "how many weeks to forecast"},
    "places": {"type": int, "help": "how many to list per country"},
    "min_days": {"type": int, "help": "the shortest spell to list"},
    "segments": {"type": int, "help": "how many segments to form"},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        deployment = (
            load_deployment(arguments.config) if arguments.config else Deployment()
        )
    except ConfigError as error:
        parser.error(str(error))
    settings = replace(
        deployment.settings, **_get_provided_args(arguments, _SETTING_OPTIONS)
    )
    spark = build_session(f"forecourt {arguments.name}")
    arguments.command(spark, arguments, replace(deployment, settings=settings))


def _run_batch_job(
    spark: SparkSession, arguments: argparse.Namespace, deployment: Deployment
) -> None:
    job = JOBS[arguments.name]
    settings = deployment.settings
    options = _get_provided_args(arguments, [*_JOB_OPTIONS, "output", "file_format"])
    source = _source(spark, arguments, deployment)
    result_df = _call_with_matching_args(
        job, spark=spark, source=source, settings=settings, **options
    )
    if arguments.output is None:
        result_df.show(truncate=60)
    elif "output" not in _get_parameter_names(job):
        run_date = settings.run_date
        file_format = arguments.file_format
        print(
            publish_report(
                result_df, arguments.output, arguments.name, run_date, file_format
            )
        )


def _run_merge(
    spark: SparkSession, arguments: argparse.Namespace, deployment: Deployment
) -> None:
    source = _source(spark, arguments, deployment)
    extract_df = load_table(spark, source, arguments.name, keep_extra=True)
    MERGE_JOBS[arguments.name](extract_df, arguments.output, arguments.extract_name)


def _run_stream(
    spark: SparkSession, arguments: argparse.Namespace, deployment: Deployment
) -> None:
    job = STREAMING_JOBS[arguments.name]
    files_per_batch = arguments.files_per_batch
    inputs = {
        name: _read_input_stream(spark, name, path, files_per_batch)
        for name, path in _get_provided_args(arguments, _STREAM_INPUTS).items()
    }
    if "source" in _get_parameter_names(job):
        inputs["source"] = _source(spark, arguments, deployment)
    destination = Destination(arguments.output, arguments.every)
    running_job = _call_with_matching_args(
        job, destination=destination, settings=deployment.settings, **inputs
    )
    running_job.query.awaitTermination()


def _read_input_stream(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None
) -> DataFrame:
    if name == "exports":
        return read_file_stream(spark, path, files_per_batch)
    if name == "issues":
        return read_export_stream(spark, path, files_per_batch)
    return read_table_stream(spark, path, name, files_per_batch)


def _read(
    spark: SparkSession, arguments: argparse.Namespace, deployment: Deployment
) -> None:
    reader = STREAM_REPORTS[arguments.name]
    report_df = reader(spark, Destination(arguments.stream), deployment.settings)
    _output_report(report_df, arguments.name, arguments, deployment)


def _run_comparison(
    spark: SparkSession, arguments: argparse.Namespace, deployment: Deployment
) -> None:
    paths = arguments.previous, arguments.current
    if arguments.name == "snapshots":
        snapshots = (open_snapshot_path(spark, path) for path in paths)
        snapshot_change_feed(
            spark, *snapshots, deployment.settings, arguments.output
        ).show()
    else:
        changes_df = weekly_bundle_changes(
            spark, *paths, **_get_provided_args(arguments, ["threshold"])
        )
        _output_report(changes_df, "weekly_bundle_changes", arguments, deployment)


def _output_report(
    report_df: DataFrame,
    name: str,
    arguments: argparse.Namespace,
    deployment: Deployment,
) -> None:
    if arguments.output is None:
        report_df.show(truncate=60)
    else:
        print(
            publish_report(
                report_df, arguments.output, name, deployment.settings.run_date
            )
        )


def _source(
    spark: SparkSession, arguments: argparse.Namespace, deployment: Deployment
) -> Source:
    if arguments.snapshot:
        return open_snapshot(spark, arguments.snapshot, deployment.settings.run_date)
    if arguments.export:
        return {"issues": TrackerExport(arguments.export)}
    return deployment.source(arguments.source)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    for job, job_parser in _add_command(
        subparsers, "run", _run_batch_job, JOBS, "run a batch job"
    ):
        parameters = _get_parameter_names(job)
        writes_output = "output" in parameters
        _add_source_options(job_parser)
        job_parser.add_argument(
            "--output", required=writes_output, help="the folder to publish in"
        )
        if "file_format" in parameters or not writes_output:
            job_parser.add_argument(
                "--file-format", choices=WRITE_OPTIONS, default="parquet"
            )
        for name in filter(_JOB_OPTIONS.__contains__, parameters):
            job_parser.add_argument(_to_cli_flag(name), **_JOB_OPTIONS[name])

    for _, job_parser in _add_command(
        subparsers, "merge", _run_merge, MERGE_JOBS, "merge an extract into a table"
    ):
        _add_source_options(job_parser)
        job_parser.add_argument(
            "--output", required=True, help="the folder of the stored table"
        )
        job_parser.add_argument(
            "--extract-name", required=True, help="labels the rows set aside"
        )

    for job, job_parser in _add_command(
        subparsers, "stream", _run_stream, STREAMING_JOBS, "follow arriving files"
    ):
        for table in filter(_STREAM_INPUTS.__contains__, _get_parameter_names(job)):
            job_parser.add_argument(
                _to_cli_flag(table), required=True, help=f"where {table} files arrive"
            )
        if "source" in _get_parameter_names(job):
            _add_source_options(job_parser)
        job_parser.add_argument("--output", required=True, help="the job's own folder")
        job_parser.add_argument(
            "--every", help='keep running, with a batch every, say, "5 minutes"'
        )
        job_parser.add_argument(
            "--files-per-batch", type=int, help="the most files in one batch"
        )

    for _, job_parser in _add_command(
        subparsers, "read", _read, STREAM_REPORTS, "report from a stream"
    ):
        job_parser.add_argument(
            "--stream", required=True, help="the streaming job's own folder"
        )
        job_parser.add_argument("--output", help="the folder to publish in")

    for job, job_parser in _add_command(
        subparsers, "compare", _run_comparison, COMPARISON_JOBS, "compare two outputs"
    ):
        job_parser.add_argument(
            "--previous", required=True, help="the earlier one's dated folder"
        )
        job_parser.add_argument(
            "--current", required=True, help="the later one's dated folder"
        )
        job_parser.add_argument(
            "--output",
            required="output" in _get_parameter_names(job),
            help="publish here",
        )
        if "threshold" in _get_parameter_names(job):
            job_parser.add_argument(
                "--threshold", type=float, help="the change that is a jump (0.2)"
            )
    return parser


def _add_command(
    subparsers, name: str, handler: Callable, jobs: dict[str, Callable], help_text: str
) -> list[tuple[Callable, argparse.ArgumentParser]]:
    """Add a subcommand with one subparser per job, using the job's docstring as its help text."""
    parser = subparsers.add_parser(name, help=help_text)
    parser.set_defaults(command=handler)
    job_subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    job_parsers = []
    for job_name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        job_parser = job_subparsers.add_parser(
            job_name, help=doc.partition("\n")[0], description=doc
        )
        job_parser.add_argument(
            "--config", help="a TOML file with settings and sources"
        )
        for setting, definition in _SETTING_OPTIONS.items():
            job_parser.add_argument(_to_cli_flag(setting), **definition)
        job_parsers.append((job, job_parser))
    return job_parsers


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--source", help="a folder of Parquet tables, or a configured source"
    )
    group.add_argument(
        "--snapshot", help="a folder that holds a snapshot for the run date"
    )
    group.add_argument("--export", help="CSV exports of the issue tracker")


def _call_with_matching_args(job: Callable, **kwargs):
    return job(
        **{name: kwargs[name] for name in _get_parameter_names(job) if name in kwargs}
    )


def _get_parameter_names(job: Callable) -> list[str]:
    return list(inspect.signature(job).parameters)


def _get_provided_args(arguments: argparse.Namespace, names) -> dict:
    return {
        name: value
        for name in names
        if (value := getattr(arguments, name, None)) is not None
    }


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
