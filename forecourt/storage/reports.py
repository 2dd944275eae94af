"""Publish and read reports and report bundles, organised by run date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import run_concurrently
from forecourt.storage.files import Folder, Path, join_path
from forecourt.storage.formats import READ_OPTIONS, WRITE_OPTIONS
from forecourt.storage.versions import VersionedFolder


def dated_path(output_dir: Path, name: str, run_date: date) -> str:
    return join_path(output_dir, f"{name}_{run_date.isoformat()}")


def publish_report(
    df: DataFrame,
    output_dir: Path,
    name: str,
    run_date: date,
    file_format: str = "parquet",
) -> str:
    """Publish a report, preserving row order and superseding any with the same name and date.

    Returns the path of the folder containing its files.
    """
    folder = VersionedFolder(df.sparkSession, dated_path(output_dir, name, run_date))
    with folder.replacement() as path:
        _write_report(df, path, file_format)
    return path


def publish_bundle(
    reports: Mapping[str, DataFrame],
    output_dir: Path,
    name: str,
    run_date: date,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Publish several reports atomically, so readers never see a mix of different runs.

    Returns the reports, read back from storage.
    """
    spark = next(iter(reports.values())).sparkSession
    with VersionedFolder(
        spark, dated_path(output_dir, name, run_date)
    ).replacement() as bundle_path:

        def write_and_reload(report_name: str) -> DataFrame:
            path = join_path(bundle_path, report_name)
            _write_report(reports[report_name], path, file_format)
            reader = spark.read.schema(reports[report_name].schema)
            return reader.load(path, file_format, **READ_OPTIONS[file_format])

        return run_concurrently(spark, write_and_reload, reports)


def read_report(
    spark: SparkSession,
    output_dir: Path,
    name: str,
    run_date: date,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the current report with the given name and date. CSV columns are read as strings."""
    path = VersionedFolder(spark, dated_path(output_dir, name, run_date)).current()
    return spark.read.load(path, file_format, **READ_OPTIONS[file_format])


def read_bundle(
    spark: SparkSession,
    output_dir: Path,
    name: str,
    run_date: date,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Read all reports in the current bundle with the given name and date."""
    return open_bundle(spark, dated_path(output_dir, name, run_date), file_format)


def open_bundle(
    spark: SparkSession, folder: Path, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Read all reports in the current bundle of a dated folder."""
    bundle_path = VersionedFolder(spark, folder).current()

    def load_report(name: str) -> DataFrame:
        return spark.read.load(
            join_path(bundle_path, name), file_format, **READ_OPTIONS[file_format]
        )

    report_names = [
        entry for entry in Folder(spark, bundle_path).names() if entry[0] not in "._"
    ]
    return run_concurrently(spark, load_report, report_names)


def _write_report(df: DataFrame, path: str, file_format: str) -> None:
    df.write.save(path, file_format, **WRITE_OPTIONS[file_format])
