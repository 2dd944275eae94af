"""Dated snapshots of all source tables.

Reports read some tables more than once. Running them against a snapshot queries the operational
databases only once and gives all reports for a given day a consistent view of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.aggregates import total
from forecourt.functions.records import is_not_deleted
from forecourt.functions.text import quoted
from forecourt.operators.joins import union_by_name
from forecourt.session import run_concurrently
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import Source, SourceError, load_tables
from forecourt.storage.files import Folder, Path, join_path
from forecourt.storage.reports import dated_path
from forecourt.storage.scratch import new_scratch_folder
from forecourt.storage.versions import VersionedFolder

_MANIFEST = "manifest"


def source_snapshot(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE,
    output: Path | None = None,
    names: Sequence[str] = tuple(SCHEMAS),
) -> DataFrame:
    """Copy the tables to ``snapshot_<run date>`` and return the snapshot manifest.

    Tables already published by an earlier run for this date are not re-read from the source. The
    manifest is written last and marks the snapshot as complete.
    """
    root = dated_path(
        output or new_scratch_folder(spark), "snapshot", settings.run_date
    )
    folders = {name: VersionedFolder(spark, join_path(root, name)) for name in names}
    pending_names = [
        name for name, folder in folders.items() if not folder.is_published()
    ]
    source_tables = load_tables(spark, source, *pending_names, keep_extra=True)

    def copy_and_count(name: str) -> DataFrame:
        folder = folders[name]
        snapshot_df = (
            folder.publish(source_tables[name])
            if name in source_tables
            else folder.read()
        )
        return _compute_table_counts(name, snapshot_df)

    manifest_df = union_by_name(run_concurrently(spark, copy_and_count, names).values())
    return VersionedFolder(spark, join_path(root, _MANIFEST)).publish(manifest_df)


def open_snapshot(spark: SparkSession, output: Path, run_date: date) -> Source:
    """Open the completed snapshot for ``run_date`` as a report source."""
    return open_snapshot_path(spark, dated_path(output, "snapshot", run_date))


def open_snapshot_path(spark: SparkSession, root: Path) -> Source:
    """Like :func:`open_snapshot`, but takes the path of the dated snapshot directory."""
    if not VersionedFolder(spark, join_path(root, _MANIFEST)).is_published():
        raise SourceError(f"There is no complete snapshot in {root}")
    names = SCHEMAS.keys() & Folder(spark, root).names()
    return {
        name: VersionedFolder(spark, join_path(root, name)).current() for name in names
    }


def _compute_table_counts(name: str, df: DataFrame) -> DataFrame:
    row_counts_df = df.groupBy(*map(quoted, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    not_deleted = is_not_deleted() if "deleted_at" in df.columns else None
    return row_counts_df.agg(
        F.lit(name).alias("table_name"),
        total("_copies").alias("row_count"),
        total("_copies", where=not_deleted).alias("live_count"),
        F.count("*").alias("distinct_count"),
    )
