"""Maintain the current state of reservations and issues by incrementally merging extracts.

The merge is idempotent and independent of row order, so extracts may overlap or arrive late. To
recover from an interrupted run, merge the last extract again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import exact_timestamp
from forecourt.operators.dedup import Order, keep_last, nulls_last_key
from forecourt.operators.joins import union_by_name
from forecourt.plans.issues import nullify_empty_strings
from forecourt.sources.schemas import SCHEMAS, conform_to_schema
from forecourt.storage.files import Path, join_path
from forecourt.storage.keyed_table import KeyedTable
from forecourt.storage.scratch import Workspace
from forecourt.storage.versions import VersionedFolder

# Issue state columns, in order of sort precedence for deduplication.
ISSUE_STATE_COLUMNS = (
    "updated_at",
    "status",
    "reporter",
    "security_level",
    "issue_type",
    "summary",
)


def merge_reservations(
    extract: DataFrame, output: Path, extract_name: str
) -> DataFrame:
    """Merge reservation versions into ``current_reservations`` and return that table.

    The table holds each reservation's latest version, even if deleted, and its first creation time.
    Rows without a reservation id are quarantined in ``reservations_set_aside/<extract_name>``.
    """
    source_df = conform_to_schema(
        extract, "reservations", SCHEMAS["reservations"], keep_extra=True
    )
    _quarantine_rows(
        source_df.filter("reservation_id IS NULL"),
        output,
        "reservations_set_aside",
        extract_name,
    )
    columns = dict.fromkeys(["reservation_id", *SCHEMAS["reservations"]])
    updates_df = source_df.selectExpr(*columns, "created_at AS first_created_at")
    path = join_path(output, "current_reservations")
    table = KeyedTable(source_df.sparkSession, path, ["reservation_id"])
    first_created_at = F.min("first_created_at").alias("first_created_at")
    # Break ties on deleted_at so a version re-extracted after deletion replaces the stored copy.
    return _upsert_latest(
        table,
        updates_df,
        [nulls_last_key("created_at"), "id", "deleted_at"],
        first_created_at,
    )


def merge_issue_export(export: DataFrame, output: Path, extract_name: str) -> DataFrame:
    """Merge an issue tracker export into ``current_issues`` and return that table.

    The table holds the most recently updated row for each issue. Rows without an issue key are
    quarantined in ``issues_set_aside/<extract_name>``.
    """
    source_df = nullify_empty_strings(
        conform_to_schema(export, "issues", SCHEMAS["issues"], keep_extra=True)
    )
    _quarantine_rows(
        source_df.filter("issue_key IS NULL"), output, "issues_set_aside", extract_name
    )
    updates_df = source_df.withColumn("updated_at", exact_timestamp("updated"))
    table = KeyedTable(
        source_df.sparkSession, join_path(output, "current_issues"), ["issue_key"]
    )
    return _upsert_latest(
        table, updates_df.select("issue_key", *ISSUE_STATE_COLUMNS), ISSUE_STATE_COLUMNS
    )


def _upsert_latest(
    table: KeyedTable, updates_df: DataFrame, order: Order, *extra_aggs: Column
) -> DataFrame:
    """Select the latest record per key by ``order`` and upsert only new or changed records."""
    updates_df = keep_last(
        updates_df.dropna(subset=table.key), table.key, order, *extra_aggs
    )
    if not table.exists():
        table.upsert(updates_df)
        return table.read()

    with Workspace(updates_df.sparkSession) as workspace:
        # Materialize the extract: it may come from a live database, and every use below must
        # see the same keys.
        updates_df = workspace.store(updates_df)
        record = F.struct(*updates_df.columns)
        candidates_df = union_by_name(
            [updates_df, table.rows_of(updates_df).withColumn("_stored", F.lit(True))]
        )
        existing_record = F.first(
            F.when(F.col("_stored"), record), ignorenulls=True
        ).alias("_before")
        merged_df = keep_last(
            candidates_df, table.key, order, *extra_aggs, existing_record
        )
        table.upsert(
            merged_df.filter(~record.eqNullSafe(F.col("_before"))).select(
                *updates_df.columns
            )
        )
    return table.read()


def _quarantine_rows(df: DataFrame, output: Path, *folders: str) -> None:
    VersionedFolder(df.sparkSession, join_path(output, *folders)).publish(df)
