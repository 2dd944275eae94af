"""Archive every field of the issue tracker's exports, regardless of their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.tracker import parse_exports
from forecourt.storage.keyed_table import KeyedTable
from forecourt.storage.scratch import Workspace
from forecourt.streaming.sinks import (
    Destination,
    StreamingJobHandle,
    start_foreach_batch,
)

_CELL_KEYS = ("issue_key", "updated", "field", "occurrence", "value")


def archive_exports(exports: DataFrame, destination: Destination) -> StreamingJobHandle:
    """Count the occurrences of each value per issue and field as export files arrive.

    ``exports`` is a stream from :func:`~forecourt.sources.arrivals.read_file_stream`. Exports that
    lack a required header are skipped without failing the job, and are listed by
    :func:`read_rejected_exports`. The archive table is the only state, and each micro-batch looks
    up only its own issues in it.
    """
    spark = exports.sparkSession
    archive = destination.table(spark, ["cell"])
    rejected = _rejected_exports_table(spark, destination)

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        with Workspace(spark) as workspace:
            parsed_df = workspace.store(parsed_df)
            if not rejected.has_batch(batch_id):
                rejected.upsert(
                    parsed_df.filter("size(missing) > 0").select("export", "missing"),
                    batch_id,
                )
            if not archive.has_batch(batch_id):
                counts_df = workspace.store(_count_cells(parsed_df))
                if archive.exists():
                    existing_df = archive.rows_of(counts_df).selectExpr(
                        "cell", "times_seen AS earlier"
                    )
                    counts_df = counts_df.join(existing_df, "cell", "left").selectExpr(
                        "cell",
                        *_CELL_KEYS,
                        "times_seen + zeroifnull(earlier) AS times_seen",
                    )
                archive.upsert(counts_df, batch_id)

    query = start_foreach_batch(
        parse_exports(exports, all_fields=True), process_batch, destination
    )
    return StreamingJobHandle(query, lambda: archive.read().drop("cell"))


def read_rejected_exports(spark: SparkSession, destination: Destination) -> DataFrame:
    """Read each ``export`` rejected by :func:`archive_exports`, with its ``missing`` headers."""
    return _rejected_exports_table(spark, destination).read()


def _rejected_exports_table(
    spark: SparkSession, destination: Destination
) -> KeyedTable:
    return KeyedTable(spark, destination.path("set_aside"), ["export"])


def _count_cells(parsed_df: DataFrame) -> DataFrame:
    # This non-null key clusters cells by issue but still lets an issue span range partitions.
    cell_key = F.concat(
        "issue_key", F.lit(" "), F.sha2(F.to_json(F.struct(*_CELL_KEYS)), 256)
    )
    return (
        parsed_df.filter("issue_key IS NOT NULL")
        .select("issue_key", "updated", F.inline("cells"))
        .filter("field NOT IN ('Issue key', 'Updated')")
        .groupBy(*_CELL_KEYS)
        .agg(F.count("*").alias("times_seen"))
        .select(cell_key.alias("cell"), *_CELL_KEYS, "times_seen")
    )
