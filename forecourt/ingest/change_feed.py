"""Change data capture by diffing two snapshots of the source tables.

The operational databases soft-delete by updating ``deleted_at`` in place, so reading only new rows
misses changes. Comparing two full snapshots captures all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.aggregates import sum_columns
from forecourt.functions.text import quoted
from forecourt.operators.joins import union_by_name
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import Source, load_tables
from forecourt.storage.files import Path
from forecourt.storage.reports import publish_bundle
from forecourt.storage.scratch import new_scratch_folder

DATABASE_TABLES = tuple(name for name in SCHEMAS if name != "issues")

_UNIQUE_COLUMNS = ("id", "seq")
_CHANGE_TYPES = ("inserted", "removed", "updated")

# Duplicate rows are exploded in chunks of this size to avoid building one array of all copies.
_COPIES_PER_CHUNK = 10_000


def snapshot_change_feed(
    spark: SparkSession,
    previous: Source,
    current: Source,
    settings: Settings = EXAMPLE,
    output: Path | None = None,
    names: Sequence[str] = DATABASE_TABLES,
) -> DataFrame:
    """Publish each table's inserted, updated and removed rows, and return their counts.

    The feed is written to ``changes_<run date>``. It contains full rows with a leading ``change``
    column; updated rows carry their current values. Applying the feed to the previous snapshot
    reproduces the current one.
    """
    before, after = (
        load_tables(spark, s, *names, keep_extra=True) for s in (previous, current)
    )
    feeds = {name: diff_rows(before[name], after[name]) for name in names}
    published_feeds = publish_bundle(
        feeds, output or new_scratch_folder(spark), "changes", settings.run_date
    )

    count_exprs = [
        f"bigint(change = '{change_type}') AS {change_type}_count"
        for change_type in _CHANGE_TYPES
    ]
    feed_exprs = [*count_exprs, "-bigint(change != 'removed') AS unchanged_count"]
    counts_df = union_by_name(
        df.selectExpr(f"'{name}' AS table_name", *exprs)
        for name in names
        for df, exprs in (
            (published_feeds[name], feed_exprs),
            (after[name], ["1L AS unchanged_count"]),
        )
    )
    # Include every table name so that empty tables still get a row of zero counts.
    table_names_df = spark.range(1).select(
        F.explode(F.lit(list(names))).alias("table_name")
    )
    return (
        union_by_name([counts_df, table_names_df])
        .groupBy("table_name")
        .agg(*sum_columns(*counts_df.columns[1:]))
    )


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the rows that differ, with a ``change`` column, using null-safe comparison.

    Rows are matched on the first column if it is a unique key. Otherwise only identical rows are
    matched, one to one, and no updates are reported. A column missing from one side is treated as
    null on that side.
    """
    combined_df = union_by_name(
        [
            after_df.withColumn("_side", F.lit(1)),
            before_df.withColumn("_side", F.lit(-1)),
        ]
    )
    columns = [quoted(name) for name in combined_df.columns if name != "_side"]
    is_current = F.col("_side") > 0
    row = F.struct(*columns)
    if combined_df.columns[0] in _UNIQUE_COLUMNS:
        paired_df = combined_df.groupBy(columns[0]).agg(
            F.first(F.when(~is_current, row), ignorenulls=True).alias("old"),
            F.first(F.when(is_current, row), ignorenulls=True).alias("new"),
        )
        change_expr = "if(old IS NULL, 'inserted', if(new IS NULL, 'removed', 'updated')) AS change"
        changed_df = paired_df.filter("NOT old <=> new").selectExpr(
            change_expr, "coalesce(new, old) AS row"
        )
        return changed_df.select("change", "row.*")

    return (
        combined_df.groupBy(*columns)
        .agg(F.sum("_side").alias("_surplus"))
        .filter("_surplus != 0")
        .selectExpr(
            "*", f"explode(sequence(abs(_surplus), 1, -{_COPIES_PER_CHUNK}L)) AS _left"
        )
        .selectExpr(
            "*", f"explode(sequence(1, least(_left, {_COPIES_PER_CHUNK}))) AS _copy"
        )
        .selectExpr("if(_surplus > 0, 'inserted', 'removed') AS change", *columns)
    )
