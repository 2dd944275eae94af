"""Timeliness checks for late-arriving rows in the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.spans import Span
from forecourt.operators.joins import union_by_name
from forecourt.operators.scans import OrderedGroups, max_before
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, load_tables

# Maps each table to the sequence column that records its arrival order.
ARRIVAL_ORDER_COLUMNS = {"reservations": "id", "payment": "seq", "vehicles": "seq"}


def late_arrivals(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count late-arriving rows per table and creation month.

    Arrival times are not recorded, so each delay is a lower bound based on the maximum
    ``created_at`` of the preceding rows. Rows that arrived after their week ended may have missed
    that week's report. Rows dated after the extraction date are invalid: they are counted in
    ``dated_ahead`` and excluded from the running maximum so they do not mark other rows as late.
    """
    tables = load_tables(spark, source, *ARRIVAL_ORDER_COLUMNS)
    arrivals = union_by_name(
        tables[name].selectExpr(
            f"'{name}' AS table_name", f"{column} AS arrival", "created_at"
        )
        for name, column in ARRIVAL_ORDER_COLUMNS.items()
    ).filter("created_at IS NOT NULL")
    ordered_groups = OrderedGroups.sized_for(arrivals, ["table_name"], ["arrival"])
    delay = Span(F.col("created_at"), F.greatest("created_at", "newest"))
    missed_week = F.trunc(delay.end, "week") > F.trunc(delay.start, "week")
    is_future_dated = delay.start.cast("date") > F.lit(
        settings.extracted_on or settings.run_date
    )
    return (
        ordered_groups.scan(
            arrivals, newest=max_before(F.when(~is_future_dated, delay.start))
        )
        .groupBy("table_name", F.trunc("created_at", "month").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay.whole_days() >= 1).alias("a_day_late"),
            F.count_if(delay.whole_days() >= 7).alias("a_week_late"),
            F.count_if(missed_week).alias("after_their_week"),
            F.max(delay.whole_seconds()).alias("max_delay_seconds"),
            F.count_if(is_future_dated).alias("dated_ahead"),
        )
    )
