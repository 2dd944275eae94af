"""Support issue metrics: status breakdown, resolution times and weekly backlog."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.labels import first_matching_label
from forecourt.functions.text import leading_date
from forecourt.operators.quantiles import percentile, rank_distinct_values
from forecourt.operators.series import compute_running_totals
from forecourt.plans.issues import DONE_STATUS, load_issues, reported_status
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source


def build_issue_lifetimes(issues: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per issue with a ``region`` and ``reported`` date, plus ``resolved`` if done.

    Overlapping exports contain duplicate issues, so the earliest creation date and the latest
    resolution date are used.
    """
    resolved_date = F.when(
        reported_status(settings) == DONE_STATUS, leading_date("updated")
    )
    return (
        issues.groupBy("issue_key")
        .agg(
            F.min("security_level").alias("region"),
            F.min(leading_date("created")).alias("reported"),
            F.max(resolved_date).alias("resolved"),
        )
        .dropna(subset=["issue_key", "region", "reported"])
    )


def issue_status_by_region(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count exported rows per region and issue type, pivoted by workflow stage."""
    status = F.col("status")
    stage_conditions = {
        "done": status == DONE_STATUS,
        "backlog": status == "Backlog",
        "in_review": status == "In review",
        "in_development": status.startswith("In development"),
        "awaiting_confirmation": status == "Awaiting confirmation",
    }
    # Match only known tracker statuses, not raw values that happen to resemble a report label.
    is_known_status = status.isin(*settings.status_labels, DONE_STATUS, "Backlog")
    issues_with_stage = (
        load_issues(spark, source)
        .dropna(subset=["security_level", "issue_type"])
        .withColumn("status", F.when(is_known_status, reported_status(settings)))
        .withColumn("stage", first_matching_label(**stage_conditions))
    )
    return issues_with_stage.groupBy(
        F.col("security_level").alias("region"), "issue_type"
    ).agg(
        *(
            F.count_if(F.col("stage") == stage).alias(stage)
            for stage in stage_conditions
        ),
        F.count_if(F.isnull("stage")).alias("other_status"),
        F.count("*").alias("total"),
    )


def issue_resolution_times(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Compute resolution time statistics in days, per region and resolution month."""
    keys = ["region", "resolved_month"]
    durations = (
        build_issue_lifetimes(load_issues(spark, source), settings)
        .filter("resolved >= reported")
        .selectExpr(
            "region",
            "trunc(resolved, 'month') AS resolved_month",
            "bigint(datediff(resolved, reported)) AS days",
        )
    )
    return (
        rank_distinct_values(durations, keys, "days")
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("issue_count"),
            F.expr("sum(days * frequency) / sum(frequency) AS mean_days"),
            percentile("days", Fraction(1, 2)).alias("median_days"),
            percentile("days", Fraction(9, 10)).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def issue_backlog_weekly(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count opened, resolved and still-open issues per region for every week since go-live."""
    weeks = settings.past_weeks
    events = build_issue_lifetimes(load_issues(spark, source), settings).selectExpr(
        "region",
        """inline(array(
            struct(reported AS day, 1 AS opened, 0 AS closed),
            struct(greatest(resolved, reported) AS day, 0 AS opened, nvl2(resolved, 1, 0) AS closed)
        ))""",
    )
    weekly_totals = compute_running_totals(
        events, ["region"], weeks.index_of(F.col("day")), weeks, ["opened", "closed"]
    )
    return weekly_totals.selectExpr(
        "region",
        "week_start",
        "opened AS opened_count",
        "closed AS resolved_count",
        "opened_so_far - closed_so_far AS open_count",
    )
