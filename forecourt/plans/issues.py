"""Issue job: a numbered status report built from the tracker export, plus data quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.labels import matching_labels_csv
from forecourt.functions.text import (
    empty_to_null,
    key_number,
    leading_date,
    quoted,
    recode,
    format_report_date,
)
from forecourt.operators.joins import union_by_name
from forecourt.operators.numbering import add_row_numbers
from forecourt.operators.profiling import (
    profile_text_columns,
    approx_profile_text_columns,
)
from forecourt.plans import dimensions
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, load_table, load_tables
from forecourt.storage.files import Path
from forecourt.storage.reports import publish_bundle
from forecourt.storage.scratch import new_scratch_folder

DONE_STATUS = "Done"


def nullify_empty_strings(issues: DataFrame) -> DataFrame:
    """Replace empty strings with null, since exports do not distinguish between the two."""
    string_cols = [name for name, dtype in issues.dtypes if dtype == "string"]
    return issues.withColumns(
        {name: empty_to_null(quoted(name)) for name in string_cols}
    )


def load_issues(spark: SparkSession, source: Source) -> DataFrame:
    return nullify_empty_strings(load_table(spark, source, "issues"))


def reported_status(settings: Settings) -> Column:
    return recode("status", settings.status_labels)


def split_valid_and_rejected_issues(
    issues: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Split issues into status report rows and rejected rows with their ``reasons``.

    ``updated`` serves as the resolution date, and only for issues that are done. An open issue is
    therefore not rejected for a malformed ``updated`` value.
    """
    status = reported_status(settings)
    is_done = status == DONE_STATUS
    created = leading_date("created")
    updated = leading_date("updated")
    reasons = matching_labels_csv(
        malformed_key=key_number("issue_key").isNull(),
        malformed_created=F.isnotnull("created") & created.isNull(),
        malformed_updated=is_done & F.isnotnull("updated") & updated.isNull(),
    )
    validated = issues.withColumn("reasons", reasons)
    report = validated.filter("reasons = ''").select(
        F.col("security_level").alias("region"),
        "issue_type",
        F.col("issue_key").alias("issue_id"),
        F.col("summary").alias("description"),
        recode("reporter", settings.reporter_labels).alias("reporter"),
        status.alias("status"),
        format_report_date(created).alias("reported_date"),
        F.when(is_done, format_report_date(updated)).alias("resolved_date"),
    )
    return report, validated.filter("reasons != ''")


def issue_status_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE,
    output: Path | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the issue list, numbered in key order and with recoded reporters and statuses.

    Writes ``report`` and ``quarantine`` (rows with a malformed key or date) to
    ``issue_status_<run date>``, and returns the report.
    """
    valid, rejected = split_valid_and_rejected_issues(
        load_issues(spark, source), settings
    )
    with_sort_key = valid.select(key_number("issue_id").alias("number"), "*")
    report = add_row_numbers(
        with_sort_key, [F.asc_nulls_last(column) for column in with_sort_key.columns]
    )
    datasets = {"report": report.drop("number"), "quarantine": rejected}
    output = output or new_scratch_folder(spark)
    return publish_bundle(
        datasets, output, "issue_status", settings.run_date, file_format
    )["report"]


def rejected_issues(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return the exported rows excluded from the status report, with their rejection reasons."""
    _, rejected = split_valid_and_rejected_issues(load_issues(spark, source), settings)
    return rejected.select("issue_key", "status", "created", "updated", "reasons")


def issue_report_profile(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Profile each text column of the status report: count, distinct count and mode."""
    report, _ = split_valid_and_rejected_issues(load_issues(spark, source), settings)
    return profile_text_columns(report)


def approx_issue_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a cheap, approximate profile of all raw export columns, including long free text."""
    return approx_profile_text_columns(
        nullify_empty_strings(load_table(spark, source, "issues", keep_extra=True))
    )


def issues_of_reporter(
    spark: SparkSession, source: Source, reporter: str = "user10"
) -> DataFrame:
    """Return all exported rows for one reporter, to help identify their organisation."""
    return nullify_empty_strings(
        load_table(spark, source, "issues").filter(F.col("reporter") == reporter)
    )


def values_in_use(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """List distinct location names, reporters and statuses, to maintain exclusions and labels."""
    tables = load_tables(spark, source, "locations", "issues")
    reportable_locations = dimensions.get_reportable_locations(tables, settings)
    locations = reportable_locations.selectExpr("name AS location_name")
    issues = nullify_empty_strings(
        tables["issues"].select("reporter", "status")
    ).withColumn("reporter_recoded", recode("reporter", settings.reporter_labels))
    unpivoted_dfs = (
        df.unpivot([], None, "list_name", "value") for df in (locations, issues)
    )
    return union_by_name(unpivoted_dfs).distinct()
