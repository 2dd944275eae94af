"""Compare a weekly bundle with the previous one to flag large changes before distribution."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.joins import union_by_name
from forecourt.plans.weekly import REPORT_KEYS, flatten_reports
from forecourt.sources.tables import SourceError
from forecourt.storage.files import Path
from forecourt.storage.reports import open_bundle

_REPORT_NAMES = ("rental_duration_bands", *REPORT_KEYS, "weekly_reserved_days")


def weekly_bundle_changes(
    spark: SparkSession, previous: Path, current: Path, threshold: float = 0.2
) -> DataFrame:
    """Compare every metric in two published Parquet bundles and flag large changes.

    The bundles are dated folders such as ``weekly_2021-10-04``; no source table is read.
    ``is_jump`` is true if the absolute change exceeds ``threshold`` times the previous value.
    Missing values are treated as 0.
    """
    value_columns = ("previous_value", "current_value")
    metrics = union_by_name(
        _load_flattened_bundle(spark, bundle_path).withColumnRenamed("value", name)
        for bundle_path, name in zip((previous, current), value_columns, strict=True)
    )
    baseline = F.zeroifnull("previous_value")
    change = F.zeroifnull("current_value") - baseline
    return (
        metrics.groupBy("report", "row_key", "measure")
        .agg(*(F.sum(name).alias(name) for name in value_columns))
        .select(
            "*",
            change.alias("change"),
            F.try_divide(change, "previous_value").alias("relative_change"),
            (F.abs(change) > baseline * F.lit(Decimal(str(threshold)))).alias(
                "is_jump"
            ),
        )
    )


def _load_flattened_bundle(spark: SparkSession, bundle_path: Path) -> DataFrame:
    datasets = open_bundle(spark, bundle_path)
    reports = {name.removesuffix("_regional"): df for name, df in datasets.items()}
    if missing := [name for name in _REPORT_NAMES if name not in reports]:
        raise SourceError(f"The bundle {bundle_path} lacks the reports {missing}")
    return flatten_reports({name: reports[name] for name in _REPORT_NAMES})
