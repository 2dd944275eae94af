"""Validate raw reservation rows and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.labels import all_matching_labels
from forecourt.functions.records import KNOWN_STATUSES, rental_span
from forecourt.functions.text import quoted
from forecourt.operators.joins import skew_join
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, load_tables
from forecourt.storage.files import Path
from forecourt.storage.reports import publish_bundle
from forecourt.storage.scratch import materialise, new_scratch_folder


def find_duplicate_ids(reservations: DataFrame) -> DataFrame:
    """Return the ids of rows that duplicate a lower-id row in every other column.

    The first pass shuffles only row hashes. Rows with the same hash are then compared on all
    columns except ``id``. Partial aggregation combines duplicates before that shuffle, so no single
    task receives every copy of a row.
    """
    value_columns = [quoted(name) for name in reservations.columns if name != "id"]
    hashed = reservations.withColumn("_fingerprint", F.xxhash64(*value_columns))
    duplicate_hashes = materialise(
        hashed.groupBy("_fingerprint").count().filter("count > 1").drop("count")
    )
    candidates = skew_join(hashed, duplicate_hashes, "_fingerprint", how="left_semi")
    first_occurrences = candidates.groupBy(*value_columns).agg(F.min("id").alias("id"))
    return candidates.select("id").join(
        first_occurrences.select("id"), "id", "left_anti"
    )


def with_rejection_reasons(reservations: DataFrame, business: DataFrame) -> DataFrame:
    """Add a ``reasons`` array listing the rules each row fails; it is empty for valid rows."""
    value_columns = [quoted(name) for name in reservations.columns if name != "id"]
    duplicates = materialise(find_duplicate_ids(reservations)).selectExpr(
        "id", "true AS _repeated"
    )
    groups = business.selectExpr("id AS group_id", "true AS _group_known")
    joined = skew_join(reservations, groups, "group_id", how="left").join(
        duplicates, "id", "left"
    )
    rental = rental_span()
    status = F.col("reservation_status")
    reasons = all_matching_labels(
        missing_reservation_id=F.isnull("reservation_id"),
        missing_created_at=F.isnull("created_at"),
        missing_time=rental.is_ordered().isNull(),
        inverted_interval=~rental.is_ordered(),
        unknown_status=status.isNull() | ~status.isin(*KNOWN_STATUSES),
        unknown_group=F.isnull("_group_known"),
        repeated_row=F.isnotnull("_repeated"),
    )
    return joined.select("id", *value_columns, reasons.alias("reasons"))


def reservation_validation(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE,
    output: Path | None = None,
) -> DataFrame:
    """Publish valid reservation rows to ``accepted`` and invalid rows to ``quarantine``.

    Both datasets are written under ``reservation_validation_<run date>``. Returns one row per
    quarantined row and failed rule.
    """
    tables = load_tables(spark, source, "reservations", "business", keep_extra=True)
    validated = with_rejection_reasons(tables["reservations"], tables["business"])
    datasets = {
        "accepted": validated.filter("size(reasons) = 0").drop("reasons"),
        "quarantine": validated.filter("size(reasons) > 0"),
    }
    output = output or new_scratch_folder(spark)
    published = publish_bundle(
        datasets, output, "reservation_validation", settings.run_date
    )
    return published["quarantine"].selectExpr(
        "id", "explode(reasons) AS reason", "reservation_id"
    )
