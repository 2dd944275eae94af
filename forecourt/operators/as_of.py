"""As-of (point-in-time) join: look up the version of a record in effect at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import union_by_name
from forecourt.operators.scans import OrderedGroups, max_before


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    valid_from_col: str,
    tie_breaker: str,
) -> DataFrame:
    """Add a ``version`` struct: the latest row of ``versions`` with ``valid_from_col <= time_col``.

    Ties on ``valid_from_col`` go to the highest ``tie_breaker``. ``version`` is null if nothing
    matches, or if the row's key or time is null. Both inputs are sorted together and scanned once,
    so each row is paired with at most one version and there is no join fan-out. Both inputs are
    evaluated more than once: materialise them if they are expensive to compute.
    """
    value_cols = [
        name
        for name in versions.columns
        if name not in (key, valid_from_col, tie_breaker)
    ]
    changes = versions.dropna(subset=[key, valid_from_col]).select(
        key,
        F.col(valid_from_col).alias(time_col),
        F.struct(valid_from_col, tie_breaker, *value_cols).alias("_change"),
    )
    # Versions sort before rows with the same timestamp. The hash acts as a salt, so that many rows
    # with the same key and timestamp can be split into slices.
    timeline = union_by_name([df, changes]).withColumns(
        {"_is_row": F.isnull("_change"), "_spread": F.xxhash64(*df.columns, "_change")}
    )
    groups = OrderedGroups.sized_for(timeline, [key], [time_col, "_is_row", "_spread"])
    return (
        groups.scan(timeline, version=max_before(F.col("_change")))
        .filter("_is_row")
        .select(*df.columns, "version")
    )
