"""Label rows using named conditions. A null condition is treated as false."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_matching_labels(**conditions: Column) -> Column:
    """Return an array of the names of all true conditions, in argument order."""
    return F.array_compact(F.array(*_names_where_true(conditions)))


def matching_labels_csv(**conditions: Column) -> Column:
    """Return the names of all true conditions as a comma-separated string, empty if none match."""
    return F.concat_ws(",", *_names_where_true(conditions))


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return F.coalesce(*_names_where_true(conditions))


def _names_where_true(conditions: dict[str, Column]) -> list[Column]:
    return [F.when(condition, name) for name, condition in conditions.items()]
