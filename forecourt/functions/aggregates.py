"""Aggregation helpers for reports that return 0 instead of null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    if where is not None:
        value = F.when(where, F.col(value) if isinstance(value, str) else value)
    return F.zeroifnull(F.sum(value))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Sum each named column, keeping its name as the alias."""
    return [total(name).alias(name) for name in names]
