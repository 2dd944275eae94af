"""Load a job's input tables from any supported source.

A *source* is either a folder containing ``<table>.parquet`` files or folders, or a mapping from
table name to a Parquet path, a DataFrame, or a reader such as
:class:`~forecourt.sources.jdbc.SqlTable` or :class:`~forecourt.sources.tracker.TrackerExport`.
A mapping may mix these, which lets a job read from several databases at once.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import run_concurrently
from forecourt.sources.jdbc import SqlTable
from forecourt.sources.schemas import SCHEMAS, Schema, conform_to_schema
from forecourt.storage.files import join_path


class TableReader(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows of the table."""


Location = str | os.PathLike | DataFrame | TableReader
Source = str | os.PathLike | Mapping[str, Location]
Tables = Mapping[str, DataFrame]

# (table, timestamp column, start, end) of the inclusive range a job needs; None means unbounded.
TimeBound = tuple[str, str, datetime | None, datetime | None]


class SourceError(LookupError):
    """Raised when a required table or region cannot be loaded."""


def load_table(
    spark: SparkSession, source: Source, name: str, keep_extra: bool = False
) -> DataFrame:
    """Load one table and validate it against its declared schema."""
    return load_tables(spark, source, name, keep_extra=keep_extra)[name]


def load_tables(
    spark: SparkSession,
    source: Source,
    *names: str,
    schemas: Mapping[str, Schema] = SCHEMAS,
    keep_extra: bool = False,
    needed: Sequence[TimeBound] = (),
) -> Tables:
    """Load and validate all the named tables up front, so that an invalid source fails fast.

    Spark pushes a job's time filters down to files but not to databases, so the ``needed`` time
    ranges are added to the database queries explicitly. The job must still apply its own filters.
    """

    def load(name: str) -> DataFrame:
        location = _resolve_location(source, name)
        for table, column, since, until in needed:
            if table == name and isinstance(location, SqlTable):
                location = location.between(spark, column, since, until)
        return conform_to_schema(
            _open(spark, location), name, schemas[name], keep_extra
        )

    return run_concurrently(spark, load, dict.fromkeys(names))


def _resolve_location(source: Source, name: str) -> Location:
    if not isinstance(source, Mapping):
        return join_path(source, f"{name}.parquet")
    if name not in source:
        raise SourceError(f"The source has no table {name}; it has {sorted(source)}")
    return source[name]


def _open(spark: SparkSession, location: Location) -> DataFrame:
    if isinstance(location, DataFrame):
        return location
    if isinstance(location, str | os.PathLike):
        return spark.read.parquet(os.fspath(location))
    return location.read(spark)
