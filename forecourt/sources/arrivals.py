"""Structured Streaming readers for files arriving in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from forecourt.sources.schemas import SCHEMAS, Schema, to_ddl
from forecourt.sources.tracker import HEADERS, parse_exports
from forecourt.storage.files import Path

# The fixed schema of Spark's binary file source.
_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "long",
    "content": "binary",
}


def read_table_stream(
    spark: SparkSession, folder: Path, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files using its declared schema."""
    return _build_stream_reader(spark, SCHEMAS[table], files_per_batch).parquet(
        os.fspath(folder)
    )


def read_file_stream(
    spark: SparkSession, folder: Path, files_per_batch: int | None = None
) -> DataFrame:
    """Stream binary files as one row per file, including its ``path`` and ``content``."""
    return _build_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).load(
        os.fspath(folder), "binaryFile"
    )


def read_export_stream(
    spark: SparkSession, folder: Path, files_per_batch: int | None = None
) -> DataFrame:
    """Stream issues from CSV exports, parsing each file with its own header.

    An export missing a required header fails the stream rather than being parsed incorrectly.
    """
    parsed = parse_exports(
        read_file_stream(spark, folder, files_per_batch), strict=True
    )
    return parsed.filter("export IS NULL").select(*HEADERS.values())


def _build_stream_reader(
    spark: SparkSession, schema: Schema, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(to_ddl(schema))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
