"""Read the issue tracker's CSV exports.

An all-fields export has a column for every comment and attachment, so headers repeat and their
positions vary between exports. Spark's CSV reader applies one schema to all files. This module
parses each file with its own header, so mixed layouts can be read in a single batch or streaming
scan. Quoted line breaks make exports unsplittable: each task holds one whole file in memory at a
time, and Spark rejects files of 2 GB or more.
"""

from __future__ import annotations

import csv
import io
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.sources.schemas import SchemaError
from forecourt.storage.files import Path
from forecourt.storage.scratch import materialise

# Maps the required CSV headers to output column names.
HEADERS = {
    "Issue key": "issue_key",
    "Security Level": "security_level",
    "Issue Type": "issue_type",
    "Summary": "summary",
    "Reporter": "reporter",
    "Status": "status",
    "Created": "created",
    "Updated": "updated",
}

_RECORDS_PER_BATCH = 5_000
_CELL_TYPE = pa.struct(
    {"field": pa.string(), "occurrence": pa.int32(), "value": pa.string()}
)
_PARSED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADERS.values(), pa.string()),
        "cells": pa.list_(_CELL_TYPE),
        "export": pa.string(),
        "missing": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class TrackerExport:
    """A UTF-8 export file, or a folder or glob of them, usable as a source's ``issues`` table."""

    path: Path

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the required columns as raw strings, converting empty strings to null.

        Exports are parsed eagerly and only once, so an invalid file fails before any job output
        is written.
        """
        parsed = materialise(
            parse_exports(spark.read.load(os.fspath(self.path), "binaryFile"))
        )
        exports = parsed.where("export IS NOT NULL").select("export", "missing")
        most_incomplete = exports.orderBy(F.size("missing").desc(), "export").first()
        if most_incomplete is None:
            raise SchemaError(f"There is no export with a header in {self.path}")
        if most_incomplete.missing:
            raise SchemaError(
                f"The export {most_incomplete.export} lacks the columns {most_incomplete.missing}"
            )
        return parsed.where("export IS NULL").select(*HEADERS.values())


def parse_exports(
    files: DataFrame, all_fields: bool = False, strict: bool = False
) -> DataFrame:
    """Parse a batch or streaming DataFrame of files with ``path`` and ``content`` columns.

    Each file with a header yields one metadata row, with its path in ``export`` and any absent
    required headers in ``missing``. If none are missing, each record then yields a row with the
    required columns and a null ``export``. Duplicate headers resolve to their first occurrence.

    With ``all_fields``, ``cells`` lists every non-empty value in the record with its header
    (``field``) and that header's 1-based ``occurrence``. With ``strict``, a missing header fails
    the job.
    """

    # Defined as closures so that executors do not need this package installed.
    def build_batch(num_rows: int, **column_values: list) -> pa.RecordBatch:
        columns = [
            column_values.get(field.name, pa.nulls(num_rows, field.type))
            for field in _PARSED_SCHEMA
        ]
        return pa.record_batch(columns, schema=_PARSED_SCHEMA)

    def parse_file(path: str, content: pa.Buffer) -> Iterator[pa.RecordBatch]:
        text = io.TextIOWrapper(
            pa.BufferReader(content), "utf-8-sig", "replace", newline=""
        )
        records = filter(None, csv.reader(text))
        header = next(records, None)
        if header is None:
            return
        missing = [name for name in HEADERS if name not in header]
        if missing and strict:
            raise ValueError(f"The export {unquote(path)} lacks the columns {missing}")
        yield build_batch(1, export=[unquote(path)], missing=[missing])

        header_counts, labels = Counter(), []
        for name in header:
            header_counts[name] += 1
            labels.append((name, header_counts[name]))
        while not missing and (chunk := list(islice(records, _RECORDS_PER_BATCH))):
            columns = {
                column: [
                    (record[index] or None) if index < len(record) else None
                    for record in chunk
                ]
                for column, index in zip(
                    HEADERS.values(), map(header.index, HEADERS), strict=True
                )
            }
            if all_fields:
                columns["cells"] = [
                    [
                        (*label, value)
                        for label, value in zip(labels, record, strict=False)
                        if value
                    ]
                    for record in chunk
                ]
            yield build_batch(len(chunk), **columns)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield from parse_file(path.as_py(), content.as_buffer())

    return files.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(_PARSED_SCHEMA)
    )
