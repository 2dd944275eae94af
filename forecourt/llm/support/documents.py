"""Keys that identify and order documents, even when ids are null or duplicated.

A document is identified by the composite key :data:`KEY`. The first column is ``doc_id``, with
nulls sorting last. The second is a hash of the text, which only matters when different texts share
an id: they are treated as separate documents in a deterministic but arbitrary order. Duplicate
rows share the same key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import quoted

KEY = ("doc", "variant")


def key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("doc"),
        F.hash(doc_id.isNull(), "text").alias("variant"),
    ]


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and the text cast to binary."""
    return docs.select(*key_columns(), F.col("text").cast("binary").alias("text"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key, and nest all input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def restore_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing columns with the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    return df.select(
        *(F.col(f"row.{quoted(name)}") for name in names),
        *(value.alias(name) for name, value in results.items()),
    )


def deduplicate_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Keep one arbitrary row per key. Each task drops its local duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    return df.withColumn("number", row_number).filter("number = 1").drop("number")


def take_keys(batch: pa.RecordBatch, row_idx: np.ndarray) -> dict[str, np.ndarray]:
    """Return the document keys at the given row indices of a batch."""
    return {name: batch[name].to_numpy().astype(np.int64)[row_idx] for name in KEY}


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
