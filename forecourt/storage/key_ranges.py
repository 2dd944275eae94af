"""An index that maps a table's key ranges to its data files, used for file pruning."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.storage.files import Folder, Path

_INDEX_FILE = "_key_ranges.json"


@dataclass(frozen=True)
class KeyRangeIndex:
    """A table's sorted ``(minimum key, file)`` entries. Keys are numbers, strings or dates.

    Each entry covers the keys from its own minimum up to, but excluding, the next entry's. The
    first entry also covers all smaller keys. Files are identified as ``<folder>/<name>``. Like
    Spark's own file index, this one is held in memory.
    """

    entries: Sequence[tuple[int | str, str]] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: Path) -> KeyRangeIndex:
        return cls(
            [
                tuple(entry)
                for entry in json.loads(Folder(spark, folder).read_text(_INDEX_FILE))
            ]
        )

    def save(self, spark: SparkSession, folder: Path) -> None:
        Folder(spark, folder).write_text(_INDEX_FILE, json.dumps(list(self.entries)))

    @property
    def files(self) -> list[str]:
        return sorted({file for _, file in self.entries})

    def without(self, files: Collection[str]) -> KeyRangeIndex:
        excluded_files = set(files)
        return KeyRangeIndex(
            [entry for entry in self.entries if entry[1] not in excluded_files]
        )

    def with_files(self, written_df: DataFrame, column: str) -> KeyRangeIndex:
        """Return a new index that also includes the source files of ``written_df``.

        None of their keys may appear in an already indexed file. If a new file has keys on both
        sides of an indexed file, it gets one entry for each gap that it fills.
        """
        file = F.substring_index("_metadata.file_path", "/", -2).alias("file")
        keys_df = written_df.select(_to_json_key(written_df, column).alias("key"), file)
        min_keys_df = (
            self._with_places(keys_df)
            .groupBy("place", "file")
            .agg(F.min("key").alias("key"))
        )
        new_entries = [(row.key, row.file) for row in min_keys_df.collect()]
        return KeyRangeIndex(sorted([*self.entries, *new_entries]))

    def files_of(self, df: DataFrame, column: str) -> list[str]:
        """Return the files whose ranges cover the keys in the given column of ``df``."""
        if len(self.entries) <= 1:
            return self.files
        positions_df = self._with_places(
            df.select(_to_json_key(df, column).alias("key"))
        )
        matches = (
            positions_df.select(F.greatest(F.col("place") - 1, F.lit(0)))
            .distinct()
            .collect()
        )
        return sorted({self.entries[index][1] for (index,) in matches})

    def _with_places(self, keys_df: DataFrame) -> DataFrame:
        """Add ``place``, the number of entries at or below each ``key``, using binary search."""
        key_type = dict(keys_df.dtypes)["key"]
        min_keys = F.from_json(
            F.lit(json.dumps([key for key, _ in self.entries])), f"array<{key_type}>"
        )
        keys_df = keys_df.withColumn("place", F.lit(0))
        position = F.col("place")
        for stride in (
            1 << bit for bit in reversed(range(len(self.entries).bit_length()))
        ):
            should_advance = F.get(min_keys, position + (stride - 1)) <= F.col("key")
            keys_df = keys_df.withColumn(
                "place", position + F.when(should_advance, stride).otherwise(0)
            )
        return keys_df


def _to_json_key(df: DataFrame, column: str) -> Column:
    """Convert a key to a JSON-serialisable value that sorts identically in Spark and Python."""
    return F.unix_date(column) if dict(df.dtypes)[column] == "date" else F.col(column)
