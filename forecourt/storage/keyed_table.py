"""A range-partitioned Parquet table that supports upserts without a full rewrite."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.storage.files import Path, join_path
from forecourt.storage.key_ranges import KeyRangeIndex
from forecourt.storage.scratch import Workspace
from forecourt.storage.versions import Version, VersionedFolder

_FULL, _CHANGES = "full", "changes"


class KeyedTable:
    """A merge-on-read table that is upserted by key in numbered batches.

    A *full* version is a snapshot of sorted base files, range-partitioned on the first key column.
    Each batch writes a delta (a *changes* version) with only the rows of the changed keys, and
    reads merge the deltas with the base files. Once ``max_changes`` deltas have accumulated, the
    next upsert compacts them: files in the affected ranges are rewritten, and the new snapshot
    references the remaining files in place. Key lookups skip base files outside the matching
    ranges. Each batch is committed atomically as one version of a :class:`VersionedFolder`.

    Keys must not be null. A key may have a small number of rows, which are replaced together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Path,
        key: Sequence[str],
        max_changes: int = 12,
        rows_per_file: int = 2_000_000,
    ) -> None:
        self.key = list(key)
        self._spark = spark
        self._path = path
        self._versions = VersionedFolder(spark, path)
        self._max_changes = max_changes
        self._rows_per_file = rows_per_file
        self._schema: StructType | None = None

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or ``None`` if there is none."""
        for version in self._versions.finished():
            return int(version.label.rpartition("-")[2])
        return None

    def exists(self) -> bool:
        return self.last_batch() is not None

    def has_batch(self, batch: int) -> bool:
        """Return whether ``batch`` is already committed, to detect replays after a restart."""
        last_batch_id = self.last_batch()
        if last_batch_id is not None and batch < last_batch_id:
            raise ValueError(
                f"{self._path} already holds batch {last_batch_id}, so batch {batch} comes from a stream "
                "whose saved progress does not belong to this table"
            )
        return batch == last_batch_id

    def read(self) -> DataFrame:
        deltas, index = self._state()
        return self._overlay([*deltas, self._open(*index.files)])

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Look up rows by key. ``keys_df`` is evaluated more than once, so materialise it first."""
        deltas, index = self._state()
        lookup_df = keys_df.select(*self.key)
        layers = [*deltas, self._open(*index.files_of(lookup_df, self.key[0]))]
        return self._overlay(
            [layer.join(lookup_df, self.key, "left_semi") for layer in layers]
        )

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert or replace the rows of every key in ``df``, leaving other keys unchanged.

        ``df`` is evaluated only once, so it can be a micro-batch of a stateful stream.
        """
        layers = self._layers()
        if not layers:
            self.replace(df, batch)
        elif len(layers) <= self._max_changes:
            with self._versions.new_version(self._label(_CHANGES, batch)) as path:
                df.write.parquet(path)
        else:
            deltas, index = self._state()
            with Workspace(self._spark) as workspace:
                deltas = [workspace.store(df), *deltas]
                affected_files = index.files_of(
                    reduce(DataFrame.unionByName, deltas), self.key[0]
                )
                merged_df = workspace.store(
                    self._overlay([*deltas, self._open(*affected_files)])
                )
                self._write_full(merged_df, index.without(affected_files), batch)

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the whole table. ``df`` is evaluated only once."""
        with Workspace(self._spark) as workspace:
            self._write_full(workspace.store(df), KeyRangeIndex(), batch)

    def _write_full(
        self, df: DataFrame, retained_index: KeyRangeIndex, batch: int | None
    ) -> None:
        """Write ``df`` by key range and commit it with the files in ``retained_index``.

        The previous table state is retained for in-flight readers. Older versions are deleted if
        this instance wrote them, so they do not accumulate in a long-running stream.
        """
        previous_versions = self._versions_in_use()
        num_files = max(math.ceil(df.count() / self._rows_per_file), 1)
        sorted_df = df.repartitionByRange(num_files, self.key[0]).sortWithinPartitions(
            *self.key
        )
        with self._versions.new_version(self._label(_FULL, batch)) as path:
            sorted_df.write.parquet(path)
            self._schema = df.schema
            written_df = self._spark.read.schema(df.schema).parquet(path)
            retained_index.with_files(written_df, self.key[0]).save(self._spark, path)
        self._versions.retire_all_but(previous_versions | self._versions_in_use())

    def _label(self, version_type: str, batch: int | None) -> str:
        if batch is None:
            last_batch_id = self.last_batch()
            batch = 0 if last_batch_id is None else last_batch_id + 1
        return f"{version_type}-{batch}"

    def _layers(self) -> list[Version]:
        """Return the committed versions, newest first, up to and including the latest snapshot."""
        layers = []
        for version in self._versions.finished():
            layers.append(version)
            if version.label.startswith(_FULL):
                break
        return layers

    def _versions_in_use(self) -> set[str]:
        layers = self._layers()
        files = KeyRangeIndex.load(self._spark, layers[-1].path).files if layers else ()
        return {layer.name for layer in layers} | {
            file.partition("/")[0] for file in files
        }

    def _state(self) -> tuple[list[DataFrame], KeyRangeIndex]:
        """Return the deltas, newest first, and the index of the base files."""
        layers = self._layers()
        if not layers:
            raise FileNotFoundError(f"No batch has been stored in {self._path}")
        *deltas, base = layers
        self._schema = self._schema or self._spark.read.parquet(base.path).schema
        return [self._open(layer.name) for layer in deltas], KeyRangeIndex.load(
            self._spark, base.path
        )

    def _open(self, *names: str) -> DataFrame:
        paths = (join_path(self._path, name) for name in names)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        *deltas, base_df = layers
        if not deltas:
            return base_df
        changed_df = reduce(
            DataFrame.unionByName,
            (layer.withColumn("_age", F.lit(age)) for age, layer in enumerate(deltas)),
        )
        unchanged_df = base_df.join(changed_df.select(*self.key), self.key, "left_anti")
        if len(deltas) > 1:
            # Each window partition is bounded: one key's rows from at most `max_changes` layers.
            recency_rank = F.rank().over(Window.partitionBy(*self.key).orderBy("_age"))
            changed_df = changed_df.withColumn("_age", recency_rank).filter("_age = 1")
        return unchanged_df.unionByName(changed_df.drop("_age")).select(
            *base_df.columns
        )
