"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import temporary_conf
from forecourt.storage.files import Folder, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's folder under the shared ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not shared_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path on shared storage, for jobs with no configured output folder."""
    return join_path(get_checkpoint_folder(spark), f"scratch-{uuid.uuid4().hex}")


def new_temporary_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted on application exit."""
    folder = Folder(spark, new_scratch_folder(spark))
    folder.create()
    folder.remove_on_exit()
    return folder.path


def materialise(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once into a table on shared storage that is deleted on application exit.

    Later reads get column pruning, filter pushdown and accurate size statistics for join planning.
    """
    return _write_table(df, new_scratch_folder(df.sparkSession))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike :func:`materialise`, this preserves partitioning and row order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


class Workspace:
    """A context manager that holds a job's or batch's intermediate tables and deletes them on exit.

    Each step's shuffle files are cleaned up as soon as its table is written, so peak shuffle disk
    usage is that of the largest step rather than the sum of all steps. Not thread-safe.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*(table for table, _ in self._tables))

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a table that exists until it is released or the context exits."""
        path = new_scratch_folder(self._spark)
        with temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            table = _write_table(df, path)
        self._tables.append((table, path))
        return table

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` like :meth:`store`, but keep it readable after the context exits."""
        with temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return materialise(df)

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. Any other DataFrame is ignored."""
        for entry in [
            entry for entry in self._tables if any(entry[0] is t for t in tables)
        ]:
            parent, name = posixpath.split(entry[1])
            Folder(self._spark, parent).remove(name)
            self._tables.remove(entry)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    df.write.parquet(path)
    Folder(spark, path).remove_on_exit()
    return spark.read.schema(df.schema).parquet(path)
