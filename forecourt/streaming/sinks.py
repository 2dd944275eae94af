"""Streaming sinks with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt.functions.aggregates import sum_columns
from forecourt.operators.joins import union_by_name
from forecourt.session import temporary_conf
from forecourt.storage.files import Path, join_path
from forecourt.storage.keyed_table import KeyedTable

# State store defaults, which the session can override. A query keeps the settings it started with.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Destination:
    """The output location, checkpoint location and trigger interval of a streaming job.

    Attributes:
        folder: A folder on shared storage used exclusively by this job.
        every: The trigger interval, such as ``"5 minutes"``. If omitted, the job processes all
            available files and then stops.
    """

    folder: Path
    every: str | None = None

    def path(self, name: str) -> str:
        return join_path(self.folder, name)

    def table(self, spark: SparkSession, key_columns: Sequence[str]) -> KeyedTable:
        """Return the job's output table."""
        return KeyedTable(spark, self.path("table"), key_columns)


@dataclass(frozen=True)
class StreamingJobHandle:
    """A started job's streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def append_rows(rows: DataFrame, destination: Destination) -> StreamingJobHandle:
    """Append the rows of a stream to a Parquet log."""
    path = destination.path("log")
    query = _start_query(
        rows, rows.writeStream.format("parquet").option("path", path), destination
    )
    return StreamingJobHandle(
        query, lambda: rows.sparkSession.read.schema(rows.schema).parquet(path)
    )


def upsert_rows(
    agg_df: DataFrame, destination: Destination, key_columns: Sequence[str]
) -> StreamingJobHandle:
    """Upsert the updated rows of a streaming aggregation after each micro-batch."""
    table = destination.table(agg_df.sparkSession, key_columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The batch is already written, but must still be evaluated to commit the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    return StreamingJobHandle(
        start_foreach_batch(agg_df, process_batch, destination), table.read
    )


def maintain_totals(
    agg_df: DataFrame,
    destination: Destination,
    key_column: str,
    compute_contributions: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
) -> StreamingJobHandle:
    """Incrementally maintain grouped totals over a streaming aggregation.

    ``compute_contributions`` maps the aggregated rows to each key's contribution to the totals. It
    must return at least one row per key, with ``key_column``, the ``by`` columns and the measures.
    Contributions are stored so that a key's previous ones can be retracted when it changes. Groups
    with a null ``by`` column, or whose totals are all 0, are dropped.
    """
    spark = agg_df.sparkSession
    contributions_table = KeyedTable(spark, destination.path("shares"), [key_column])
    totals_table = destination.table(spark, by)

    def compute_totals(new_df: DataFrame) -> DataFrame:
        measures = [name for name in new_df.columns if name not in (key_column, *by)]
        dfs = [new_df]
        if contributions_table.exists():
            retractions_df = contributions_table.rows_of(new_df).withColumns(
                {name: -F.col(name) for name in measures}
            )
            dfs += [retractions_df, totals_table.read()]
        totals_df = (
            union_by_name(dfs)
            .dropna(subset=list(by))
            .groupBy(*by)
            .agg(*sum_columns(*measures))
        )
        return totals_df.filter(" OR ".join(f"{name} != 0" for name in measures))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _eagerly_cached(batch_df), _eagerly_cached(
            compute_contributions(batch_df)
        ) as new_df:
            # Write the totals first, so the old contributions survive a failure between the writes.
            if not totals_table.has_batch(batch_id):
                totals_table.replace(compute_totals(new_df), batch_id)
            if not contributions_table.has_batch(batch_id):
                contributions_table.upsert(new_df, batch_id)

    return StreamingJobHandle(
        start_foreach_batch(agg_df, process_batch, destination), totals_table.read
    )


def start_foreach_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    destination: Destination,
) -> StreamingQuery:
    """Start an update-mode query that calls ``process_batch`` with each micro-batch and its ID."""
    return _start_query(
        rows,
        rows.writeStream.outputMode("update").foreachBatch(process_batch),
        destination,
    )


def _start_query(
    rows: DataFrame, writer: DataStreamWriter, destination: Destination
) -> StreamingQuery:
    spark = rows.sparkSession
    trigger = (
        {"processingTime": destination.every}
        if destination.every
        else {"availableNow": True}
    )
    defaults = {
        key: value
        for key, value in STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    with temporary_conf(spark, defaults):
        return writer.trigger(**trigger).start(
            checkpointLocation=destination.path("progress")
        )


@contextmanager
def _eagerly_cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` so state is updated once and join planning uses their actual size."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
