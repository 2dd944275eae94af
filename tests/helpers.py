"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.scans import SLICE_ROWS_SETTING
from forecourt.sources.schemas import SCHEMAS
from tests.awkward_tables import ARROW_TYPES, make_arrow_table

# Force small tables through the large-table code paths, in a time zone with daylight saving time.
CLUSTER_LIKE_CONF = {
    SLICE_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}

ts = datetime.fromisoformat


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema such as ``"id bigint, name string"``."""
    column_types = dict(column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def make_table_df(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling missing columns with null."""
    table = make_arrow_table(name, rows)
    spark_types = {
        arrow_type: spark_type for spark_type, arrow_type in ARROW_TYPES.items()
    }
    schema = ", ".join(
        f"{field.name} {spark_types[field.type]}" for field in table.schema
    )
    return spark.createDataFrame(table, schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def to_multiset(data: DataFrame | Iterable[Sequence]) -> Counter:
    """Count rows for order-independent comparison, rounding floats to 10 significant digits."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in (collect_rows(data) if isinstance(data, DataFrame) else data)
    )


def run_sql(source_dir: str, query: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the tables in a source directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
    return connection.execute(query)


def assert_matches_sql(df: DataFrame, source_dir: str, query: str) -> None:
    cursor = run_sql(source_dir, query)
    assert df.columns == [column[0] for column in cursor.description]
    actual = to_multiset(df)
    expected = to_multiset(cursor.fetchall())
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"unexpected: {extra[:5]}, missing: {missing[:5]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def jvm_zone(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily override the JVM's default time zone."""
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone(name))
    try:
        yield
    finally:
        time_zone_class.setDefault(original_zone)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
