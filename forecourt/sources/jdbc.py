"""Partitioned JDBC reads that preserve all rows and wall-clock timestamps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from itertools import pairwise
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.spans import timestamp_ntz_literal
from forecourt.functions.text import quoted
from forecourt.sources.schemas import TEXT, to_ddl

_BACKTICK_DIALECTS = ("jdbc:mysql:", "jdbc:mariadb:")
_MAX_BIGINT = 2**63 - 1

# Sample size for estimating partition boundaries. Some databases reject longer IN lists.
_NUM_PROBES = 1000


@dataclass(frozen=True)
class Database:
    """A JDBC connection. The URL and options may contain secrets and are omitted from ``repr``.

    Attributes:
        url: The JDBC URL.
        options: Connection properties and Spark JDBC options, such as ``user`` and ``password``.
        connections: Number of parallel connections per read.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def quote(self, identifier: str) -> str:
        quote_char = "`" if self.url.startswith(_BACKTICK_DIALECTS) else '"'
        return quote_char + identifier.replace(quote_char, quote_char * 2) + quote_char

    def names(self, spark: SparkSession, relation: str) -> list[str]:
        """Return the column names of a table or derived table."""
        return self._open(spark, relation, ()).columns

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Run a ``SELECT`` in the database and return the result."""
        return self.read(spark, f"({statement}) extracted")

    def read(
        self, spark: SparkSession, relation: str, predicates: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table or derived table, with one partition per entry in ``predicates``."""
        df = self._open(spark, relation, predicates)
        timestamp_columns = [
            name for name, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        string_exprs = {
            name: _block_filter_pushdown(name)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
        if not timestamp_columns:
            return df.withColumns(string_exprs)
        # JDBC converts a wall-clock time to an instant using the JVM's time zone and calendar, and
        # Spark converts it back using its own, which can shift it. Fetch strings to avoid this.
        select_list = ", ".join(
            (
                f"RTRIM(CAST({column} AS CHAR(29))) AS {column}"
                if name in timestamp_columns
                else column
            )
            for name, column in zip(
                df.columns, map(self.quote, df.columns), strict=True
            )
        )
        raw_df = self._open(
            spark, f"(SELECT {select_list} FROM {relation}) as_text", predicates
        )
        return raw_df.withColumns(
            string_exprs | {name: _parse_timestamp(name) for name in timestamp_columns}
        )

    def _open(
        self, spark: SparkSession, relation: str, predicates: Sequence[str]
    ) -> DataFrame:
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        load = partial(
            spark.read.jdbc, self.url, relation, predicates=list(predicates) or None
        )
        df = load(properties=options)
        # A session may preserve CHAR/VARCHAR types, but Spark can only fetch plain strings.
        type_overrides = {
            name: TEXT
            for name, dtype in df.dtypes
            if dtype.startswith(("char(", "varchar("))
        }
        if not type_overrides:
            return df
        df = load(
            properties=options
            | {"customSchema": to_ddl(dict(df.dtypes) | type_overrides)}
        )
        return df.withColumns(
            {name: F.col(quoted(name)).cast(TEXT) for name in type_overrides}
        )


@dataclass(frozen=True)
class SqlTable:
    """A database table, usable as a location in a source.

    Attributes:
        database: The database containing the table.
        name: Unquoted table name.
        schema: Unquoted schema name.
        split_by: Integer column used to partition the read evenly across connections. If unset,
            the table is read over a single connection.
        columns: Mapping from declared column name to database column name, where they differ.
        where: Filter predicate in the database's SQL dialect, evaluated in the database.
        statement: A ``SELECT`` to read instead of the named table.
    """

    database: Database
    name: str
    schema: str | None = None
    split_by: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    where: str | None = None
    statement: str | None = None

    @property
    def qualified_name(self) -> str:
        return ".".join(
            self.database.quote(part) for part in (self.schema, self.name) if part
        )

    @property
    def relation(self) -> str:
        """The table name or subquery to use in a ``FROM`` clause."""
        base_relation = (
            f"({self.statement}) stated" if self.statement else self.qualified_name
        )
        return (
            f"(SELECT * FROM {base_relation} WHERE {self.where}) kept"
            if self.where
            else base_relation
        )

    def between(
        self,
        spark: SparkSession,
        column_name: str,
        since: datetime | None,
        until: datetime | None,
    ) -> SqlTable:
        """Return a copy of this table filtered to an inclusive time range on ``column_name``."""
        target_name = self.columns.get(column_name, column_name).lower()
        # Match case-insensitively, like schema validation, which also reports missing columns.
        matches = [
            db_name
            for db_name in self.database.names(spark, self.relation)
            if db_name.lower() == target_name
        ]
        conditions = [f"({self.where})"] if self.where else []
        conditions += [
            f"{self.database.quote(db_name)} {op} {timestamp_literal(bound)}"
            for db_name in matches[:1]
            for op, bound in ((">=", since), ("<=", until))
            if bound is not None
        ]
        return replace(self, where=" AND ".join(conditions) or None)

    def column(self, name: str) -> str:
        """Return the quoted database identifier for a declared column."""
        return self.database.quote(self.columns.get(name, name))

    def ranges(self, spark: SparkSession, column_name: str) -> list[str]:
        """Build partition predicates on an integer column so each row matches exactly one.

        Boundaries are approximate quantiles, so partitions are similar in size regardless of the
        value distribution. A frequent value, including null, gets its own partition. The first
        and last ranges are unbounded, so concurrently inserted rows are still read.
        """
        column = self.column(column_name)
        database = self.database
        count_query = f"SELECT COUNT(*) AS n_rows, COUNT({column}) AS n_values FROM {self.relation}"
        n_rows, n_values = map(int, database.query(spark, count_query).first())
        n_partitions = max(round(database.connections * n_values / max(n_rows, 1)), 1)
        samples = self._probes(spark, column, n_values) if n_partitions > 1 else []
        ranks = {len(samples) * n // n_partitions for n in range(1, n_partitions)}
        boundaries = [value for rank, value in enumerate(samples) if rank in ranks]
        boundaries = sorted(
            {
                *boundaries,
                *(a + 1 for a, b in pairwise(boundaries) if a == b < _MAX_BIGINT),
            }
        )

        lower = [
            f"{column} IS NOT NULL",
            *(f"{column} >= {boundary}" for boundary in boundaries),
        ]
        upper = [*(f" AND {column} < {boundary}" for boundary in boundaries), ""]
        first, *rest = map("".join, zip(lower, upper, strict=True))
        if n_partitions < database.connections:
            return [f"{column} IS NULL", first, *rest]
        return [f"{column} IS NULL OR {first}", *rest]

    def read(self, spark: SparkSession) -> DataFrame:
        predicates = self.ranges(spark, self.split_by) if self.split_by else ()
        df = self.database.read(spark, self.relation, predicates)
        return df.withColumnsRenamed(
            {db_name: declared for declared, db_name in self.columns.items()}
        )

    def _probes(self, spark: SparkSession, column: str, n_values: int) -> list[int]:
        """Sample one value per equal-sized bucket of rows in one pass, and sort the samples."""
        n_buckets = min(n_values, _NUM_PROBES)
        edges = [n_values * n // n_buckets for n in range(n_buckets + 1)]
        # Use random offsets, since a fixed stride could align with a pattern in the row order.
        rng = Random(0)
        row_numbers = ", ".join(
            str(rng.randint(start + 1, end)) for start, end in pairwise(edges)
        )

        values_query = (
            f"SELECT {column} AS k FROM {self.relation} WHERE {column} IS NOT NULL"
        )
        # Any order works. Some databases require ORDER BY, but Derby would spill to disk to sort.
        order_by = "" if self.database.url.startswith("jdbc:derby:") else "ORDER BY k"
        numbered_query = f"SELECT k, ROW_NUMBER() OVER ({order_by}) AS n FROM ({values_query}) listed"
        sample_query = (
            f"SELECT k FROM ({numbered_query}) numbered WHERE n IN ({row_numbers})"
        )
        return sorted(
            int(value)
            for (value,) in self.database.query(spark, sample_query).collect()
        )


def timestamp_literal(value: datetime) -> str:
    """Format a datetime as an injection-safe SQL literal containing only digits and separators."""
    return f"'{datetime.isoformat(value, ' ', 'microseconds')}'"


def _block_filter_pushdown(column: str) -> Column:
    """Wrap a string column in a no-op expression that prevents predicate pushdown.

    A database may ignore case or trailing spaces in comparisons, or refuse to compare long text.
    """
    return F.concat(F.col(quoted(column)), F.lit(""))


def _parse_timestamp(column: str) -> Column:
    """Parse a timestamp fetched as a string. Zero dates map to year 1 rather than null.

    The result is null only when the input is null, so ``IS NULL`` filters are still pushed down.
    """
    text = F.col(quoted(column))
    parsed = F.coalesce(
        text.try_cast("timestamp_ntz"), timestamp_ntz_literal(datetime.min)
    )
    return F.nvl2(text, parsed, F.lit(None))
