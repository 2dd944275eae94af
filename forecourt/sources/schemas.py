"""Source table schemas and schema validation."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from forecourt.functions.text import quoted

Schema = Mapping[str, str]

ID = "bigint"
INT = "int"
TEXT = "string"
TIME = "timestamp_ntz"

# Only columns used by a job are declared. `id` and `seq` are unique, non-null and increase in
# arrival order; no other constraints are assumed.
SCHEMAS: Mapping[str, Schema] = {
    "reservations": {
        "id": ID,
        "reservation_id": ID,
        "group_id": ID,
        "reservation_status": TEXT,
        "reservation_start_time": TIME,
        "reservation_end_time": TIME,
        "created_at": TIME,
        "deleted_at": TIME,
    },
    "rental_vehicles": {
        "seq": ID,
        "reservation_id": ID,
        "vehicle_id": ID,
        "pickup_station_id": ID,
        "deleted_at": TIME,
    },
    "locations": {
        "id": ID,
        "name": TEXT,
        "business_id": ID,
        "created_at": TIME,
        "deleted_at": TIME,
    },
    "vehicles": {
        "seq": ID,
        "vehicle_id": ID,
        "model_id": ID,
        "group_id": ID,
        "station_id": ID,
        "created_at": TIME,
        "deleted_at": TIME,
    },
    "vehicle_models": {
        "vehicle_model_id": ID,
        "standard_model_id": ID,
        "vehicle_model_name": TEXT,
        "is_standard": INT,
        "created_at": TIME,
        "deleted_at": TIME,
    },
    "chargevehicle": {"vehicle_id": ID, "charge_id": ID, "deleted_at": TIME},
    "charge": {"id": ID, "deleted_at": TIME},
    "business": {
        "id": ID,
        "name": TEXT,
        "country_id": ID,
        "created_at": TIME,
        "deleted_at": TIME,
    },
    "country": {"id": ID, "country_name": TEXT},
    "payment": {
        "seq": ID,
        "reservation_id": ID,
        "pg_tid": TEXT,
        "reservation_count": INT,
        "created_at": TIME,
        "deleted_at": TIME,
    },
    "reservation_short": {
        "reservation_id": ID,
        "reservation_status": TEXT,
        "reservation_regist_type": TEXT,
        "deleted_at": TIME,
    },
    "issues": {
        "issue_key": TEXT,
        "security_level": TEXT,
        "issue_type": TEXT,
        "summary": TEXT,
        "reporter": TEXT,
        "status": TEXT,
        "created": TEXT,
        "updated": TEXT,
    },
}

# Job-specific tables that a source may omit.
OPTIONAL_SCHEMAS: Mapping[str, Schema] = {"payment_history": {"reservation_id": ID}}

# Physical types accepted for each declared type. Databases return flags as booleans, unsigned
# integers as decimals, and sometimes timestamps as ISO strings.
_INTEGRAL_TYPE_PATTERN = r"boolean|tinyint|smallint|int|bigint|decimal\(\d+,0\)"
_ACCEPTED_TYPES = {
    ID: _INTEGRAL_TYPE_PATTERN,
    INT: _INTEGRAL_TYPE_PATTERN,
    TEXT: r"string.*|(var)?char\(\d+\)",
    TIME: r"timestamp_ntz|timestamp|date|string",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def select_schema(table: str, *columns: str) -> Schema:
    """Return a subset of a table's schema, for jobs whose sources may have only those columns."""
    return {column: SCHEMAS[table][column] for column in columns}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{quoted(column)} {dtype}" for column, dtype in schema.items())


def conform_to_schema(
    df: DataFrame, table: str, schema: Schema, keep_extra: bool = False
) -> DataFrame:
    """Cast and reorder ``df`` to match ``schema``, or raise ``SchemaError`` listing all mismatches.

    Column names are matched case-insensitively. With ``keep_extra``, undeclared columns are kept
    after the declared ones.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = []
    for column, dtype in schema.items():
        if column not in actual_types:
            errors.append(f"{column} is missing")
        elif not re.fullmatch(f"void|{_ACCEPTED_TYPES[dtype]}", actual_types[column]):
            errors.append(f"{column} is {actual_types[column]}, not {dtype}")
    if errors:
        raise SchemaError(f"Table {table} does not fit its schema: {'; '.join(errors)}")

    cast_exprs = [
        f"CAST({column} AS {dtype}) AS {column}" for column, dtype in schema.items()
    ]
    extra_columns = [
        quoted(name) for name in df.columns if keep_extra and name.lower() not in schema
    ]
    return df.selectExpr(*cast_exprs, *extra_columns)
