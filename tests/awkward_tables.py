"""Small synthetic source tables with a high density of edge cases.

IDs are drawn from narrow ranges, so keys repeat and joins fan out. The data is skewed towards one
reservation and one vehicle, and timestamps cluster around reporting period boundaries.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
FREE_TEXT_COLUMNS = {"reservations": ["memo"], "issues": ["priority", "description"]}

BOUNDARY_TIMESTAMPS = [
    datetime(1001, 1, 1),
    datetime(9000, 1, 1),
    datetime(1970, 1, 1),
    datetime(2020, 1, 1),
    datetime(2020, 9, 20, 22),
    datetime(2020, 9, 21),
    datetime(2021, 1, 1),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 3, 28, 2, 30),
    datetime(2021, 9, 1),
    datetime(2021, 9, 20),
    datetime(2021, 9, 27),
    datetime(2021, 10, 1),
    datetime(2021, 10, 4),
]
BOUNDARY_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (-1, -0.999999, -0.5, 0, 0, 0.000001, 1)
]
RENTAL_DURATIONS = [
    timedelta(days=days)
    for days in (-1, 0, 0.1, 0.5, 1, 1, 2, 6, 7, 28, 29, 30, 89, 90)
]
STATUSES = ["CONFIRMED", "INUSE", "RETURNED"] * 3 + [
    "PENDING",
    "CANCELED",
    "DELETED",
    "inuse",
    "",
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "plain",
    " padded ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nlines",
    "old\rlines\r",
    "#hash",
    "null",
    "007",
    "nul\0byte",
    "\ufeffmarked",
    "\uffff",
    "🚗 бронь",
]
ISSUE_KEYS = [f"TASK-{number}" for number in range(1, 40)] + [
    "",
    "TASK-007",
    "task-7",
    "TASK-",
    "TASK-7x",
    "TASK-7\n",
    "TASK--7",
    "TASK-٧",
    "🚗A\nK-12",
    "TASK-" + "9" * 18,
    "TASK-" + "1" * 19,
]
ISSUE_STATUSES = ["Closed", "Done"] * 4 + [
    "New",
    "Backlog",
    "Under Review",
    "Clarification Required",
    "Core in progress",
    "In Progress (Apps)",
    "Customer Review",
    "In review",
    "In development(Core)",
    "closed",
    "Done ",
    "",
]
EDGE_CASE_TIME_STRINGS = [
    "",
    "2021-02-30 10:00",
    "2021-09-05",
    "2021-09-05 24:00",
    "2021-09-05 10:61",
    "2021-09-05 10:11:60",
    "2021-09-05T10:11",
    "2021-09-05 10:11\n",
    "2021-09-05 10:11:12.5",
    "2021-9-5",
    " 2021-09-05",
    "2021-09-055",
    "05/09/21 10:11",
    "2021-03-28 02:30:15",
    "0000-00-00",
    "0001-01-01",
    "1582-10-10 00:00",
    "9999-12-31 23:59",
]


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with a source table's schema, filling missing columns with null."""
    column_types = {
        **SCHEMAS[table_name],
        **dict.fromkeys(FREE_TEXT_COLUMNS.get(table_name, ()), "string"),
    }
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(source_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every source table as Parquet and return the directory. Omitted tables are empty."""
    source_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def one_of(values: Sequence, null_rate: float = 0.05) -> Callable:
        return lambda: None if rng.random() < null_rate else rng.choice(values)

    def key_gen(cardinality: int, skew: float = 0.0) -> Callable:
        return one_of(
            [
                -(2**63),
                2**63 - 1,
                *range(cardinality),
                *[1] * int(cardinality * skew / (1 - skew)),
            ]
        )

    def timestamp_gen(null_rate: float = 0.05) -> Callable:
        evenly_spaced = [
            datetime(2020, 8, 1) + timedelta(hours=11 * step) for step in range(980)
        ]
        return one_of(
            [
                boundary + offset
                for boundary in BOUNDARY_TIMESTAMPS
                for offset in BOUNDARY_OFFSETS
            ]
            * 9
            + evenly_spaced,
            null_rate,
        )

    def generate_rows(
        num_rows: int, sequence_column: str | None = None, **generators: Callable
    ) -> list[dict]:
        rows = [
            {name: generate() for name, generate in generators.items()}
            for _ in range(num_rows)
        ]
        rows += [
            dict(row)
            for row in rng.choices(rows[: num_rows // 10 + 1], k=num_rows // 5)
        ]
        rng.shuffle(rows)
        return [
            {**row, sequence_column: index} if sequence_column else row
            for index, row in enumerate(rows)
        ]

    reservation_gen = key_gen(250, skew=0.2)
    vehicle_gen = key_gen(40, skew=0.3)
    group_gen = key_gen(5)
    station_gen = key_gen(10)
    model_gen = key_gen(10)
    created_at_gen = timestamp_gen()
    deleted_at_gen = timestamp_gen(null_rate=0.8)
    time_string_gen = one_of(
        [f"{timestamp_gen(0)():%Y-%m-%d %H:%M}" for _ in range(40)]
        + EDGE_CASE_TIME_STRINGS
    )
    location_names = ["North", "South", "Süd|Ost", ""] * 2
    location_names += ["Test", "Headquarters", " tEST ", "Test\t"]
    tables = {
        "reservations": generate_rows(
            600,
            "id",
            reservation_id=reservation_gen,
            group_id=group_gen,
            reservation_status=one_of(STATUSES),
            reservation_start_time=timestamp_gen(),
            reservation_end_time=one_of(
                RENTAL_DURATIONS * 4 + [timedelta(days=28_000)]
            ),
            created_at=created_at_gen,
            deleted_at=timestamp_gen(null_rate=0.6),
            memo=one_of(EDGE_CASE_TEXTS, null_rate=0.7),
        ),
        "rental_vehicles": generate_rows(
            300,
            "seq",
            reservation_id=key_gen(250, skew=0.05),
            vehicle_id=vehicle_gen,
            pickup_station_id=station_gen,
            deleted_at=deleted_at_gen,
        ),
        "reservation_short": generate_rows(
            250,
            reservation_id=key_gen(250, skew=0.05),
            reservation_status=one_of(STATUSES),
            reservation_regist_type=one_of(
                ["APP", "WEB", "COUNTER", "app", "WEB ", ""]
            ),
            deleted_at=deleted_at_gen,
        ),
        "payment": generate_rows(
            300,
            "seq",
            reservation_id=reservation_gen,
            pg_tid=one_of(["T1", ""], null_rate=0.4),
            reservation_count=one_of([-1, 0, 0, 1, 1, 2]),
            created_at=created_at_gen,
            deleted_at=deleted_at_gen,
        ),
        "vehicles": generate_rows(
            150,
            "seq",
            vehicle_id=vehicle_gen,
            model_id=model_gen,
            group_id=group_gen,
            station_id=station_gen,
            created_at=created_at_gen,
            deleted_at=deleted_at_gen,
        ),
        "chargevehicle": generate_rows(
            80,
            vehicle_id=key_gen(40, skew=0.1),
            charge_id=key_gen(13),
            deleted_at=deleted_at_gen,
        ),
        "charge": generate_rows(10, "id", deleted_at=deleted_at_gen),
        "vehicle_models": generate_rows(
            25,
            vehicle_model_id=model_gen,
            standard_model_id=key_gen(5),
            vehicle_model_name=one_of(
                ["Hatch", "hatch", "Van", "🚗", "\uffff", ""], null_rate=0.15
            ),
            is_standard=one_of([0, 0, 0, 1, 1, 2]),
            created_at=timestamp_gen(null_rate=0.2),
            deleted_at=deleted_at_gen,
        ),
        "locations": generate_rows(
            12,
            "id",
            name=one_of(location_names),
            business_id=group_gen,
            created_at=created_at_gen,
            deleted_at=deleted_at_gen,
        ),
        "business": generate_rows(
            5,
            "id",
            name=one_of(["Alpha", "Beta"]),
            country_id=key_gen(4),
            created_at=created_at_gen,
            deleted_at=deleted_at_gen,
        ),
        "country": generate_rows(4, "id", country_name=one_of(["Arland", "Borland"])),
        "issues": generate_rows(
            200,
            issue_key=one_of(ISSUE_KEYS),
            security_level=one_of(
                ["REGION_1", "REGION_2", "REGION_3", ""], null_rate=0.4
            ),
            issue_type=one_of(["Bug", "Task", "bug", ""]),
            summary=one_of(EDGE_CASE_TEXTS),
            reporter=one_of(
                ["user0", "user7", "user10", "user11", "User10", "user01", "ORG_1", ""]
            ),
            status=one_of(ISSUE_STATUSES),
            created=time_string_gen,
            updated=time_string_gen,
            description=one_of(EDGE_CASE_TEXTS),
        ),
    }
    for row in tables["vehicles"]:
        if row["station_id"] in range(10) and rng.random() < 0.8:
            row["group_id"] = tables["locations"][row["station_id"]]["business_id"]
    for row in tables["reservations"]:
        if (row["reservation_id"] or 0) % 4 == 3:
            row["created_at"] = rng.choice(BOUNDARY_TIMESTAMPS[-3:]) + rng.choice(
                BOUNDARY_OFFSETS
            )
        start = row["reservation_start_time"]
        duration = row["reservation_end_time"]
        row["reservation_end_time"] = (
            None if duration is None else (start or BOUNDARY_TIMESTAMPS[-1]) + duration
        )
    return tables
