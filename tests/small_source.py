"""A minimal source with one reservation in the reporting week and exactly one match in every table.

Tests override individual tables, specifying each row by the columns that differ from the default
row. All rows, including the malformed ones, are synthetic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import ts, make_table_df

EARLIER = ts("2021-08-15")
DELETED = {"deleted_at": EARLIER}
RENAMED_MODEL = {"vehicle_model_name": "Hatch GTX"}
STANDARD_MODEL = {
    "vehicle_model_id": 9,
    "vehicle_model_name": "Hatch",
    "is_standard": 1,
}

DEFAULT_ROWS = {
    "reservations": {
        "reservation_id": 1,
        "group_id": 1,
        "reservation_status": "CONFIRMED",
        "reservation_start_time": ts("2021-09-29 10:00"),
        "reservation_end_time": ts("2021-09-30 09:00"),
        "created_at": ts("2021-09-28"),
    },
    "rental_vehicles": {"reservation_id": 1, "vehicle_id": 1, "pickup_station_id": 1},
    "locations": {"name": "North", "business_id": 1, "created_at": EARLIER},
    "vehicles": {
        "vehicle_id": 1,
        "model_id": 1,
        "group_id": 1,
        "station_id": 1,
        "created_at": EARLIER,
    },
    "vehicle_models": {
        "vehicle_model_id": 1,
        "standard_model_id": 9,
        "vehicle_model_name": "Hatch GT",
        "is_standard": 0,
    },
    "chargevehicle": {"vehicle_id": 1, "charge_id": 1},
    "charge": {},
    "business": {"name": "Alpha", "country_id": 1, "created_at": EARLIER},
    "country": {"country_name": "Arland"},
    "payment": {"reservation_id": 1, "pg_tid": "T1", "reservation_count": 0},
    "reservation_short": {"reservation_id": 1, "reservation_regist_type": "APP"},
    "issues": {
        "issue_key": "TASK-1",
        "created": "2021-09-01 08:00",
        "updated": "2021-09-05 10:11",
    },
}


def small_source(
    spark: SparkSession, **changes: Sequence[Mapping]
) -> dict[str, DataFrame]:
    changes = {"vehicle_models": [{}, STANDARD_MODEL], **changes}
    return {
        table_name: make_table_df(
            spark,
            table_name,
            [
                {"id": row_number, "seq": row_number, **defaults, **overrides}
                for row_number, overrides in enumerate(
                    changes.get(table_name, [{}]), start=1
                )
            ],
        )
        for table_name, defaults in DEFAULT_ROWS.items()
    }
