"""SQL queries for the weekly reserved-days and monthly utilisation reports."""

from forecourt.plans.sql.common import (
    ACTIVE_CTE,
    ASSIGNED_CTE,
    MICROS_PER_DAY,
    MONTH_END,
    MONTH_START,
    MICROS_PER_SECOND,
    STATIONS_CTE,
    WEEK_END,
    WEEK_START,
    WEEKS_CTE,
    micros_between,
)

WEEKLY_PARTS = f"""{ACTIVE_CTE}, {WEEKS_CTE},
parts AS (
    SELECT *, greatest(starts, opens) AS reserved_from, least(ends, closes) AS reserved_to,
           {micros_between("reserved_from", "reserved_to")} // {MICROS_PER_DAY} + 1 AS reserved_days
    FROM active JOIN weeks ON starts <= closes AND ends >= opens
    WHERE ends >= starts
)"""

RESERVED_DAYS_DETAIL = f"""
WITH {WEEKLY_PARTS}
SELECT id, reservation_id, reserved_from, reserved_to, reserved_days
FROM parts WHERE opens = {WEEK_START}
"""

WEEKLY_RESERVED_DAYS = f"""
SELECT coalesce(sum(reserved_days), 0)::BIGINT AS reserved_days FROM ({RESERVED_DAYS_DETAIL})
"""

RESERVED_DAYS_BACKFILL = f"""
WITH {WEEKLY_PARTS}
SELECT week_start, count(id) AS row_count, coalesce(sum(reserved_days), 0)::BIGINT AS reserved_days
FROM weeks LEFT JOIN parts USING (week_start) GROUP BY ALL
"""

WEEKLY_UTILISATION_BY_DEALERSHIP = f"""
WITH {WEEKLY_PARTS}, {ASSIGNED_CTE}, {STATIONS_CTE},
rentals AS (
    SELECT DISTINCT pickup_station_id, reservation_id, vehicle_id, starts, ends, reserved_days
    FROM parts JOIN assigned USING (reservation_id)
    WHERE opens = {WEEK_START} AND vehicle_id IS NOT NULL
),
figures AS (
    SELECT l.id AS station_id,
           (SELECT count(DISTINCT vehicle_id) FROM vehicles v
            WHERE v.station_id = l.id AND v.deleted_at IS NULL AND v.created_at <= {WEEK_END})
               AS vehicle_count,
           (SELECT coalesce(sum(reserved_days), 0)::BIGINT FROM rentals
            WHERE pickup_station_id = l.id) AS reserved_days
    FROM stations l WHERE l.deleted_at IS NULL
)
SELECT *, reserved_days / nullif(7 * vehicle_count, 0) AS utilisation FROM figures
"""

REGISTERED = f"""
registered AS (
    SELECT v.* FROM vehicles v JOIN locations l ON l.id = v.station_id
    WHERE v.deleted_at IS NULL AND l.deleted_at IS NULL AND l.name <> 'Headquarters'
      AND v.created_at BETWEEN TIMESTAMP '2020-01-01' AND {MONTH_END}
),
registered_per_plan AS (
    SELECT v.* FROM registered v JOIN chargevehicle o USING (vehicle_id) WHERE o.deleted_at IS NULL
)"""

REGIONAL_REGISTRATIONS = f"""
WITH {REGISTERED}
SELECT *, greatest(created_at, {MONTH_START}) AS available_from FROM (
    SELECT 'A' AS region, created_at FROM registered
    UNION ALL
    SELECT 'B', created_at FROM registered_per_plan
)
"""


def _available_time_sql(fleet_table: str, period_start: str, period_end: str) -> str:
    seconds_expr = f"{micros_between(f'greatest(created_at, {period_start})', period_end)} // {MICROS_PER_SECOND}"
    return f"""
    SELECT count(*) AS vehicle_count, coalesce(sum({seconds_expr}), 0)::BIGINT AS available_seconds
    FROM {fleet_table} WHERE created_at <= {period_end}"""


def _reserved_time_sql(period_start: str, period_end: str) -> str:
    clipped_bounds = (
        f"greatest(reservation_start_time, {period_start})",
        f"least(reservation_end_time, {period_end})",
    )
    return f"""
    SELECT coalesce(sum({micros_between(*clipped_bounds)} // {MICROS_PER_SECOND}), 0)::BIGINT AS reserved_seconds
    FROM reservations
    WHERE deleted_at IS NULL AND reservation_status NOT IN ('DELETED', 'CANCELED')
      AND reservation_end_time >= reservation_start_time
      AND reservation_start_time <= {period_end} AND reservation_end_time >= {period_start}"""


_RATE = "round(reserved_seconds / nullif(available_seconds, 0), 6) AS utilisation"

MONTHLY_AVAILABLE_TIME = f"""
WITH {REGISTERED}
SELECT *, available_seconds // 60 AS available_minutes FROM (
    SELECT 'A' AS region, * FROM ({_available_time_sql("registered", MONTH_START, MONTH_END)})
    UNION ALL
    SELECT 'B', * FROM ({_available_time_sql("registered_per_plan", MONTH_START, MONTH_END)})
)
"""

MONTHLY_FLEET_SIZE = f"SELECT region, vehicle_count FROM ({MONTHLY_AVAILABLE_TIME})"

MONTHLY_RESERVED_TIME = f"""
SELECT unnest(['A', 'B']) AS region, reserved_seconds, reserved_seconds // 60 AS reserved_minutes
FROM ({_reserved_time_sql(MONTH_START, MONTH_END)})
"""

MONTHLY_UTILISATION = f"""
SELECT *, {_RATE}
FROM ({MONTHLY_AVAILABLE_TIME}) JOIN ({MONTHLY_RESERVED_TIME}) USING (region)
"""

MONTHLY_UTILISATION_BACKFILL = f"""
WITH {REGISTERED},
months AS (
    SELECT opens, opens + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS closes
    FROM generate_series(TIMESTAMP '2020-10-01', {MONTH_START}, INTERVAL 1 MONTH) t(opens)
)
SELECT opens::DATE AS month_start, vehicle_count, available_seconds, reserved_seconds, {_RATE}
FROM months,
     LATERAL ({_available_time_sql("registered", "opens", "closes")}),
     LATERAL ({_reserved_time_sql("opens", "closes")})
"""
