"""Constants and common table expressions (CTEs) shared by the reference queries."""

GO_LIVE = "TIMESTAMP '2020-09-20 22:00:00'"
WEEK_START = "TIMESTAMP '2021-09-27 00:00:00'"
WEEK_END = "TIMESTAMP '2021-10-03 23:59:59'"
MONTH_START = "TIMESTAMP '2021-09-01 00:00:00'"
MONTH_END = "TIMESTAMP '2021-09-30 23:59:59'"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

ACTIVE_CTE = """
active AS (
    SELECT *, reservation_start_time AS starts, reservation_end_time AS ends,
           reservation_end_time::DATE - reservation_start_time::DATE AS days
    FROM reservations
    WHERE deleted_at IS NULL AND reservation_status IN ('CONFIRMED', 'INUSE', 'RETURNED')
)"""

ASSIGNED_CTE = "assigned AS (SELECT * FROM rental_vehicles WHERE deleted_at IS NULL)"

STATIONS_CTE = (
    "stations AS (SELECT * FROM locations WHERE name NOT IN ('Test', 'Headquarters'))"
)

BOOKED_CTE = f"""
booked AS (
    SELECT reservation_id, min(created_at) AS booked_at
    FROM reservations
    WHERE created_at BETWEEN {GO_LIVE} AND {WEEK_END}
    GROUP BY reservation_id
)"""

WEEKS_CTE = """
weeks AS (
    SELECT monday::DATE AS week_start, monday AS opens,
           monday + INTERVAL 7 DAY - INTERVAL 1 SECOND AS closes
    FROM generate_series(TIMESTAMP '2020-09-21', TIMESTAMP '2021-09-27', INTERVAL 7 DAY) t(monday)
)"""

MODELS_CTE = """
local_models AS (
    SELECT DISTINCT vehicle_model_id, standard_model_id, vehicle_model_name
    FROM vehicle_models WHERE is_standard = 0
),
standard_models AS (SELECT * FROM vehicle_models WHERE is_standard = 1)"""

OFFERS_CTE = """
offers AS (
    SELECT o.vehicle_id
    FROM chargevehicle o JOIN charge c ON c.id = o.charge_id
    WHERE o.deleted_at IS NULL AND c.deleted_at IS NULL
)"""

_FACT_JOINS = f"""{ACTIVE_CTE}, {STATIONS_CTE}, {BOOKED_CTE}, {MODELS_CTE}, {OFFERS_CTE},
facts AS (
    SELECT r.*, a.vehicle_id, a.pickup_station_id, l.name AS station_name, v.model_id,
           m.vehicle_model_name AS local_model, s.vehicle_model_name AS standard_model, b.booked_at
    FROM active r
    JOIN assigned a ON a.reservation_id = r.reservation_id
    JOIN stations l ON l.id = a.pickup_station_id
    JOIN vehicle_pairs v ON v.vehicle_id = a.vehicle_id
    JOIN local_models m ON m.vehicle_model_id = v.model_id
    JOIN standard_models s ON s.standard_model_id = m.standard_model_id
    JOIN offers o ON o.vehicle_id = a.vehicle_id
    JOIN booked b ON b.reservation_id = r.reservation_id
)"""

FACTS_CTE = f"""{ASSIGNED_CTE},
vehicle_pairs AS (SELECT DISTINCT vehicle_id, model_id FROM vehicles),
{_FACT_JOINS}"""

REGIONAL_FACTS_CTE = f"""
assigned AS (
    SELECT DISTINCT reservation_id, vehicle_id, pickup_station_id
    FROM rental_vehicles WHERE deleted_at IS NULL
),
vehicle_pairs AS (SELECT DISTINCT vehicle_id, model_id FROM vehicles WHERE deleted_at IS NULL),
{_FACT_JOINS}"""

EXPORTED_CTE = """
exported AS (
    SELECT nullif(issue_key, '') AS issue_key, nullif(security_level, '') AS security_level,
           nullif(issue_type, '') AS issue_type, nullif(summary, '') AS summary,
           nullif(reporter, '') AS reporter, nullif(status, '') AS status,
           nullif(created, '') AS created, nullif(updated, '') AS updated
    FROM issues
)"""


def micros_between(start: str, end: str) -> str:
    """Return a SQL expression for the microseconds from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start}))"
