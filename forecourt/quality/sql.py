"""Each check stated in plain DuckDB SQL, under the example settings, for the tests to compare."""

from forecourt.plans.sql.common import (
    MICROS_PER_DAY,
    FACTS_CTE,
    MICROS_PER_SECOND,
    STATIONS_CTE,
    WEEK_END,
    micros_between,
)

RESERVATION_VALIDATION = """
WITH checked AS (
    SELECT id, reservation_id,
           reservation_id IS NULL AS missing_reservation_id,
           created_at IS NULL AS missing_created_at,
           reservation_start_time IS NULL OR reservation_end_time IS NULL AS missing_time,
           reservation_end_time < reservation_start_time AS inverted_interval,
           coalesce(reservation_status, '') NOT IN
               ('PENDING', 'CONFIRMED', 'INUSE', 'RETURNED', 'CANCELED', 'DELETED', 'NOSHOW')
               AS unknown_status,
           NOT EXISTS (FROM business g WHERE g.id = r.group_id) AS unknown_group,
           id > min(id) OVER (
               PARTITION BY reservation_id, group_id, reservation_status, reservation_start_time,
                            reservation_end_time, created_at, deleted_at, memo
           ) AS repeated_row
    FROM reservations r
)
SELECT id, reason, reservation_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (id, reservation_id)) INTO NAME reason VALUE broken)
WHERE broken
"""

_BOOKING_STEPS = f"""{FACTS_CTE},
step_2 AS (
    SELECT r.id, r.reservation_id, a.seq, a.vehicle_id, a.pickup_station_id
    FROM reservations r LEFT JOIN assigned a ON a.reservation_id = r.reservation_id
),
step_3 AS (SELECT s.* FROM step_2 s JOIN stations l ON l.id = s.pickup_station_id),
step_4 AS (SELECT * FROM step_3 JOIN vehicle_pairs USING (vehicle_id)),
step_5 AS (SELECT * FROM step_4 JOIN local_models ON vehicle_model_id = model_id),
step_6 AS (SELECT s.* FROM step_5 s JOIN standard_models USING (standard_model_id)),
step_7 AS (SELECT * FROM step_6 JOIN offers USING (vehicle_id)),
step_8 AS (SELECT * FROM step_7 JOIN booked USING (reservation_id))"""

AUDIT_ROW_COUNTS = f"""
WITH {_BOOKING_STEPS}
SELECT 1 AS step, 'reservations' AS stage, count(*) AS row_count FROM reservations
UNION ALL SELECT 2, 'assignments', count(*) FROM step_2
UNION ALL SELECT 3, 'locations', count(*) FROM step_3
UNION ALL SELECT 4, 'vehicles', count(*) FROM step_4
UNION ALL SELECT 5, 'local_models', count(*) FROM step_5
UNION ALL SELECT 6, 'standard_models', count(*) FROM step_6
UNION ALL SELECT 7, 'rate_plans', count(*) FROM step_7
UNION ALL SELECT 8, 'booking_times', count(*) FROM step_8
UNION ALL SELECT 9, 'active', count(*) FROM facts
"""

DROPPED_RESERVATION_REASONS = f"""
WITH {_BOOKING_STEPS}
SELECT id, reservation_id,
       CASE WHEN id NOT IN (SELECT id FROM step_2 WHERE seq IS NOT NULL) THEN 'assignment'
            WHEN id NOT IN (SELECT id FROM step_3) THEN 'location'
            WHEN id NOT IN (SELECT id FROM step_4) THEN 'vehicle'
            WHEN id NOT IN (SELECT id FROM step_5) THEN 'local_model'
            WHEN id NOT IN (SELECT id FROM step_6) THEN 'standard_model'
            WHEN id NOT IN (SELECT id FROM step_7) THEN 'rate_plan'
            ELSE 'booking_time' END AS lost_at
FROM active WHERE id NOT IN (SELECT id FROM step_8)
"""

FACT_FANOUT_AUDIT = f"""
WITH {FACTS_CTE}
SELECT standard_model, count(*) AS fact_count, count(DISTINCT id) AS version_count,
       count(DISTINCT reservation_id) AS reservation_count, max(siblings) AS max_facts,
       fact_count / reservation_count AS inflation
FROM (SELECT *, count(*) OVER (PARTITION BY standard_model, reservation_id) AS siblings FROM facts)
WHERE standard_model IS NOT NULL GROUP BY standard_model
"""

AUDIT_FLEET_ROW_COUNTS = f"""
WITH {STATIONS_CTE},
step_1 AS (SELECT id AS group_id, country_id FROM business WHERE deleted_at IS NULL),
step_2 AS (
    SELECT s.*, l.id AS station_id, l.deleted_at AS closed_at
    FROM step_1 s LEFT JOIN stations l ON l.business_id = s.group_id
),
step_3 AS (SELECT * FROM step_2 LEFT JOIN vehicles USING (group_id, station_id)),
step_4 AS (
    SELECT s.*, m.standard_model_id, m.vehicle_model_name AS model_name
    FROM step_3 s JOIN vehicle_models m ON m.vehicle_model_id = s.model_id
),
step_5 AS (
    SELECT s.*, m.vehicle_model_name AS standard_model
    FROM step_4 s JOIN vehicle_models m USING (standard_model_id) WHERE m.is_standard = 1
),
step_6 AS (SELECT s.* FROM step_5 s JOIN country c ON c.id = s.country_id),
step_7 AS (SELECT DISTINCT * FROM step_6)
SELECT 1 AS step, 'business' AS stage, count(*) AS row_count FROM step_1
UNION ALL SELECT 2, 'locations', count(*) FROM step_2
UNION ALL SELECT 3, 'vehicles', count(*) FROM step_3
UNION ALL SELECT 4, 'models', count(*) FROM step_4
UNION ALL SELECT 5, 'standard_models', count(*) FROM step_5
UNION ALL SELECT 6, 'country', count(*) FROM step_6
UNION ALL SELECT 7, 'distinct', count(*) FROM step_7
UNION ALL SELECT 8, 'live', count(*) FROM step_7 WHERE deleted_at IS NULL AND closed_at IS NULL
"""

_POINTERS = (
    ("reservations", "group_id", "id FROM business"),
    ("vehicles", "group_id", "id FROM business"),
    ("locations", "business_id", "id FROM business"),
    ("rental_vehicles", "reservation_id", "reservation_id FROM reservations"),
    ("payment", "reservation_id", "reservation_id FROM reservations"),
    ("reservation_short", "reservation_id", "reservation_id FROM reservations"),
    ("rental_vehicles", "vehicle_id", "vehicle_id FROM vehicles"),
    ("chargevehicle", "vehicle_id", "vehicle_id FROM vehicles"),
    ("rental_vehicles", "pickup_station_id", "id FROM locations"),
    ("vehicles", "station_id", "id FROM locations"),
    ("vehicles", "model_id", "vehicle_model_id FROM vehicle_models"),
    ("chargevehicle", "charge_id", "id FROM charge"),
    ("business", "country_id", "id FROM country"),
    (
        "vehicle_models",
        "standard_model_id",
        "standard_model_id FROM vehicle_models WHERE is_standard = 1",
    ),
)

ORPHAN_REFERENCE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS source_column, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count,
           count({column}) FILTER (target IS NULL) AS orphan_count,
           count(DISTINCT {column}) FILTER (target IS NULL) AS orphan_values
    FROM {table} LEFT JOIN (SELECT DISTINCT {targets}) t(target) ON target = {column}"""
    for table, column, targets in _POINTERS
)

_NEWEST = """
newest AS (
    SELECT * FROM reservations WHERE deleted_at IS NULL AND reservation_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY reservation_id ORDER BY created_at DESC NULLS FIRST, id DESC
    ) = 1
)"""

STATUS_RECONCILIATION = f"""
WITH {_NEWEST},
core AS (SELECT reservation_id, id, reservation_status AS core_status FROM newest),
fleet AS (
    SELECT reservation_id, reservation_status, 1 AS present FROM reservation_short
    WHERE deleted_at IS NULL AND reservation_id IS NOT NULL
)
SELECT reservation_id,
       CASE WHEN count(present) = 0 THEN 'missing_in_fleet'
            WHEN count(id) = 0 THEN 'missing_in_core'
            WHEN bool_and(reservation_status IS DISTINCT FROM core_status) THEN 'status_differs'
       END AS finding,
       core_status, min(reservation_status) AS fleet_status, count(present) AS fleet_rows
FROM core FULL JOIN fleet USING (reservation_id)
GROUP BY reservation_id, core_status HAVING finding IS NOT NULL
"""

EXCLUDED_LOCATION_LEAKS = f"""
WITH {STATIONS_CTE}
SELECT l.id AS station_id, name AS station_name, excluded_name,
       (SELECT count(*) FROM rental_vehicles WHERE deleted_at IS NULL AND pickup_station_id = l.id)
           AS assignment_count,
       (SELECT count(*) FROM vehicles v WHERE v.deleted_at IS NULL AND v.station_id = l.id)
           AS vehicle_count
FROM stations l
JOIN (VALUES ('Test'), ('Headquarters')) t(excluded_name)
  ON lower(trim(name, ' ')) = lower(excluded_name)
"""

PAYMENT_AUDIT = f"""
WITH {_NEWEST},
payments AS (
    SELECT reservation_id, reservation_count, pg_tid, created_at, count(*) AS sent
    FROM payment WHERE deleted_at IS NULL GROUP BY ALL
),
checked AS (
    SELECT r.reservation_id, reservation_status, count(sent) AS payment_count,
           max(sent) > 1 AS sent_twice,
           reservation_status IN ('INUSE', 'RETURNED') AND payment_count = 0 AS unpaid,
           reservation_status IN ('DELETED', 'CANCELED') AND payment_count > 0 AS not_refunded,
           count(reservation_count) > count(DISTINCT reservation_count) AS paid_twice,
           max(reservation_count) > count(DISTINCT reservation_count) FILTER (reservation_count > 0)
               AS instalment_missing
    FROM newest r
    LEFT JOIN payments p ON p.reservation_id = r.reservation_id
    GROUP BY 1, 2
)
SELECT reservation_id, finding, reservation_status, payment_count
FROM checked
UNPIVOT (holds FOR finding IN (unpaid, not_refunded, paid_twice, instalment_missing, sent_twice))
WHERE holds
"""

OVERDUE_RENTALS = f"""
WITH {_NEWEST}
SELECT reservation_id, group_id, reservation_end_time AS due_at,
       {micros_between("due_at", WEEK_END)} // {MICROS_PER_DAY} AS days_overdue
FROM newest WHERE reservation_status = 'INUSE' AND due_at <= {WEEK_END}
"""

LATE_ARRIVALS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, date_trunc('month', created_at)::DATE AS month_start,
           count(*) AS row_count,
           count(*) FILTER (seen >= created_at + INTERVAL 1 DAY) AS a_day_late,
           count(*) FILTER (seen >= created_at + INTERVAL 7 DAY) AS a_week_late,
           count(*) FILTER (created_at < date_trunc('week', seen)) AS after_their_week,
           max({micros_between("created_at", "seen")} // {MICROS_PER_SECOND}) AS max_delay_seconds,
           count(*) FILTER (ahead) AS dated_ahead
    FROM (SELECT created_at, created_at >= TIMESTAMP '2021-10-14' AS ahead,
                 if(ahead, created_at, max(created_at) FILTER (NOT ahead) OVER (ORDER BY {arrival}))
                     AS seen
          FROM {table})
    WHERE created_at IS NOT NULL GROUP BY month_start"""
    for table, arrival in (
        ("reservations", "id"),
        ("payment", "seq"),
        ("vehicles", "seq"),
    )
)
