"""Reference SQL for the reservation history reports."""

from forecourt.plans.sql.common import (
    BOOKED_CTE,
    MICROS_PER_SECOND,
    WEEKS_CTE,
    micros_between,
)

_SAVES = """
saves AS (SELECT * FROM reservations WHERE reservation_id IS NOT NULL AND created_at IS NOT NULL)"""
_LIFE = "WINDOW life AS (PARTITION BY reservation_id ORDER BY created_at, id)"

RESERVATION_VERSION_HISTORY = f"""
WITH {_SAVES},
marked AS (
    SELECT *, row_number() OVER life = 1
           OR group_id IS DISTINCT FROM lag(group_id) OVER life
           OR reservation_status IS DISTINCT FROM lag(reservation_status) OVER life
           OR reservation_start_time IS DISTINCT FROM lag(reservation_start_time) OVER life
           OR reservation_end_time IS DISTINCT FROM lag(reservation_end_time) OVER life AS opens
    FROM saves {_LIFE}
),
numbered AS (SELECT *, sum(opens::INT) OVER life::BIGINT AS version_no FROM marked {_LIFE})
SELECT reservation_id, version_no, group_id, reservation_status, reservation_start_time,
       reservation_end_time, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY reservation_id ORDER BY version_no) AS valid_to,
       count(*) AS save_count
FROM numbered GROUP BY 1, 2, 3, 4, 5, 6
"""

RESERVATION_STATUS_TRANSITIONS = f"""
WITH {_SAVES},
changes AS (
    SELECT * FROM saves WHERE reservation_status IS NOT NULL {_LIFE}
    QUALIFY reservation_status IS DISTINCT FROM lag(reservation_status) OVER life
),
moves AS (
    SELECT reservation_id, lag(reservation_status) OVER life AS from_status,
           reservation_status AS to_status,
           {micros_between("lag(created_at) OVER life", "created_at")} // {MICROS_PER_SECOND} AS wait
    FROM changes {_LIFE}
)
SELECT from_status, to_status, count(*) AS transition_count,
       count(DISTINCT reservation_id) AS reservation_count,
       avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL
"""

REPORT_RESTATEMENT = f"""
WITH {BOOKED_CTE}, {WEEKS_CTE},
standings AS (
    SELECT week_start,
           count(*) FILTER (created_at <= closes AND coalesce(deleted_at > closes, true)) > 0
               AS stood,
           bool_or(deleted_at IS NULL) AS stands
    FROM reservations JOIN booked USING (reservation_id)
    JOIN weeks ON booked_at BETWEEN opens AND closes
    WHERE reservation_status IN ('CONFIRMED', 'INUSE', 'RETURNED')
    GROUP BY week_start, reservation_id
)
SELECT week_start, count(*) FILTER (stood) AS count_then, count(*) FILTER (stands) AS count_now,
       count(*) FILTER (stood AND NOT stands) AS dropped_count,
       count(*) FILTER (stands AND NOT stood) AS added_count
FROM weeks LEFT JOIN standings USING (week_start) GROUP BY ALL
"""

BOOKING_COHORT_OUTCOMES = f"""
WITH {_SAVES},
firsts AS (SELECT * FROM saves {_LIFE} QUALIFY lag(id) OVER life IS NULL),
lasts AS (SELECT * FROM saves {_LIFE} QUALIFY lead(id) OVER life IS NULL)
SELECT date_trunc('month', f.created_at)::DATE AS booking_month, f.group_id,
       count(*) AS booking_count,
       count(*) FILTER (l.reservation_status = 'RETURNED') AS returned_count,
       count(*) FILTER (l.reservation_status = 'CANCELED') AS canceled_count,
       canceled_count / booking_count AS cancel_rate,
       median({micros_between("f.created_at", "f.reservation_start_time")} / {3_600 * MICROS_PER_SECOND})
           AS median_lead_hours
FROM firsts f JOIN lasts l USING (reservation_id)
WHERE f.group_id IS NOT NULL GROUP BY 1, 2
"""
