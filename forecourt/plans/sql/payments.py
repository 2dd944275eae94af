"""Reference SQL for the payment channel reports."""

from forecourt.plans.sql.common import (
    ACTIVE_CTE,
    BOOKED_CTE,
    GO_LIVE,
    WEEK_START,
    WEEKS_CTE,
)

DECIDING_PAYMENTS = """
deciding AS (
    SELECT * FROM payment WHERE deleted_at IS NULL AND reservation_count IN (0, 1)
    QUALIFY seq = max(seq) OVER (PARTITION BY reservation_id)
)"""

_CHANNELS = f"""{ACTIVE_CTE}, {BOOKED_CTE}, {DECIDING_PAYMENTS},
channels AS (
    SELECT DISTINCT r.reservation_id, b.booked_at,
           CASE WHEN p.pg_tid IS NULL THEN 'Offline' ELSE 'Online' END AS channel
    FROM active r
    JOIN business g ON g.id = r.group_id AND g.deleted_at IS NULL
    JOIN booked b ON b.reservation_id = r.reservation_id
    LEFT JOIN deciding p ON p.reservation_id = r.reservation_id
    WHERE r.created_at >= {GO_LIVE}
)"""

PAYMENT_CHANNEL_DETAIL = f"""
WITH {_CHANNELS} SELECT channel, reservation_id FROM channels WHERE booked_at >= {WEEK_START}
"""

PAYMENT_CHANNEL_COUNTS = f"""
SELECT channel, count(*) AS reservation_count FROM ({PAYMENT_CHANNEL_DETAIL}) GROUP BY ALL
"""

PAYMENT_CHANNEL_BACKFILL = f"""
WITH {_CHANNELS}, {WEEKS_CTE}
SELECT week_start,
       count(*) FILTER (channel = 'Online') AS online_count,
       count(*) FILTER (channel = 'Offline') AS offline_count,
       online_count / nullif(count(channel), 0) AS online_share
FROM weeks LEFT JOIN channels ON booked_at BETWEEN opens AND closes
GROUP BY week_start
"""
