"""SQL queries for the vehicle usage reports."""

from forecourt.plans.sql.common import (
    ACTIVE_CTE,
    ASSIGNED_CTE,
    MICROS_PER_DAY,
    MONTH_END,
    MONTH_START,
    MICROS_PER_SECOND,
    micros_between,
)

_RENTALS = f"""{ACTIVE_CTE}, {ASSIGNED_CTE},
rentals AS (
    SELECT DISTINCT reservation_id, vehicle_id, starts, ends
    FROM active JOIN assigned USING (reservation_id)
    WHERE ends > starts AND vehicle_id IS NOT NULL
)"""

_CONFLICTS = f"""{_RENTALS},
conflicts AS (
    SELECT vehicle_id, a.reservation_id AS one, b.reservation_id AS other,
           greatest(a.starts, b.starts) AS starts, least(a.ends, b.ends) AS ends
    FROM rentals a JOIN rentals b USING (vehicle_id)
    WHERE a.reservation_id <> b.reservation_id AND a.starts < b.ends AND b.starts < a.ends
)"""

# Connected components by minimum-label propagation over `nodes(node)` and `links(one, other)`.
_LABELS = """
labels(node, label) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT k.other, min(n.label)
    FROM labels n JOIN links k ON k.one = n.node JOIN recurring.labels o ON o.node = k.other
    WHERE n.label < o.label GROUP BY k.other
)"""

DOUBLE_BOOKED_VEHICLES = f"""
WITH {_CONFLICTS}
SELECT vehicle_id, one AS first_reservation_id, other AS second_reservation_id,
       min(starts) AS overlap_start, max(ends) AS overlap_end
FROM conflicts WHERE one < other GROUP BY ALL
"""

BOOKING_CONFLICT_CLUSTERS = f"""
WITH RECURSIVE {_CONFLICTS},
links AS (SELECT DISTINCT one, other FROM conflicts),
nodes AS (SELECT DISTINCT one AS node FROM links),
{_LABELS}
SELECT node AS reservation_id, label AS cluster_id,
       count(*) OVER (PARTITION BY label) AS cluster_size
FROM labels
"""

STATION_SHARING_POOLS = f"""
WITH RECURSIVE {ASSIGNED_CTE},
nodes AS (SELECT id AS node FROM locations),
visits AS (SELECT DISTINCT vehicle_id, node FROM assigned JOIN nodes ON node = pickup_station_id),
links AS (
    SELECT DISTINCT a.node AS one, b.node AS other FROM visits a JOIN visits b USING (vehicle_id)
),
{_LABELS},
pools AS (
    SELECT label, count(DISTINCT node) AS pool_size, count(DISTINCT vehicle_id) AS pool_vehicles
    FROM labels LEFT JOIN visits USING (node) GROUP BY label
)
SELECT node AS station_id, label AS pool_id, pool_size, pool_vehicles
FROM labels JOIN pools USING (label)
"""

VEHICLE_IDLE_GAPS = f"""
WITH {_RENTALS},
following AS (
    SELECT vehicle_id, a.ends AS idle_from, min(b.starts) AS idle_to
    FROM rentals a JOIN rentals b USING (vehicle_id) WHERE b.ends > a.ends GROUP BY ALL
)
SELECT *, {micros_between("idle_from", "idle_to")} // {MICROS_PER_DAY} AS idle_days
FROM following WHERE idle_to >= idle_from + INTERVAL 168 HOUR
"""

VEHICLE_MONTHLY_UTILISATION = f"""
WITH {_RENTALS},
fleet AS (
    SELECT vehicle_id, greatest(min(created_at), {MONTH_START}) AS opens
    FROM vehicles WHERE vehicle_id IS NOT NULL
    GROUP BY vehicle_id HAVING bool_or(deleted_at IS NULL) AND min(created_at) <= {MONTH_END}
),
clipped AS (
    SELECT vehicle_id, greatest(starts, opens) AS starts, least(ends, {MONTH_END}) AS ends
    FROM rentals JOIN fleet USING (vehicle_id) WHERE starts <= {MONTH_END} AND ends >= opens
),
stretches AS (
    SELECT vehicle_id, t, lead(t) OVER (PARTITION BY vehicle_id ORDER BY t) AS next_t
    FROM (SELECT vehicle_id, starts AS t FROM clipped UNION SELECT vehicle_id, ends FROM clipped)
),
occupied AS (
    SELECT vehicle_id, sum({micros_between("t", "next_t")}) // {MICROS_PER_SECOND} AS seconds
    FROM stretches s
    WHERE EXISTS (FROM clipped c WHERE c.vehicle_id = s.vehicle_id AND starts <= t AND t < ends)
    GROUP BY vehicle_id
)
SELECT vehicle_id, {micros_between("opens", MONTH_END)} // {MICROS_PER_SECOND} AS available_seconds,
       coalesce(seconds, 0)::BIGINT AS occupied_seconds,
       occupied_seconds / nullif(available_seconds, 0) AS utilisation
FROM fleet LEFT JOIN occupied USING (vehicle_id)
"""

VEHICLE_STATE_AT_PICKUP = f"""
WITH {ACTIVE_CTE}, {ASSIGNED_CTE}
SELECT r.id, a.seq AS assignment_seq, a.vehicle_id, v.seq AS vehicle_seq, v.model_id, v.station_id
FROM active r
JOIN assigned a ON a.reservation_id = r.reservation_id
LEFT JOIN vehicles v ON v.vehicle_id = a.vehicle_id AND v.created_at <= r.starts
QUALIFY row_number() OVER (PARTITION BY r.id, a.seq ORDER BY v.created_at DESC, v.seq DESC) = 1
"""

DAILY_STATION_OCCUPANCY = f"""
WITH {ACTIVE_CTE}, {ASSIGNED_CTE},
calendar AS (
    SELECT day::DATE AS rental_date
    FROM generate_series(TIMESTAMP '2020-09-21', TIMESTAMP '2021-10-03', INTERVAL 1 DAY) t(day)
)
SELECT pickup_station_id AS station_id, rental_date, count(DISTINCT vehicle_id) AS vehicles_out,
       count(DISTINCT vehicle_id) FILTER (starts::DATE = rental_date) AS pickup_count,
       count(DISTINCT vehicle_id) FILTER (ends::DATE = rental_date) AS return_count
FROM active JOIN assigned USING (reservation_id)
JOIN calendar ON rental_date BETWEEN starts::DATE AND ends::DATE
WHERE ends >= starts AND vehicle_id IS NOT NULL AND pickup_station_id IS NOT NULL
GROUP BY ALL
"""

PEAK_CONCURRENT_RENTALS = f"""
WITH {ACTIVE_CTE},
spans AS (SELECT * FROM active WHERE ends > starts AND reservation_id IS NOT NULL)
SELECT group_id, count(DISTINCT reservation_id) AS peak_count, peak_at
FROM (SELECT DISTINCT group_id, starts AS peak_at FROM spans) JOIN spans USING (group_id)
WHERE starts <= peak_at AND peak_at < ends
GROUP BY group_id, peak_at
QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY peak_count DESC, peak_at) = 1
"""
