"""Reference SQL for the fleet reports and master data views."""

from forecourt.plans.sql.common import (
    ASSIGNED_CTE,
    MODELS_CTE,
    OFFERS_CTE,
    STATIONS_CTE,
    WEEKS_CTE,
)

_FLEET = f"""{STATIONS_CTE},
fleet AS (
    SELECT DISTINCT v.seq, v.vehicle_id, m.standard_model_id, m.vehicle_model_name,
           s.vehicle_model_name AS standard_model, c.id AS country_id, c.country_name,
           g.id AS business_id, g.name AS dealer_group, g.created_at AS dealer_group_created_at,
           l.id AS station_id, l.name AS dealership, l.created_at AS dealership_created_at
    FROM vehicles v
    JOIN stations l ON l.id = v.station_id AND l.business_id = v.group_id
    JOIN business g ON g.id = l.business_id
    JOIN country c ON c.id = g.country_id
    JOIN vehicle_models m ON m.vehicle_model_id = v.model_id
    JOIN vehicle_models s ON s.standard_model_id = m.standard_model_id AND s.is_standard = 1
    WHERE v.deleted_at IS NULL AND l.deleted_at IS NULL AND g.deleted_at IS NULL
)"""

FLEET_BY_COUNTRY_MODEL = f"""
WITH {_FLEET}
SELECT country_name, standard_model, count(*) AS vehicle_count
FROM fleet WHERE country_name IS NOT NULL AND standard_model IS NOT NULL GROUP BY ALL
"""

FLEET_BY_DEALER = f"""
WITH {_FLEET}
SELECT country_name, dealer_group, dealer_group_created_at, dealership, dealership_created_at,
       count(*) AS vehicle_count
FROM fleet
WHERE country_name IS NOT NULL AND dealer_group IS NOT NULL
  AND dealer_group_created_at IS NOT NULL AND dealership_created_at IS NOT NULL
GROUP BY ALL
"""

FLEET_ROLLUP = f"""
WITH {_FLEET}
SELECT CASE grouping(country_id, business_id, station_id)
           WHEN 0 THEN 'dealership' WHEN 1 THEN 'dealer_group' WHEN 3 THEN 'country' ELSE 'total'
       END AS rollup_level,
       country_id, business_id, station_id,
       count(*) AS vehicle_count, count(DISTINCT vehicle_id) AS distinct_vehicles
FROM fleet GROUP BY ROLLUP (country_id, business_id, station_id)
"""

RENTABLE_FLEET = f"""
WITH {_FLEET}, {OFFERS_CTE}
SELECT country_name, standard_model, count(*) AS vehicle_count,
       count(*) FILTER (vehicle_id IN (SELECT vehicle_id FROM offers)) AS rentable_count,
       rentable_count / vehicle_count AS rentable_share
FROM fleet WHERE country_name IS NOT NULL AND standard_model IS NOT NULL
GROUP BY country_name, standard_model
"""

WEEKLY_FLEET_HISTORY = f"""
WITH {WEEKS_CTE}
SELECT group_id, week_start, count(DISTINCT vehicle_id) AS vehicle_count
FROM vehicles JOIN weeks ON created_at <= closes AND (deleted_at IS NULL OR deleted_at > closes)
WHERE group_id IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY ALL
"""

VEHICLE_TRANSFERS = """
SELECT *, count(*) AS transfer_count
FROM (
    SELECT date_trunc('month', created_at)::DATE AS month_start,
           lag(station_id) OVER life AS from_station_id, station_id AS to_station_id
    FROM vehicles
    WHERE vehicle_id IS NOT NULL AND station_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW life AS (PARTITION BY vehicle_id ORDER BY created_at, seq)
)
WHERE from_station_id <> to_station_id GROUP BY ALL
"""

FIRST_ASSIGNMENTS = f"""
WITH {ASSIGNED_CTE}
SELECT seq, reservation_id, vehicle_id, pickup_station_id FROM assigned
QUALIFY seq = min(seq) OVER (PARTITION BY reservation_id, vehicle_id, pickup_station_id)
"""

LAST_VEHICLE_VERSIONS = """
SELECT seq, vehicle_id, model_id, group_id, station_id, created_at, deleted_at FROM vehicles
QUALIFY seq = max(seq) OVER (PARTITION BY vehicle_id, model_id)
"""

NEWEST_LOCAL_MODELS = """
SELECT vehicle_model_id, standard_model_id, vehicle_model_name, created_at, deleted_at
FROM vehicle_models WHERE is_standard = 0
QUALIFY row_number() OVER (
    PARTITION BY vehicle_model_id, standard_model_id, vehicle_model_name
    ORDER BY created_at DESC NULLS FIRST, deleted_at DESC NULLS LAST
) = 1
"""

MODEL_MAPPING = f"""
WITH {MODELS_CTE}
SELECT m.vehicle_model_id AS model_id, m.vehicle_model_name AS local_model, m.standard_model_id,
       s.vehicle_model_name AS standard_model, count(*) AS multiplier
FROM local_models m JOIN standard_models s ON s.standard_model_id = m.standard_model_id
GROUP BY ALL
"""

RATE_PLANS_PER_VEHICLE = f"""
WITH {OFFERS_CTE}
SELECT vehicle_id, count(*) AS plan_count FROM offers WHERE vehicle_id IS NOT NULL GROUP BY ALL
"""
