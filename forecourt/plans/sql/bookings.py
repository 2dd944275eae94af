"""Reference SQL for the booking facts and the reports that aggregate them."""

from forecourt.plans.sql.common import (
    ACTIVE_CTE,
    ASSIGNED_CTE,
    BOOKED_CTE,
    FACTS_CTE,
    REGIONAL_FACTS_CTE,
    STATIONS_CTE,
    WEEK_START,
)


def _band_counts_sql(month_band_max_days: int) -> str:
    return f"""
    count(*) FILTER (days BETWEEN 0 AND 6) AS up_to_1_week,
    count(*) FILTER (days BETWEEN 7 AND {month_band_max_days}) AS up_to_1_month,
    count(*) FILTER (days BETWEEN {month_band_max_days + 1} AND 89) AS months_1_to_3,
    count(*) FILTER (days >= 90) AS over_3_months,
    count(*) AS total"""


_WEEK_AND_TOTAL = f"""
count(*) FILTER (booked_at >= {WEEK_START}) AS week_count, count(*) AS total_count"""

_BY_MODEL = f"""
SELECT standard_model, {_WEEK_AND_TOTAL}
FROM facts WHERE standard_model IS NOT NULL GROUP BY ALL
"""

_BY_REGISTRATION_TYPE = """
SELECT s.reservation_regist_type AS registration_type,
       count(*) AS reservation_count, count(booked_at) AS booked_at_count
FROM facts f JOIN reservation_short s ON s.reservation_id = f.reservation_id
WHERE s.deleted_at IS NULL AND s.reservation_regist_type IS NOT NULL
GROUP BY ALL
"""

BOOKING_TIMES = (
    f"WITH {BOOKED_CTE} SELECT * FROM booked WHERE reservation_id IS NOT NULL"
)

RESERVATION_FACTS = f"""
WITH {FACTS_CTE}
SELECT id, reservation_id, reservation_status, reservation_start_time, reservation_end_time,
       vehicle_id, pickup_station_id, station_name, model_id, local_model, standard_model, booked_at
FROM facts
"""

FACTS_NEWEST_FIRST = f"""
WITH {FACTS_CTE}
SELECT row_number() OVER (ORDER BY booked_at DESC, id, vehicle_id, standard_model NULLS LAST)
           AS row_no,
       booked_at, id, reservation_id, vehicle_id, standard_model
FROM facts
"""

RENTAL_DURATION_BANDS = f"WITH {FACTS_CTE} SELECT {_band_counts_sql(29)} FROM facts"

RENTAL_DURATION_BANDS_REGIONAL = f"""
WITH {REGIONAL_FACTS_CTE}
SELECT {_band_counts_sql(28)}
FROM active r
JOIN booked b ON b.reservation_id = r.reservation_id
JOIN assigned a ON a.reservation_id = r.reservation_id
JOIN stations l ON l.id = a.pickup_station_id
JOIN offers o ON o.vehicle_id = a.vehicle_id
"""

DURATION_BANDS_BY_DEALER_GROUP = f"""
WITH {FACTS_CTE}
SELECT group_id, {_band_counts_sql(29)}, count(DISTINCT reservation_id) AS reservation_count
FROM facts WHERE group_id IS NOT NULL GROUP BY ALL
"""

RESERVATIONS_BY_MODEL = f"WITH {FACTS_CTE} {_BY_MODEL}"
RESERVATIONS_BY_MODEL_REGIONAL = f"WITH {REGIONAL_FACTS_CTE} {_BY_MODEL}"

RESERVATIONS_BY_REGISTRATION_TYPE = f"WITH {FACTS_CTE} {_BY_REGISTRATION_TYPE}"
RESERVATIONS_BY_REGISTRATION_TYPE_REGIONAL = (
    f"WITH {REGIONAL_FACTS_CTE} {_BY_REGISTRATION_TYPE}"
)

RESERVATIONS_BY_COUNTRY_MODEL = f"""
WITH {FACTS_CTE}
SELECT country_name, standard_model, {_WEEK_AND_TOTAL}
FROM facts f
JOIN business g ON g.id = f.group_id AND g.deleted_at IS NULL
JOIN country c ON c.id = g.country_id
WHERE country_name IS NOT NULL AND standard_model IS NOT NULL
GROUP BY ALL
"""

TOP_DEALERSHIPS_PER_COUNTRY = f"""
WITH {ACTIVE_CTE}, {ASSIGNED_CTE}, {BOOKED_CTE}, {STATIONS_CTE},
counted AS (
    SELECT g.country_id, l.id AS station_id, l.name AS dealership,
           count(DISTINCT r.reservation_id) AS reservation_count
    FROM active r
    JOIN booked b ON b.reservation_id = r.reservation_id
    JOIN assigned a ON a.reservation_id = r.reservation_id
    JOIN stations l ON l.id = a.pickup_station_id
    JOIN business g ON g.id = l.business_id
    WHERE g.deleted_at IS NULL AND g.country_id IS NOT NULL
    GROUP BY ALL
)
SELECT country_id,
       row_number() OVER (PARTITION BY country_id ORDER BY reservation_count DESC, station_id)::INT
           AS place,
       station_id, dealership, reservation_count,
       reservation_count / sum(reservation_count) OVER (PARTITION BY country_id) AS country_share
FROM counted
QUALIFY place <= 5
"""

DISTINCT_BOOKINGS_BY_MODEL = f"""
WITH {FACTS_CTE},
pairs AS (
    SELECT reservation_id, vehicle_id, starts, booked_at
    FROM facts JOIN assigned USING (reservation_id, vehicle_id, pickup_station_id)
    QUALIFY row_number() OVER (
        PARTITION BY reservation_id ORDER BY created_at DESC NULLS FIRST, id DESC, seq DESC) = 1
),
at_pickup AS (
    SELECT booked_at, v.model_id
    FROM pairs p JOIN vehicles v ON v.vehicle_id = p.vehicle_id AND v.created_at <= starts
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY created_at DESC, seq DESC) = 1
),
names AS (
    SELECT m.vehicle_model_id AS model_id, s.vehicle_model_name AS standard_model
    FROM vehicle_models m JOIN standard_models s USING (standard_model_id) WHERE m.is_standard = 0
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY m.created_at DESC NULLS FIRST,
                               s.created_at DESC NULLS FIRST, standard_model DESC NULLS FIRST) = 1
)
SELECT standard_model, {_WEEK_AND_TOTAL}
FROM at_pickup JOIN names USING (model_id) WHERE standard_model IS NOT NULL GROUP BY ALL
"""
