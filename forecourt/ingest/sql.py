"""DuckDB reference queries for the extracts under the example settings, used to verify results in tests."""

from forecourt.plans.sql.common import ASSIGNED_CTE, STATIONS_CTE
from forecourt.sources.schemas import SCHEMAS

SOURCE_SNAPSHOT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           count(*) FILTER ({"deleted_at IS NULL" if "deleted_at" in schema else "true"})
               AS live_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_count
    FROM {table}""" for table, schema in SCHEMAS.items())

ASSIGNMENTS_PER_STATION = f"""
WITH {ASSIGNED_CTE}, {STATIONS_CTE}
SELECT l.id AS station_id, l.name AS station_name,
       count(*) AS assignment_count, count(DISTINCT reservation_id) AS reservation_count
FROM assigned JOIN stations l ON l.id = pickup_station_id GROUP BY ALL
"""
