"""Reference SQL for the issue report, its data quality checks and the support trends."""

from forecourt.plans.sql.common import EXPORTED_CTE, STATIONS_CTE, WEEKS_CTE

REPORTED_STATUS = """
CASE WHEN status = 'Closed' THEN 'Done'
     WHEN status = 'Customer Review' THEN 'Awaiting confirmation'
     WHEN status IN ('Clarification Required', 'New', 'Under Review') THEN 'In review'
     WHEN status = 'Core in progress' THEN 'In development(Core)'
     WHEN status = 'In Progress (Apps)' THEN 'In development(Apps)'
     ELSE status END"""

_ORGANISATION = """
CASE WHEN regexp_full_match(reporter, 'user([0-9]|10)') THEN 'ORG_' || (reporter[5:]::INT % 4)
     ELSE reporter END"""


def _parse_date_sql(column: str) -> str:
    return f"""
    CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001'
         THEN TRY_CAST({column}[:10] AS DATE) END"""


_CHECKED = f"""{EXPORTED_CTE},
checked AS (
    SELECT *, {_parse_date_sql("created")} AS created_on, {_parse_date_sql("updated")} AS updated_on,
           coalesce(status IN ('Closed', 'Done'), false) AS is_done,
           concat_ws(',',
               CASE WHEN NOT regexp_full_match(coalesce(issue_key, ''), '(?s).{{5}}[0-9]{{1,18}}')
                    THEN 'malformed_key' END,
               CASE WHEN created IS NOT NULL AND created_on IS NULL THEN 'malformed_created' END,
               CASE WHEN is_done AND updated IS NOT NULL AND updated_on IS NULL
                    THEN 'malformed_updated' END) AS reasons
    FROM exported
)"""

_REPORT = f"""{_CHECKED},
report AS (
    SELECT security_level AS region, issue_type, issue_key AS issue_id, summary AS description,
           {_ORGANISATION} AS reporter, {REPORTED_STATUS} AS status,
           strftime(created_on, '%d-%b-%Y') AS reported_date,
           CASE WHEN is_done THEN strftime(updated_on, '%d-%b-%Y') END AS resolved_date
    FROM checked WHERE reasons = ''
)"""

_REPORT_COLUMNS = (
    "region",
    "issue_type",
    "issue_id",
    "description",
    "reporter",
    "status",
    "reported_date",
    "resolved_date",
)

_LIFETIMES = f"""{_CHECKED},
lifetimes AS (
    SELECT min(security_level) AS region, min(created_on) AS reported,
           max(updated_on) FILTER (is_done) AS resolved
    FROM checked WHERE issue_key IS NOT NULL
    GROUP BY issue_key HAVING region IS NOT NULL AND reported IS NOT NULL
)"""

ISSUE_STATUS_REPORT = f"""
WITH {_REPORT}
SELECT row_number() OVER (ORDER BY issue_id[6:]::BIGINT, {", ".join(_REPORT_COLUMNS)}) AS row_no, *
FROM report
"""

REJECTED_ISSUES = f"""
WITH {_CHECKED} SELECT issue_key, status, created, updated, reasons FROM checked WHERE reasons <> ''
"""

ISSUE_REPORT_PROFILE = f"WITH {_REPORT}" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count,
           count(*) AS unique_count, first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
    FROM (SELECT {column} AS v, count(*) AS n FROM report WHERE v IS NOT NULL GROUP BY v)"""
    for column in _REPORT_COLUMNS
)

ISSUES_OF_REPORTER = (
    f"WITH {EXPORTED_CTE} SELECT * FROM exported WHERE reporter = 'user10'"
)

VALUES_IN_USE = f"""
WITH {EXPORTED_CTE}, {STATIONS_CTE}
SELECT 'location_name' AS list_name, name AS value FROM stations
UNION SELECT 'reporter', reporter FROM exported
UNION SELECT 'status', status FROM exported
UNION SELECT 'reporter_recoded', {_ORGANISATION} FROM exported
"""

ISSUE_STATUS_BY_REGION = f"""
WITH {EXPORTED_CTE}
SELECT security_level AS region, issue_type,
       count(*) FILTER (status IN ('Closed', 'Done')) AS done,
       count(*) FILTER (status = 'Backlog') AS backlog,
       count(*) FILTER (status IN ('New', 'Under Review', 'Clarification Required')) AS in_review,
       count(*) FILTER (status IN ('Core in progress', 'In Progress (Apps)')) AS in_development,
       count(*) FILTER (status = 'Customer Review') AS awaiting_confirmation,
       count(*) - done - backlog - in_review - in_development - awaiting_confirmation
           AS other_status,
       count(*) AS total
FROM exported WHERE security_level IS NOT NULL AND issue_type IS NOT NULL
GROUP BY security_level, issue_type
"""

ISSUE_RESOLUTION_TIMES = f"""
WITH {_LIFETIMES}
SELECT region, date_trunc('month', resolved)::DATE AS resolved_month,
       count(*) AS issue_count, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       max(days) AS max_days
FROM (SELECT *, resolved - reported AS days FROM lifetimes) WHERE days >= 0
GROUP BY region, resolved_month
"""

ISSUE_BACKLOG_WEEKLY = f"""
WITH {_LIFETIMES}, {WEEKS_CTE}
SELECT region, week_start,
       count(*) FILTER (reported BETWEEN opens AND closes) AS opened_count,
       count(*) FILTER (closed BETWEEN opens AND closes) AS resolved_count,
       count(*) FILTER (reported <= closes AND (closed IS NULL OR closed > closes)) AS open_count
FROM weeks,
     (SELECT *, CASE WHEN resolved < reported THEN reported ELSE resolved END AS closed
      FROM lifetimes)
GROUP BY ALL
"""
