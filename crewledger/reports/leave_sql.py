"""DuckDB SQL reference implementations of the incident and vacation reports."""

from crewledger.functions.values_sql import (
    TODAY,
    clean_text_sql,
    day,
    month_start_sql,
    collapse_whitespace_sql,
)

SCAN_RECENT_LEAVE_SQL = f"""
SELECT 'incident' AS source, id, employee_id, type_permission AS kind, status, start_date, end_date
FROM incidents WHERE start_date <= {TODAY} AND end_date >= {TODAY} - 7
UNION ALL
SELECT 'vacation', id, employee_id, type, status, start_date, end_date FROM vacations WHERE end_date > {TODAY} - 91
"""

_INCIDENTS_WITH_NAMES_SUBQUERY = """(
    SELECT i.id AS incident_id, employee_id, rut, full_name, type_permission, i.start_date, i.end_date
    FROM incidents i LEFT JOIN employees e ON e.id = employee_id
)"""

POSTNATAL_RETURNS_SQL = f"""
SELECT *, (end_date - {TODAY})::INT AS days_left FROM {_INCIDENTS_WITH_NAMES_SUBQUERY}
WHERE type_permission LIKE '%Post Natal%' AND days_left <= 3
"""

CURRENT_PARENTAL_LEAVES_SQL = f"""
SELECT * FROM {_INCIDENTS_WITH_NAMES_SUBQUERY}
WHERE {TODAY} BETWEEN start_date AND end_date
  AND regexp_matches(type_permission, '(?i)parental|(pre|post) ?natal|niño')
"""

INCIDENT_LISTING_SQL = rf"""
WITH names AS (
    SELECT id, rut, array_to_string(list_transform(
        letters, lambda letter, n: if(regexp_matches(letters[n - 1], '[\pL\pM\pN]'), lower(letter), upper(letter))
    ), '') AS employee_name
    FROM (SELECT id, rut, regexp_extract_all({collapse_whitespace_sql("full_name")}, '.') AS letters FROM employees)
)
SELECT i.id AS incident_id, row_number() OVER (ORDER BY start_date DESC NULLS FIRST, i.id) AS position,
       employee_id, rut, employee_name, type_permission, status, start_date, end_date, days_count
FROM incidents i JOIN names ON names.id = employee_id
"""

ENRICH_VACATIONS_SQL = """
SELECT v.id, employee_id, full_name, rut, working_days, (v.end_date - v.start_date + 1)::INT AS calendar_days,
       workday_stage, type, v.status, v.start_date, v.end_date
FROM vacations v LEFT JOIN employees e ON e.id = employee_id WHERE employee_id IS NOT NULL
"""

LATE_INCIDENT_ARRIVALS_SQL = f"""
SELECT {month_start_sql("start_date")} AS start_month, type_permission, count(*) AS incidents,
       count(*) FILTER (created_at::DATE - end_date > 7) AS missed, avg(delay) AS mean_delay,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay, max(delay) AS max_delay
FROM (SELECT *, (created_at::DATE - start_date)::INT AS delay FROM incidents)
WHERE delay IS NOT NULL AND end_date IS NOT NULL GROUP BY 1, 2
"""

INCIDENT_VERSION_HISTORY_SQL = f"""
WITH seen AS (
    SELECT DISTINCT id, seq, batch_date, {{
        'employee_id': employee_id, 'start_date': {day("start_date")}, 'end_date': {day("end_date")},
        'status': {clean_text_sql("status")}
    }} AS state
    FROM incident_feed WHERE id <> 0
),
opened AS (SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seq) AS opens FROM seen),
numbered AS (SELECT *, (sum(opens::INT) OVER (PARTITION BY id ORDER BY seq))::INT AS version FROM opened),
spans AS (
    SELECT id, version, state, arg_min(batch_date, seq) AS valid_from, count(*) AS sightings FROM numbered GROUP BY ALL
)
SELECT id, version, state.*, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, sightings
FROM spans
"""
