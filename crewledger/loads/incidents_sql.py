"""DuckDB SQL reference implementation of the incident load and its metrics, using pairwise comparison."""

from crewledger.functions.values_sql import clean_text_sql, day, number, trim_sql

_INCIDENT_TYPE_EXPR = """CASE lower(feed)
    WHEN 'licences' THEN licence_type WHEN 'absences' THEN absence_type_code
    WHEN 'permissions' THEN permission_type_code
    ELSE coalesce(
        nullif(type_permission, ''), nullif(permission_type_code, ''), nullif(licence_type, ''), absence_type_code
    ) END"""

_CREATED_AT_EXPR = trim_sql(
    "coalesce(nullif(created_at, ''), nullif(requested_at, ''), approved_at)"
)

INCIDENT_VERSIONS_CTE = f"""
fed AS (
    SELECT DISTINCT seq, batch_date, id, employee_id,
           coalesce(trunc({number("days_count")}), {day("end_date")} - {day("start_date")} + 1) AS days_count,
           left({clean_text_sql("day_percent")}, 5) AS day_percent, left({clean_text_sql(_INCIDENT_TYPE_EXPR)}, 100) AS type_permission,
           {day("start_date")} AS start_date, {day("end_date")} AS end_date, left({clean_text_sql("status")}, 50) AS status,
           try_strptime(split_part(replace(replace({_CREATED_AT_EXPR}, 'T', ' '), 'Z', ''), '.', 1), '%Y-%m-%d %H:%M:%S')
               AS created_at
    FROM incident_feed
),
judged AS (
    SELECT *, CASE WHEN coalesce(id, 0) = 0 OR coalesce(employee_id, 0) = 0 THEN 'dropped'
                   WHEN employee_id NOT IN (SELECT e.id FROM employees e) THEN 'skipped'
                   WHEN days_count NOT BETWEEN -2147483648 AND 2147483647 THEN 'rejected' END AS refusal
    FROM fed
),
applied AS (SELECT * EXCLUDE (refusal) FROM judged WHERE refusal IS NULL),
versions AS (SELECT *, -9223372036854775807 AS seq FROM incidents UNION ALL BY NAME SELECT * FROM applied)"""

_SUPERSEDES_CONDITION = """r.employee_id = v.employee_id AND r.id <> v.id AND r.seq > v.seq
    AND v.start_date <= r.start_date AND v.end_date >= r.end_date"""

SYNC_INCIDENTS_SQL = f"""
WITH {INCIDENT_VERSIONS_CTE},
final AS (SELECT * FROM versions QUALIFY seq = max(seq) OVER (PARTITION BY id))
SELECT * EXCLUDE (seq, batch_date) REPLACE (days_count::INT AS days_count)
FROM final v WHERE NOT EXISTS (SELECT 1 FROM applied r WHERE {_SUPERSEDES_CONDITION})
"""

CONSOLIDATE_INCIDENTS_SQL = f"""
WITH {INCIDENT_VERSIONS_CTE}
SELECT * EXCLUDE (refusal) REPLACE (try_cast(days_count AS INT) AS days_count), coalesce(refusal, 'accepted') AS outcome
FROM judged
"""

_DELETIONS_CTE = f"""{INCIDENT_VERSIONS_CTE},
lives AS (SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS replaced_at FROM versions),
deletions AS (
    SELECT v.id, v.seq, v.employee_id, v.start_date, v.end_date, min(r.seq) AS deleted_at
    FROM lives v JOIN applied r ON {_SUPERSEDES_CONDITION}
    WHERE replaced_at IS NULL OR r.seq < replaced_at GROUP BY ALL
)"""

SUPERSEDED_INCIDENTS_SQL = f"""
WITH {_DELETIONS_CTE}
SELECT d.id, d.employee_id, d.start_date, d.end_date,
       r.seq AS by_seq, r.id AS by_id, r.start_date AS by_start_date, r.end_date AS by_end_date
FROM deletions d JOIN applied r ON r.seq = deleted_at
"""

INCIDENT_LOAD_METRICS_SQL = f"""
WITH {_DELETIONS_CTE},
updates AS (SELECT replaced_at AS seq, true AS is_update FROM lives ANTI JOIN deletions USING (id, seq)),
effects AS (SELECT deleted_at AS seq, count(*) AS deleted FROM deletions GROUP BY ALL)
SELECT batch_date, count(*) AS received, count(*) FILTER (refusal = 'dropped') AS dropped,
       count(*) FILTER (refusal = 'skipped') AS skipped, count(*) FILTER (refusal = 'rejected') AS rejected,
       count(*) FILTER (refusal IS NULL AND is_update IS NULL) AS inserted, count(is_update) AS updated,
       coalesce(sum(deleted), 0)::BIGINT AS superseded
FROM judged LEFT JOIN updates USING (seq) LEFT JOIN effects USING (seq)
GROUP BY batch_date
"""
