"""DuckDB SQL equivalents of the workforce reports."""

from crewledger.functions.values_sql import (
    TODAY,
    active,
    day,
    normalize_text_sql,
    month_start_sql,
    number,
    rut_key,
    whole,
)
from crewledger.loads.employees_sql import EXPLODED_JOBS_CTE
from crewledger.operators.staff_sql import BOSSES_CTE, STAFF_CTE
from crewledger.sources.pages_sql import RECORDS_CTE

BONUS_ELIGIBILITY_SQL = f"""
WITH {STAFF_CTE}, {BOSSES_CTE}
SELECT e.id AS employee_id, e.rut, e.full_name, e.name_role, empresa, area, b.full_name AS boss_name
FROM staff e LEFT JOIN bosses b ON b.rut = e.rut_boss
WHERE {active("e.status")} AND regexp_matches(e.name_role, '(?i)operario|bodega|peoneta|chofer')
  AND subarea IS DISTINCT FROM 'Sabores'
"""

COST_DIMENSIONS_SQL = f"""
WITH {STAFF_CTE}
SELECT DISTINCT empresa, subarea, area, cost_center AS centro_costo, name_role AS cargo
FROM staff WHERE has_area AND {active()}
"""

CONTACTS_FOR_RUTS_SQL = """
SELECT id AS employee_id, full_name, rut, email, personal_email
FROM employees WHERE rut <> '' AND rut IN (SELECT rut FROM contract_alerts)
"""

_VALID_EMPLOYMENT_DATES = "active_since <= coalesce(active_until, active_since)"

HEADCOUNT_TURNOVER_SQL = f"""
WITH {STAFF_CTE},
used AS (SELECT * FROM staff WHERE {_VALID_EMPLOYMENT_DATES} AND active_since < {TODAY}),
months AS (
    SELECT empresa, unnest(generate_series(first_month, {TODAY} - 1, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT empresa, {month_start_sql("min(active_since)")} AS first_month FROM used GROUP BY empresa)
)
SELECT m.empresa, month_start,
       count(*) FILTER (active_since < month_start AND coalesce(active_until >= month_start, true)) AS opening,
       count(*) FILTER ({month_start_sql("active_since")} = month_start) AS hires,
       count(*) FILTER ({month_start_sql("active_until")} = month_start) AS exits,
       opening + hires - exits AS closing, exits / nullif((opening + closing) / 2, 0) AS turnover
FROM months m JOIN used u ON u.empresa IS NOT DISTINCT FROM m.empresa GROUP BY m.empresa, month_start
"""

HIRE_COHORT_RETENTION_SQL = f"""
SELECT date_trunc('quarter', active_since)::DATE AS cohort, {normalize_text_sql("contract_type")} AS contract, horizon_days,
       count(*) AS observed, count(*) FILTER (coalesce(active_until >= active_since + horizon_days, true)) AS retained,
       retained / observed AS retention
FROM (SELECT *, unnest([90, 180, 365, 730]) AS horizon_days FROM employees WHERE {_VALID_EMPLOYMENT_DATES})
WHERE active_since + horizon_days <= {TODAY} GROUP BY 1, 2, 3
"""

REHIRE_GAPS_SQL = f"""
SELECT id AS employee_id, {rut_key("rut")} AS rut_key, (row_number() OVER person)::INT AS employment_no,
       lag(id) OVER person AS previous_id, (active_since - lag(active_until) OVER person - 1)::INT AS gap_days,
       person_id = lag(person_id) OVER person AS same_person_id
FROM employees WHERE rut_key IS NOT NULL AND active_since IS NOT NULL
WINDOW person AS (PARTITION BY rut_key ORDER BY active_since, id)
QUALIFY employment_no > 1
"""

CAREER_STEPS_SQL = f"""
WITH {EXPLODED_JOBS_CTE},
jobs AS (
    SELECT job.id AS job_id, person_id, job.area_id, {day("job.start_date")} AS start_date,
           {day("job.end_date")} AS end_date, {normalize_text_sql("job.role.name")} AS role, {number("job.base_wage")} AS wage
    FROM last_listed WHERE person_id IS NOT NULL AND start_date IS NOT NULL
)
SELECT job_id, person_id, lag(job_id) OVER career AS previous_job_id, start_date,
       lag(role) OVER career AS from_role, role AS to_role,
       area_id IS DISTINCT FROM lag(area_id) OVER career AS area_changed,
       CASE WHEN wage > 0 AND lag(wage) OVER career > 0 THEN wage / lag(wage) OVER career END AS wage_ratio,
       (start_date - lag(end_date) OVER career - 1)::INT AS gap_days
FROM jobs WINDOW career AS (PARTITION BY person_id ORDER BY start_date, job_id)
QUALIFY previous_job_id IS NOT NULL
"""

GENDER_PAY_GAP_SQL = f"""
WITH {STAFF_CTE}
SELECT empresa, {normalize_text_sql("name_role")} AS cargo,
       count(*) FILTER (gender = 'F') AS women, count(*) FILTER (gender = 'M') AS men,
       median(base_wage::DOUBLE) FILTER (gender = 'F') AS median_women,
       median(base_wage::DOUBLE) FILTER (gender = 'M') AS median_men, median_women / median_men AS pay_ratio
FROM staff WHERE {active()} AND base_wage > 0 AND gender IN ('F', 'M') GROUP BY 1, 2
"""

RECRUITMENT_TIME_TO_FILL_SQL = f"""
WITH {RECORDS_CTE},
processes AS (
    SELECT {whole("record ->> 'id'")} AS process, {whole("record ->> '$.area.id'")} AS area_id,
           {normalize_text_sql("record ->> 'name'")} AS cargo, {normalize_text_sql("record ->> 'status'")} AS stage,
           ({day("record ->> 'end_date'")} - {day("record ->> 'start_date'")})::INT AS days
    FROM records WHERE feed = 'recruitment' AND process IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY process ORDER BY page_order DESC) = 1
)
SELECT first_level_name AS empresa, cargo, count(*) AS processes, count(*) FILTER (stage = 'iniciado') AS running,
       count(*) FILTER (stage = 'finalizado') AS finished,
       avg(days) FILTER (stage = 'finalizado' AND days >= 0) AS mean_days,
       max(days) FILTER (stage = 'finalizado' AND days >= 0) AS max_days
FROM processes LEFT JOIN areas ON id = area_id GROUP BY 1, 2
"""
