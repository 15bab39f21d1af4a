"""DuckDB SQL equivalents of the employee snapshot loads."""

from crewledger.functions.values_sql import (
    NOW,
    active,
    broken_rule,
    clean_text_sql,
    day,
    number,
    rut_key,
    collapse_whitespace_sql,
    trim_sql,
)
from crewledger.loads.keyed_load_sql import fed, build_upsert_sql
from crewledger.schemas import EMPLOYEES

FLATTENED_FEED_CTE = f"""flat AS (
    SELECT * EXCLUDE (current_job, jobs, surname) REPLACE (
               id::VARCHAR AS id, person_id::VARCHAR AS person_id, {clean_text_sql("account_number")} AS account_number,
               nullif(split_part({collapse_whitespace_sql("first_name")}, ' ', 1), '') AS first_name
           ),
           surname AS last_name, current_job.start_date, current_job.end_date, current_job.role.name AS name_role,
           current_job.area_id::VARCHAR AS area_id, current_job.boss.rut AS rut_boss,
           trunc({number("current_job.base_wage")})::HUGEINT::VARCHAR AS base_wage,
           current_job.contract_type, current_job.contract_finishing_date_1, current_job.contract_finishing_date_2,
           current_job.cost_center, current_job.custom_attributes.ctrlit_recinto
    FROM employee_feed
)"""

EXPLODED_JOBS_CTE = """listed AS (
    SELECT seq, id, person_id, rut, 0 AS pos, current_job AS job FROM employee_feed
    UNION ALL
    SELECT seq, id, person_id, rut, generate_subscripts(jobs, 1), unnest(jobs) FROM employee_feed
),
last_listed AS (
    SELECT * FROM listed WHERE job.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY seq DESC, pos DESC) = 1
)"""

_DEDUPLICATED_EMPLOYEES_CTE = f"""{FLATTENED_FEED_CTE},
resolved AS (
    SELECT * REPLACE (if(status = 'activo', 'activo', 'inactivo') AS status) FROM flat WHERE account_number IS NOT NULL
    WINDOW person AS (PARTITION BY coalesce(nullif(rut, ''), account_number))
    QUALIFY status = 'activo' OR (count(*) FILTER (status = 'activo') OVER person = 0 AND seq = min(seq) OVER person)
)"""

SYNC_EMPLOYEES_SQL = f"""
WITH {_DEDUPLICATED_EMPLOYEES_CTE},
offered AS (
    SELECT r.* REPLACE (a.id::VARCHAR AS area_id)
    FROM resolved r LEFT JOIN areas a ON a.id::VARCHAR = r.area_id
),
{build_upsert_sql(EMPLOYEES, "seq")}"""

_VALIDATION_ERROR_EXPRS = ", ".join(
    f"'{field.name}: ' || {broken_rule(field)}" for field in fed(EMPLOYEES)
)

EMPLOYEE_LOAD_OUTCOMES_SQL = f"""
WITH {_DEDUPLICATED_EMPLOYEES_CTE},
checked AS (
    SELECT seq, nullif(concat_ws('; ', {_VALIDATION_ERROR_EXPRS}), '') AS error,
           CASE WHEN error IS NOT NULL THEN 'rejected'
                WHEN seq = max(seq) OVER (PARTITION BY id, error) THEN 'loaded' ELSE 'overwritten' END AS verdict
    FROM resolved
)
SELECT seq, id::BIGINT AS id, rut,
       coalesce(verdict, if(account_number IS NULL, 'no_account', 'duplicate_person')) AS outcome, error
FROM flat LEFT JOIN checked USING (seq)
"""

_VALIDATION_RESULT_EXPRS = ", ".join(
    f"{{'column_name': '{field.name}', 'rule': {broken_rule(field)}}}"
    for field in fed(EMPLOYEES)
)

QUARANTINE_INVALID_EMPLOYEES_SQL = f"""
WITH {FLATTENED_FEED_CTE}
SELECT seq, verdict.column_name, id::BIGINT AS id, verdict.rule
FROM (SELECT seq, id, unnest([{_VALIDATION_RESULT_EXPRS}]) AS verdict FROM flat)
WHERE verdict.rule IS NOT NULL
"""

_RECONCILIATION_CTE = f"""
live AS (SELECT * FROM employees WHERE status <> 'eliminado'),
absent AS (
    SELECT id, rut FROM live e
    WHERE NOT EXISTS (SELECT 1 FROM employee_feed f WHERE f.id = e.id)
      AND NOT EXISTS (SELECT 1 FROM employee_feed f WHERE {rut_key("f.rut")} = {rut_key("e.rut")})
),
guard AS (
    SELECT (SELECT count(*) FROM live) AS live_rows, (SELECT count(*) FROM absent) AS absent_rows,
           (SELECT count(*) FROM employee_feed) AS fed_rows
),
verdict AS (SELECT *, fed_rows = 0 OR absent_rows * 10 > live_rows * 3 AS blocked FROM guard),
deleted AS (SELECT * FROM absent WHERE NOT (SELECT blocked FROM verdict))"""

SOFT_DELETE_ABSENT_EMPLOYEES_SQL = f"""
WITH {_RECONCILIATION_CTE}
SELECT e.id, e.rut, if(d.id IS NULL, status, 'eliminado') AS status,
       if(d.id IS NULL, updated_at, {NOW}) AS updated_at, d.id IS NOT NULL AS marked
FROM employees e LEFT JOIN deleted d ON d.id = e.id
"""

DELETION_DIGEST_SQL = f"""
WITH {_RECONCILIATION_CTE},
shown AS (SELECT id, 'id=' || id || ' rut=' || coalesce(rut, 'None') AS line FROM deleted ORDER BY id LIMIT 50)
SELECT live_rows AS live, absent_rows AS absent, blocked, (SELECT count(*) FROM deleted) AS deleted,
       (SELECT coalesce(string_agg(line, chr(10) ORDER BY id), '') FROM shown) AS detail,
       (SELECT count(*) FROM deleted ANTI JOIN shown USING (id)) AS not_listed
FROM verdict
"""

SYNC_JOB_HISTORY_SQL = f"""
WITH {EXPLODED_JOBS_CTE},
present AS (
    SELECT person_id, id FROM employees
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY {active()} DESC, id DESC) = 1
)
SELECT job.id AS job_id, holder.id AS person_id, left({clean_text_sql("rut")}, 20) AS rut,
       {day("job.start_date")} AS start_date, {day("job.end_date")} AS end_date,
       {number("job.base_wage")} AS base_wage, left({clean_text_sql("job.role.name")}, 255) AS name_role,
       boss.id AS boss_id, left({clean_text_sql("job.boss.rut")}, 20) AS boss_rut
FROM last_listed j
JOIN present holder ON holder.person_id = j.person_id
LEFT JOIN present boss ON boss.person_id = job.boss.id
WHERE (coalesce({trim_sql("job.start_date")}, '') = '' OR start_date IS NOT NULL)
  AND (coalesce({trim_sql("job.end_date")}, '') = '' OR end_date IS NOT NULL)
  AND (job.base_wage IS NULL OR base_wage IS NOT NULL)
"""

PUBLISH_STAFF_TO_DATABASE_SQL = """
SELECT id, rut, full_name, status, email
FROM (
    SELECT id, rut, full_name, status, email, NULL AS seq FROM employees
    UNION ALL
    SELECT id, rut, full_name, status, email, seq FROM employee_feed
    WHERE id IS NOT NULL AND length(full_name) <= 255 AND coalesce(length(email), 0) <= 255
      AND coalesce(length(rut), 0) <= 50 AND coalesce(length(status), 0) <= 50
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1
"""
