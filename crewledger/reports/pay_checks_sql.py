"""DuckDB SQL equivalents of the payroll checks."""

from crewledger.functions.values_sql import day, sum_money_sql, month_start_sql, number
from crewledger.loads.employees_sql import EXPLODED_JOBS_CTE
from crewledger.loads.payroll_sql import LATEST_EXTRACTS_CTE

PAYSLIP_RECONCILIATION_SQL = f"""
SELECT liquidacion_id, count(*) FILTER (is_header) AS headers, count(*) FILTER (is_header IS NULL) AS lines,
       {sum_money_sql("ingreso_bruto")} AS header_gross, {sum_money_sql("amount", "item_type = 'haber'")} AS line_gross,
       ({sum_money_sql("total_descuentos_legales")} + {sum_money_sql("total_otros_descuentos")})::DECIMAL(24, 2) AS header_deductions,
       {sum_money_sql("amount", "item_type = 'descuento'")} AS line_deductions,
       CASE WHEN headers = 0 THEN 'no_header' WHEN lines = 0 THEN 'no_lines' WHEN headers > 1 THEN 'repeated'
            WHEN header_gross <> line_gross OR header_deductions <> line_deductions THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM (SELECT *, true AS is_header FROM settlements UNION ALL BY NAME SELECT * FROM settlement_items)
WHERE liquidacion_id IS NOT NULL GROUP BY liquidacion_id
"""

PAYROLL_RESTATEMENTS_SQL = f"""
WITH {LATEST_EXTRACTS_CTE},
compared AS (
    SELECT pay_period, employee_id, count(*) FILTER (is_stored) AS stored_payslips,
           count(*) FILTER (NOT is_stored) AS fetched_payslips,
           {sum_money_sql("gross", "is_stored")} AS stored_gross, {sum_money_sql("gross", "NOT is_stored")} AS fetched_gross
    FROM (
        SELECT pay_period, employee_id, ingreso_bruto AS gross, true AS is_stored FROM settlements
        UNION ALL SELECT load_period, employee_id, {number("income_gross")}, false FROM in_force
    )
    WHERE employee_id IS NOT NULL
      AND pay_period IN (SELECT s.pay_period FROM settlements s INTERSECT SELECT load_period FROM sound)
    GROUP BY pay_period, employee_id
)
SELECT pay_period, employee_id,
       CASE WHEN stored_payslips = 0 THEN 'added' WHEN fetched_payslips = 0 THEN 'removed' ELSE 'changed' END AS change,
       stored_payslips, fetched_payslips, stored_gross, fetched_gross
FROM compared WHERE stored_payslips <> fetched_payslips OR stored_gross <> fetched_gross
"""

PAYROLL_COVERAGE_GAPS_SQL = f"""
WITH paid AS (
    SELECT employee_id, {month_start_sql("pay_period")} AS pay_month, count(*) AS payslips, sum(ingreso_bruto) AS gross
    FROM settlements WHERE pay_period IS NOT NULL GROUP BY ALL
),
employed AS (
    SELECT id AS employee_id, pay_month, true AS is_employed
    FROM employees JOIN (SELECT DISTINCT pay_month FROM paid)
      ON greatest(active_since, pay_month) <= least(active_until, last_day(pay_month))
    WHERE active_since IS NOT NULL
)
SELECT employee_id, pay_month,
       CASE WHEN is_employed THEN 'unpaid' WHEN employee_id IN (SELECT id FROM employees) THEN 'paid_not_employed'
            ELSE 'unknown_employee' END AS finding,
       coalesce(payslips, 0) AS payslips, coalesce(gross, 0) AS gross
FROM paid FULL JOIN employed USING (employee_id, pay_month) WHERE is_employed IS NULL OR paid.payslips IS NULL
"""

PAYSLIP_JOB_AS_OF_SQL = f"""
WITH {EXPLODED_JOBS_CTE},
jobs AS (
    SELECT id AS holder, job.id AS job_id, {day("job.start_date")} AS job_start, job.area_id,
           job.role.name AS name_role, {number("job.base_wage")} AS contract_wage
    FROM listed WHERE job.id IS NOT NULL AND seq IN (SELECT max(seq) FROM employee_feed GROUP BY id)
    QUALIFY pos = max(pos) OVER (PARTITION BY id, job.id)
)
SELECT id AS settlement_id, employee_id, pay_period, ingreso_bruto, jobs.* EXCLUDE (holder)
FROM settlements LEFT JOIN jobs ON holder = employee_id AND job_start <= last_day(pay_period)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY job_start DESC, job_id DESC) = 1
"""
