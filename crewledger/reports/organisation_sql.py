"""DuckDB SQL equivalents of the management hierarchy reports, traversing one level at a time."""

from crewledger.functions.values_sql import TODAY, active, trim_sql
from crewledger.operators.staff_sql import BOSSES_CTE, REPORTING_CHAIN_CTE

EMPLOYEE_BOSSES_SQL = f"""
WITH {BOSSES_CTE}
SELECT e.id AS employee_id, e.rut, e.full_name, e.rut_boss,
       b.id AS boss_id, b.full_name AS boss_name, b.email AS boss_email
FROM employees e LEFT JOIN bosses b ON b.rut = e.rut_boss WHERE {active("e.status")}
"""

BOSS_SPAN_SQL = f"""
WITH {BOSSES_CTE}
SELECT b.id AS boss_id, b.rut, b.full_name, b.name_role, count(*) AS subordinados_directos
FROM employees e JOIN bosses b ON b.rut = e.rut_boss
WHERE {active("e.status")} AND {active("b.status")} AND e.id <> b.id GROUP BY ALL
"""

REFRESH_MANAGEMENT_HIERARCHY_SQL = f"""
WITH RECURSIVE {REPORTING_CHAIN_CTE}
SELECT employee_id, reached AS ancestor_id, full_name AS ancestor_name, depth
FROM chain JOIN employees ON id = reached WHERE depth > 0
"""

BOSS_CYCLES_SQL = f"""
WITH RECURSIVE {REPORTING_CHAIN_CTE},
closed AS (
    SELECT employee_id, path, list_position(path, boss) AS entry
    FROM chain JOIN links ON id = reached WHERE list_contains(path, boss)
)
SELECT employee_id, list_min(path[entry:]) AS loop_id, len(path[entry:])::INT AS loop_size, entry - 1 AS steps_to_loop
FROM closed
"""

TEAM_COST_ROLLUP_SQL = f"""
WITH RECURSIVE {REPORTING_CHAIN_CTE},
paid AS (SELECT employee_id, sum(ingreso_bruto) AS gross FROM settlements GROUP BY ALL)
SELECT reached AS boss_id, count(*) AS team_size, count(*) FILTER ({active()}) AS active_members, max(depth) AS levels,
       coalesce(sum(base_wage) FILTER ({active()}), 0)::BIGINT AS wage_bill, coalesce(sum(gross), 0) AS gross_paid
FROM chain JOIN employees ON id = employee_id LEFT JOIN paid USING (employee_id)
WHERE depth > 0 GROUP BY reached
"""

ALERT_ESCALATION_TARGETS_SQL = f"""
WITH RECURSIVE {REPORTING_CHAIN_CTE},
targets AS (
    SELECT employee_id, reached AS target_id, email AS target_email, depth AS levels_up
    FROM chain JOIN employees ON id = reached WHERE depth > 0 AND {active()} AND {trim_sql("email")} <> ''
    QUALIFY depth = min(depth) OVER (PARTITION BY employee_id)
)
SELECT employee_id, alert_date, target_id, target_email, levels_up
FROM contract_alerts LEFT JOIN targets USING (employee_id) WHERE employee_id IN (SELECT id FROM employees)
"""

ALERTS_DUE_BY_BOSS_SQL = f"""
SELECT lower(coalesce(nullif({trim_sql("boss_email")}, ''), nullif({trim_sql("boss_of_boss_email")}, ''))) AS recipient,
       count(*) AS alerts, count(*) FILTER (alert_date < {TODAY}) AS overdue, min(alert_date) AS earliest,
       list(employee_id ORDER BY alert_date, employee_id) AS employee_ids
FROM contract_alerts
WHERE first_alert_sent IS NOT TRUE AND alert_date <= {TODAY} + 30
  AND employee_id IN (SELECT id FROM employees WHERE {active()})
GROUP BY 1
"""
