"""DuckDB SQL equivalents of the contract alert and alert tracking loads."""

from crewledger.functions.values_sql import NOW, TODAY, active, normalize_text_sql
from crewledger.operators.staff_sql import BOSSES_CTE

_ALERTS_CTE = f"""{BOSSES_CTE},
raised AS (
    SELECT e.id AS employee_id, e.rut, e.full_name AS employee_name, e.name_role AS employee_role,
           e.start_date AS employee_start_date, e.email, e.contract_type AS employee_contract_type,
           b.first_name AS boss_name, b.email AS boss_email,
           top.first_name AS boss_of_boss_name, top.email AS boss_of_boss_email,
           e.contract_finishing_date_1 AS alert_date,
           if(e.contract_finishing_date_2 > alert_date, 'SEGUNDO_PLAZO', 'INDEFINIDO') AS alert_type,
           if(alert_type = 'INDEFINIDO', 'Paso a contrato indefinido', 'Renovacion a segundo plazo') AS alert_reason,
           ({TODAY} - alert_date)::INT AS expiration, ({TODAY} - e.active_since)::INT AS days_since_start
    FROM employees e LEFT JOIN bosses b ON b.rut = e.rut_boss LEFT JOIN bosses top ON top.rut = b.rut_boss
    WHERE {active("e.status")} AND {normalize_text_sql("e.payment_method")} = 'transferencia bancaria'
      AND {normalize_text_sql("e.contract_type")} = 'fijo' AND e.active_since IS NOT NULL AND alert_date IS NOT NULL
)"""

SYNC_CONTRACT_ALERTS_SQL = f"""
WITH {_ALERTS_CTE}
SELECT r.*, coalesce(first_alert_sent, false) AS first_alert_sent,
       coalesce(second_alert_sent, false) AS second_alert_sent,
       if(s.employee_id IS NULL, {NOW}, s.created_at) AS created_at, {NOW} AS updated_at
FROM raised r LEFT JOIN contract_alerts s ON s.employee_id = r.employee_id
UNION ALL BY NAME
SELECT * FROM contract_alerts ANTI JOIN raised USING (employee_id) WHERE employee_id IN (SELECT id FROM employees)
"""

OPEN_ALERT_TRACKING_SQL = f"""
WITH {_ALERTS_CTE}
SELECT employee_id, alert_date, rut, employee_name, employee_role, boss_name, boss_email, alert_type, opened_in_run
FROM (SELECT *, 1 AS opened_in_run FROM contract_alerts UNION ALL BY NAME SELECT *, 2 AS opened_in_run FROM raised)
WHERE alert_date IS NOT NULL
QUALIFY opened_in_run = min(opened_in_run) OVER (PARTITION BY employee_id, alert_date)
"""
