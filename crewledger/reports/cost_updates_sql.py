"""DuckDB SQL reference implementation of incremental cost report maintenance.

Compares two full refreshes, computed before and after a payroll reload and an employee sync.
"""

from crewledger.loads.employees_sql import SYNC_EMPLOYEES_SQL
from crewledger.loads.payroll_sql import REPLACE_PAYROLL_MONTH_SQL
from crewledger.reports.pay_sql import REFRESH_EMPLOYEE_COSTS_SQL

MAINTAIN_EMPLOYEE_COSTS_SQL = f"""
WITH later_headers AS MATERIALIZED ({REPLACE_PAYROLL_MONTH_SQL}),
later_staff AS MATERIALIZED ({SYNC_EMPLOYEES_SQL}),
reports AS (
    SELECT *, 0 AS stage FROM ({REFRESH_EMPLOYEE_COSTS_SQL})
    UNION ALL
    (
        WITH settlements AS (FROM later_headers), employees AS (FROM later_staff)
        SELECT *, 1 FROM ({REFRESH_EMPLOYEE_COSTS_SQL})
    )
),
touched AS (
    (
        SELECT employee_id, pay_period FROM settlements
        EXCEPT ALL SELECT employee_id, pay_period FROM later_headers WHERE NOT reloaded
    )
    UNION SELECT employee_id, pay_period FROM later_headers WHERE reloaded
)
SELECT employee_id, pay_period,
       CASE WHEN count(*) OVER same = 1 THEN if(stage = 1, 'inserted', 'deleted')
            WHEN is_touched OR count(DISTINCT [empresa, subarea, area, centro_costo, cargo]) OVER same = 2
            THEN 'updated' ELSE 'kept' END AS change,
       * EXCLUDE (employee_id, pay_period, stage, is_touched)
FROM reports LEFT JOIN (SELECT *, true AS is_touched FROM touched) USING (employee_id, pay_period)
WINDOW same AS (PARTITION BY employee_id, pay_period) QUALIFY stage = max(stage) OVER same
"""
