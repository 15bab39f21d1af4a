"""DuckDB SQL reference implementations of the absence calendar reports, computed at daily grain."""

from crewledger.functions.values_sql import (
    TODAY,
    active,
    explode_days_sql,
    month_start_sql,
)
from crewledger.operators.staff_sql import STAFF_CTE


def _explode_days_sql(table: str) -> str:
    return f"(SELECT *, {explode_days_sql('start_date', 'end_date')} AS day FROM {table} WHERE employee_id IS NOT NULL)"


def _build_spells_cte(predicate: str) -> str:
    return f"""spells AS (
    SELECT employee_id, min(day) AS spell_start, max(day) AS spell_end, count(*)::INT AS days
    FROM (
        SELECT employee_id, day, day - (row_number() OVER (PARTITION BY employee_id ORDER BY day))::INT AS run
        FROM {_explode_days_sql("incidents")} WHERE {predicate} GROUP BY employee_id, day
    )
    GROUP BY employee_id, run
)"""


ABSENCE_SPELLS_SQL = f"""
WITH {_build_spells_cte("true")}
SELECT s.*, count(*) AS incidents
FROM spells s JOIN incidents i ON i.employee_id = s.employee_id AND start_date BETWEEN spell_start AND spell_end
WHERE start_date <= end_date GROUP BY ALL
"""

ABSENCE_DISRUPTION_SCORE_SQL = f"""
WITH {_build_spells_cte(f"day >= {TODAY} - INTERVAL 1 YEAR AND day < {TODAY}")},
counted AS (
    SELECT id AS employee_id, area_id, count(days)::INT AS spells, coalesce(sum(days), 0)::INT AS days
    FROM employees LEFT JOIN spells s ON s.employee_id = id WHERE {active()} GROUP BY id, area_id
)
SELECT *, spells::BIGINT * spells * days AS score, rank() OVER (PARTITION BY area_id ORDER BY score DESC) AS area_rank
FROM counted
"""

DAILY_AVAILABILITY_SQL = f"""
WITH employed AS (
    SELECT id AS employee_id, area_id,
           {explode_days_sql("greatest(active_since, DATE '2022-01-01')", f"least(active_until, {TODAY})")} AS day
    FROM employees WHERE active_since IS NOT NULL
),
ill AS (SELECT DISTINCT employee_id, day, true AS is_absent FROM {_explode_days_sql("incidents")}),
resting AS (SELECT DISTINCT employee_id, day, true AS is_resting FROM {_explode_days_sql("vacations")})
SELECT area_id, day AS work_date, count(*) AS employed, count(is_absent) AS absent,
       count(is_resting) FILTER (is_absent IS NULL) AS on_vacation,
       count(*) FILTER (is_absent IS NULL AND is_resting IS NULL) AS available
FROM employed LEFT JOIN ill USING (employee_id, day) LEFT JOIN resting USING (employee_id, day)
GROUP BY area_id, day
"""

ABSENCE_COST_SQL = f"""
WITH {STAFF_CTE},
lost AS (
    SELECT employee_id, day, type_permission AS kind FROM {_explode_days_sql("incidents")} WHERE day <= {TODAY}
    QUALIFY id = max(id) OVER (PARTITION BY employee_id, day)
)
SELECT {month_start_sql("day")} AS loss_month, empresa, kind, count(*) AS days, count(DISTINCT employee_id) AS people,
       sum(coalesce(base_wage, 0)) / 30 AS cost
FROM lost JOIN staff ON id = employee_id GROUP BY ALL
"""

VACATION_INCIDENT_OVERLAPS_SQL = f"""
SELECT v.id AS vacation_id, employee_id, v.start_date, v.end_date, count(DISTINCT i.id) AS incidents,
       min(i.id) AS first_incident_id, count(DISTINCT day)::INT AS overlap_days,
       (count(DISTINCT day) FILTER (isodow(day) <= 5))::INT AS overlap_weekdays
FROM {_explode_days_sql("vacations")} v JOIN {_explode_days_sql("incidents")} i USING (employee_id, day)
GROUP BY ALL
"""

UNWORKED_DAYS_CHECK_SQL = f"""
WITH covered AS (
    SELECT employee_id, {month_start_sql("day")} AS month, count(DISTINCT day) AS days
    FROM {_explode_days_sql("incidents")} GROUP BY ALL
)
SELECT id AS settlement_id, s.employee_id, pay_period, dias_no_trabajados,
       least(coalesce(days, 0), 30)::INT AS incident_days,
       if(dias_no_trabajados > incident_days, 'more_in_payroll', 'more_in_incidents') AS finding
FROM settlements s LEFT JOIN covered c ON c.employee_id = s.employee_id AND month = {month_start_sql("pay_period")}
WHERE pay_period IS NOT NULL AND dias_no_trabajados <> incident_days
"""
