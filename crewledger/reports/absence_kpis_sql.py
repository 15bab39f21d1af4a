"""DuckDB SQL reference implementations of the persisted absence reports, computed at daily grain."""

from crewledger.functions.values_sql import TODAY, explode_days_sql
from crewledger.operators.staff_sql import STAFF_CTE

REFRESH_ABSENTEEISM_REPORT_SQL = f"""
SELECT rut, full_name, active_since, greatest({TODAY} - active_since, 0)::INT AS dias_corridos_contratado,
       dias_corridos_contratado * 5 // 7 AS dias_habiles_transcurridos,
       sum(coalesce(i.end_date - i.start_date + 1, days_count, 0))::BIGINT AS dias_totales_ausentismo,
       sum(coalesce(days_count, 0))::BIGINT AS dias_totales_habiles_ausentismo
FROM employees e LEFT JOIN incidents i ON i.employee_id = e.id
WHERE rut IS NOT NULL GROUP BY rut, full_name, active_since
"""


def _build_attendance_cte(period: str) -> str:
    return f"""{STAFF_CTE},
spans AS (
    SELECT id, area, area_cost_center, active_since AS since, least(active_until, {TODAY}) AS until
    FROM staff WHERE area IS NOT NULL AND since <= until
),
lost AS (
    SELECT id, date_trunc('{period}', day)::DATE AS period, count(DISTINCT day) AS days
    FROM (SELECT employee_id AS id, {explode_days_sql("start_date", f"least(end_date, {TODAY})")} AS day
          FROM incidents WHERE end_date IS NOT NULL)
    JOIN spans USING (id)
    WHERE day BETWEEN since AND until AND isodow(day) <= 5 GROUP BY ALL
),
attendance AS (
    SELECT period, area, min(area_cost_center) AS cost_center, count(*) AS heads, count(days) AS people,
           coalesce(sum(days), 0)::BIGINT AS days
    FROM (
        SELECT *, unnest(generate_series(date_trunc('{period}', since), until, INTERVAL 1 {period}))::DATE AS period
        FROM spans
    )
    LEFT JOIN lost USING (id, period) GROUP BY period, area
)"""


REFRESH_ABSENCE_KPI_MONTHLY_SQL = f"""
WITH {_build_attendance_cte("month")},
months AS (
    SELECT period, count(*)::INT AS weekdays
    FROM (SELECT period, {explode_days_sql("period", "last_day(period)")} AS day FROM (SELECT DISTINCT period FROM attendance))
    WHERE isodow(day) <= 5 GROUP BY period
)
SELECT period AS mes, area, strftime(period, '%Y-%m') AS periodo, cost_center, heads AS dotacion_teorica,
       weekdays AS dias_habiles_mes, weekdays * heads AS dias_habiles_dotacion, people AS personas_con_inasistencia,
       days AS dias_totales_inasistencia, 100 * people / heads AS pct_dotacion_afectada,
       100 * days / (weekdays * heads) AS pct_dias_perdidos
FROM attendance JOIN months USING (period)
"""

REFRESH_ABSENCE_KPI_WEEKLY_SQL = f"""
WITH {_build_attendance_cte("week")}
SELECT period AS semana_inicio, area, period + 6 AS semana_fin, ceil(day(period) / 7)::INT AS semana_del_mes,
       heads AS dotacion_teorica, 5 AS dias_habiles_semana, people AS personas_ausentes,
       heads - people AS personas_presentes, days AS dias_ausencia, 100 * people / heads AS pct_ausente,
       100 * (heads - people) / heads AS pct_presente, 100 * days / (5 * heads) AS pct_dias_perdidos
FROM attendance
"""
