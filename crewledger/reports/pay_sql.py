"""DuckDB SQL equivalents of the payroll reports."""

from crewledger.functions.values_sql import (
    normalize_text_sql,
    sum_money_sql,
    month_start_sql,
)
from crewledger.operators.staff_sql import STAFF_CTE

REFRESH_EMPLOYEE_COSTS_SQL = f"""
WITH {STAFF_CTE}
SELECT employee_id, pay_period, empresa, subarea, area, cost_center AS centro_costo, name_role AS cargo,
       count(*) AS payslips, sum(coalesce(ingreso_bruto, 0)) AS ingreso_bruto,
       sum(coalesce(ingreso_neto, 0)) AS ingreso_neto,
       sum(coalesce(total_descuentos_legales, 0) + coalesce(total_otros_descuentos, 0)) AS descuentos,
       sum(coalesce(liquido_a_pagar, 0)) AS liquido_a_pagar
FROM settlements JOIN staff ON staff.id = employee_id WHERE pay_period IS NOT NULL GROUP BY ALL
"""

PAYROLL_COST_ROLLUP_SQL = f"""
WITH {STAFF_CTE},
paid AS (
    SELECT s.*, empresa, subarea, area, unnest([0, 1, 2, 3]) AS level
    FROM settlements s LEFT JOIN staff ON staff.id = employee_id WHERE pay_period IS NOT NULL
)
SELECT pay_period, level, if(level >= 1, empresa, NULL) AS empresa, if(level >= 2, subarea, NULL) AS subarea,
       if(level >= 3, area, NULL) AS area, count(*) AS payslips, count(DISTINCT employee_id) AS people,
       sum(coalesce(ingreso_bruto, 0)) AS gross, sum(coalesce(liquido_a_pagar, 0)) AS net_pay
FROM paid GROUP BY 1, 2, 3, 4, 5
"""

_LATEST_HEADERS_CTE = """headers AS (
    SELECT * FROM settlements WHERE liquidacion_id IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY liquidacion_id)
)"""

INSTITUTION_REMITTANCES_SQL = f"""
WITH {_LATEST_HEADERS_CTE}
SELECT pay_period, {normalize_text_sql("i.institution")} AS institution, item_type, count(*) AS lines,
       count(DISTINCT i.employee_id) AS people, sum(coalesce(amount, 0)) AS amount
FROM settlement_items i LEFT JOIN headers USING (liquidacion_id)
WHERE item_type IN ('descuento', 'aporte') AND {normalize_text_sql("i.institution")} <> '' GROUP BY 1, 2, 3
"""

YEAR_TO_DATE_EARNINGS_SQL = f"""
WITH monthly AS (
    SELECT employee_id, {month_start_sql("pay_period")} AS pay_month, sum(coalesce(ingreso_bruto, 0)) AS gross
    FROM settlements WHERE pay_period IS NOT NULL GROUP BY ALL
)
SELECT m.*, sum(e.gross) FILTER (year(e.pay_month) = year(m.pay_month)) AS gross_ytd,
       sum(e.gross) FILTER (e.pay_month = m.pay_month - INTERVAL 1 MONTH) AS previous_gross,
       avg(e.gross) FILTER (e.pay_month >= m.pay_month - INTERVAL 2 MONTH) AS mean_3_months
FROM monthly m JOIN monthly e ON e.employee_id = m.employee_id AND e.pay_month <= m.pay_month GROUP BY ALL
"""

TOP_OVERTIME_EARNERS_SQL = f"""
WITH earned AS (
    SELECT area_id, employee_id, full_name, count(*) AS lines, {sum_money_sql("amount")} AS overtime
    FROM settlement_items JOIN employees e ON e.id = employee_id
    WHERE item_code = 'horas_extra' AND amount IS NOT NULL AND area_id IS NOT NULL GROUP BY ALL
)
SELECT area_id, (row_number() OVER (PARTITION BY area_id ORDER BY overtime DESC, employee_id))::INT AS place,
       employee_id, full_name, lines, overtime
FROM earned QUALIFY place <= 10
"""

_PAY_CATEGORIES = "sueldo_base gratificacion horas_extra otros_haberes pension salud impuesto otros_descuentos otros".split()

PAYROLL_BOOK_SQL = f"""
WITH {_LATEST_HEADERS_CTE},
lines AS (
    SELECT liquidacion_id, amount, CASE item_type
        WHEN 'haber' THEN if(item_code IN ('sueldo_base', 'gratificacion', 'horas_extra'), item_code, 'otros_haberes')
        WHEN 'descuento' THEN if(item_code IN ('pension', 'salud', 'impuesto'), item_code, 'otros_descuentos')
        ELSE 'otros' END AS concept
    FROM settlement_items
)
SELECT liquidacion_id, employee_id, rut, pay_period,
       {", ".join(sum_money_sql("amount", f"concept = '{name}'") + f" AS {name}" for name in _PAY_CATEGORIES)}
FROM headers LEFT JOIN lines USING (liquidacion_id) GROUP BY ALL
"""

APPROX_FREQUENT_PAY_ITEMS_SQL = """
SELECT item_code, count(*) AS lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM settlement_items WHERE item_code IS NOT NULL GROUP BY item_code
QUALIFY lines * 1000 >= total_lines
"""
