"""DuckDB SQL equivalents of the payroll loads."""

from crewledger.functions.values_sql import (
    TODAY,
    flag,
    measure,
    month_start_sql,
    payslip_month_sql,
)
from crewledger.schemas import PAYSLIP_MEASURES

LATEST_EXTRACTS_CTE = """sound AS (
    SELECT load_period, max(batch_date) AS batch_date
    FROM (SELECT load_period, batch_date FROM payroll_feed GROUP BY ALL HAVING count(fetch_error) = 0)
    GROUP BY load_period
),
in_force AS (SELECT * FROM payroll_feed SEMI JOIN sound USING (load_period, batch_date))"""

_VALIDATED_PAYSLIPS_CTE = f"""{LATEST_EXTRACTS_CTE},
headers AS (
    SELECT *, employee_id IS NOT NULL AND coalesce(length(rut), 0) <= 20
              AND (closed IS NULL OR {flag("closed")} IS NOT NULL) AS fits
    FROM in_force
),
items AS (
    SELECT load_period, liquidacion_id,
           coalesce(length(rut), 0) <= 20 AND coalesce(length(l.name), 0) <= 255 AND 100 >= greatest(
               0, length(l.type), length(l.income_type), length(l.subtype), length(l.credit_type),
               length(l.institution), length(l.code), length(l.item_code)
           ) AS fits
    FROM (SELECT load_period, liquidacion_id, rut, unnest(lines_settlement) AS l FROM in_force)
)"""

_PREVIOUS_MONTH_EXPR = month_start_sql(f"{TODAY} - INTERVAL 1 MONTH")

REPLACE_PAYROLL_MONTH_SQL = f"""
WITH {_VALIDATED_PAYSLIPS_CTE},
removed AS (
    SELECT id, liquidacion_id FROM settlements
    WHERE anio = year({_PREVIOUS_MONTH_EXPR}) AND mes = month({_PREVIOUS_MONTH_EXPR}) AND {_PREVIOUS_MONTH_EXPR} IN (SELECT load_period FROM sound)
),
item_counts AS (
    SELECT liquidacion_id, count(*) AS item_count
    FROM (
        SELECT liquidacion_id FROM settlement_items ANTI JOIN removed USING (liquidacion_id)
        UNION ALL SELECT liquidacion_id FROM items WHERE fits AND load_period = {_PREVIOUS_MONTH_EXPR}
    )
    GROUP BY ALL
),
resulting AS (
    SELECT * EXCLUDE (id, created_at), false AS reloaded FROM settlements ANTI JOIN removed USING (id)
    UNION ALL
    SELECT liquidacion_id, employee_id, rut, strftime(own, '%m-%Y'), year(own)::INT, month(own)::INT, own,
           {", ".join(map(measure, PAYSLIP_MEASURES.values()))}, {flag("closed")}, true
    FROM (SELECT *, {payslip_month_sql('"year"', '"month"')} AS own FROM headers WHERE fits AND load_period = {_PREVIOUS_MONTH_EXPR})
)
SELECT resulting.*, coalesce(item_count, 0) AS item_count FROM resulting LEFT JOIN item_counts USING (liquidacion_id)
"""

BACKFILL_PAYROLL_SQL = f"""
WITH {_VALIDATED_PAYSLIPS_CTE},
months AS (SELECT unnest(generate_series(DATE '2019-01-01', {TODAY}, INTERVAL 1 MONTH))::DATE AS asked)
SELECT asked AS load_period,
       CASE WHEN batch_date IS NOT NULL THEN 'loaded'
            WHEN asked IN (SELECT load_period FROM payroll_feed) THEN 'failed' ELSE 'empty' END AS outcome,
       batch_date,
       (SELECT count(*) FROM headers h WHERE h.load_period = asked AND fits) AS headers,
       (SELECT count(*) FROM headers h WHERE h.load_period = asked AND NOT fits) AS rejected_headers,
       (SELECT count(*) FROM items i WHERE i.load_period = asked AND fits) AS lines,
       (SELECT count(*) FROM items i WHERE i.load_period = asked AND NOT fits) AS rejected_lines,
       (SELECT coalesce(sum({measure("income_gross")}), 0) FROM headers h WHERE h.load_period = asked AND fits) AS gross
FROM months LEFT JOIN sound ON sound.load_period = asked
"""

FLATTEN_SETTLEMENTS_SQL = f"""
SELECT batch_date, seq, load_period, liquidacion_id, employee_id, rut,
       strftime(own, '%m-%Y') AS periodo, year(own)::INT AS anio, month(own)::INT AS mes, own AS pay_period,
       {", ".join(f"{measure(field)} AS {name}" for name, field in PAYSLIP_MEASURES.items())},
       {flag("closed")} AS cerrada,
       nullif(concat_ws(
           '; ', if(employee_id IS NULL, 'employee_id: required', NULL), if(length(rut) > 20, 'rut: length', NULL),
           if(closed IS NOT NULL AND cerrada IS NULL, 'cerrada: type', NULL)
       ), '') AS error
FROM (SELECT *, {payslip_month_sql('"year"', '"month"')} AS own FROM payroll_feed WHERE fetch_error IS NULL)
"""

EXPLODE_SETTLEMENT_ITEMS_SQL = f"""
SELECT seq, line_no::INT AS line_no, load_period, liquidacion_id, employee_id, rut,
       l.type AS item_type, l.income_type, l.subtype, l.name,
       {measure("l.amount")} AS amount, {measure("l.taxable")} AS taxable,
       {measure("l.imponible")} AS imponible, {measure("l.anticipo")} AS anticipo,
       l.credit_type, l.institution, l.description, l.code, l.item_code
FROM (
    SELECT *, generate_subscripts(lines_settlement, 1) AS line_no, unnest(lines_settlement) AS l
    FROM payroll_feed WHERE fetch_error IS NULL
)
"""
