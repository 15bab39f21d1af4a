"""DuckDB SQL equivalents of the table repairs and migrations."""

MIGRATE_LEGACY_INCIDENTS_SQL = """
SELECT employee_id AS id_empleado, i.start_date AS fecha_inicio, type_permission AS tipo_permiso,
       rut AS rut_empleado, full_name AS nombre_completo, i.end_date AS fecha_fin,
       (i.end_date - i.start_date + 1)::INT AS dias_duracion, i.created_at AS creado_en
FROM incidents i LEFT JOIN employees e ON e.id = employee_id
WHERE employee_id IS NOT NULL AND i.start_date IS NOT NULL AND type_permission IS NOT NULL
QUALIFY i.id = max(i.id) OVER (PARTITION BY employee_id, i.start_date, type_permission)
"""

PURGE_REPEATED_PAYSLIPS_SQL = """
WITH copies AS (SELECT * EXCLUDE (id, create_at), count(*) AS copies FROM settlement_items GROUP BY ALL),
lines AS (SELECT liquidacion_id, count(*) AS kept, sum(copies - 1) AS removed FROM copies GROUP BY ALL)
SELECT id, liquidacion_id, employee_id, pay_period,
       if(liquidacion_id IS NULL, 0, count(*) OVER payslip - 1) AS headers_removed,
       coalesce(kept, 0) AS lines_kept, coalesce(removed, 0)::BIGINT AS lines_removed
FROM settlements LEFT JOIN lines USING (liquidacion_id)
WINDOW payslip AS (PARTITION BY liquidacion_id)
QUALIFY liquidacion_id IS NULL OR id = max(id) OVER payslip
"""
