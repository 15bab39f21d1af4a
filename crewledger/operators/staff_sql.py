"""DuckDB common table expressions for bosses and organisational units, used by the jobs' SQL equivalents."""

from crewledger.functions.values_sql import active

BOSSES_CTE = f"""bosses AS (
    SELECT * FROM employees WHERE rut <> ''
    QUALIFY row_number() OVER (PARTITION BY rut ORDER BY {active()} DESC, id DESC) = 1
)"""

STAFF_CTE = """staff AS (
    SELECT e.*, a.first_level_name AS empresa, a.second_level_name AS subarea, a.name AS area,
           a.cost_center AS area_cost_center, a.id IS NOT NULL AS has_area
    FROM employees e LEFT JOIN areas a ON a.id = e.area_id
)"""

# Requires WITH RECURSIVE. `chain` contains each employee at depth 0, followed by every boss above them.
REPORTING_CHAIN_CTE = f"""{BOSSES_CTE},
links AS (SELECT e.id, b.id AS boss FROM employees e JOIN bosses b ON b.rut = e.rut_boss),
chain AS (
    SELECT id AS employee_id, id AS reached, 0 AS depth, [id] AS path FROM employees
    UNION ALL
    SELECT employee_id, boss, depth + 1, list_append(path, boss)
    FROM chain JOIN links ON links.id = reached WHERE NOT list_contains(path, boss)
)"""
