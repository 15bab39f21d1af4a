"""DuckDB SQL equivalents of the staff directory loads. New names are assigned surrogate keys in name order."""

from crewledger.functions.values_sql import active, whole
from crewledger.sources.pages_sql import RECORDS_CTE


def _unpivot_dimension_names_sql(areas_table: str) -> str:
    return f"""(
    SELECT id, unnest(['area', 'subarea', 'empresa']) AS dimension,
           unnest([id, second_level_id, first_level_id]) AS source_id,
           unnest([name, second_level_name, first_level_name]) AS unit
    FROM {areas_table} WHERE name IS NOT NULL
) WHERE unit <> '' AND source_id IS NOT NULL"""


SYNC_DIRECTORY_SQL = f"""
WITH keyed AS (SELECT *, dense_rank() OVER (PARTITION BY dimension ORDER BY unit) AS key FROM {_unpivot_dimension_names_sql("areas")}),
mapped AS (SELECT * FROM keyed QUALIFY id = max(id) OVER (PARTITION BY dimension, source_id))
SELECT rut, full_name AS nombre_completo, name_role AS cargo,
       a.key AS area_id, a.unit AS nombre_area, s.key AS subarea_id, s.unit AS nombre_subarea,
       c.key AS empresa_id, c.unit AS nombre_empresa, e.status = 'activo' AS activo, picture_url AS url_picture
FROM employees e
JOIN areas ON areas.id = e.area_id
JOIN mapped a ON a.dimension = 'area' AND a.source_id = areas.id
JOIN mapped s ON s.dimension = 'subarea' AND s.source_id = second_level_id
JOIN mapped c ON c.dimension = 'empresa' AND c.source_id = first_level_id
WHERE rut IS NOT NULL AND name_role IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rut ORDER BY {active("e.status")} DESC, e.id DESC) = 1
"""

ASSIGN_DIRECTORY_KEYS_SQL = f"""
WITH {RECORDS_CTE},
fetched AS (
    SELECT {whole("record ->> 'id'")} AS id, record ->> 'name' AS name,
           {whole("record ->> 'second_level_id'")} AS second_level_id,
           record ->> 'second_level_name' AS second_level_name,
           {whole("record ->> 'first_level_id'")} AS first_level_id,
           record ->> 'first_level_name' AS first_level_name
    FROM records WHERE feed = 'areas'
),
offered AS (SELECT *, 1 AS run FROM {_unpivot_dimension_names_sql("areas")} UNION ALL SELECT *, 2 FROM {_unpivot_dimension_names_sql("fetched")})
SELECT dimension, unit AS name, row_number() OVER (PARTITION BY dimension ORDER BY min(run), unit) AS directory_key,
       min(run) AS added_in_run
FROM offered GROUP BY dimension, unit
"""
