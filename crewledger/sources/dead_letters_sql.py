"""DuckDB SQL equivalent of the latest dead letters query."""

LATEST_DEAD_LETTERS_CTE = """newest AS (
    SELECT * FROM dead_letters QUALIFY logged_at::DATE = max(logged_at::DATE) OVER (PARTITION BY entidad)
)"""

LATEST_DEAD_LETTERS_SQL = f"""
WITH {LATEST_DEAD_LETTERS_CTE}
SELECT seq, entidad, (row_number() OVER (PARTITION BY entidad ORDER BY seq))::INT AS position,
       count(*) OVER (PARTITION BY entidad) AS batch_size, logged_at, clave, error, payload
FROM newest QUALIFY position <= 100
"""
