"""DuckDB SQL reference implementations of the data quality checks on employee records."""

from crewledger.functions.values_sql import (
    active,
    clean_text_sql,
    day,
    rut_key,
    collapse_whitespace_sql,
)
from crewledger.loads.employees_sql import FLATTENED_FEED_CTE
from crewledger.reports.data_quality import FOREIGN_KEYS, TRACKED_FIELDS

REFERENTIAL_INTEGRITY_AUDIT_SQL = "UNION ALL".join(f"""
SELECT '{table.name}.{column}' AS link, count(*) AS total_rows, count(*) - count(value) AS null_rows,
       count(value) FILTER (NOT found) AS orphan_rows, count(DISTINCT value) FILTER (NOT found) AS orphan_values
FROM (
    SELECT r.{column} AS value, EXISTS (SELECT 1 FROM {parent_table.name} t WHERE t.{parent_column} = r.{column}) AS found
    FROM {table.name} r
)
""" for table, column, parent_table, parent_column in FOREIGN_KEYS)

_FIELD_CHANGE_EXPRS = ", ".join(
    f"{{'field': '{name}', 'old_value': e.{name}::VARCHAR, 'new_value': f.{name}::VARCHAR}}"
    for name in TRACKED_FIELDS
)

EMPLOYEE_CHANGE_LOG_SQL = f"""
WITH {FLATTENED_FEED_CTE},
fed AS (
    SELECT * REPLACE ({day("active_until")} AS active_until) FROM flat QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT * FROM (
    SELECT e.id AS employee_id, unnest([{_FIELD_CHANGE_EXPRS}], recursive := true)
    FROM employees e JOIN fed f ON f.id::BIGINT = e.id
)
WHERE old_value IS DISTINCT FROM new_value
"""

# DuckDB's levenshtein() counts bytes, so each pair of names is first re-encoded with one byte per character.
LIKELY_DUPLICATE_PERSONS_SQL = f"""
WITH people AS (
    SELECT id, person_id, birthday, {rut_key("rut")} AS rut_key,
           regexp_extract_all(lower({collapse_whitespace_sql("full_name")}), '.') AS letters
    FROM employees
)
SELECT a.id AS id_a, b.id AS id_b, birthday, levenshtein(
    array_to_string(list_transform(a.letters, lambda c: chr(list_position(a.letters || b.letters, c) % 127 + 1)), ''),
    array_to_string(list_transform(b.letters, lambda c: chr(list_position(a.letters || b.letters, c) % 127 + 1)), '')
)::INT AS distance, coalesce(a.rut_key = b.rut_key, false) AS same_rut
FROM people a JOIN people b USING (birthday)
WHERE a.id < b.id AND a.person_id <> b.person_id AND distance <= 2
"""

PERSON_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE claims AS (
    SELECT id, unnest([
        'person ' || person_id, 'rut ' || {rut_key("rut")},
        CASE WHEN trim({clean_text_sql("account_number")}, '0') <> '' THEN 'account ' || {clean_text_sql("account_number")} END
    ]) AS claim
    FROM employees
),
linked AS (SELECT DISTINCT a.id AS here, b.id AS there FROM claims a JOIN claims b USING (claim)),
reach AS (
    SELECT id, id AS other FROM employees
    UNION SELECT id, there FROM reach JOIN linked ON here = other
),
members AS (
    SELECT * FROM employees JOIN (SELECT id, min(other) AS cluster_id FROM reach GROUP BY id) USING (id)
)
SELECT id AS employee_id, cluster_id, count(*) OVER cluster AS cluster_size,
       count(DISTINCT {rut_key("rut")}) OVER cluster AS distinct_ruts,
       first(id) OVER (PARTITION BY cluster_id ORDER BY {active()} DESC, id DESC) AS current_id
FROM members WINDOW cluster AS (PARTITION BY cluster_id)
"""
