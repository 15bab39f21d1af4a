"""DuckDB SQL reference implementation of the keyed loads from saved pages and their dead-letter replay."""

from crewledger.functions.values_sql import (
    NOW,
    all_fields_valid_sql,
    cast_fields_sql,
    day,
    flag,
    extract_json_fields_sql,
    number,
    trim_sql,
    whole,
)
from crewledger.schemas import AREAS, AUDIT_COLUMNS, INCIDENTS, VACATIONS
from crewledger.sources.dead_letters_sql import LATEST_DEAD_LETTERS_CTE
from crewledger.sources.pages_sql import RECORDS_CTE
from crewledger.table import Field, Table


def fed(table: Table) -> list[Field]:
    """Return the fields supplied by the source, excluding audit columns."""
    return [field for field in table.fields if field.name not in AUDIT_COLUMNS]


def build_upsert_sql(table: Table, order_by: str) -> str:
    """Build the final CTE and SELECT that upsert the untyped records in `offered` into a table keyed by id."""
    return f"""
batch AS (
    SELECT * EXCLUDE (arrival)
    FROM (SELECT {cast_fields_sql(fed(table))}, {order_by} AS arrival FROM offered WHERE {all_fields_valid_sql(fed(table))})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival DESC) = 1
)
SELECT *, 'kept' AS action FROM {table.name} ANTI JOIN batch USING (id)
UNION ALL BY NAME
SELECT b.*, if(s.id IS NULL, {NOW}, s.created_at) AS created_at, {NOW} AS updated_at,
       if(s.id IS NULL, 'inserted', 'updated') AS action
FROM batch b LEFT JOIN {table.name} s ON s.id = b.id
"""


SYNC_AREAS_SQL = f"""
WITH {RECORDS_CTE},
offered AS (SELECT page_order, {extract_json_fields_sql("record", fed(AREAS))} FROM records WHERE feed = 'areas'),
{build_upsert_sql(AREAS, "page_order")}"""

_CLEAN_VACATION_EXPR = f"""* REPLACE (
    coalesce(round({number("working_days")})::VARCHAR, working_days) AS working_days,
    nullif(nullif({trim_sql("start_date")}, ''), '0000-00-00') AS start_date,
    nullif(nullif({trim_sql("end_date")}, ''), '0000-00-00') AS end_date
)"""

SYNC_VACATIONS_SQL = f"""
WITH {RECORDS_CTE},
texts AS (SELECT page_order, batch_date, {extract_json_fields_sql("record", fed(VACATIONS))} FROM records WHERE feed = 'vacations'),
offered AS (SELECT {_CLEAN_VACATION_EXPR} FROM texts WHERE coalesce(batch_date - {day("end_date")} < 91, true)),
{build_upsert_sql(VACATIONS, "page_order")}"""

_PROCESS_FIELD_SPECS = {
    "id_proceso": ("id", whole),
    "name_role": ("name", lambda text: f"if(length({text}) <= 255, {text}, NULL)"),
    "area_id": ("area.id", whole),
    "company_id": ("company.id", whole),
    "workday": ("workday", lambda text: f"if(length({text}) <= 255, {text}, NULL)"),
    "hours_by_week": (
        "hours_by_week",
        lambda text: f"try_cast({number(text)}::VARCHAR AS DECIMAL(5, 2))",
    ),
    "article_22": ("article_22", flag),
    "status": ("status", lambda text: f"if(length({text}) <= 255, {text}, NULL)"),
    "start_date": ("start_date", day),
    "end_date": ("end_date", day),
    "created_at": ("created_at", lambda text: f"try_cast({text} AS TIMESTAMPTZ)"),
    "supervisor_id": ("supervisor.id", whole),
    "recruiter_id": ("recruiter.id", whole),
}
_PROCESS_TEXT_EXPRS = {
    name: f"(record ->> '$.{path}')" for name, (path, _) in _PROCESS_FIELD_SPECS.items()
}

SYNC_RECRUITMENT_SQL = f"""
WITH {RECORDS_CTE},
processes AS (
    SELECT record, page_order,
           {", ".join(f"{parse(_PROCESS_TEXT_EXPRS[name])} AS {name}" for name, (_, parse) in _PROCESS_FIELD_SPECS.items())}
    FROM records WHERE feed = 'recruitment'
)
SELECT * EXCLUDE (record, page_order) FROM processes
WHERE id_proceso IS NOT NULL
  AND {" AND ".join(f"({text} IS NULL OR {name} IS NOT NULL)" for name, text in _PROCESS_TEXT_EXPRS.items())}
QUALIFY row_number() OVER (PARTITION BY id_proceso ORDER BY page_order DESC) = 1
"""


def _parse_payloads_sql(table: Table) -> str:
    return f"(SELECT *, {extract_json_fields_sql('record', fed(table))} FROM letters WHERE entidad = '{table.entity}')"


REPLAY_DEAD_LETTERS_SQL = f"""
WITH {LATEST_DEAD_LETTERS_CTE},
letters AS (SELECT seq, entidad, CASE WHEN json_valid(payload) THEN payload END::JSON AS record FROM newest),
judged AS (
    SELECT seq, entidad, record, id, false AS stray, {all_fields_valid_sql(fed(AREAS))} AS fits FROM {_parse_payloads_sql(AREAS)}
    UNION ALL
    SELECT seq, entidad, record, id, false, {all_fields_valid_sql(fed(VACATIONS))}
    FROM (SELECT {_CLEAN_VACATION_EXPR} FROM {_parse_payloads_sql(VACATIONS)})
    UNION ALL
    SELECT seq, entidad, record, id,
           id IS NULL OR coalesce({whole("employee_id")} NOT IN (SELECT e.id FROM employees e), true),
           {all_fields_valid_sql([field for field in fed(INCIDENTS) if field.type != "date"])}
    FROM {_parse_payloads_sql(INCIDENTS)}
)
SELECT seq, entidad,
       CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'failed' WHEN stray THEN 'skipped'
            WHEN fits THEN 'recovered' ELSE 'failed' END AS outcome,
       CASE WHEN outcome = 'recovered' THEN {whole("id")} END AS record_id
FROM judged
"""
