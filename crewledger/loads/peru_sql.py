"""DuckDB SQL equivalents of the Peru loads."""

from crewledger.functions.values_sql import (
    all_fields_valid_sql,
    clean_text_sql,
    day,
    flag,
    extract_json_fields_sql,
    number,
    payslip_month_sql,
    whole,
)
from crewledger.loads.keyed_load_sql import fed
from crewledger.schemas import AREAS
from crewledger.sources.pages_sql import RECORDS_CTE


def _at(json_path: str) -> str:
    return f"(record ->> '$.{json_path}')"


SYNC_PERU_STAFF_SQL = f"""
WITH {RECORDS_CTE},
units AS (
    SELECT {whole("id")} AS area_id, name AS area_name
    FROM (SELECT page_order, {extract_json_fields_sql("record", fed(AREAS))} FROM records WHERE feed = 'areas_peru')
    WHERE {all_fields_valid_sql(fed(AREAS))}
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY page_order DESC) = 1
),
resolved AS (
    SELECT record, page_order, {_at("document_number")} AS document_number,
           coalesce({_at("status")} = 'activo', false) AS is_active
    FROM records
    WHERE feed = 'employees_peru' AND document_number <> '' AND {clean_text_sql(_at("account_number"))} IS NOT NULL
    WINDOW person AS (PARTITION BY x, document_number)
    QUALIFY is_active OR (NOT bool_or(is_active) OVER person AND page_order = min(page_order) OVER person)
)
SELECT document_number, {_at("document_type")} AS document_type, {whole(_at("id"))} AS id,
       {whole(_at("person_id"))} AS person_id, {_at("full_name")} AS full_name, {_at("email")} AS email,
       {_at("province")} AS province, if(is_active, 'activo', 'inactivo') AS status,
       {day(_at("active_since"))} AS active_since, {clean_text_sql(_at("account_number"))} AS account_number,
       {_at("payment_currency")} AS payment_currency, {_at("education_status")} AS education_status,
       {flag(_at("private_role"))} AS private_role, {_at("current_job.role.name")} AS name_role, area_id, area_name,
       try_cast(trunc({number(_at("current_job.base_wage"))}) AS INT) AS base_wage,
       {whole(_at("current_job.boss.id"))} AS id_boss, {_at("current_job.boss.document_number")} AS dni_boss
FROM resolved LEFT JOIN units ON area_id = {whole(_at("current_job.area_id"))}
WHERE {_at("active_since")} IS NULL OR active_since IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_number ORDER BY page_order DESC) = 1
"""

LOAD_PERU_PAYROLL_SQL = f"""
WITH {RECORDS_CTE},
chosen AS (
    SELECT * FROM records r
    WHERE feed = 'payroll_peru' AND load_period IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM (SELECT x FROM responses EXCEPT SELECT x FROM complete) broken
        WHERE broken.x.feed = r.feed AND broken.x.load_period = r.load_period AND broken.x.batch_date = r.batch_date
    )
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY load_period)
)
SELECT load_period, {whole(_at("liquidacion_id"))} AS liquidacion_id, {whole(_at("employee_id"))} AS employee_id,
       {_at("document_number")} AS document_number, {payslip_month_sql(_at("year"), _at("month"))} AS pay_period,
       {number(_at("income_gross"))} AS ingreso_bruto, {number(_at("liquid_reach"))} AS liquido_a_pagar,
       {flag(_at("closed"))} AS cerrada,
       coalesce(json_array_length(record, '$.lines_settlement'), 0)::INT AS line_count,
       coalesce(list_sum(list_transform(
           json_extract(record, '$.lines_settlement[*]'),
           lambda l: CASE WHEN (l ->> 'type') = 'haber' THEN {number("l ->> 'amount'")} END
       )), 0) AS line_earnings
FROM chosen WHERE employee_id IS NOT NULL
"""
