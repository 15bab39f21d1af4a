"""Schemas for the raw feeds and warehouse tables shared by multiple jobs.

Downstream consumers depend on these column names, types and string length limits. Tables written
by a single job are declared alongside that job.
"""

from __future__ import annotations

from dataclasses import replace

from crewledger.table import (
    DEFAULT_ROWS_PER_RANGE,
    Field,
    Table,
    fields,
    name_date_partition_expr,
)

AUDIT_COLUMNS = ("created_at", "updated_at")
_AUDIT_FIELDS = fields("timestamp_ntz", *AUDIT_COLUMNS)

# Payslip header measures, mapping each target column to its source field in the feed.
PAYSLIP_MEASURES = {
    "dias_trabajados": "worked_days",
    "dias_no_trabajados": "noworked_days",
    "ingreso_bruto": "income_gross",
    "ingreso_neto": "income_net",
    "ingreso_afp": "income_afp",
    "ingreso_ips": "income_ips",
    "total_ingresos_imponibles": "total_income_taxable",
    "total_ingresos_no_imponibles": "total_income_notaxable",
    "total_descuentos_legales": "total_legal_discounts",
    "total_otros_descuentos": "total_other_discounts",
    "liquido_a_pagar": "liquid_reach",
    "base_imponible": "taxable_base",
}

# Payslip line types: earning, deduction and employer contribution.
EARNING = "haber"
DEDUCTION = "descuento"
CONTRIBUTION = "aporte"

AREAS = Table(
    "areas",
    [
        Field("id", "bigint", required=True),
        Field("name", limit=255),
        Field("address"),
        Field("first_level_id", "bigint"),
        Field("first_level_name", limit=255),
        Field("second_level_id", "bigint"),
        Field("second_level_name", limit=255),
        Field("cost_center", limit=100),
        Field("status", limit=50),
        Field("city", limit=100),
        *_AUDIT_FIELDS,
    ],
    key=["id"],
)

EMPLOYEES = Table(
    "employees",
    [
        Field("id", "bigint", required=True),
        Field("person_id", "bigint", required=True),
        Field("full_name", limit=255, required=True),
        *fields("string", "first_name", "last_name", limit=100),
        Field("rut", limit=50),
        Field("active_since", "date"),
        Field("status", limit=50),
        *fields("date", "start_date", "end_date"),
        Field("name_role", limit=255),
        Field("area_id", "bigint"),
        *fields("string", "email", "personal_email", limit=255),
        Field("rut_boss", limit=50),
        Field("address"),
        *fields("string", "district", "region", limit=100),
        *fields("string", "phone", "gender", limit=50),
        Field("birthday", "date"),
        *fields("string", "university", "degree", limit=255),
        Field("bank", limit=100),
        *fields("string", "account_type", "account_number", "payment_method", limit=50),
        Field("base_wage", "int"),
        Field("nationality", limit=100),
        Field("civil_status", limit=50),
        *fields(
            "string", "health_company", "pension_regime", "pension_fund", limit=255
        ),
        Field("active_until", "date"),
        Field("afc", limit=50),
        Field("retired", "boolean"),
        *fields("string", "retirement_regime", "termination_reason", limit=255),
        Field("contract_type", limit=50),
        *fields("date", "contract_finishing_date_1", "contract_finishing_date_2"),
        *fields("string", "cost_center", "ctrlit_recinto", limit=255),
        Field("picture_url"),
        *fields("timestamp_ntz", "updated_at", "created_at"),
    ],
    key=["id"],
)

INCIDENTS = Table(
    "incidents",
    [
        Field("id", "bigint", required=True),
        Field("employee_id", "bigint"),
        Field("days_count", "int"),
        Field("day_percent", limit=5),
        Field("type_permission", limit=100),
        *fields("date", "start_date", "end_date"),
        Field("status", limit=50),
        Field("created_at", "timestamp_ntz"),
    ],
    key=["id"],
    alias="consolidado_incidencias",
    range_rows=DEFAULT_ROWS_PER_RANGE,
)

VACATIONS = Table(
    "vacations",
    [
        Field("id", "bigint", required=True),
        Field("employee_id", "bigint"),
        Field("working_days", "int"),
        *fields("string", "workday_stage", "type", "status", limit=50),
        *fields("date", "start_date", "end_date"),
        *_AUDIT_FIELDS,
    ],
    key=["id"],
    range_rows=DEFAULT_ROWS_PER_RANGE,
)

JOB_HISTORY = Table(
    "job_history",
    [
        Field("job_id", "bigint", required=True),
        Field("person_id", "bigint", required=True),
        Field("rut", limit=20),
        *fields("date", "start_date", "end_date"),
        Field("base_wage", "double"),
        Field("name_role", limit=255),
        Field("boss_id", "bigint"),
        Field("boss_rut", limit=20),
        *_AUDIT_FIELDS,
    ],
    key=["job_id"],
)

CONTRACT_ALERTS = Table(
    "contract_alerts",
    [
        Field("employee_id", "bigint", required=True),
        Field("rut", limit=50),
        *fields("string", "employee_name", "employee_role", limit=255),
        Field("employee_start_date", "date"),
        Field("email", limit=255),
        Field("employee_contract_type", limit=50),
        *fields(
            "string",
            "boss_name",
            "boss_email",
            "boss_of_boss_name",
            "boss_of_boss_email",
            limit=255,
        ),
        Field("alert_date", "date"),
        Field("alert_type", limit=50),
        Field("alert_reason"),
        *fields("int", "expiration", "days_since_start"),
        *fields("boolean", "first_alert_sent", "second_alert_sent"),
        *_AUDIT_FIELDS,
    ],
    key=["employee_id"],
)

# Vacation balance in working days, as of the start of `balance_date`.
VACATION_BALANCES = Table(
    "vacation_balances",
    [
        Field("id", "bigint", required=True),
        Field("employee_id", "bigint"),
        Field("balance_date", "date"),
        Field("days", "double"),
    ],
    key=["id"],
)

# Value of the UF, Chile's indexed unit of account, in the payroll currency.
UF_VALUES = Table(
    "uf_values",
    [
        Field("id", "bigint", required=True),
        Field("valid_from", "date"),
        Field("uf_value", "double"),
    ],
    key=["id"],
)

PAYSLIP_HEADER_FIELDS = [
    Field("periodo"),
    *fields("int", "anio", "mes"),
    Field("pay_period", "date"),
    *fields("double", *PAYSLIP_MEASURES),
    Field("cerrada", "boolean"),
    Field("created_at", "timestamp_ntz"),
    Field("load_period", "date"),
    Field("raw_payload"),
]

PAYSLIP_LINE_FIELDS = [
    *fields("string", "item_type", "income_type", "subtype", limit=100),
    Field("name", limit=255),
    *fields("double", "amount", "taxable", "imponible", "anticipo"),
    *fields("string", "credit_type", "institution", limit=100),
    Field("description"),
    *fields("string", "code", "item_code", limit=100),
    Field("create_at", "timestamp_ntz"),
    Field("load_period", "date"),
]

# Payroll is partitioned by `load_period`, the month requested from the source. Rows stored without
# one go to separate `inherited-` partitions, based on the month of a fallback date column.
SETTLEMENTS = Table(
    "settlements",
    [
        Field("id", "bigint", required=True),
        Field("liquidacion_id", "bigint"),
        Field("employee_id", "bigint", required=True),
        Field("rut", limit=20),
        *PAYSLIP_HEADER_FIELDS,
        Field("record_no", "bigint"),
    ],
    key=["id"],
    filed_by="coalesce(string(load_period), concat('inherited-', trunc(pay_period, 'month')))",
)

SETTLEMENT_ITEMS = Table(
    "settlement_items",
    [
        Field("id", "bigint", required=True),
        *fields("bigint", "liquidacion_id", "employee_id"),
        Field("rut", limit=20),
        *PAYSLIP_LINE_FIELDS,
    ],
    key=["id"],
    filed_by="coalesce(string(load_period), concat('inherited-', trunc(create_at, 'month')))",
)

# `seq` defines the replay order. Dead letters written by this package also store the record's
# position in its source feed (`record_seq`, `pos`).
DEAD_LETTERS = Table(
    "dead_letters",
    [
        Field("seq", "bigint", required=True),
        Field("record_seq", "bigint"),
        Field("pos", "int"),
        Field("logged_at", "timestamp_ntz", required=True),
        *fields("string", "entidad", "clave", "error", "payload"),
    ],
    filed_by=name_date_partition_expr("entidad", "logged_at"),
)

_JOB_STRUCT = """struct<
    id: bigint, area_id: bigint, start_date: string, end_date: string, base_wage: string,
    cost_center: string, contract_type: string,
    contract_finishing_date_1: string, contract_finishing_date_2: string,
    role: struct<name: string>, boss: struct<id: bigint, rut: string>,
    custom_attributes: struct<ctrlit_recinto: string>>"""

EMPLOYEE_FEED = Table(
    "employee_feed",
    [
        *fields("bigint", "seq", "id", "person_id"),
        *fields(
            "string",
            "full_name",
            "first_name",
            "surname",
            "rut",
            "active_since",
            "status",
        ),
        *fields(
            "string",
            "email",
            "personal_email",
            "address",
            "district",
            "region",
            "phone",
        ),
        *fields("string", "gender", "birthday", "university", "degree"),
        *fields("string", "bank", "account_type", "account_number", "payment_method"),
        *fields(
            "string",
            "nationality",
            "civil_status",
            "health_company",
            "pension_regime",
            "pension_fund",
        ),
        *fields(
            "string",
            "active_until",
            "afc",
            "retired",
            "retirement_regime",
            "termination_reason",
        ),
        Field("picture_url"),
        Field("current_job", _JOB_STRUCT),
        Field("jobs", f"array<{_JOB_STRUCT}>"),
    ],
)

INCIDENT_FEED = Table(
    "incident_feed",
    [
        Field("seq", "bigint"),
        Field("batch_date", "date"),
        Field("feed"),
        *fields("bigint", "id", "employee_id"),
        *fields(
            "string", "start_date", "end_date", "days_count", "day_percent", "status"
        ),
        *fields("string", "created_at", "requested_at", "approved_at"),
        *fields(
            "string",
            "type_permission",
            "permission_type_code",
            "licence_type",
            "absence_type_code",
        ),
    ],
)

RAW_PAYSLIP_FIELDS = [
    *fields("string", "year", "month", "closed", *PAYSLIP_MEASURES.values()),
    Field(
        "lines_settlement",
        """array<struct<
            type: string, income_type: string, subtype: string, name: string,
            amount: string, taxable: string, imponible: string, anticipo: string,
            credit_type: string, institution: string, description: string,
            code: string, item_code: string>>""",
    ),
]

# `raw_payload` holds the original record, including keys not in the schema, if the fetch retained it.
PAYROLL_FEED = Table(
    "payroll_feed",
    [
        Field("seq", "bigint"),
        *fields("date", "batch_date", "load_period"),
        Field("fetch_error"),
        *fields("bigint", "liquidacion_id", "employee_id"),
        Field("rut"),
        *RAW_PAYSLIP_FIELDS,
        Field("raw_payload"),
    ],
)

EXTRACT_FIELDS = [
    Field("extract_id", "bigint"),
    Field("feed"),
    *fields("date", "batch_date", "load_period"),
]

API_PAGES = Table(
    "api_pages",
    [
        Field("response_id", "bigint"),
        *EXTRACT_FIELDS,
        Field("page", "int"),
        Field("url"),
        Field("http_status", "int"),
        Field("fetched_at", "timestamp_ntz"),
        Field("body"),
    ],
)

# Saved API responses from which the raw employee, incident and payroll tables are built.
SOURCE_PAGES = replace(API_PAGES, name="source_pages")
