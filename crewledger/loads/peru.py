"""Area, employee and payroll loads for Peru, where employees are keyed by document number instead of RUT."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
)

from crewledger.clock import DEFAULT_RUN_DATE, run_timestamp
from crewledger.functions.parsing import (
    as_flag,
    as_number,
    as_truncated,
    parse_as_type,
    as_whole,
)
from crewledger.functions.text import clean_text
from crewledger.loads.areas import load_areas
from crewledger.loads.employees import has_bank_account
from crewledger.loads.keyed_load import get_source_columns, load_records
from crewledger.loads.payroll import build_payslip_headers, explode_payslip_lines
from crewledger.operators.staff import nullify_unknown_areas, deduplicate_by_person
from crewledger.operators.validation import cast_and_validate, is_valid
from crewledger.schemas import (
    API_PAGES,
    AREAS,
    EARNING,
    PAYSLIP_HEADER_FIELDS,
    PAYSLIP_LINE_FIELDS,
    RAW_PAYSLIP_FIELDS,
)
from crewledger.session import MaterializedResult, run_in_parallel, materialize
from crewledger.sources.dead_letters import file_dead_letters
from crewledger.sources.pages import (
    PAGE_ORDER,
    get_complete_pages,
    read_feed_pages,
    parse_records,
    register_extracts,
    build_string_schema,
)
from crewledger.sources.warehouse import Source, Warehouse, open_transaction
from crewledger.table import Field, Table, fields

PAYROLL_PERU_FEED = "payroll_peru"

AREAS_PERU = replace(AREAS, name="areas_peru")

_CORE_FIELDS = [
    Field("document_number", required=True),
    Field("document_type"),
    *fields("bigint", "id", "person_id"),
    *fields("string", "full_name", "email", "province", "status"),
    Field("active_since", "date"),
    *fields("string", "account_number", "payment_currency", "education_status"),
    Field("private_role", "boolean"),
    Field("name_role"),
    Field("area_id", "bigint"),
    Field("base_wage", "int"),
    Field("id_boss", "bigint"),
    Field("dni_boss"),
]

EMPLOYEES_PERU = Table(
    "employees_peru",
    [
        *_CORE_FIELDS,
        *fields("string", "personal_email", "phone", "address", "district"),
        *fields(
            "string", "gender", "nationality", "civil_status", "university", "degree"
        ),
        *fields("string", "bank", "account_type", "payment_method"),
        *fields(
            "string",
            "health_company",
            "pension_regime",
            "pension_fund",
            "afc",
            "retirement_regime",
        ),
        *fields("string", "termination_reason", "cost_center", "contract_type"),
        Field("retired", "boolean"),
        *fields(
            "date",
            "birthday",
            "start_date",
            "end_date",
            "active_until",
            "progressive_vacations_start",
        ),
        Field("updated_at", "timestamp_ntz"),
    ],
    key=["document_number"],
)

# Maps each column nested under `current_job` to its path within that struct.
_JOB_PATHS = {
    **{
        name: name
        for name in (
            "area_id",
            "base_wage",
            "start_date",
            "end_date",
            "cost_center",
            "contract_type",
        )
    },
    "name_role": "role.name",
    "id_boss": "boss.id",
    "dni_boss": "boss.document_number",
}

_PAYSLIP_ID_COLUMNS = (
    "load_period",
    "liquidacion_id",
    "employee_id",
    "document_number",
)
_LINE_TOTAL_COLUMNS = ("line_count", "line_earnings")

SETTLEMENTS_PERU = Table(
    "settlements_peru",
    [
        Field("liquidacion_id", "bigint"),
        Field("employee_id", "bigint", required=True),
        Field("document_number"),
        *PAYSLIP_HEADER_FIELDS,
    ],
    filed_by="load_period",
)

SETTLEMENT_ITEMS_PERU = Table(
    "settlement_items_peru",
    [
        *fields("bigint", "liquidacion_id", "employee_id"),
        Field("document_number"),
        *PAYSLIP_LINE_FIELDS,
    ],
    filed_by="load_period",
)

_EMPLOYEE_SCHEMA = f"""
    {build_string_schema(name for name in get_source_columns(EMPLOYEES_PERU) if name not in _JOB_PATHS)},
    current_job struct<
        area_id: string, base_wage: string, start_date: string, end_date: string,
        cost_center: string, contract_type: string,
        role: struct<name: string>, boss: struct<id: string, document_number: string>>"""

_PAYSLIP_SCHEMA = Table(
    "payroll_peru",
    [
        *fields("string", "liquidacion_id", "employee_id", "document_number"),
        *RAW_PAYSLIP_FIELDS,
    ],
).ddl


def _flatten_employees(records: DataFrame) -> DataFrame:
    """Flatten employee records. Unparseable values become null, except `active_since`, which later fails validation."""
    flattened_df = records.selectExpr(
        *PAGE_ORDER,
        "load_period",
        *(
            name
            for name in get_source_columns(EMPLOYEES_PERU)
            if name not in _JOB_PATHS
        ),
        *(f"current_job.{path} as {name}" for name, path in _JOB_PATHS.items()),
    )
    lenient_casts = {
        field.name: parse_as_type(field.name, field.type)
        for field in EMPLOYEES_PERU.fields
        if field.type in ("bigint", "boolean", "date") and field.name != "active_since"
    }
    cleaned_columns = {
        "account_number": clean_text("account_number"),
        "base_wage": as_truncated("base_wage").try_cast("int"),
    }
    return flattened_df.withColumns(lenient_casts | cleaned_columns)


def load_peru_employees(
    store: Warehouse, pages: DataFrame, run_date: date
) -> MaterializedResult:
    """Upsert employees from parsed pages by document number, deduplicating per extract as each is a full snapshot."""
    records = materialize(
        _flatten_employees(parse_records(pages, _EMPLOYEE_SCHEMA))
    ).rows
    payable_df = records.filter(has_bank_account() & (col("document_number") != ""))
    dedup_key = ["batch_date", "extract_id", "load_period", "document_number"]
    employees = nullify_unknown_areas(
        deduplicate_by_person(payable_df, dedup_key, PAGE_ORDER),
        store.read_or_empty(AREAS_PERU),
    )
    merge_result = load_records(store, EMPLOYEES_PERU, employees, PAGE_ORDER, run_date)
    store.report("sync_employees_peru", **merge_result.measures)
    return merge_result


def sync_peru_staff(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert Peru's areas, then its employees by document number; return the employees with their area name."""
    with open_transaction(spark, source) as store:
        areas, pages = run_in_parallel(
            spark,
            lambda: load_areas(
                store, read_feed_pages(store, AREAS_PERU.name), run_date, AREAS_PERU
            ).rows,
            lambda: read_feed_pages(store, EMPLOYEES_PERU.name),
        )
        employees = load_peru_employees(store, pages, run_date).rows
    columns = [field.name for field in _CORE_FIELDS]
    columns.insert(columns.index("area_id") + 1, "area_name")
    return employees.join(
        areas.selectExpr("id as area_id", "name as area_name"), "area_id", "left"
    ).select(columns)


def _get_latest_complete_extracts(extracts: DataFrame) -> DataFrame:
    """Return each month's extracts from the latest batch date on which all were complete and at least one had records."""
    batches = extracts.groupBy("load_period", "batch_date").agg(
        (bool_and("complete") & bool_or("has_records")).alias("usable")
    )
    latest_batches = (
        batches.filter("usable")
        .groupBy("load_period")
        .agg(F.max("batch_date").alias("batch_date"))
    )
    return extracts.join(latest_batches, ["load_period", "batch_date"], "left_semi")


def _read_payslips(pages: DataFrame) -> DataFrame:
    """Read raw payslips from parsed pages, casting their ids and adding line totals."""
    earnings = aggregate(
        F.filter("lines_settlement", lambda line: line["type"] == EARNING),
        lit(0.0),
        lambda acc, line: acc + coalesce(as_number(line["amount"]), lit(0.0)),
    )
    return parse_records(pages, _PAYSLIP_SCHEMA).withColumns(
        {
            "liquidacion_id": as_whole("liquidacion_id"),
            "employee_id": as_whole("employee_id"),
            "line_count": coalesce(array_size("lines_settlement"), lit(0)),
            "line_earnings": coalesce(earnings, lit(0.0)),
        }
    )


def replace_peru_months(
    store: Warehouse, pages: DataFrame, run_date: date
) -> DataFrame:
    """Overwrite the header and line partitions of each month with payslips in `pages`; return the new headers."""
    payslips, metrics = materialize(
        _read_payslips(pages),
        months=collect_set(col("load_period").cast("string")),
        rejected=count_if(col("employee_id").isNull()),
    )
    headers = build_payslip_headers(
        payslips,
        ["seq", "pos", *_PAYSLIP_ID_COLUMNS, *_LINE_TOTAL_COLUMNS],
        col("raw"),
        as_number,
    )
    headers = headers.withColumns(
        {"cerrada": as_flag("cerrada"), "created_at": run_timestamp(run_date)}
    )
    validated_df = cast_and_validate(headers, SETTLEMENTS_PERU)
    valid_df = validated_df.filter(is_valid()).select(
        *SETTLEMENTS_PERU.columns, *_LINE_TOTAL_COLUMNS
    )
    lines = explode_payslip_lines(payslips, _PAYSLIP_ID_COLUMNS).withColumn(
        "create_at", run_timestamp(run_date)
    )
    writes = [
        partial(store.replace_parts, SETTLEMENTS_PERU, valid_df, metrics["months"]),
        partial(
            store.replace_parts,
            SETTLEMENT_ITEMS_PERU,
            SETTLEMENT_ITEMS_PERU.shape(lines),
            metrics["months"],
        ),
    ]
    if metrics["rejected"]:
        writes.append(
            partial(
                file_dead_letters,
                store,
                validated_df,
                SETTLEMENTS_PERU,
                run_date,
                "liquidacion_id",
            )
        )
    headers_result, lines_result, *_ = run_in_parallel(store.spark, *writes)
    store.report(
        "load_peru_payroll",
        months=len(metrics["months"]),
        headers=headers_result.measures["rows"],
        lines=lines_result.measures["rows"],
        rejected=metrics["rejected"],
    )
    return headers_result.rows


def load_peru_payroll(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Overwrite the headers and lines of each fully extracted month; return the new headers.

    A month whose extracts were all empty or incomplete keeps its existing rows.
    """
    with open_transaction(spark, source) as store:
        responses = (
            store.read(API_PAGES)
            .filter(col("feed") == PAYROLL_PERU_FEED)
            .dropna(subset=["load_period"])
        )
        registry = register_extracts(store, responses)
        pages = get_complete_pages(
            registry._replace(extracts=_get_latest_complete_extracts(registry.extracts))
        )
        headers = replace_peru_months(store, pages, run_date)
    return headers.select(
        *_PAYSLIP_ID_COLUMNS,
        "pay_period",
        "ingreso_bruto",
        "liquido_a_pagar",
        "cerrada",
        *_LINE_TOTAL_COLUMNS,
    )
