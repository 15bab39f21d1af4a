"""Load the employee snapshot, which has one nested record per employment, active or inactive."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.functions.parsing import as_truncated
from crewledger.functions.text import clean_text, first_non_empty, first_word
from crewledger.loads.keyed_load import get_source_columns, load_records
from crewledger.operators.keyed import lookup
from crewledger.operators.staff import nullify_unknown_areas, deduplicate_by_person
from crewledger.operators.validation import (
    explode_rule_violations,
    cast_and_validate,
    is_valid,
    filter_valid_records,
)
from crewledger.schemas import AREAS, AUDIT_COLUMNS, EMPLOYEE_FEED, EMPLOYEES
from crewledger.session import run_in_parallel, materialize
from crewledger.sources.dead_letters import file_dead_letters
from crewledger.sources.warehouse import Source, Warehouse, read_table, open_transaction
from crewledger.table import Field

VALID_EMPLOYEE_RECORDS = replace(
    EMPLOYEES,
    name="valid_employee_records",
    fields=[
        Field("seq", "bigint"),
        *(field for field in EMPLOYEES.fields if field.name not in AUDIT_COLUMNS),
    ],
    key=["seq"],
)

# Source paths for the columns that do not map to a top-level field of the same name.
_SOURCE_FIELD_PATHS = {
    "last_name": "surname",
    "start_date": "current_job.start_date",
    "end_date": "current_job.end_date",
    "name_role": "current_job.role.name",
    "area_id": "current_job.area_id",
    "rut_boss": "current_job.boss.rut",
    "base_wage": "current_job.base_wage",
    "contract_type": "current_job.contract_type",
    "contract_finishing_date_1": "current_job.contract_finishing_date_1",
    "contract_finishing_date_2": "current_job.contract_finishing_date_2",
    "cost_center": "current_job.cost_center",
    "ctrlit_recinto": "current_job.custom_attributes.ctrlit_recinto",
}


def flatten_employees(feed: DataFrame) -> DataFrame:
    """Flatten each record into `seq` and the source columns of `employees`, without validating it."""
    flattened_df = feed.selectExpr(
        "seq",
        *(
            f"{_SOURCE_FIELD_PATHS.get(name, name)} as {name}"
            for name in get_source_columns(EMPLOYEES)
        ),
    )
    return flattened_df.withColumns(
        {
            "first_name": first_word("first_name"),
            "account_number": clean_text("account_number"),
            "base_wage": as_truncated("base_wage"),
        }
    )


def has_bank_account() -> Column:
    """Return whether a flattened record has a bank account. Only employees who can be paid are loaded."""
    return col("account_number").isNotNull()


def deduplicate_employees(records: DataFrame) -> DataFrame:
    """Deduplicate flattened records that have a bank account by rut, falling back to the account number."""
    person_key = first_non_empty("rut", "account_number").alias("person")
    return deduplicate_by_person(
        records.filter(has_bank_account()), [person_key], ["seq"]
    )


def load_employees(store: Warehouse, feed: DataFrame, run_date: date) -> DataFrame:
    """Upsert one snapshot into `employees`."""
    records = flatten_employees(feed)
    updates_df = nullify_unknown_areas(
        deduplicate_employees(records), store.read(AREAS)
    )
    null_area_count = count_if(col("area_id").isNull())
    (merged_df, counts), no_account_count = run_in_parallel(
        store.spark,
        lambda: load_records(
            store, EMPLOYEES, updates_df, ["seq"], run_date, area_nulled=null_area_count
        ),
        records.filter(~has_bank_account()).count,
    )
    store.report("sync_employees", no_account=no_account_count, **counts)
    return merged_df


def sync_employees(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert today's snapshot into `employees`; return the table with each row's `action`."""
    with open_transaction(spark, source) as store:
        return load_employees(store, store.read(EMPLOYEE_FEED), run_date)


def employee_load_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the `employees` load and return the outcome of each snapshot record. Nothing is written.

    The `outcome` is `no_account`, `duplicate_person`, `rejected`, `overwritten` or `loaded`.
    """
    records = flatten_employees(read_table(spark, source, EMPLOYEE_FEED))
    validated_df = materialize(
        cast_and_validate(deduplicate_employees(records), EMPLOYEES).select(
            "seq", "id", "error"
        )
    ).rows
    latest_seq_df = (
        validated_df.filter(is_valid()).groupBy("id").agg(F.max("seq").alias("winner"))
    )
    load_status = (
        when(~is_valid(), "rejected")
        .when(col("seq") < col("winner"), "overwritten")
        .otherwise("loaded")
    )
    load_status_df = lookup(validated_df, latest_seq_df, "id").select(
        "seq", load_status.alias("verdict"), "error"
    )
    outcome = coalesce(
        "verdict", when(has_bank_account(), "duplicate_person").otherwise("no_account")
    )
    return records.join(load_status_df, "seq", "left").select(
        "seq", "id", "rut", outcome.alias("outcome"), "error"
    )


def quarantine_invalid_employees(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Split the full snapshot into valid, typed records and dead letters; return all rule violations."""
    with open_transaction(spark, source) as store:
        records = flatten_employees(store.read(EMPLOYEE_FEED))
        validated_df, counts = materialize(
            cast_and_validate(records, EMPLOYEES), invalid=count_if(~is_valid())
        )
        run_in_parallel(
            spark,
            lambda: store.replace(
                VALID_EMPLOYEE_RECORDS, filter_valid_records(validated_df)
            ),
            lambda: file_dead_letters(store, validated_df, EMPLOYEES, run_date),
        )
        store.report(
            "quarantine_invalid_employees",
            valid=counts["rows"] - counts["invalid"],
            invalid=counts["invalid"],
        )
    return explode_rule_violations(validated_df).select(
        "seq", "column_name", "id", "rule"
    )
