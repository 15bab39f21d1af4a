"""Extract fields that the payroll load never mapped from the raw JSON stored with each payslip header.

Each record is parsed once into a `VARIANT`, from which any number of paths can be read.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_size,
    col,
    get,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.functions.json_text import quote_numbers
from crewledger.functions.parsing import as_number, parse_as_type
from crewledger.loads.payroll import backfill_payroll
from crewledger.plans.extraction import (
    PAYROLL_CHILE_FEED,
    fetch_raw_tables,
    load_recorded_feeds,
)
from crewledger.schemas import SETTLEMENTS
from crewledger.sources.warehouse import Source, open_warehouse, read_table

LENGTH_TYPE = "length"


class JsonField(NamedTuple):
    """A JSON path, such as `$.payment.date` or `$.lines[0].code`, and the column type to cast its value to.

    The `length` type returns the size of an array. If `among` is set to the path of an array, `path` is
    relative to the element with the largest number at the `highest` path. Ties go to the first element.
    """

    path: str
    type: str = "string"
    among: str | None = None
    highest: str = "$"


# Fields keyed by output column name. A field can also be a plain mapping, as passed on the command line.
JsonFields = Mapping[str, JsonField | Mapping[str, str]]

PAYMENT_FIELDS = {
    "paid_on": JsonField("$.payment.date", "date"),
    "payment_method": JsonField("$.payment.method"),
    "employer_cost": JsonField("$.employer_cost", "double"),
    "allocations": JsonField("$.cost_allocation", LENGTH_TYPE),
    "main_cost_center": JsonField(
        "$.cost_center", among="$.cost_allocation", highest="$.percent"
    ),
}


def _extract_scalar_text(value: Column, path: str) -> Column:
    """Return the string, number or boolean at `path` as a string, or null for an object or array."""
    is_nested = schema_of_variant(try_variant_get(value, path, "variant")).rlike(
        "^(OBJECT|ARRAY)"
    )
    return when(~is_nested, try_variant_get(value, path, "string"))


def _get_max_element(record: Column, field: JsonField) -> Column:
    elements = try_variant_get(record, field.among, "array<variant>")
    numbers = transform(
        transform(
            elements, lambda element: _extract_scalar_text(element, field.highest)
        ),
        as_number,
    )
    return get(elements, (array_position(numbers, array_max(numbers)) - 1).cast("int"))


def _read_field(record: Column, field: JsonField) -> Column:
    root = _get_max_element(record, field) if field.among else record
    if field.type == LENGTH_TYPE:
        return array_size(try_variant_get(root, field.path, "array<variant>"))
    text = _extract_scalar_text(root, field.path)
    return text if field.type == "string" else parse_as_type(text, field.type)


def with_json_fields(
    df: DataFrame, fields: JsonFields, payload_col: str = "raw_payload"
) -> DataFrame:
    """Add a typed column for each field of the JSON in `payload_col`. Numbers and booleans may be quoted or unquoted.

    A missing key, unexpected structure or unparseable value yields null in that column only. A
    record with duplicate keys is parsed only if `spark.sql.variant.allowDuplicateKeys` is set.
    """
    fields = {
        name: JsonField(**field) if isinstance(field, Mapping) else field
        for name, field in fields.items()
    }
    parsed_df = df.withColumn("_record", try_parse_json(quote_numbers(payload_col)))
    columns = {
        name: _read_field(col("_record"), field) for name, field in fields.items()
    }
    return parsed_df.withColumns(columns).drop("_record")


def stored_payslip_fields(
    spark: SparkSession, source: Source, fields: JsonFields = PAYMENT_FIELDS
) -> DataFrame:
    """Return every stored payslip header with `fields` extracted from its raw payload. Nothing is fetched or written.

    `record_no` is the record's position in its month's extract. Inherited headers have no payload and get nulls.
    """
    headers = with_json_fields(read_table(spark, source, SETTLEMENTS), fields)
    return headers.select(
        *dict.fromkeys(
            ["load_period", "record_no", "liquidacion_id", "employee_id", *fields]
        )
    )


def recover_payslip_fields(
    spark: SparkSession,
    source: Source,
    fields: JsonFields = PAYMENT_FIELDS,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return `stored_payslip_fields` for all payroll history, first backfilling from `source_pages` if none is loaded."""
    store = open_warehouse(spark, source)
    if not store.parts(SETTLEMENTS):
        with store.update() as txn:
            fetch_raw_tables(
                txn, load_recorded_feeds(txn, [PAYROLL_CHILE_FEED]), run_date
            )
            backfill_payroll(spark, txn, run_date)
    return stored_payslip_fields(spark, store, fields)
