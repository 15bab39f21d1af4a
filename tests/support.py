"""Test data builders and result comparison helpers. All people and IDs in this file are fictional."""

import functools
import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timezone
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger import schemas
from crewledger.table import Table

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, Table) and table is not schemas.JOB_HISTORY
}

TODAY = date(2024, 3, 1)
NOW = datetime(2024, 3, 1, 2)
LONG_AGO = datetime(2020, 1, 1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def set_codegen(spark, enabled):
    """Enable or disable Spark code generation. On small inputs, compilation takes half of the runtime."""
    spark.conf.set("spark.sql.codegen.wholeStage", enabled)
    spark.conf.set(
        "spark.sql.codegen.factoryMode", "FALLBACK" if enabled else "NO_CODEGEN"
    )


def jan(day):
    return date(2024, 1, day)


@functools.cache
def _parse_schema(ddl):
    return StructType.fromDDL(ddl)


def make_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(_parse_schema(table.ddl)))


@functools.cache
def _empty_df(spark, name):
    return TABLES[name].empty(spark)


def make_df(spark, table, rows):
    if not rows:
        return _empty_df(spark, table.name)
    return spark.createDataFrame(
        make_arrow_table(table, rows), _parse_schema(table.ddl)
    )


def values(df, *columns):
    """Collect `columns` (default: all) as a sorted list of tuples, or of scalars if exactly one is given."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


@contextmanager
def work_done(spark):
    """Yield a Counter, populated on exit with the block's stage row counts: `read`, `shuffled` and `wrote`."""
    context, metrics = spark._jsc.sc(), Counter()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        newest_first = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while newest_first.hasNext():
            yield newest_first.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages()
    ):
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            wrote=stage.outputRecords(),
        )


@contextmanager
def plans_run(spark):
    """Yield a list, populated on exit with the physical plan strings of the block's queries and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        newest_first = status_store.executionsList().reverseIterator()
        while newest_first.hasNext():
            yield newest_first.next()

    last_execution_id = next(
        (execution.executionId() for execution in iter_executions()), -1
    )
    yield plans
    for execution in takewhile(
        lambda execution: execution.executionId() > last_execution_id, iter_executions()
    ):
        plans.append(execution.physicalPlanDescription())


def make_rows(columns, *rows):
    """Build row dicts from space-separated column names and value tuples, with sequential IDs starting at 1."""
    return [
        {"id": row_id, **dict(zip(columns.split(), row, strict=True))}
        for row_id, row in enumerate(rows, 1)
    ]


def employee(number, **changes):
    row = {
        "id": number,
        "person_id": number,
        "full_name": f"Person {number}",
        "rut": f"{number}-0",
    }
    return {**row, "status": "activo", **changes}


def make_snapshot_record(seq, number, **changes):
    return {"seq": seq, **employee(number, account_number=f"A{number}"), **changes}


def incident(number, employee_id, start, end, **changes):
    return {
        "id": number,
        "employee_id": employee_id,
        "start_date": start,
        "end_date": end,
        **changes,
    }


def make_incident_record(seq, number, employee_id, start, end, **changes):
    record = incident(number, employee_id, start and str(start), end and str(end))
    return {"seq": seq, "batch_date": TODAY, "feed": "licences", **record, **changes}


def make_payslip(seq, month=FEBRUARY, amounts=("10",), **changes):
    lines = [{"type": "haber", "amount": amount} for amount in amounts]
    row = {
        "seq": seq,
        "batch_date": TODAY,
        "load_period": month,
        "liquidacion_id": seq,
        "employee_id": seq,
    }
    return {
        **row,
        "year": str(month.year),
        "month": str(month.month),
        "lines_settlement": lines,
        **changes,
    }


def body(records, more=False):
    return json.dumps(
        {
            "pagination": {"next": "https://source.example/next" if more else None},
            "data": records,
        }
    )


def make_response(number, feed, records, page=1, more=False, **changes):
    row = {
        "response_id": number,
        "extract_id": 1,
        "feed": feed,
        "batch_date": TODAY,
        "page": page,
    }
    return {
        **row,
        "url": "https://source.example/",
        "http_status": 200,
        "body": body(records, more),
        **changes,
    }


def letter(seq, entity, payload, **changes):
    payload_text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    row = {
        "seq": seq,
        "logged_at": datetime(2024, 2, 29, 3),
        "entidad": entity,
        "clave": str(seq),
    }
    return {**row, "error": "lock wait timed out", "payload": payload_text, **changes}


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'")
    return connection


def copy_with_random_nulls(source_dir, target_dir):
    """Copy the tables, setting about one in twelve optional values to NULL."""
    never_null = {
        "seq",
        "response_id",
        "extract_id",
        "feed",
        "batch_date",
        "page",
        "url",
        "fetched_at",
    }
    never_null |= {"logged_at", "entidad", "clave", "error"}
    connection = connect_duckdb(source_dir)
    for name, table in TABLES.items():
        columns = connection.table(name).columns
        required_columns = never_null | {
            field.name for field in table.fields if field.required
        }
        required_columns |= {"load_period"} if table is schemas.PAYROLL_FEED else set()
        null_exprs = [
            f'if(hash({columns[0]} * 50 + {n}) % 12 = 0, NULL, "{column}") AS "{column}"'
            for n, column in enumerate(columns)
            if column not in required_columns
        ]
        connection.sql(
            f"COPY (SELECT * REPLACE ({', '.join(null_exprs)}) FROM {name}) TO '{target_dir / name}.parquet'"
        )
    return target_dir


def copy_as_empty_tables(source_dir, target_dir):
    connection = connect_duckdb(source_dir)
    for name in TABLES:
        connection.sql(f"COPY (FROM {name} LIMIT 0) TO '{target_dir / name}.parquet'")
    return target_dir


def _normalize_value(value):
    if isinstance(value, float):
        # Scale by a small epsilon so sums that differ in their last bit round the same way at a decimal tie.
        return float(f"{value * (1 + 1e-11):.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc)
    if isinstance(value, str) and value.startswith('{"'):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def assert_same_rows(result, relation):
    """Assert that an Arrow table and a DuckDB relation have the same columns and rows, ignoring row order."""
    assert result.column_names == relation.columns
    actual = Counter(_normalize_value(list(row.values())) for row in result.to_pylist())
    expected = Counter(map(_normalize_value, relation.fetchall()))
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])
