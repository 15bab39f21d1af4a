"""One-off repairs and migrations of stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, when

from crewledger.functions.periods import inclusive_days
from crewledger.functions.totals import total
from crewledger.operators.keyed import get_latest_records, lookup
from crewledger.operators.staff import select_by_employee_id
from crewledger.schemas import EMPLOYEES, INCIDENTS, SETTLEMENT_ITEMS, SETTLEMENTS
from crewledger.session import MaterializedResult, run_in_parallel
from crewledger.sources.warehouse import Source, Warehouse, open_transaction
from crewledger.table import Field, Table, fields

DURATION_COLUMN = "dias_duracion"

LEGACY_INCIDENTS = Table(
    "incidencias",
    [
        Field("id_empleado", "bigint", required=True),
        Field("fecha_inicio", "date", required=True),
        Field("tipo_permiso", required=True),
        *fields("string", "rut_empleado", "nombre_completo"),
        Field("fecha_fin", "date"),
        Field(DURATION_COLUMN, "int"),
        Field("creado_en", "timestamp_ntz"),
    ],
    key=["id_empleado", "fecha_inicio", "tipo_permiso"],
)

LEGACY_INCIDENTS_WITHOUT_DURATION = replace(
    LEGACY_INCIDENTS,
    fields=[
        field for field in LEGACY_INCIDENTS.fields if field.name != DURATION_COLUMN
    ],
)


def to_legacy_incidents(incidents: DataFrame, employees: DataFrame) -> DataFrame:
    """Convert incidents to the legacy schema, keeping the highest id per employee, start date and type."""
    dedup_key = ["employee_id", "start_date", "type_permission"]
    deduplicated_df = get_latest_records(
        incidents.dropna(subset=dedup_key).select(
            *dedup_key, "id", "end_date", "created_at"
        ),
        dedup_key,
        ["id"],
    )
    enriched_df = lookup(
        deduplicated_df,
        select_by_employee_id(employees, "rut", "full_name"),
        "employee_id",
    )
    return enriched_df.select(
        *dedup_key, "rut", "full_name", "end_date", "created_at"
    ).toDF(*LEGACY_INCIDENTS_WITHOUT_DURATION.columns)


def add_duration_column(store: Warehouse) -> bool:
    """Add the duration column to the stored legacy table; return False if it already exists."""
    partition_paths = store.parts(LEGACY_INCIDENTS).values()
    if partition_paths and all(
        DURATION_COLUMN in store.spark.read.parquet(path).columns
        for path in partition_paths
    ):
        return False
    duration = coalesce(DURATION_COLUMN, inclusive_days("fecha_inicio", "fecha_fin"))
    store.replace(
        LEGACY_INCIDENTS,
        store.read(LEGACY_INCIDENTS).withColumn(DURATION_COLUMN, duration),
    )
    return True


def migrate_legacy_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Write the incident table used by legacy consumers, migrate its schema and return it."""
    with open_transaction(spark, source) as store:
        store.replace(
            LEGACY_INCIDENTS_WITHOUT_DURATION,
            to_legacy_incidents(store.read(INCIDENTS), store.read(EMPLOYEES)),
        )
        add_duration_column(store)
    return store.read(LEGACY_INCIDENTS)


def _deduplicate_payslip_rows(
    store: Warehouse, table: Table, key_columns: Sequence[str]
) -> MaterializedResult:
    """Deduplicate each payslip's rows on `key_columns`, keeping the highest id and counting duplicates in `removed`."""
    value_columns = [name for name in table.columns if name not in key_columns]
    fallback_key = when(col("liquidacion_id").isNull(), col("id"))
    deduplicated_df = (
        store.read(table)
        .groupBy(*key_columns, fallback_key)
        .agg(
            *(max_by(name, "id").alias(name) for name in value_columns),
            (count("*") - 1).alias("removed"),
        )
    )
    return store.replace(
        table,
        deduplicated_df.select(*table.columns, "removed"),
        removed=total("removed"),
    )


def purge_repeated_payslips(spark: SparkSession, source: Source) -> DataFrame:
    """Remove duplicate headers and lines left by reruns; return the removal counts for each remaining header."""
    line_key_columns = [
        name
        for name in SETTLEMENT_ITEMS.columns
        if name not in ("id", "create_at", "load_period")
    ]
    with open_transaction(spark, source) as store:
        headers_result, lines_result = run_in_parallel(
            spark,
            lambda: _deduplicate_payslip_rows(store, SETTLEMENTS, ["liquidacion_id"]),
            lambda: _deduplicate_payslip_rows(
                store, SETTLEMENT_ITEMS, line_key_columns
            ),
        )
        store.report(
            "purge_repeated_payslips",
            headers=headers_result.measures["removed"],
            lines=lines_result.measures["removed"],
        )
    line_counts = lines_result.rows.groupBy("liquidacion_id").agg(
        count("*").alias("lines_kept"), F.sum("removed").alias("lines_removed")
    )
    remaining_headers = headers_result.rows.selectExpr(
        "id",
        "liquidacion_id",
        "employee_id",
        "pay_period",
        "removed as headers_removed",
    )
    return lookup(remaining_headers, line_counts, "liquidacion_id").fillna(
        0, ["lines_kept", "lines_removed"]
    )
