"""Expose the tables and standard reports to Spark SQL.

Each one is a session-scoped temporary view over the current data files, so no metastore or server is
needed, and queries get column pruning and predicate pushdown as on any table.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from crewledger import schemas
from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.loads.recruitment import SELECTION_PROCESSES, sync_recruitment
from crewledger.plans.nightly import daily_hr_run
from crewledger.reports import leave, organisation, workforce
from crewledger.reports.absence_kpis import ABSENTEEISM_REPORT
from crewledger.session import run_in_parallel, create_small_df
from crewledger.sources import manifest
from crewledger.sources.warehouse import Source, Warehouse, open_warehouse

TABLES = {
    "areas": schemas.AREAS,
    "employees": schemas.EMPLOYEES,
    "vacations": schemas.VACATIONS,
    "incidents": schemas.INCIDENTS,
    "contract_alerts": schemas.CONTRACT_ALERTS,
    "settlements": schemas.SETTLEMENTS,
    "settlement_items": schemas.SETTLEMENT_ITEMS,
    "job_history": schemas.JOB_HISTORY,
    "recruitment": SELECTION_PROCESSES,
    "absenteeism_report": ABSENTEEISM_REPORT,
}

# Columns that record how and when a row was loaded, rather than business data.
_METADATA_COLUMNS = {
    *schemas.AUDIT_COLUMNS,
    "create_at",
    "fecha_actualizacion",
    "load_period",
    "record_no",
    "raw_payload",
}
_PROFILE_SCHEMA = """
    stage string, relation string, column_name string, kind string, data_type string, row_count bigint, filled bigint"""


class View(NamedTuple):
    """A report defined as a single lazy query plan, and the tables it depends on."""

    report: Callable[[SparkSession, Mapping[str, DataFrame]], DataFrame]
    reads: Sequence[str]


def get_standard_views(run_date: date) -> dict[str, View]:
    """Return the reports exposed as SQL views, by name. Leave reports use `run_date` as the current date."""
    employee_tables = ["employees"]
    org_tables = ["employees", "areas"]
    absence_tables = ["employees", "incidents"]
    return {
        "employee_bosses": View(organisation.employee_bosses, employee_tables),
        "postnatal_returns": View(
            partial(leave.postnatal_returns, run_date=run_date), absence_tables
        ),
        "current_parental_leaves": View(
            partial(leave.current_parental_leaves, run_date=run_date), absence_tables
        ),
        "bonus_eligibility": View(workforce.bonus_eligibility, org_tables),
        "incident_listing": View(
            partial(leave.incident_listing, lazy=True), absence_tables
        ),
        "cost_dimensions": View(workforce.cost_dimensions, org_tables),
        "boss_span": View(organisation.boss_span, employee_tables),
    }


class Catalog:
    """Registers a warehouse's temporary views in its session, replacing any other warehouse's. Writes no data.

    After a load in this session, `spark.sql` sees the new rows automatically. `sql` also picks up loads
    by other processes. A table that does not exist yet appears empty, with its declared schema.
    """

    def __init__(self, store: Warehouse, run_date: date = DEFAULT_RUN_DATE):
        self.store = store
        self.views = get_standard_views(run_date)
        self._shown: dict[str, object] = {}
        self._refreshing = threading.Lock()
        manifest.set_commit_listener(store.spark, store.output, self.refresh)
        self.refresh()

    def refresh(self) -> None:
        """Re-register the tables whose committed version has changed, and the views that depend on them."""
        spark = self.store.spark
        with self._refreshing, self.store.update() as snapshot:
            versions = {name: snapshot.version(table) for name, table in TABLES.items()}
            stale_tables = [
                name for name in TABLES if versions[name] != self._shown.get(name)
            ]
            refreshed_dfs = {
                name: snapshot.read_or_empty(TABLES[name]) for name in stale_tables
            }
            for name, view in self.views.items():
                if not set(stale_tables).isdisjoint(view.reads):
                    tables = {
                        table: (
                            refreshed_dfs[table]
                            if table in stale_tables
                            else spark.table(table)
                        )
                        for table in view.reads
                    }
                    refreshed_dfs[name] = view.report(spark, tables)
            for name, df in refreshed_dfs.items():
                df.createOrReplaceTempView(name)
            self._shown = versions

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run a SQL statement, with `:name` parameters, against the latest committed data."""
        self.refresh()
        return self.store.spark.sql(statement, parameters)

    def profile(self) -> list[tuple]:
        """Return (relation, column, kind, data type, row count, non-null count) for every non-metadata column."""
        spark = self.store.spark

        def profile_relation(name: str) -> list[tuple]:
            schema_rows = spark.sql(f"DESCRIBE {name}").collect()
            column_types = {
                column: data_type
                for column, data_type, _ in schema_rows
                if column not in _METADATA_COLUMNS
            }
            counts_sql = ", ".join(f"count(`{column}`)" for column in column_types)
            row_count, *non_null_counts = spark.sql(
                f"SELECT count(*), {counts_sql} FROM {name}"
            ).first()
            kind = "table" if name in TABLES else "view"
            return [
                (name, column, kind, column_types[column], row_count, count)
                for column, count in zip(column_types, non_null_counts)
            ]

        profiles = run_in_parallel(
            spark, *(partial(profile_relation, name) for name in (*TABLES, *self.views))
        )
        return [row for relation_profile in profiles for row in relation_profile]


def publish_sql_catalog(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Register the SQL views, run the nightly pipeline and recruitment load, and profile each view before and after.

    Missing tables are created empty. The views remain registered in the session; see `Catalog`.
    """
    store = open_warehouse(spark, source)
    with store.update() as txn:
        for table in TABLES.values():
            if not txn.has(table):
                txn.create(table)
    catalog = Catalog(store, run_date)
    profiles = {"before": catalog.profile()}
    daily_hr_run(spark, store, run_date)
    sync_recruitment(spark, store, run_date)
    profiles["after"] = catalog.profile()
    return create_small_df(
        spark,
        _PROFILE_SCHEMA,
        [(stage, *row) for stage, rows in profiles.items() for row in rows],
    )
