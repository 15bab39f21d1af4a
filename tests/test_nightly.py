from datetime import date

import pyarrow as pa
import pytest

from crewledger import Warehouse, cli, schemas
from crewledger.loads import alerts_sql, directory_sql, employees_sql, payroll_sql
from crewledger.loads.recruitment import sync_recruitment
from crewledger.plans import catalog, nightly
from crewledger.plans.extraction import extract_feeds
from crewledger.plans.jobs import discover_jobs
from crewledger.plans.nightly import RunFailedError, daily_hr_run, run_steps
from crewledger.reports import absence_kpis_sql, organisation_sql, pay_sql
from crewledger.reports.absence_kpis import KPI_MONTHLY
from crewledger.reports.pay import EMPLOYEE_COSTS
from crewledger.sources.client import Response
from tests.support import (
    TODAY,
    body,
    connect_duckdb,
    employee,
    incident,
    make_incident_record,
    jan,
    letter,
    make_payslip,
    make_response,
    make_snapshot_record,
    values,
)

# Reference SQL for the tables derived from the same run's final employee, leave and payroll tables.
DERIVED_TABLE_SQL = {
    "job_history": employees_sql.SYNC_JOB_HISTORY_SQL,
    "contract_alerts": alerts_sql.SYNC_CONTRACT_ALERTS_SQL,
    "directory": directory_sql.SYNC_DIRECTORY_SQL,
    "absenteeism_report": absence_kpis_sql.REFRESH_ABSENTEEISM_REPORT_SQL,
    "kpi_monthly": absence_kpis_sql.REFRESH_ABSENCE_KPI_MONTHLY_SQL,
    "kpi_weekly": absence_kpis_sql.REFRESH_ABSENCE_KPI_WEEKLY_SQL,
    "employee_costs": pay_sql.REFRESH_EMPLOYEE_COSTS_SQL,
    "management_hierarchy": organisation_sql.REFRESH_MANAGEMENT_HIERARCHY_SQL,
}


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    """Publish the SQL catalog, which runs the full nightly pipeline. Return the warehouse and the catalog profile."""
    store = Warehouse(spark, data_dir / "sf0.01", tmp_path_factory.mktemp("night"))
    return store, values(catalog.publish_sql_catalog(spark, store))


@pytest.fixture(scope="module")
def unbroken(spark, published):
    return published[0], dict(daily_hr_run(spark, published[0]).collect())


def read_all_tables(spark, output_dir):
    store = Warehouse(spark, output=output_dir)
    return {
        table.name: values(store.read(table))
        for table in (*nightly.TABLES, schemas.DEAD_LETTERS)
    }


def test_downstream_steps_read_upstream_outputs(unbroken):
    store, row_counts = unbroken
    conn = connect_duckdb(store.inputs)
    assert len(row_counts) == 14 and row_counts["settlements"] == len(
        conn.sql(payroll_sql.REPLACE_PAYROLL_MONTH_SQL)
    )
    for table in (
        schemas.AREAS,
        schemas.EMPLOYEES,
        schemas.INCIDENTS,
        schemas.SETTLEMENTS,
    ):
        conn.register(table.name, store.read(table).toArrow())
    assert {
        name: len(conn.sql(query)) for name, query in DERIVED_TABLE_SQL.items()
    }.items() <= row_counts.items()


def test_nightly_run_is_idempotent(spark, unbroken):
    store, row_counts = unbroken
    previous_partitions = [store.parts(table) for table in nightly.TABLES]
    assert dict(daily_hr_run(spark, store).collect()) == row_counts
    assert [store.parts(table) for table in nightly.TABLES] == previous_partitions


def test_restart_after_failure_matches_uninterrupted_run(
    spark, unbroken, tmp_path, monkeypatch
):
    store = Warehouse(spark, unbroken[0].inputs, tmp_path)
    sync_incidents = nightly.sync_incidents

    def write_then_fail(*args, **kwargs):
        sync_incidents(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        RunFailedError, match="power cut"
    ):
        patch.setattr(nightly, "sync_incidents", write_then_fail)
        daily_hr_run(spark, store)
    outcomes = [
        store.note(f"step/{name}")["outcome"]
        for name in ("incidents", "kpi_weekly", "employee_costs")
    ]
    assert outcomes == ["failed", "blocked", "done"]
    daily_hr_run(spark, store)
    sync_recruitment(spark, store)
    assert read_all_tables(spark, tmp_path) == read_all_tables(
        spark, unbroken[0].output
    )


def test_dead_letter_replays_run_after_their_loads(spark, warehouse):
    store = warehouse(
        employees=[employee(n) for n in range(2, 6)],
        employee_feed=[
            make_snapshot_record(n, n, current_job={"area_id": 7}) for n in range(1, 5)
        ],
        incident_feed=[make_incident_record(1, 1, 1, jan(1), jan(9))],
        api_pages=[
            make_response(
                1,
                "areas",
                [
                    {
                        "name": "rejected tonight, which must not hide last night's letters"
                    }
                ],
            )
        ],
        dead_letters=[
            letter(1, "areas", {"id": 7}),
            letter(
                2, schemas.INCIDENTS.entity, incident(2, 1, "2024-01-02", "2024-01-03")
            ),
        ],
    )
    daily_hr_run(spark, store)
    employee_rows = values(store.read(schemas.EMPLOYEES), "id", "status", "area_id")
    assert employee_rows == [
        *((n, "activo", 7) for n in range(1, 5)),
        (5, "eliminado", None),
    ]
    assert values(store.read(schemas.INCIDENTS), "id") == [2]
    assert values(store.read(schemas.DEAD_LETTERS), "error") == ["id: required"]


def test_first_run_bootstraps_empty_warehouse_from_source(spark, tmp_path):
    records = {
        "areas": {"id": 7, "name": "Yard"},
        "employees": employee(
            1,
            account_number="A1",
            active_since="2024-02-01",
            current_job={"id": 1, "area_id": 7},
        ),
        "absences": incident(1, 1, "2024-02-26", "2024-02-27"),
        "payroll": {"employee_id": 1, "year": 2024, "month": 2, "income_gross": 900.5},
    }
    endpoints = {feed: f"https://source.example/{feed}" for feed in records}
    responses_by_url = {
        endpoints[feed]: Response(200, body([record]))
        for feed, record in records.items()
    }
    store = Warehouse(spark, output=tmp_path)
    extract_feeds(
        spark,
        store,
        endpoints,
        transport=lambda request: responses_by_url[request.url.partition("?")[0]],
    )
    daily_hr_run(spark, store)
    assert values(store.read(KPI_MONTHLY), "periodo", "dias_totales_inasistencia") == [
        ("2024-02", 2),
        ("2024-03", 0),
    ]
    assert values(store.read(EMPLOYEE_COSTS), "area", "ingreso_bruto") == [
        ("Yard", 900.5)
    ]


def test_payroll_is_retried_nightly_until_month_is_loaded(warehouse):
    steps = nightly.build_nightly_steps(TODAY)[:2]
    run_dates = [TODAY, TODAY, date(2024, 3, 4), date(2024, 3, 5), date(2024, 4, 1)]
    feeds = [[], [], [make_payslip(1)], [], []]
    run_results = [
        run_steps(warehouse(payroll_feed=feed), steps, run_date)
        for run_date, feed in zip(run_dates, feeds)
    ]
    assert [result["payroll"]["outcome"] for result in run_results] == [
        "done",
        "skipped",
        "done",
        "skipped",
        "done",
    ]
    assert [result["create_tables"]["outcome"] for result in run_results] == [
        "done",
        "skipped",
        "done",
        "done",
        "done",
    ]


def test_cli_lists_and_runs_jobs(spark, data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    export_path = str(tmp_path / "top")
    cli.main(
        [
            "run",
            "top_overtime_earners",
            f"--input={data_dir / 'sf0.01'}",
            "--set=places=2",
            f"--export={export_path}",
        ]
    )
    assert set(values(spark.read.parquet(export_path), "place")) == {1, 2}
    with pytest.raises(SystemExit):
        cli.main(["run", "boss_span", "--set=places=2"])


def test_cli_options_are_parsed_as_json_dates_or_strings():
    raw_options = [
        "a=null",
        "b=2024-03-01",
        'c=["2024-03-01", "x"]',
        "d=/some/where=else",
    ]
    assert dict(map(cli.parse_option, raw_options)) == {
        "a": None,
        "b": TODAY,
        "c": [TODAY, "x"],
        "d": "/some/where=else",
    }
