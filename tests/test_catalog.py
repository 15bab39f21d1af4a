"""Tests that SQL catalog views match their declared schemas and reflect the latest committed load."""

import pytest
from pyspark.sql.types import StructType

from crewledger import Warehouse, cli
from crewledger.loads.incidents import sync_incidents
from crewledger.plans.catalog import TABLES, Catalog
from crewledger.schemas import VACATIONS
from tests.support import (
    employee,
    incident,
    make_incident_record,
    jan,
    values,
    work_done,
)

INCIDENT_LISTING_QUERY = "SELECT i.id, employee_name FROM incident_listing JOIN incidents i ON i.id = incident_id"


def test_views_reflect_only_committed_loads(spark, warehouse):
    store = warehouse(
        employees=[employee(1)],
        incidents=[incident(1, 1, jan(1), jan(9))],
        incident_feed=[make_incident_record(1, 2, 1, jan(2), jan(3))],
    )
    with work_done(spark) as metrics:
        Catalog(store)
    assert not metrics
    for name, table in TABLES.items():
        assert (
            spark.table(name).schema.simpleString()
            == StructType.fromDDL(table.ddl).simpleString()
        )
    other_session_catalog = Catalog(Warehouse(spark.newSession(), output=store.output))

    with pytest.raises(OSError), store.update() as transaction:
        sync_incidents(spark, transaction)
        raise OSError("power cut")
    assert values(spark.sql(INCIDENT_LISTING_QUERY)) == [(1, "Person 1")]
    sync_incidents(spark, Warehouse(spark, store.inputs, f"file:{store.output}"))
    assert values(spark.sql(INCIDENT_LISTING_QUERY)) == [(2, "Person 1")]
    assert values(
        other_session_catalog.sql(
            "SELECT id FROM incidents WHERE employee_id = :who", who=1
        ),
        "id",
    ) == [2]


def test_cli_writes_complete_tables_and_queries_them_with_sql(
    spark, data_dir, tmp_path
):
    output_dir = tmp_path / "output"
    export_path = str(tmp_path / "answer")
    cli.main(
        [
            "run",
            "sync_vacations",
            f"--input={data_dir / 'sf0.01'}",
            f"--output={output_dir}",
            "--run-date=2024-03-01",
        ]
    )
    cli.main(
        [
            "sql",
            "SELECT count(DISTINCT id) AS n FROM vacations",
            f"--output={output_dir}",
            f"--export={export_path}",
        ]
    )
    store = Warehouse(spark, output=output_dir)
    assert values(spark.read.parquet(export_path), "n") == [
        store.note("sync_vacations")["rows"]
    ]
    assert store.read(VACATIONS).count() == store.note("sync_vacations")["rows"]
