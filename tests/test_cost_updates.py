"""Test the cost report against hand-computed results, and its incremental updates against full refreshes."""

from datetime import date

import pytest

from crewledger.loads.payroll import replace_payroll_month
from crewledger.reports import cost_updates
from crewledger.reports.cost_updates import (
    maintain_employee_costs,
    update_employee_costs,
)
from crewledger.reports.pay import (
    EMPLOYEE_COSTS,
    employee_costs,
    refresh_employee_costs,
)
from crewledger.schemas import AREAS, EMPLOYEES, SETTLEMENTS
from crewledger.sources import files
from tests.support import (
    FEBRUARY,
    JANUARY,
    employee,
    make_df,
    make_payslip,
    make_snapshot_record,
    make_rows,
    values,
)

DECEMBER = date(2023, 12, 1)
YARD = ("Acme", "Plant", "Yard")
NOWHERE = (None, None, None)

HEADERS = make_rows(
    "employee_id pay_period ingreso_bruto ingreso_neto total_descuentos_legales total_otros_descuentos liquido_a_pagar",
    (1, DECEMBER, 100.0, 90.0, 7.0, 3.0, 80.0),
    (1, DECEMBER, 100.0, 90.0, 7.0, 3.0, 80.0),
    (1, JANUARY, None, None, None, 4.0, None),
    (1, FEBRUARY, 10.0, None, None, None, None),
    (1, None, 999.0, 999.0, 999.0, 999.0, 999.0),
    (2, JANUARY, 50.0, 45.0, 5.0, None, 45.0),
    (2, FEBRUARY, 60.0, None, None, None, None),
    (3, JANUARY, 70.0, None, None, None, None),
)
INITIAL_TABLES = {
    "areas": [
        {
            "id": 7,
            "name": "Yard",
            "second_level_name": "Plant",
            "first_level_name": "Acme",
        }
    ],
    "employees": [
        employee(1, area_id=7, cost_center="C1", name_role="Chofer"),
        employee(2, area_id=99, status=None),
    ],
    "settlements": [
        {**row, "anio": month and month.year, "mes": month and month.month}
        for row in HEADERS
        for month in [row["pay_period"]]
    ],
}


def assert_costs_up_to_date(store):
    expected_df = employee_costs(*map(store.read, (SETTLEMENTS, EMPLOYEES, AREAS)))
    assert values(store.read(EMPLOYEE_COSTS)) == values(expected_df)


def test_refresh_sums_duplicate_headers_and_excludes_unmatched_employees(
    spark, warehouse
):
    assert values(refresh_employee_costs(spark, warehouse(**INITIAL_TABLES))) == [
        (1, DECEMBER, *YARD, "C1", "Chofer", 2, 200, 180, 20, 160),
        (1, JANUARY, *YARD, "C1", "Chofer", 1, 0, 0, 4, 0),
        (1, FEBRUARY, *YARD, "C1", "Chofer", 1, 10, 0, 0, 0),
        (2, JANUARY, *NOWHERE, None, None, 1, 50, 45, 5, 45),
        (2, FEBRUARY, *NOWHERE, None, None, 1, 60, 0, 0, 0),
    ]


def test_maintain_costs_reports_change_type_per_row(spark, warehouse):
    snapshot = [
        make_snapshot_record(1, 2, current_job={"area_id": 7}),
        make_snapshot_record(2, 3),
    ]
    feed = [
        make_payslip(1, income_gross="10"),
        make_payslip(2, employee_id=1, year="2022", income_gross="5"),
    ]
    store = warehouse(**INITIAL_TABLES, employee_feed=snapshot, payroll_feed=feed)
    columns = ("employee_id", "pay_period", "change", "area", "ingreso_bruto")
    assert values(maintain_employee_costs(spark, store), *columns) == [
        (1, date(2022, 2, 1), "inserted", "Yard", 5),
        (1, DECEMBER, "kept", "Yard", 200),
        (1, JANUARY, "kept", "Yard", 0),
        (1, FEBRUARY, "updated", "Yard", 10),
        (2, JANUARY, "updated", "Yard", 50),
        (2, FEBRUARY, "deleted", None, 60),
        (3, JANUARY, "inserted", None, 70),
    ]
    assert_costs_up_to_date(store)
    partitions = store.parts(EMPLOYEE_COSTS)
    maintain_employee_costs(spark, store)
    assert store.parts(EMPLOYEE_COSTS) == partitions


def test_update_reads_only_changed_partitions_and_recovers_from_failure(
    spark, warehouse, monkeypatch
):
    def spy_read_headers(store, paths):
        scanned_partitions.update(path.rpartition("=")[2] for path in paths)
        return read_headers(store, paths)

    store = warehouse(
        **INITIAL_TABLES, payroll_feed=[make_payslip(2, income_gross="61")]
    )
    scanned_partitions = set()
    read_headers = cost_updates._headers
    update_employee_costs(spark, store)
    initial_rows = values(store.read(EMPLOYEE_COSTS))
    initial_partitions = store.parts(EMPLOYEE_COSTS)
    replace_payroll_month(spark, store)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "create_text", lambda *_: 1 / 0)
        update_employee_costs(spark, store)
    assert values(store.read(EMPLOYEE_COSTS)) == initial_rows

    monkeypatch.setattr(cost_updates, "_headers", spy_read_headers)
    assert values(update_employee_costs(spark, store)) == [(1, FEBRUARY), (2, FEBRUARY)]
    assert scanned_partitions == {f"inherited-{FEBRUARY}", str(FEBRUARY)}
    assert dict(
        store.parts(EMPLOYEE_COSTS).items() - initial_partitions.items()
    ).keys() == {str(FEBRUARY)}
    assert_costs_up_to_date(store)


def test_update_picks_up_changes_from_any_writer(spark, warehouse):
    store = warehouse(**INITIAL_TABLES)
    update_employee_costs(spark, store)
    writes = [
        (
            lambda: store.replace(EMPLOYEES, make_df(spark, EMPLOYEES, [employee(2)])),
            False,
        ),
        (
            lambda: store.replace(
                SETTLEMENTS, store.read(SETTLEMENTS).filter("id > 1")
            ),
            False,
        ),
        (
            lambda: store.replace(
                EMPLOYEES, make_df(spark, EMPLOYEES, INITIAL_TABLES["employees"])
            ),
            False,
        ),
        (lambda: refresh_employee_costs(spark, store), True),
    ]
    for write, expect_rebuild in writes:
        write()
        update_employee_costs(spark, store)
        assert store.note("update_employee_costs")["rebuilt"] == expect_rebuild
        assert_costs_up_to_date(store)
