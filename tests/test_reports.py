"""Tests for report edge cases and options, with hand-calculated expected results."""

from datetime import date

import pytest

from crewledger.operators import ordering
from crewledger.reports import (
    absence,
    absence_kpis,
    leave,
    leave_sql,
    organisation,
    workforce,
    workforce_sql,
)
from crewledger.reports.provisions import severance_provision
from tests.support import (
    FEBRUARY,
    JANUARY,
    NOW,
    assert_same_rows,
    connect_duckdb,
    employee,
    incident,
    jan,
    make_rows,
    values,
)


def test_absenteeism_falls_back_to_days_count(spark, warehouse):
    store = warehouse(
        employees=[employee(1, active_since=JANUARY), employee(2, rut=None)],
        incidents=[
            incident(1, 1, jan(8), jan(14), days_count=5),
            incident(2, 1, None, None, days_count=2),
        ],
    )
    assert values(absence_kpis.refresh_absenteeism_report(spark, store)) == [
        ("1-0", "Person 1", JANUARY, 60, 42, 9, 7)
    ]
    assert values(store.read(absence_kpis.ABSENTEEISM_REPORT), "updated_at") == [NOW]


def test_absence_kpi_counts_distinct_weekdays_within_employment(spark, warehouse):
    store = warehouse(
        areas=[{"id": 1, "name": "Yard"}],
        employees=[
            employee(1, area_id=1, active_since=jan(10), active_until=date(2024, 2, 2))
        ],
        incidents=[
            incident(1, 1, jan(8), jan(15)),
            incident(2, 1, jan(12), jan(16)),
            incident(3, 1, jan(31), date(9999, 12, 31)),
            incident(4, 1, jan(25), jan(22)),
        ],
    )
    columns = ("mes", "dias_habiles_mes", "dias_totales_inasistencia")
    monthly_df = absence_kpis.refresh_absence_kpi_monthly(spark, store)
    assert values(monthly_df, *columns) == [(JANUARY, 23, 6), (FEBRUARY, 21, 2)]
    excluding_holidays_df = absence_kpis.refresh_absence_kpi_monthly(
        spark, store, holidays=[jan(1), jan(11), jan(13)]
    )
    assert values(excluding_holidays_df, *columns) == [
        (JANUARY, 21, 5),
        (FEBRUARY, 21, 2),
    ]


def test_overlap_spanning_months_counts_incident_once(spark, warehouse):
    store = warehouse(
        vacations=[incident(1, 1, jan(29), date(2024, 2, 5))],
        incidents=[
            incident(7, 1, jan(31), date(9999, 12, 31)),
            incident(8, 1, FEBRUARY, FEBRUARY),
        ],
    )
    overlaps_df = absence.vacation_incident_overlaps(spark, store)
    assert values(
        overlaps_df,
        "incidents",
        "first_incident_id",
        "overlap_days",
        "overlap_weekdays",
    ) == [(2, 7, 6, 4)]


@pytest.fixture
def tangled(warehouse):
    """Return a warehouse with a cyclic management hierarchy.

    Employees 1, 2 and 3 form a cycle, 4 reports into it, and 5 is their own manager. Only 1 and 5 have an email.
    """
    manager_by_employee = {1: 2, 2: 3, 3: 1, 4: 3, 5: 5}
    return warehouse(
        employees=[
            employee(
                n,
                rut_boss=f"{manager_id}-0",
                base_wage=10**n,
                email="a@corp.example" if n in (1, 5) else " ",
            )
            for n, manager_id in manager_by_employee.items()
        ],
        contract_alerts=[{"employee_id": n} for n in (1, 4, 5)],
    )


def test_team_rollup_excludes_manager_from_own_team(spark, tangled):
    teams = values(
        organisation.team_cost_rollup(spark, tangled),
        "boss_id",
        "team_size",
        "levels",
        "wage_bill",
    )
    assert teams == [(1, 3, 2, 11100), (2, 3, 3, 11010), (3, 3, 2, 10110)]


def test_alert_is_never_escalated_to_affected_employee(spark, tangled):
    targets_df = organisation.alert_escalation_targets(spark, tangled)
    assert values(targets_df, "employee_id", "target_id", "levels_up") == [
        (1, None, None),
        (4, 1, 2),
        (5, None, None),
    ]


def test_cycle_detection_includes_employees_reporting_into_cycle(spark, tangled):
    assert values(organisation.boss_cycles(spark, tangled))[2:] == [
        (3, 1, 3, 0),
        (4, 1, 3, 1),
        (5, 5, 1, 0),
    ]


def test_report_options(spark, warehouse):
    store = warehouse(
        employees=[
            employee(1, name_role="Grúa (a+b)"),
            employee(2, name_role="Operario"),
        ],
        incidents=[incident(1, 1, None, None)],
    )
    assert values(
        workforce.bonus_eligibility(spark, store, role_words=["GRÚA (a+"]),
        "employee_id",
    ) == [1]
    assert values(
        workforce.contacts_for_ruts(spark, store, ["2-0", "2-0", "9-9"]), "employee_id"
    ) == [2]
    assert [
        leave.scan_recent_leave(spark, store, incident_days=days).count()
        for days in (7, None)
    ] == [0, 1]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (leave.incident_listing, leave_sql.INCIDENT_LISTING_SQL),
        (leave.incident_version_history, leave_sql.INCIDENT_VERSION_HISTORY_SQL),
        (workforce.rehire_gaps, workforce_sql.REHIRE_GAPS_SQL),
        (workforce.career_steps, workforce_sql.CAREER_STEPS_SQL),
    ],
    ids=["listing", "versions", "rehires", "careers"],
)
def test_splitting_groups_into_blocks_preserves_results(
    spark, data_dir, monkeypatch, job, statement
):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 1)
    dataset_dir = data_dir / "sf0.01"
    assert_same_rows(
        job(spark, dataset_dir).toArrow(), connect_duckdb(dataset_dir).sql(statement)
    )


def test_severance_provision(spark, warehouse):
    def make_employee(employee_id, hire_date, wage, contract="Indefinido", **overrides):
        return employee(
            employee_id,
            active_since=hire_date,
            base_wage=wage,
            contract_type=contract,
            **overrides,
        )

    def make_earning(item_id, code, amount, income_type="fijo"):
        base_item = {"id": item_id, "liquidacion_id": 1, "item_type": "haber"}
        return {
            **base_item,
            "item_code": code,
            "amount": amount,
            "income_type": income_type,
        }

    vacation_fields = {"type": "legales", "status": "approved", "working_days": 5}
    store = warehouse(
        employees=[
            make_employee(1, date(2022, 3, 1), 500_000),
            make_employee(2, date(2008, 3, 1), 6_000_000),
            make_employee(3, date(2023, 11, 1), 300_000, "Fijo"),
            make_employee(4, date(2022, 8, 1), None),
            make_employee(5, JANUARY, 1, active_until=FEBRUARY),
            make_employee(6, None, 1),
        ],
        settlements=[
            {
                "id": n,
                "liquidacion_id": 1,
                "employee_id": 1,
                "pay_period": JANUARY,
                "dias_trabajados": 30,
            }
            for n in (1, 2)
        ],
        settlement_items=[
            make_earning(1, "sueldo_base", 500_000),
            make_earning(2, "sueldo_base", 500_000),
            make_earning(3, "comision", 100_000, "variable"),
            make_earning(4, "horas_extra", 70_000, "variable"),
            make_earning(5, "aguinaldo", 90_000, "ocasional"),
        ],
        vacations=[incident(n, 1, jan(8), jan(12), **vacation_fields) for n in (1, 2)],
    )
    df = severance_provision(spark, store, vacations_since=date(2022, 1, 1))
    assert values(
        df,
        "employee_id",
        "severance_months",
        "severance",
        "notice_pay",
        "vacation_pay",
        "provision",
    ) == [
        (1, 2, 1_200_000, 600_000, 700_000, 2_500_000),
        (2, 11, 36_498_000, 3_318_000, 9_706_667, 49_522_667),
        (3, 0, 0, 0, 70_000, 70_000),
        (4, 2, 0, 0, 0, 0),
    ]


def test_vacation_accrues_from_latest_balance_with_fallback_to_first_record(
    spark, warehouse
):
    hire_date = date(2018, 3, 1)
    balance_date = date(2023, 3, 1)
    april = date(2024, 4, 1)
    contract_fields = {
        "active_since": hire_date,
        "base_wage": 3000,
        "contract_type": "indefinido",
    }
    vacation_rows = [
        (emp_id, date(2020, 3, 1), date(2020, 3, 6), 5, "legales", "approved")
        for emp_id in (1, 2)
    ]
    store = warehouse(
        employees=[employee(1, **contract_fields), employee(2, **contract_fields)],
        vacations=make_rows(
            "employee_id start_date end_date working_days type status", *vacation_rows
        ),
        vacation_balances=make_rows(
            "employee_id balance_date days",
            (2, balance_date, 9),
            (2, balance_date, -2.5),
            (2, JANUARY, None),
            (2, april, 50),
        ),
        uf_values=make_rows(
            "valid_from uf_value",
            (FEBRUARY, 5),
            (FEBRUARY, 10),
            (FEBRUARY, None),
            (april, 99),
        ),
    )
    columns = (
        "employee_id",
        "vacation_days_accrued",
        "vacation_days_taken",
        "notice_pay",
    )
    assert values(severance_provision(spark, store), *columns) == [
        (1, 60, 5, 900),
        (2, 12.5, 0, 900),
    ]
