"""Tests for the workforce, organisation and data quality reports, using small inputs and hand-calculated results."""

from datetime import date

from crewledger.loads.employees import employee_load_outcomes
from crewledger.reports import data_quality, organisation, workforce
from tests.support import (
    FEBRUARY,
    JANUARY,
    TODAY,
    employee,
    jan,
    make_response,
    make_snapshot_record,
    make_rows,
    values,
)

COMPANY = [
    {"id": 1, "first_level_name": "Co", "second_level_name": "Ops", "name": "Yard"}
]

# Employees 1, 2 and 3 share a RUT. Employee 2 is the current employment record and is their own manager.
STAFF = [
    employee(1, rut="1.0-K"),
    employee(
        2, rut="1.0-K", status=" Activo", rut_boss="1.0-K", email="two@corp.example"
    ),
    employee(3, rut="1.0-K", status="inactivo"),
    employee(4, status="inactivo", rut_boss="1.0-K"),
    employee(5, rut_boss="4-0"),
    employee(6, rut="", rut_boss="10-k"),
    employee(7, rut_boss=""),
    employee(8, rut_boss="1.0-K"),
]


def test_shared_rut_resolves_to_current_employment(spark, warehouse):
    managers_df = organisation.employee_bosses(spark, warehouse(employees=STAFF))
    assert values(managers_df, "employee_id", "boss_id", "boss_email") == [
        (1, None, None),
        (2, 2, "two@corp.example"),
        (5, 4, None),
        (6, None, None),
        (7, None, None),
        (8, 2, "two@corp.example"),
    ]


def test_span_of_control_excludes_self_and_inactive_employees(spark, warehouse):
    assert values(organisation.boss_span(spark, warehouse(employees=STAFF))) == [
        (2, "1.0-K", "Person 2", None, 1)
    ]


def test_hierarchy_traversal_stops_at_cycles(spark, warehouse):
    store = warehouse(
        employees=[*STAFF, employee(20, rut_boss="21-0"), employee(21, rut_boss="20-0")]
    )
    assert values(organisation.refresh_management_hierarchy(spark, store)) == [
        (4, 2, "Person 2", 1),
        (5, 2, "Person 2", 2),
        (5, 4, "Person 4", 1),
        (8, 2, "Person 2", 1),
        (20, 21, "Person 21", 1),
        (21, 20, "Person 20", 1),
    ]


def test_due_alerts_are_grouped_by_first_manager_with_email_and_sorted_by_date(
    spark, warehouse
):
    def make_alert(employee_id, alert_date, **overrides):
        return {
            "employee_id": employee_id,
            "alert_date": alert_date,
            "boss_email": " A@corp.example",
            **overrides,
        }

    alerts = [
        make_alert(1, date(2024, 3, 31)),
        make_alert(2, JANUARY, boss_email=" ", boss_of_boss_email="a@corp.example"),
    ]
    alerts += [
        make_alert(3, TODAY),
        make_alert(5, date(2024, 4, 1)),
        make_alert(6, TODAY, first_alert_sent=True),
        make_alert(9, TODAY),
    ]
    alerts += [
        make_alert(employee_id, TODAY, boss_email=None, first_alert_sent=False)
        for employee_id in (8, 7)
    ]
    assert values(
        organisation.alerts_due_by_boss(
            spark, warehouse(employees=STAFF, contract_alerts=alerts)
        )
    ) == [
        (None, 2, 0, TODAY, [7, 8]),
        ("a@corp.example", 2, 1, JANUARY, [2, 1]),
    ]


def test_cost_dimensions_distinguish_null_from_empty_string(spark, warehouse):
    employees = [
        employee(n, area_id=1, cost_center=cost_center)
        for n, cost_center in enumerate([None, None, ""])
    ]
    employees += [
        employee(5, area_id=9),
        employee(6, area_id=1, cost_center="old", status="inactivo"),
    ]
    assert values(
        workforce.cost_dimensions(spark, warehouse(areas=COMPANY, employees=employees))
    ) == [
        ("Co", "Ops", "Yard", None, None),
        ("Co", "Ops", "Yard", "", None),
    ]


def test_turnover_has_no_gaps_between_months(spark, warehouse):
    november = date(2023, 11, 1)
    december = date(2023, 12, 1)
    periods = [
        (november, date(2023, 11, 30)),
        (jan(31), FEBRUARY),
        (jan(1), TODAY),
        (TODAY, None),
        (jan(9), jan(8)),
    ]
    store = warehouse(employees=make_rows("active_since active_until", *periods))
    assert values(workforce.headcount_turnover(spark, store)) == [
        (None, november, 0, 1, 1, 0, None),
        (None, december, 0, 0, 0, 0, None),
        (None, JANUARY, 0, 2, 0, 2, 0),
        (None, FEBRUARY, 2, 0, 1, 1, 1 / 1.5),
    ]


def test_cohort_retention_horizon_is_inclusive(spark, warehouse):
    hire_date = date(2023, 12, 2)
    periods = [
        (hire_date, TODAY, " Fijo"),
        (hire_date, date(2024, 2, 29), "fijo"),
        (date(2023, 12, 3), None, "fijo"),
    ]
    store = warehouse(
        employees=make_rows(
            "active_since active_until contract_type",
            *periods,
            (date(2023, 9, 3), None, None)
        )
    )
    assert values(workforce.hire_cohort_retention(spark, store)) == [
        (date(2023, 7, 1), "", 90, 1, 1, 1),
        (date(2023, 7, 1), "", 180, 1, 1, 1),
        (date(2023, 10, 1), "fijo", 90, 2, 1, 0.5),
    ]


def test_rehire_gaps_handle_contiguous_overlapping_and_open_ended_periods(
    spark, warehouse
):
    periods = [
        ("1.0-K", 1, jan(1), jan(9)),
        (" 10-k", 1, jan(10), jan(20)),
        ("1 0-K", 2, jan(10), None),
    ]
    periods += [
        ("10-k", 2, jan(30), None),
        ("10-k", 2, None, None),
        ("-", 3, jan(1), None),
        ("-", 3, jan(2), None),
    ]
    store = warehouse(
        employees=make_rows("rut person_id active_since active_until", *periods)
    )
    assert values(workforce.rehire_gaps(spark, store)) == [
        (2, "10-k", 2, 1, 0, True),
        (3, "10-k", 3, 2, -11, False),
        (4, "10-k", 4, 3, None, True),
    ]


def test_career_steps_use_latest_version_of_each_job(spark, warehouse):
    jobs = [
        {
            "id": 2,
            "start_date": "2024-01-12",
            "base_wage": "150",
            "role": {"name": " Chef"},
        },
        {
            "id": 1,
            "start_date": "2024-01-01",
            "end_date": "2024-01-09",
            "base_wage": "100",
        },
        {"id": 3, "start_date": "2024-01-12", "base_wage": "0", "area_id": 7},
        {"id": 4, "start_date": "soon"},
        {"start_date": "2024-01-05"},
    ]
    record = make_snapshot_record(
        1, 1, current_job={"id": 4, "start_date": "2024-01-20"}, jobs=jobs
    )
    assert values(workforce.career_steps(spark, warehouse(employee_feed=[record]))) == [
        (2, 1, 1, jan(12), "", "chef", False, 1.5, 2),
        (3, 1, 2, jan(12), "chef", "", True, None, None),
    ]


def test_gender_pay_gap_compares_exact_medians(spark, warehouse):
    wage_rows = [
        ("F", 10, "Cook"),
        ("F", 20, " cook"),
        ("M", 20, "cook"),
        ("M", 20, "cook"),
        ("M", 90, "cook"),
    ]
    wage_rows += [("f", 1, "cook"), ("F", 0, "cook"), ("M", 7, None)]
    employees = [
        employee(n, gender=gender, base_wage=wage, name_role=role)
        for n, (gender, wage, role) in enumerate(wage_rows)
    ]
    assert values(workforce.gender_pay_gap(spark, warehouse(employees=employees))) == [
        (None, "", 0, 1, None, 7, None),
        (None, "cook", 2, 3, 15, 20, 0.75),
    ]


def test_time_to_fill_uses_finished_processes_with_valid_dates(spark, warehouse):
    def make_process(process_id, status, end_date, **overrides):
        dates = {"start_date": "2024-01-10", "end_date": end_date}
        return {
            "id": process_id,
            "name": " Cook",
            "area": {"id": "1"},
            "status": status,
            **dates,
            **overrides,
        }

    records = [
        make_process(1, "iniciado", None),
        make_process(1, " Finalizado", "2024-01-15"),
        make_process(None, "iniciado", None),
    ]
    records += [
        make_process(2, "finalizado", "2024-01-10"),
        make_process(3, "finalizado", "2024-01-09"),
    ]
    records += [make_process(4, "iniciado", "2024-01-30", area=None, name=None)]
    store = warehouse(
        areas=COMPANY, api_pages=[make_response(1, "recruitment", records)]
    )
    assert values(workforce.recruitment_time_to_fill(spark, store)) == [
        (None, "", 1, 1, 0, None, None),
        ("Co", "cook", 3, 0, 3, 2.5, 5),
    ]


def test_change_log_has_one_row_per_changed_field(spark, warehouse):
    existing_record = employee(
        1, account_number="A1", base_wage=10, active_until=jan(5), area_id=7
    )
    incoming_record = make_snapshot_record(
        2,
        1,
        account_number=" A1",
        status="Activo",
        active_until="soon",
        current_job={"base_wage": "10.9"},
    )
    feed = [
        make_snapshot_record(1, 1, full_name="Earlier"),
        incoming_record,
        make_snapshot_record(3, 3),
    ]
    store = warehouse(employees=[existing_record, employee(2)], employee_feed=feed)
    assert values(data_quality.employee_change_log(spark, store)) == [
        (1, "active_until", "2024-01-05", None),
        (1, "area_id", "7", None),
        (1, "status", "activo", "Activo"),
    ]


def test_orphaned_references_are_counted_per_foreign_key(spark, warehouse):
    store = warehouse(
        employees=STAFF,
        incidents=make_rows("employee_id", (3,), (9,), (9,), (None,)),
        settlements=make_rows("liquidacion_id employee_id", (1, 1), (1, 99)),
        settlement_items=make_rows("liquidacion_id employee_id", (1, 1), (2, None)),
    )
    assert values(data_quality.referential_integrity_audit(spark, store)) == [
        ("contract_alerts.employee_id", 0, 0, 0, 0),
        ("employees.area_id", 8, 8, 0, 0),
        ("employees.rut_boss", 8, 2, 1, 1),
        ("incidents.employee_id", 4, 1, 2, 1),
        ("settlement_items.employee_id", 2, 1, 0, 0),
        ("settlement_items.liquidacion_id", 2, 0, 1, 1),
        ("settlements.employee_id", 2, 0, 1, 1),
        ("vacations.employee_id", 0, 0, 0, 0),
    ]


def test_likely_duplicates_have_different_person_ids_and_edit_distance_at_most_two(
    spark, warehouse
):
    people = [
        (1, "Ana Ruiz", jan(1), "1.0-K"),
        (2, " ANA\xa0 ruiz", jan(1), "10-k"),
        (2, "Ana Ruíza", jan(1), "-"),
    ]
    people += [(3, "Eva Ruis", jan(1), "-"), (4, "Ana Ruiz", jan(2), None)]
    people += [(5, "Al", None, None), (6, "Al", None, None)]
    store = warehouse(employees=make_rows("person_id full_name birthday rut", *people))
    assert values(data_quality.likely_duplicate_persons(spark, store)) == [
        (1, 2, jan(1), 0, True),
        (1, 3, jan(1), 2, False),
    ]


def test_identity_clusters_link_transitively_on_any_valid_identifier(spark, warehouse):
    people = [
        (1, "1.0-K", None, None),
        (2, "10-k", " 77", "Activo"),
        (3, "2-2", "77", None),
        (3, "-", "000", None),
    ]
    people += [(4, "-", "000", None), (5, "77", None, None)]
    store = warehouse(
        employees=make_rows("person_id rut account_number status", *people)
    )
    assert values(data_quality.person_identity_clusters(spark, store)) == [
        *((n, 1, 4, 2, 2) for n in (1, 2, 3, 4)),
        (5, 5, 1, 0, 5),
        (6, 6, 1, 1, 6),
    ]


def test_every_snapshot_record_has_load_outcome(spark, warehouse):
    feed = [
        make_snapshot_record(1, 1),
        make_snapshot_record(2, 1),
        make_snapshot_record(3, 1, birthday="soon"),
    ]
    feed += [
        make_snapshot_record(4, 2, rut="1-0", status="inactivo"),
        make_snapshot_record(5, 3, account_number=" - "),
    ]
    assert values(
        employee_load_outcomes(spark, warehouse(employee_feed=feed)),
        "seq",
        "outcome",
        "error",
    ) == [
        (1, "overwritten", None),
        (2, "loaded", None),
        (3, "rejected", "birthday: type"),
        (4, "duplicate_person", None),
        (5, "no_account", None),
    ]
