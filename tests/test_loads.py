import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from crewledger.loads import alerts, directory, peru, upkeep
from crewledger.loads.areas import sync_areas
from crewledger.loads.employees import (
    VALID_EMPLOYEE_RECORDS,
    quarantine_invalid_employees,
    sync_employees,
)
from crewledger.loads.job_history import sync_job_history
from crewledger.loads.reconcile import deletion_digest, soft_delete_absent_employees
from crewledger.loads.recruitment import SELECTION_PROCESSES, sync_recruitment
from crewledger.loads.replay import replay_dead_letters
from crewledger.loads.vacations import sync_vacations
from crewledger.schemas import (
    AREAS,
    DEAD_LETTERS,
    EMPLOYEES,
    INCIDENTS,
    JOB_HISTORY,
    VACATIONS,
)
from tests.support import (
    LONG_AGO,
    NOW,
    employee,
    incident,
    jan,
    letter,
    make_response,
    make_snapshot_record,
    values,
)

NEXT_RUN_DATE = date(2024, 3, 4)


def test_areas_upsert_is_idempotent(spark, warehouse):
    existing_rows = [
        {
            "id": n,
            "name": "old",
            "city": "X",
            "created_at": LONG_AGO,
            "updated_at": LONG_AGO,
        }
        for n in (1, 2)
    ]
    records = [
        {"id": 1, "name": "new"},
        {"id": 1, "name": "n" * 256},
        {"id": "3", "unknown": 1},
        {"name": "no id"},
    ]
    store = warehouse(
        areas=existing_rows, api_pages=[make_response(1, "areas", records)]
    )
    for expected_inserts in (1, 0):
        sync_areas(spark, store)
        assert values(
            store.read(AREAS), "id", "name", "city", "created_at", "updated_at"
        ) == [
            (1, "new", None, LONG_AGO, NOW),
            (2, "old", "X", LONG_AGO, LONG_AGO),
            (3, None, None, NOW, NOW),
        ]
        assert values(
            store.read(DEAD_LETTERS), "logged_at", "entidad", "clave", "error"
        ) == [
            (NOW, "areas", "1", "name: length"),
            (NOW, "areas", "sin_clave", "id: required"),
        ]
        assert (
            store.note("sync_areas").items()
            >= {"inserted": expected_inserts, "rejected": 2}.items()
        )


def test_vacations_are_normalized_and_filtered_to_date_window(spark, warehouse):
    records = [
        {"id": 1, "working_days": 2.5, "start_date": "0000-00-00", "end_date": " "},
        {"id": 2, "working_days": "-0.5", "end_date": "2023-12-02"},
        {"id": 3, "end_date": "2023-12-01"},
        {"id": 4, "working_days": "many"},
    ]
    store = warehouse(api_pages=[make_response(1, "vacations", records)])
    merged_df = sync_vacations(spark, store)
    assert values(merged_df, "id", "working_days", "start_date") == [
        (1, 3, None),
        (2, -1, None),
    ]
    assert values(store.read(DEAD_LETTERS), "clave") == ["4"]


def test_invalid_recruitment_records_do_not_affect_valid_ones(spark, warehouse):
    records = [
        {
            "id": 1,
            "hours_by_week": 37.125,
            "created_at": "2024-01-05T10:00:00-03:00",
            "area": {"id": 7},
            "company": {},
        },
        {"id": 1, "hours_by_week": 4500},
        {"id": 2, "article_22": "maybe"},
    ]
    store = warehouse(api_pages=[make_response(1, "recruitment", records)])
    (process,) = sync_recruitment(spark, store).toArrow().to_pylist()
    assert (process["hours_by_week"], process["area_id"], process["company_id"]) == (
        Decimal("37.13"),
        7,
        None,
    )
    assert process["created_at"] == datetime(2024, 1, 5, 13, tzinfo=timezone.utc)
    assert values(store.read(SELECTION_PROCESSES), "fecha_actualizacion") == [NOW]


def test_employee_identity_resolution_runs_before_validation(spark, warehouse):
    feed = [
        make_snapshot_record(1, 1, rut="a", status="inactivo"),
        make_snapshot_record(
            2, 2, rut="a", current_job={"area_id": 10, "base_wage": "99.9"}
        ),
        make_snapshot_record(
            3, 3, rut="a", current_job={"area_id": 11, "base_wage": "N/A"}
        ),
        make_snapshot_record(4, 4, rut="", account_number="shared", status="pendiente"),
        make_snapshot_record(5, 5, rut=None, account_number=" shared ", status=None),
        make_snapshot_record(6, 6, account_number=" - "),
        make_snapshot_record(7, 7, rut="b", birthday=""),
        make_snapshot_record(8, 8, rut="b", status="inactivo"),
    ]
    store = warehouse(employee_feed=feed, areas=[{"id": 10}])
    assert values(
        sync_employees(spark, store), "id", "status", "area_id", "base_wage"
    ) == [
        (2, "activo", 10, 99),
        (3, "activo", None, None),
        (4, "inactivo", None, None),
    ]
    assert (
        store.note("sync_employees").items()
        >= {"no_account": 1, "area_nulled": 3, "rejected": 1}.items()
    )
    rows_before = values(store.read(EMPLOYEES))
    assert set(values(sync_employees(spark, warehouse(), NEXT_RUN_DATE), "action")) == {
        "kept"
    }
    assert values(store.read(EMPLOYEES)) == rows_before


def test_quarantine_accounts_for_every_record(spark, warehouse):
    store = warehouse(
        employee_feed=[
            make_snapshot_record(1, 1, retired="true"),
            make_snapshot_record(2, None, retired="soon"),
        ]
    )
    violations_df = quarantine_invalid_employees(spark, store)
    assert values(violations_df, "column_name", "rule") == [
        ("id", "required"),
        ("person_id", "required"),
        ("retired", "type"),
    ]
    assert values(store.read(VALID_EMPLOYEE_RECORDS), "seq", "retired") == [(1, True)]
    assert [
        json.loads(payload)["retired"]
        for payload in values(store.read(DEAD_LETTERS), "payload")
    ] == ["soon"]


@pytest.mark.parametrize(
    ("listed", "max_share", "marked"),
    [(7, 0.3, [8, 9, 10]), (6, 0.3, []), (0, 1.0, [])],
)
def test_truncated_snapshot_blocks_soft_delete(
    spark, warehouse, caplog, listed, max_share, marked
):
    store = warehouse(
        employees=[
            *map(employee, range(1, 11)),
            employee(11, status=None),
            employee(12, status="eliminado"),
        ],
        employee_feed=[make_snapshot_record(n, n) for n in range(1, listed + 1)],
    )
    result_df = soft_delete_absent_employees(spark, store, max_share=max_share)
    assert values(result_df.filter("marked"), "id", "status", "updated_at") == [
        (n, "eliminado", NOW) for n in marked
    ]
    assert ("deleting nobody" in caplog.text) == (not marked)
    assert (
        soft_delete_absent_employees(spark, store, max_share=max_share)
        .filter("marked")
        .isEmpty()
    )


def test_deletion_digest_excludes_rehires_and_lists_other_absent_employees(
    spark, warehouse
):
    store = warehouse(
        employees=[
            employee(1, rut="12.345.678-K"),
            employee(2, rut=None),
            employee(3, rut="-"),
            employee(4),
        ],
        employee_feed=[
            make_snapshot_record(1, 999, rut=" 12345678-k"),
            make_snapshot_record(2, None, rut="-"),
        ],
    )
    digest_df = deletion_digest(spark, store, listed=2, max_share=1.0)
    assert values(digest_df) == [(4, 3, False, 3, "id=2 rut=None\nid=3 rut=-", 1)]


def test_job_history_references_current_employments(spark, warehouse):
    corrected_job = {"id": 1, "base_wage": "2", "boss": {"id": 5}, "end_date": " "}
    jobs = [corrected_job, None, {"id": 2}, {"id": 2, "base_wage": "x"}]
    statuses = {1: "activo", 2: " Activo ", 5: "inactivo"}
    store = warehouse(
        employees=[
            employee(n, person_id=5, status=status) for n, status in statuses.items()
        ],
        employee_feed=[
            make_snapshot_record(
                1, 5, current_job={"id": 1, "base_wage": "1"}, jobs=jobs
            ),
            make_snapshot_record(2, 6, current_job={"id": 3}),
        ],
    )
    assert values(
        sync_job_history(spark, store), "job_id", "person_id", "base_wage", "boss_id"
    ) == [(1, 2, 2.0, 2)]
    assert (
        store.note("sync_job_history").items()
        >= {"loaded": 1, "skipped": 1, "rejected": 1}.items()
    )
    sync_job_history(spark, store, NEXT_RUN_DATE)
    assert values(store.read(JOB_HISTORY), "created_at", "updated_at") == [
        (NOW, datetime(2024, 3, 4, 2))
    ]


def make_fixed_term_employee(employee_id, **overrides):
    contract_terms = {
        "contract_type": " Fijo",
        "payment_method": "Transferencia Bancaria",
        "active_since": jan(1),
    }
    return employee(
        employee_id,
        **contract_terms,
        contract_finishing_date_1=date(2024, 3, 31),
        **overrides
    )


def test_alert_sync_preserves_sent_flags(spark, warehouse):
    store = warehouse(
        employees=[
            make_fixed_term_employee(
                1, rut_boss="3-0", contract_finishing_date_2=date(2024, 6, 30)
            ),
            make_fixed_term_employee(
                2, first_name="Top", contract_finishing_date_2=date(2024, 3, 31)
            ),
            employee(3, first_name="Boss", rut_boss="2-0"),
        ],
        contract_alerts=[
            {"employee_id": 1, "first_alert_sent": True},
            {"employee_id": 3},
            {"employee_id": 9},
        ],
    )
    columns = (
        "employee_id",
        "alert_type",
        "expiration",
        "boss_name",
        "boss_of_boss_name",
        *alerts.SENT_FLAGS,
    )
    assert values(alerts.sync_contract_alerts(spark, store), *columns) == [
        (1, "SEGUNDO_PLAZO", -30, "Boss", "Top", True, False),
        (2, "INDEFINIDO", -30, None, None, False, False),
        (3, None, None, None, None, None, None),
    ]
    assert store.note("sync_contract_alerts") == {
        "employees": 3,
        "written": 2,
        "orphans_deleted": 1,
    }


def test_alert_tracking_does_not_update_existing_rows(spark, warehouse):
    alerts.open_alert_tracking(
        spark, warehouse(employees=[make_fixed_term_employee(1, full_name="First")])
    )
    tracking_df = alerts.open_alert_tracking(
        spark,
        warehouse(
            employees=[
                make_fixed_term_employee(1, full_name="Later"),
                make_fixed_term_employee(2),
            ]
        ),
    )
    assert values(tracking_df, "employee_id", "employee_name") == [
        (1, "First"),
        (2, "Person 2"),
    ]


def test_directory_key_assignment_is_idempotent(spark, warehouse):
    records = [{"id": 2, "name": "Alpha"}, {"id": 3, "name": "Zeta"}, {"name": "no id"}]
    store = warehouse(
        areas=[{"id": 1, "name": "Zeta"}],
        api_pages=[make_response(1, "areas", records)],
    )
    for _ in range(2):
        keys_df = directory.assign_directory_keys(spark, store)
        assert values(keys_df) == [("area", "Alpha", 2, 2), ("area", "Zeta", 1, 1)]
    key_map_df = directory.directory_store(store).read(directory.KEY_MAP)
    assert values(key_map_df, "source_id", "directory_key") == [(1, 1), (2, 2), (3, 1)]


def test_peru_sync_resolves_identities_within_each_extract(spark, warehouse):
    def make_record(employee_id, status, **overrides):
        return {
            "id": employee_id,
            "document_number": "007",
            "account_number": "1",
            "status": status,
            **overrides,
        }

    responses = [
        make_response(
            1,
            "employees_peru",
            [make_record(1, "activo"), make_record(4, "activo", document_number="7")],
        ),
        make_response(
            2,
            "employees_peru",
            [make_record(2, "pendiente"), make_record(3, None)],
            extract_id=2,
        ),
        make_response(
            3,
            "employees_peru",
            [make_record(5, "activo", active_since="soon")],
            extract_id=3,
        ),
    ]
    store = warehouse(api_pages=responses)
    employees_df = peru.sync_peru_staff(spark, store)
    assert values(employees_df, "document_number", "id", "status") == [
        ("007", 2, "inactivo"),
        ("7", 4, "activo"),
    ]
    assert values(store.read(DEAD_LETTERS), "entidad", "clave") == [
        ("employees_peru", "007")
    ]


def test_replay_retains_failed_and_unattempted_dead_letters(spark, warehouse):
    narrower_incident = {
        "id": 2,
        "employee_id": 1,
        "start_date": "2024-01-02",
        "end_date": "2024-01-03",
        "created_at": "junk",
    }
    store = warehouse(
        employees=[employee(1)],
        incidents=[incident(1, 1, jan(1), jan(9))],
        dead_letters=[
            letter(1, "areas", {"id": 9}, logged_at=LONG_AGO),
            letter(2, "areas", {"id": 1, "name": "first"}),
            letter(3, "areas", {"id": 1, "name": "last"}),
            letter(4, "areas", '{"id": 2'),
            letter(5, "vacations", {"id": 1, "working_days": 1.5}),
            letter(6, "vacations", {"id": 2, "end_date": "junk"}),
            letter(7, INCIDENTS.entity, narrower_incident),
            letter(8, INCIDENTS.entity, {"id": 3, "employee_id": 99}),
            letter(9, "employees", {"id": 5}),
        ],
    )
    outcomes = dict(values(replay_dead_letters(spark, store), "seq", "outcome"))
    assert outcomes == {
        **dict.fromkeys([2, 3, 5, 7], "recovered"),
        4: "failed",
        6: "failed",
        8: "skipped",
    }
    assert values(store.read(AREAS), "name") == ["last"]
    assert values(store.read(VACATIONS), "working_days") == [2]
    assert values(store.read(INCIDENTS), "id", "days_count") == [(2, 2)]
    remaining_errors = dict(values(store.read(DEAD_LETTERS), "seq", "error"))
    assert (list(remaining_errors), remaining_errors[6]) == (
        [1, 4, 6, 9],
        "end_date: type",
    )


def test_dead_letters_beyond_replay_limit_stay_queued(spark, warehouse):
    store = warehouse(dead_letters=[letter(n, "areas", {"id": n}) for n in (3, 1, 2)])
    assert values(
        replay_dead_letters(spark, store, entities=["areas"], limit=2), "record_id"
    ) == [1, 2]
    assert values(store.read(DEAD_LETTERS), "seq") == [3]


def test_legacy_incidents_table_is_migrated_once(spark, warehouse):
    store = warehouse(
        incidents=[incident(n, 1, jan(1), jan(n), type_permission="x") for n in (3, 5)]
    )
    assert values(upkeep.migrate_legacy_incidents(spark, store), "dias_duracion") == [5]
    assert not upkeep.add_duration_column(store)
