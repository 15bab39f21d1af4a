"""Tests for the absence and leave reports, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

from crewledger.loads import incidents
from crewledger.reports import absence, absence_kpis, leave
from tests.support import (
    FEBRUARY,
    JANUARY,
    TODAY,
    employee,
    incident,
    make_incident_record,
    jan,
    make_rows,
    values,
)

FAR_FUTURE = date(2099, 12, 31)


def test_weekly_kpis_count_each_employed_weekday_once(spark, warehouse):
    store = warehouse(
        areas=[{"id": 1, "name": "Yard"}, {"id": 2}],
        employees=[
            employee(1, area_id=1, active_since=jan(7), active_until=jan(10)),
            employee(2, area_id=1, active_since=jan(8), active_until=jan(14)),
            employee(3, area_id=2, active_since=jan(8)),
            employee(4, area_id=1),
        ],
        incidents=[
            incident(1, 1, jan(1), FAR_FUTURE),
            incident(2, 1, jan(9), jan(9)),
            incident(3, 2, jan(13), jan(14)),
        ],
    )
    assert values(absence_kpis.refresh_absence_kpi_weekly(spark, store)) == [
        (jan(1), "Yard", jan(7), 1, 1, 5, 0, 1, 0, 0, 100, 0),
        (jan(8), "Yard", jan(14), 2, 2, 5, 1, 1, 3, 50, 50, 30),
    ]


def test_one_day_gap_splits_absence_spells(spark, warehouse):
    ranges = [
        (1, jan(1), jan(5)),
        (1, jan(2), jan(3)),
        (1, jan(2), jan(3)),
        (1, jan(6), jan(6)),
        (1, jan(8), jan(9)),
    ]
    ranges += [
        (1, jan(8), jan(7)),
        (1, jan(7), None),
        (None, jan(7), jan(7)),
        (2, jan(7), jan(7)),
    ]
    store = warehouse(incidents=make_rows("employee_id start_date end_date", *ranges))
    assert values(absence.absence_spells(spark, store)) == [
        (1, jan(1), jan(6), 6, 4),
        (1, jan(8), jan(9), 2, 1),
        (2, jan(7), jan(7), 1, 1),
    ]


def test_absence_cost_attributes_each_day_once_to_latest_incident(spark, warehouse):
    ranges = [
        (1, jan(29), FEBRUARY, "flu"),
        (1, jan(31), jan(31), None),
        (2, jan(5), jan(5), "flu"),
    ]
    ranges += [(1, TODAY, FAR_FUTURE, "flu"), (9, jan(1), jan(9), "flu")]
    store = warehouse(
        employees=[employee(1, base_wage=300), employee(2)],
        incidents=make_rows("employee_id start_date end_date type_permission", *ranges),
    )
    assert values(absence.absence_cost(spark, store)) == [
        (JANUARY, None, None, 1, 1, 10),
        (JANUARY, None, "flu", 3, 2, 20),
        (FEBRUARY, None, "flu", 1, 1, 10),
        (TODAY, None, "flu", 1, 1, 10),
    ]


def test_short_absences_score_high_and_ties_share_a_rank(spark, warehouse):
    ranges = [
        (1, date(2023, 2, 1), date(2023, 3, 1)),
        (1, date(2024, 2, 29), FAR_FUTURE),
    ]
    ranges += [
        (2, jan(28), jan(31)),
        (2, FEBRUARY, date(2024, 2, 4)),
        (2, jan(30), jan(30)),
    ]
    store = warehouse(
        employees=[
            employee(1),
            employee(2),
            employee(3),
            employee(4, area_id=1),
            employee(5, status="inactivo"),
        ],
        incidents=make_rows("employee_id start_date end_date", *ranges),
    )
    assert values(absence.absence_disruption_score(spark, store)) == [
        (1, None, 2, 2, 8, 1),
        (2, None, 1, 8, 8, 1),
        (3, None, 0, 0, 0, 3),
        (4, 1, 0, 0, 0, 1),
    ]


def test_absence_takes_precedence_over_vacation_on_same_day(spark, warehouse):
    store = warehouse(
        employees=[
            employee(n, active_since=jan(n), active_until=jan(3)) for n in (1, 2)
        ],
        incidents=[incident(n, 1, jan(2), jan(2)) for n in (1, 2)],
        vacations=[incident(1, 1, jan(2), FAR_FUTURE), incident(2, 2, jan(3), jan(2))],
    )
    assert values(absence.daily_availability(spark, store)) == [
        (None, jan(1), 1, 0, 0, 1),
        (None, jan(2), 2, 1, 0, 1),
        (None, jan(3), 2, 0, 1, 1),
    ]


def test_unworked_days_are_capped_at_thirty_per_month(spark, warehouse):
    headers = [(1, JANUARY, 30), (1, JANUARY, 31), (1, FEBRUARY, 0.5), (2, JANUARY, 0)]
    headers += [(1, JANUARY, None), (1, None, 3)]
    store = warehouse(
        settlements=make_rows("employee_id pay_period dias_no_trabajados", *headers),
        incidents=[
            incident(1, 1, JANUARY, FEBRUARY),
            incident(2, 1, FEBRUARY, FEBRUARY),
        ],
    )
    assert values(absence.unworked_days_check(spark, store)) == [
        (2, 1, JANUARY, 31, 30, "more_in_payroll"),
        (3, 1, FEBRUARY, 0.5, 1, "more_in_incidents"),
    ]


def test_postnatal_leaves_are_listed_up_to_three_days_ahead(spark, warehouse):
    leaves = [
        (1, "Post Natal", date(2024, 3, 4)),
        (9, "Licencia Post Natal", jan(31)),
        (1, None, TODAY),
    ]
    leaves += [
        (1, "post natal", TODAY),
        (1, "Post Natal", None),
        (1, "Post Natal", date(2024, 3, 5)),
    ]
    store = warehouse(
        employees=[employee(1)],
        incidents=make_rows("employee_id type_permission end_date", *leaves),
    )
    returns_df = leave.postnatal_returns(spark, store)
    assert values(returns_df, "incident_id", "full_name", "days_left") == [
        (1, "Person 1", 3),
        (2, None, -30),
    ]


def test_parental_leaves_match_case_insensitively_without_unicode_normalization(
    spark, warehouse
):
    leaves = [(1, "NIÑO menor", TODAY, TODAY), (9, "Prenatal", JANUARY, FAR_FUTURE)]
    leaves += [(1, "nin\N{COMBINING TILDE}o", JANUARY, FAR_FUTURE)]
    leaves += [
        (1, "parental", JANUARY, date(2024, 2, 29)),
        (1, "parental", None, FAR_FUTURE),
    ]
    rows = make_rows("employee_id type_permission start_date end_date", *leaves)
    current_df = leave.current_parental_leaves(
        spark, warehouse(employees=[employee(1)], incidents=rows)
    )
    assert values(current_df, "incident_id", "rut") == [(1, "1-0"), (2, None)]


def test_enrich_vacations_keeps_invalid_ranges_and_unmatched_employees(
    spark, warehouse
):
    requests = [
        (1, jan(1), jan(3)),
        (9, jan(3), jan(1)),
        (1, jan(1), None),
        (None, jan(1), jan(3)),
    ]
    store = warehouse(
        employees=[employee(1)],
        vacations=make_rows("employee_id start_date end_date", *requests),
    )
    enriched_df = leave.enrich_vacations(spark, store)
    assert values(enriched_df, "id", "rut", "calendar_days") == [
        (1, "1-0", 3),
        (2, None, -1),
        (3, "1-0", None),
    ]


def test_incident_listing_sorts_null_dates_first_and_breaks_ties_by_id(
    spark, warehouse
):
    store = warehouse(
        employees=[employee(1, full_name=" ana\xa0 o'ÑEZ-ruiz ")],
        incidents=make_rows(
            "employee_id start_date",
            (1, jan(1)),
            (1, jan(2)),
            (1, None),
            (1, jan(2)),
            (9, jan(3)),
        ),
    )
    listing_df = leave.incident_listing(spark, store)
    assert values(listing_df, "position", "incident_id") == [
        (1, 3),
        (2, 2),
        (3, 4),
        (4, 1),
    ]
    assert set(values(listing_df, "employee_name")) == {"Ana O'Ñez-Ruiz"}


def test_reverting_to_earlier_state_creates_new_version(spark, warehouse):
    def make_record(seq, start, status, incident_id=1):
        return make_incident_record(
            seq, incident_id, 1, start, None, status=status, batch_date=jan(seq)
        )

    feed = [make_record(1, jan(5), "pending")] * 2 + [
        make_record(2, "2024-1-5", " pending")
    ]
    feed += [make_record(3, jan(5), "-"), make_record(4, jan(5), "")]
    store = warehouse(
        incident_feed=[
            *feed,
            make_record(5, jan(5), "pending"),
            make_record(6, jan(5), "pending", 0),
        ]
    )
    history_df = leave.incident_version_history(spark, store)
    assert values(
        history_df, "version", "status", "valid_from", "valid_to", "sightings"
    ) == [
        (1, "pending", jan(1), jan(3), 2),
        (2, None, jan(3), jan(5), 2),
        (3, "pending", jan(5), None, 1),
    ]


def test_incident_created_over_seven_days_after_end_date_counts_as_missed(
    spark, warehouse
):
    created_times = [
        datetime(2024, 1, 10, 23, 59) + timedelta(days=delay) for delay in range(-2, 18)
    ]
    store = warehouse(
        incidents=[
            incident(n, 1, jan(10), jan(12), created_at=ts)
            for n, ts in enumerate([*created_times, None])
        ]
    )
    assert values(leave.late_incident_arrivals(spark, store)) == [
        (JANUARY, None, 20, 8, 7.5, 16, 17)
    ]


def test_consolidate_incidents_assigns_first_matching_outcome(spark, warehouse):
    feed = [
        *[
            make_incident_record(
                1,
                1,
                1,
                jan(1),
                jan(3),
                feed="ABSENCES",
                absence_type_code=" late ",
                licence_type="x",
            )
        ]
        * 2,
        make_incident_record(2, 0, 9, None, None),
        make_incident_record(3, 3, 9, None, None, days_count="1e10"),
        make_incident_record(4, 4, 1, None, None, days_count="1e10"),
        make_incident_record(
            5,
            5,
            1,
            "soon",
            None,
            feed="other",
            type_permission="",
            licence_type="flu",
            days_count="0.5",
        ),
    ]
    records_df = incidents.consolidate_incidents(
        spark, warehouse(employees=[employee(1)], incident_feed=feed)
    )
    assert values(records_df, "seq", "type_permission", "days_count", "outcome") == [
        (1, "late", 3, "accepted"),
        (2, None, None, "dropped"),
        (3, None, None, "skipped"),
        (4, None, None, "rejected"),
        (5, "flu", 0, "accepted"),
    ]


def test_superseded_incidents_are_previewed_then_deleted_and_logged(spark, warehouse):
    store = warehouse(
        employees=[employee(1)],
        incidents=[
            incident(1, 1, jan(1), jan(9), status="stored"),
            incident(2, 1, jan(5), jan(20)),
        ],
        incident_feed=[
            make_incident_record(seq, 10 + seq, 1, jan(2), jan(end))
            for seq, end in ((1, 8), (2, 8), (3, 9))
        ],
    )
    assert values(
        incidents.superseded_incidents(spark, store), "id", "by_seq", "by_id"
    ) == [(1, 1, 11), (11, 2, 12)]
    assert values(incidents.sync_incidents(spark, store), "id") == [2, 12, 13]
    deleted_df = store.read(incidents.DELETED_INCIDENTS)
    assert values(deleted_df, "id", "status", "seq") == [
        (1, "stored", None),
        (11, None, 1),
    ]
