"""Test the pay reports and checks on small datasets with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from crewledger.loads import payroll
from crewledger.reports import pay, pay_checks
from crewledger.sources.pages import scan_period_pages
from crewledger.table import Table
from tests.support import (
    FEBRUARY,
    JANUARY,
    TODAY,
    employee,
    jan,
    make_payslip,
    make_response,
    make_snapshot_record,
    make_rows,
    values,
)

DECEMBER = date(2023, 12, 1)


def test_payslips_are_reconciled_in_cents(spark, warehouse):
    store = warehouse(
        settlements=make_rows(
            "liquidacion_id ingreso_bruto total_descuentos_legales total_otros_descuentos",
            *[(1, 0.26, 2, None), (2, 5, None, None), (2, 5, None, None), (3, 5, 1, 1)],
            *[(4, None, 0, 0), (None, 9, 9, 9)],
        ),
        settlement_items=make_rows(
            "liquidacion_id item_type amount",
            *[
                (1, "haber", 0.125),
                (1, "haber", 0.125),
                (1, "descuento", 2),
                (1, "Haber", 7),
                (2, "haber", 10),
            ],
            *[
                (3, "haber", 5),
                (3, "descuento", 1),
                (5, "haber", None),
                (None, "haber", 9),
            ],
        ),
    )
    assert values(pay_checks.payslip_reconciliation(spark, store)) == [
        (1, 1, 4, Decimal("0.26"), Decimal("0.26"), 2, 2, "ok"),
        (2, 2, 1, 10, 10, 0, 0, "repeated"),
        (3, 1, 2, 5, 5, 2, 1, "mismatch"),
        (4, 1, 0, 0, 0, 0, 0, "no_lines"),
        (5, 0, 1, 0, 0, 0, 0, "no_header"),
    ]


def test_restatements_compare_with_latest_successful_extract(spark, warehouse):
    stored = [
        (1, FEBRUARY, 10),
        (2, FEBRUARY, 10),
        (3, FEBRUARY, None),
        (1, JANUARY, 10),
    ]
    fetched = [
        make_payslip(1, income_gross="10.004", batch_date=jan(20)),
        *(
            make_payslip(seq, employee_id=2, income_gross="5", batch_date=jan(20))
            for seq in (2, 3)
        ),
        make_payslip(4, income_gross="N/A", batch_date=jan(20)),
        make_payslip(5, batch_date=jan(10)),
        make_payslip(6, fetch_error="timeout"),
        make_payslip(7, DECEMBER),
    ]
    store = warehouse(
        settlements=make_rows("employee_id pay_period ingreso_bruto", *stored),
        payroll_feed=fetched,
    )
    assert values(pay_checks.payroll_restatements(spark, store)) == [
        (FEBRUARY, 2, "changed", 1, 2, 10, 10),
        (FEBRUARY, 3, "removed", 1, 0, 0, 0),
        (FEBRUARY, 4, "added", 0, 1, 0, 0),
    ]


def test_coverage_requires_a_payslip_for_any_month_with_an_employed_day(
    spark, warehouse
):
    payslips = [
        (1, jan(15), 1),
        (1, FEBRUARY, 2),
        (1, FEBRUARY, None),
        (3, JANUARY, 3),
        (9, JANUARY, None),
        (2, None, 4),
    ]
    store = warehouse(
        employees=[
            employee(1, active_since=DECEMBER, active_until=jan(1)),
            employee(2, active_since=jan(31)),
            employee(3),
        ],
        settlements=make_rows("employee_id pay_period ingreso_bruto", *payslips),
    )
    assert values(pay_checks.payroll_coverage_gaps(spark, store)) == [
        (1, FEBRUARY, "paid_not_employed", 2, 2),
        (2, JANUARY, "unpaid", 0, 0),
        (2, FEBRUARY, "unpaid", 0, 0),
        (3, JANUARY, "paid_not_employed", 1, 3),
        (9, JANUARY, "unknown_employee", 1, 0),
    ]


def test_payslip_joins_to_job_as_of_month_end(spark, warehouse):
    jobs = [
        {"id": 5, "start_date": "2024-01-31", "base_wage": "1"},
        {
            "id": 6,
            "start_date": "2024-1-31",
            "base_wage": "N/A",
            "area_id": 7,
            "role": {"name": " Cook"},
        },
        {"id": 4, "start_date": "2024-02-01", "base_wage": "2.5"},
        {"id": 8, "start_date": "soon"},
    ]
    store = warehouse(
        employee_feed=[
            make_snapshot_record(1, 1, jobs=[{"id": 9, "start_date": "2020-01-01"}]),
            make_snapshot_record(
                2, 1, current_job={"id": 4, "start_date": "2020-01-01"}, jobs=jobs
            ),
        ],
        settlements=make_rows(
            "employee_id pay_period",
            (1, DECEMBER),
            (1, JANUARY),
            (1, FEBRUARY),
            (1, None),
            (2, JANUARY),
        ),
    )
    null_job = (None,) * 5
    assert values(
        pay_checks.payslip_job_as_of(spark, store).drop(
            "employee_id", "pay_period", "ingreso_bruto"
        )
    ) == [
        (1, *null_job),
        (2, 6, jan(31), 7, " Cook", None),
        (3, 4, FEBRUARY, None, None, 2.5),
        (4, *null_job),
        (5, *null_job),
    ]


def test_payroll_book_pivots_pay_items_and_partitions_by_month(spark, warehouse):
    lines = [
        ("haber", "sueldo_base", 1),
        ("haber", "sueldo_base", 1),
        ("haber", "pension", 3),
        ("haber", None, 4),
    ]
    lines += [
        ("descuento", "pension", 5),
        ("descuento", "Salud", 6),
        (None, "salud", 0.125),
        ("aporte", None, None),
    ]
    store = warehouse(
        settlements=make_rows(
            "liquidacion_id employee_id pay_period",
            (1, 8, DECEMBER),
            (1, 9, JANUARY),
            (2, 9, FEBRUARY),
        ),
        settlement_items=make_rows(
            "liquidacion_id item_type item_code amount", *((1, *line) for line in lines)
        ),
    )
    book_df = pay.payroll_book(spark, store)
    assert values(book_df.drop("rut")) == [
        (1, 9, JANUARY, 2, 0, 0, 7, 5, 0, 0, 6, Decimal("0.13")),
        (2, 9, FEBRUARY, *[0] * 9),
    ]
    partitions = store.parts(Table.like("payroll_book", book_df))
    assert {
        month: values(spark.read.parquet(partitions[month]), "liquidacion_id")
        for month in partitions
    } == {
        "2024-01": [1],
        "2024-02": [2],
    }


def test_cost_rollup_treats_null_as_a_group(spark, warehouse):
    payslips = [
        (1, JANUARY, 10, 8),
        (1, JANUARY, 20, None),
        (9, JANUARY, None, 1),
        (1, None, 99, 99),
    ]
    store = warehouse(
        areas=[
            {
                "id": 1,
                "first_level_name": "Co",
                "second_level_name": "Ops",
                "name": "Yard",
            }
        ],
        employees=[employee(1, area_id=1)],
        settlements=make_rows(
            "employee_id pay_period ingreso_bruto liquido_a_pagar", *payslips
        ),
    )
    assert values(pay.payroll_cost_rollup(spark, store).drop("pay_period")) == [
        (0, None, None, None, 3, 2, 30, 9),
        (1, None, None, None, 1, 1, 0, 1),
        (1, "Co", None, None, 2, 1, 30, 8),
        (2, None, None, None, 1, 1, 0, 1),
        (2, "Co", "Ops", None, 2, 1, 30, 8),
        (3, None, None, None, 1, 1, 0, 1),
        (3, "Co", "Ops", "Yard", 2, 1, 30, 8),
    ]


def test_remittances_normalize_institution_names_without_join_fanout(spark, warehouse):
    lines = [
        (1, 1, "descuento", " Unión", 1),
        (1, 1, "descuento", "UNIÓN", 2),
        (1, None, "descuento", "unión", None),
    ]
    lines += [
        (9, -70, "aporte", "union", 4),
        (1, 1, "haber", "unión", 8),
        (1, 1, "aporte", "\xa0", 8),
    ]
    store = warehouse(
        settlements=make_rows("liquidacion_id pay_period", (1, JANUARY), (1, FEBRUARY)),
        settlement_items=make_rows(
            "liquidacion_id employee_id item_type institution amount", *lines
        ),
    )
    assert values(pay.institution_remittances(spark, store)) == [
        (None, "union", "aporte", 1, 1, 4),
        (FEBRUARY, "unión", "descuento", 3, 1, 3),
    ]


def test_year_to_date_resets_in_january_and_skips_missing_months(spark, warehouse):
    payslips = [
        (1, DECEMBER, 10),
        (1, jan(5), 20),
        (1, JANUARY, 10),
        (1, TODAY, 50),
        (1, None, 99),
        (2, TODAY, None),
    ]
    store = warehouse(
        settlements=make_rows("employee_id pay_period ingreso_bruto", *payslips)
    )
    assert values(pay.year_to_date_earnings(spark, store)) == [
        (1, DECEMBER, 10, 10, None, 10),
        (1, JANUARY, 30, 30, 10, 20),
        (1, TODAY, 50, 80, None, 40),
        (2, TODAY, 0, 0, None, 0),
    ]


def test_overtime_ranking_keeps_top_ten_and_breaks_ties_by_lowest_id(spark, warehouse):
    lines = [(n, "horas_extra", 5) for n in range(1, 15)]
    lines += [
        (12, "horas_extra", 0.005),
        (11, "horas_extra", None),
        (11, "Horas_extra", 9),
    ]
    store = warehouse(
        employees=[*(employee(n, area_id=1) for n in range(1, 13)), employee(13)],
        settlement_items=make_rows("employee_id item_code amount", *lines),
    )
    assert values(
        pay.top_overtime_earners(spark, store),
        "place",
        "employee_id",
        "lines",
        "overtime",
    ) == [
        (1, 12, 2, Decimal("5.01")),
        *((n + 1, n, 1, 5) for n in range(1, 10)),
    ]


def test_frequent_items_include_codes_at_the_support_threshold(spark, warehouse):
    codes = ["base"] * 2996 + ["bonus"] * 3 + ["Base", None]
    store = warehouse(settlement_items=make_rows("item_code", *zip(codes)))
    assert values(pay.approx_frequent_pay_items(spark, store)) == [
        ("base", 2996, 3000),
        ("bonus", 3, 3000),
    ]


def test_line_items_are_cast_but_not_validated(spark, warehouse):
    lines = [
        {
            "type": "x" * 101,
            "amount": " 1e2 ",
            "taxable": "true",
            "imponible": "false",
            "anticipo": "1,5",
        },
        None,
    ]
    feed = [
        make_payslip(1, lines_settlement=lines),
        make_payslip(2, amounts=[]),
        make_payslip(3, fetch_error="timeout"),
    ]
    items_df = payroll.explode_settlement_items(
        spark, warehouse(payroll_feed=[*feed, make_payslip(4, lines_settlement=None)])
    )
    numeric_columns = "amount", "taxable", "imponible", "anticipo"
    assert values(
        items_df, "seq", "line_no", "employee_id", "item_type", *numeric_columns
    ) == [
        (1, 1, 1, "x" * 101, 100, 1, 0, None),
        (1, 2, 1, None, None, None, None, None),
    ]


def test_headers_report_rule_violations(spark, warehouse):
    feed = [
        make_payslip(1, closed=" true", income_gross="7"),
        {**make_payslip(2, employee_id=None, closed="soon"), "month": "13"},
        make_payslip(3, fetch_error="timeout"),
    ]
    headers_df = payroll.flatten_settlements(spark, warehouse(payroll_feed=feed))
    assert values(
        headers_df, "seq", "periodo", "anio", "ingreso_bruto", "cerrada", "error"
    ) == [
        (1, "02-2024", 2024, 7, True, None),
        (2, None, None, None, None, "employee_id: required; cerrada: type"),
    ]


def test_page_number_pagination_stops_at_first_partial_page(spark, warehouse):
    def make_page(response_id, extract_id, page_number, size):
        records = [{"n": n} for n in range(size)]
        return make_response(
            response_id,
            "payroll_peru",
            records,
            page_number,
            more=True,
            extract_id=extract_id,
            load_period=JANUARY,
        )

    store = warehouse(
        api_pages=[
            make_page(1, 1, 1, 100),
            make_page(2, 1, 2, 99),
            make_page(3, 1, 3, 5),
            make_page(4, 2, 1, 100),
        ]
    )
    records = values(
        scan_period_pages(spark, store), "record_no", "page", "pos", "record"
    )
    assert len(records) == 199
    assert records[99:101] == [(100, 1, 99, '{"n":99}'), (101, 2, 0, '{"n":0}')]
