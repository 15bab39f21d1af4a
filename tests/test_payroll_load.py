import json
from datetime import date, datetime

import pytest

from crewledger.loads import payroll, peru
from crewledger.loads.payroll_parts import clear_months
from crewledger.loads.upkeep import purge_repeated_payslips
from crewledger.plans.catch_up import catch_up
from crewledger.schemas import DEAD_LETTERS, PAYROLL_FEED, SETTLEMENT_ITEMS, SETTLEMENTS
from crewledger.sources.landing import get_batch_statuses, land_new_batches
from crewledger.sources.warehouse import Warehouse
from tests.support import (
    FEBRUARY,
    JANUARY,
    TODAY,
    make_df,
    make_payslip,
    make_response,
    values,
    work_done,
)

EARLIER_BATCH_DATE = date(2024, 2, 27)

INITIAL_TABLES = {
    "settlements": [
        {
            "id": n,
            "liquidacion_id": 100 + n,
            "employee_id": n,
            "anio": 2024,
            "mes": n,
            "pay_period": date(2024, n, 1),
        }
        for n in (1, 2)
    ],
    "settlement_items": [
        {"id": n, "liquidacion_id": payslip_id}
        for n, payslip_id in enumerate([101, 102, 2], 1)
    ],
}


def read_settlement_tables(store):
    return values(store.read(SETTLEMENTS)), values(store.read(SETTLEMENT_ITEMS))


def test_replace_payroll_month_is_idempotent(spark, warehouse):
    feed = [
        make_payslip(1, batch_date=EARLIER_BATCH_DATE),
        make_payslip(2, amounts=["1", "2"], income_gross="true"),
        make_payslip(3, year="1999"),
        make_payslip(4, liquidacion_id=None),
        make_payslip(5, employee_id=None),
        make_payslip(6, JANUARY),
    ]
    store = warehouse(**INITIAL_TABLES, payroll_feed=feed)
    headers_df = payroll.replace_payroll_month(spark, store)
    assert values(
        headers_df,
        "liquidacion_id",
        "periodo",
        "ingreso_bruto",
        "reloaded",
        "item_count",
    ) == [
        (None, "02-2024", None, True, 0),
        (2, "02-2024", 1.0, True, 3),
        (3, "02-1999", None, True, 1),
        (101, None, None, False, 1),
    ]
    assert store.note("load_settlements") == {
        "deleted": 1,
        "inserted": 3,
        "rejected": 1,
    }
    assert store.note("load_settlement_items") == {
        "deleted": 1,
        "inserted": 5,
        "rejected": 0,
    }
    assert (
        json.loads(
            store.read(SETTLEMENTS).filter("liquidacion_id = 3").first().raw_payload
        )["year"]
        == "1999"
    )
    first_run_tables = read_settlement_tables(store)
    assert all(len({row[0] for row in rows}) == len(rows) for rows in first_run_tables)
    payroll.replace_payroll_month(spark, store)
    assert (read_settlement_tables(store), store.read(DEAD_LETTERS).count()) == (
        first_run_tables,
        1,
    )


def test_payslip_from_another_load_period_is_replaced_when_its_month_loads(
    spark, warehouse
):
    early_payslip = {**make_payslip(7, liquidacion_id=9), "load_period": JANUARY}
    store = warehouse(
        payroll_feed=[
            make_payslip(1, JANUARY),
            early_payslip,
            make_payslip(9),
            make_payslip(2**61, amounts=["1"] * 8),
        ]
    )
    for month in (JANUARY, FEBRUARY):
        headers_df = payroll.replace_payroll_month(spark, store, month=month)
    assert values(headers_df, "liquidacion_id", "item_count") == [
        (1, 1),
        (9, 1),
        (2**61, 8),
    ]
    assert values(store.read(SETTLEMENT_ITEMS), "id") == list(range(1, 11))


def test_reload_reads_only_affected_partitions(spark, warehouse, monkeypatch):
    store = warehouse(
        payroll_feed=[
            make_payslip(1, JANUARY),
            make_payslip(2, batch_date=EARLIER_BATCH_DATE),
        ]
    )
    payroll.backfill_payroll(spark, store, first_month=JANUARY)
    partitions_read = set()
    original_read = Warehouse._read

    def spy_read(*args):
        df = original_read(*args)
        partitions_read.update(path.split("/")[-2] for path in df.inputFiles())
        return df

    feed_df = warehouse(payroll_feed=[make_payslip(3)]).read(PAYROLL_FEED)
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_read", spy_read)
        payroll.replace_months(store, feed_df, {FEBRUARY: TODAY}, TODAY)
    assert partitions_read == {f"part={FEBRUARY}"}
    assert values(store.read(SETTLEMENT_ITEMS), "id", "liquidacion_id") == [
        (1, 1),
        (2, 3),
    ]


def test_failed_fetch_or_write_leaves_month_unchanged(spark, warehouse, monkeypatch):
    store = warehouse(
        **INITIAL_TABLES,
        payroll_feed=[make_payslip(1), make_payslip(2, fetch_error="timeout")],
    )
    before = read_settlement_tables(store)
    assert values(payroll.replace_payroll_month(spark, store), "reloaded") == [
        False,
        False,
    ]
    monkeypatch.setattr(payroll, "file_dead_letters", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        payroll.replace_payroll_month(
            spark,
            warehouse(**INITIAL_TABLES, payroll_feed=[make_payslip(1, closed="soon")]),
        )
    assert read_settlement_tables(store) == before


def test_backfill_skips_failed_months_and_months_reload_independently(spark, warehouse):
    december = date(2023, 12, 1)
    feed = [
        make_payslip(1, december, fetch_error="timeout"),
        make_payslip(2, JANUARY, batch_date=EARLIER_BATCH_DATE, income_gross="7"),
        make_payslip(3, JANUARY, fetch_error="timeout"),
        make_payslip(4, rut="r" * 21),
        make_payslip(5),
    ]
    store = warehouse(**INITIAL_TABLES, payroll_feed=feed)
    assert values(payroll.backfill_payroll(spark, store, first_month=december)) == [
        (december, "failed", None, 0, 0, 0, 0, 0),
        (JANUARY, "loaded", EARLIER_BATCH_DATE, 1, 0, 1, 0, 7),
        (FEBRUARY, "loaded", TODAY, 1, 1, 1, 1, 0),
        (TODAY, "empty", None, 0, 0, 0, 0, 0),
    ]
    assert store.note("backfill_payroll") == {"loaded": 2, "empty": 1, "failed": 1}
    first_run_tables = read_settlement_tables(store)
    payroll.backfill_payroll(spark, store, first_month=december)
    assert read_settlement_tables(store) == first_run_tables

    january_partition = store.parts(SETTLEMENTS)[str(JANUARY)]
    payroll.replace_payroll_month(
        spark, warehouse(payroll_feed=[make_payslip(9, amounts=[])])
    )
    assert store.parts(SETTLEMENTS)[str(JANUARY)] == january_partition
    assert values(store.read(SETTLEMENTS), "liquidacion_id") == [2, 9]
    assert values(store.read(SETTLEMENT_ITEMS), "liquidacion_id") == [2]


def test_peru_load_keeps_month_when_later_fetch_is_empty_or_incomplete(
    spark, warehouse
):
    def make_extract(extract_id, records):
        return make_response(
            extract_id,
            "payroll_peru",
            records,
            extract_id=extract_id,
            load_period=FEBRUARY,
        )

    record = {
        "employee_id": "1",
        "document_number": "007",
        "lines_settlement": [{"type": "haber", "amount": 2.5}, 7],
    }
    store = warehouse(api_pages=[make_extract(1, [record, {"employee_id": 1.5}])])
    for _ in range(2):
        headers_df = peru.load_peru_payroll(spark, store)
        assert values(headers_df, "employee_id", "line_count", "line_earnings") == [
            (1, 2, 2.5)
        ]
    for responses in (
        [make_extract(2, [])],
        [make_extract(3, [record]), make_extract(4, [record] * 100)],
    ):
        assert peru.load_peru_payroll(spark, warehouse(api_pages=responses)).isEmpty()
    assert values(store.read(peru.SETTLEMENTS_PERU), "document_number") == ["007"]
    assert values(store.read(peru.SETTLEMENT_ITEMS_PERU), "document_number") == [
        "007",
        "007",
    ]


def test_payslip_deduplication_is_idempotent(spark, warehouse):
    rows = [
        {"id": n, "liquidacion_id": payslip_id, "employee_id": 1}
        for n, payslip_id in enumerate([7, 7, None, None])
    ]
    store = warehouse(
        settlements=rows, settlement_items=[*rows, {"id": 4, "liquidacion_id": 8}]
    )
    for removed_count in (1, 0):
        purge_repeated_payslips(spark, store)
        assert store.note("purge_repeated_payslips") == {
            "headers": removed_count,
            "lines": removed_count,
        }
    assert values(store.read(SETTLEMENT_ITEMS), "id") == [1, 2, 3, 4]


def test_clear_months_shuffles_payslips_but_not_line_items(spark, warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    old_items = [
        {
            "id": n,
            "liquidacion_id": n // 100,
            "create_at": datetime(2023, 5, 1, 2, n % 60),
        }
        for n in range(4000)
    ]
    recent_items = [
        {
            "id": 4000 + n,
            "liquidacion_id": 101 + n % 2,
            "create_at": datetime(2024, 2, 9, n),
        }
        for n in range(6)
    ]
    store = warehouse(
        settlements=INITIAL_TABLES["settlements"],
        settlement_items=old_items + recent_items,
    )
    with work_done(spark) as metrics, store.update() as txn:
        assert clear_months(txn, {FEBRUARY: TODAY}) == [(1, 1), (3, 4004)]
    assert values(store.read(SETTLEMENT_ITEMS), "id") == [
        *range(4000),
        4000,
        4002,
        4004,
    ]
    assert metrics["shuffled"] < len(old_items) / 10


def get_batch_row_counts(store, feed):
    land_new_batches(
        store, PAYROLL_FEED, make_df(store.spark, PAYROLL_FEED, feed), TODAY
    )
    catch_up(store, TODAY, PAYROLL_FEED)
    return [
        (batch["rows"], batch["line_rows"])
        for batch in get_batch_statuses(store, PAYROLL_FEED).values()
    ]


def test_payroll_backlog_scans_historical_line_items_once(spark, tmp_path):
    history_df = spark.range(5000).selectExpr(
        "id", "1000 + id as liquidacion_id", "timestamp_ntz'2023-05-01' as create_at"
    )
    SETTLEMENT_ITEMS.shape(history_df).write.parquet(
        str(tmp_path / "settlement_items.parquet")
    )
    feed = [make_payslip(day, batch_date=date(2024, 2, day)) for day in (20, 21, 22)]
    with work_done(spark) as metrics:
        assert (
            get_batch_row_counts(Warehouse(spark, tmp_path, tmp_path / "output"), feed)
            == [(1, 5001)] * 3
        )
    assert 5000 <= metrics["read"] < 6000


def test_backlog_load_over_dirty_history_matches_per_batch_loads(
    spark, warehouse, tmp_path
):
    headers = [
        *INITIAL_TABLES["settlements"] * 2,
        {"id": 3, "employee_id": 3, "anio": 2024, "mes": 2},
        {"id": 4, "employee_id": 4, "liquidacion_id": 104},
        {"id": 5, "employee_id": 5, "liquidacion_id": 105, "load_period": FEBRUARY},
    ]
    lines = [
        *INITIAL_TABLES["settlement_items"] * 2,
        {"id": 4, "create_at": datetime(2023, 5, 1)},
        {"id": 5, "liquidacion_id": 101, "create_at": datetime(2024, 1, 9)},
        {"id": 6, "create_at": datetime(2024, 2, 9, 1, 2, 3, 4)},
        {"id": 7, "liquidacion_id": 105, "load_period": FEBRUARY},
        {"id": 90, "liquidacion_id": 102, "create_at": datetime(2024, 2, 9)},
    ]
    feed = [
        make_payslip(1, batch_date=date(2024, 2, 19), fetch_error="timeout"),
        make_payslip(2, JANUARY, batch_date=EARLIER_BATCH_DATE),
        make_payslip(3, amounts=["1", "2"]),
    ]
    backlog_store = warehouse(settlements=headers, settlement_items=lines)
    per_batch_store = Warehouse(spark, backlog_store.inputs, tmp_path / "apart")
    row_counts = []
    for record in feed:
        get_batch_row_counts(per_batch_store, [record])
        row_counts.append(tuple(map(len, read_settlement_tables(per_batch_store))))
    assert (
        get_batch_row_counts(backlog_store, feed)
        == row_counts
        == [(7, 11), (6, 9), (3, 7)]
    )
    assert read_settlement_tables(backlog_store) == read_settlement_tables(
        per_batch_store
    )
