"""Test extraction of saved pages to raw tables and recovery of unmapped fields against a pure-Python reference."""

import json
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType, LongType, StructType

from crewledger import Warehouse
from crewledger.loads.payroll import backfill_payroll
from crewledger.operators import ordering
from crewledger.plans.extraction import MAIN_FEEDS, extract_feeds, get_batch_statuses
from crewledger.plans.recovery import (
    PAYMENT_FIELDS,
    recover_payslip_fields,
    stored_payslip_fields,
    with_json_fields,
)
from crewledger.schemas import (
    EMPLOYEE_FEED,
    INCIDENT_FEED,
    PAYROLL_FEED,
    SETTLEMENT_ITEMS,
    SETTLEMENTS,
)
from crewledger.session import create_small_df
from tests.support import FEBRUARY, JANUARY, TODAY, make_payslip, make_response, values

YESTERDAY = date(2024, 2, 29)


def envelope_of(saved):
    """Parse a response's JSON body, keeping numbers as their original text. Return None if it failed or is invalid."""
    try:
        parsed = json.loads(saved["body"], parse_int=str, parse_float=str)
        return (
            parsed
            if saved["http_status"] == 200 and isinstance(parsed["data"], list)
            else None
        )
    except (TypeError, ValueError, KeyError):
        return None


def simulate_pagination(feed, responses):
    records = []
    for page in count(1):
        attempts = [response for response in responses if response["page"] == page][:5]
        if not (envelope := next(filter(None, map(envelope_of, attempts)), None)):
            return None
        records += envelope["data"]
        if (
            len(envelope["data"]) < 100
            if feed == "payroll"
            else not envelope["pagination"].get("next")
        ):
            return records


@pytest.fixture(scope="module")
def batches(data_dir):
    """Map each (batch date, load period, feed) to its records, in load order. Failed batches map to None."""
    extracts, result = defaultdict(list), {}
    for response in (
        pq.read_table(data_dir / "sf0.01/source_pages.parquet")
        .sort_by("response_id")
        .to_pylist()
    ):
        batch = (
            response["batch_date"],
            response["load_period"] or date.min,
            MAIN_FEEDS.index(response["feed"]),
        )
        extracts[batch, response["extract_id"]].append(response)
    for ((batch_date, month, feed), _), responses in sorted(extracts.items()):
        batch = (batch_date, month, MAIN_FEEDS[feed])
        records = simulate_pagination(MAIN_FEEDS[feed], responses)
        result[batch] = (
            None
            if records is None or result.get(batch, []) is None
            else result.get(batch, []) + records
        )
    return result


def number(value):
    is_number = isinstance(value, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip()
    )
    return Decimal(value.strip()) if is_number else None


def coerce_to_type(value, dtype):
    if isinstance(dtype, StructType):
        is_object = isinstance(value, dict)
        return (
            {
                field.name: coerce_to_type(value.get(field.name), field.dataType)
                for field in dtype
            }
            if is_object
            else None
        )
    if isinstance(dtype, ArrayType):
        return (
            [coerce_to_type(item, dtype.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    if isinstance(dtype, LongType):
        value = number(value)
        return (
            int(value)
            if value is not None and abs(value) < 2**63 and value == int(value)
            else None
        )
    return json.dumps(value) if isinstance(value, bool) else value


def test_raw_tables_match_source_records(spark, data_dir, tmp_path, batches):
    store = Warehouse(spark, data_dir / "sf0.01", tmp_path)
    summary = values(
        extract_feeds(spark, store), "table_name", "seq", "failed", "nested_elements"
    )
    snapshots = [
        batch
        for batch, records in batches.items()
        if batch[2] == "employees" and records is not None
    ]
    table_batches = [
        (EMPLOYEE_FEED, snapshots[-1:]),
        (
            INCIDENT_FEED,
            [
                batch
                for batch in batches
                if batch[2] in MAIN_FEEDS[1:4] and batches[batch]
            ],
        ),
        (PAYROLL_FEED, [batch for batch in batches if batch[2] == "payroll"]),
    ]
    expected_summary = []
    for table, keys in table_batches:
        raw_df = store.read(table).drop("raw_payload", "fetch_error")
        entries = [
            (batch, record)
            for batch in keys
            for record in ([None] if batches[batch] is None else batches[batch])
        ]
        expected = []
        for seq, (batch, record) in enumerate(entries, 1):
            row = coerce_to_type(
                record if isinstance(record, dict) else {}, raw_df.schema
            )
            metadata = dict(zip(("batch_date", "load_period", "feed"), batch), seq=seq)
            expected.append(
                {name: metadata.get(name, value) for name, value in row.items()}
            )
            nested = row.get("jobs") or row.get("lines_settlement") or []
            expected_summary.append(
                (table.name, seq, batches[batch] is None, len(nested))
            )
        assert raw_df.toArrow().sort_by("seq").to_pylist() == expected
    assert summary == expected_summary
    statuses = [
        status
        for feed in MAIN_FEEDS
        for status in get_batch_statuses(store, feed).values()
    ]
    assert (
        sum(bool(status["error"]) for status in statuses)
        == list(batches.values()).count(None)
        > 0
    )


def test_failed_account_fails_its_batch_and_rerun_is_idempotent(spark, warehouse):
    job = {
        "id": "7.0",
        "role": "no object",
        "boss": {"id": 1.5, "rut": 3},
        "base_wage": 1.1,
    }
    store = warehouse(
        source_pages=[
            make_response(
                1,
                "employees",
                [{"id": 1, "current_job": job, "jobs": [5, job]}, [{"id": 9}]],
                batch_date=YESTERDAY,
            ),
            make_response(2, "employees", [{"id": 2}]),
            make_response(3, "employees", [], extract_id=2, http_status=401),
            make_response(4, "Employees", [{"id": 3}]),
            make_response(5, "payroll", [{"liquidacion_id": 4}]),
            make_response(6, "payroll", [], load_period=JANUARY, http_status=None),
            make_response(
                7,
                "absences",
                [{"id": 5, "seq": 99, "days_count": "2"}],
                load_period=JANUARY,
            ),
        ]
    )
    for _ in range(2):
        assert values(extract_feeds(spark, store)) == [
            ("employee_feed", 1, "employees", YESTERDAY, None, False, 1, None, 1.1, 2),
            (
                "employee_feed",
                2,
                "employees",
                YESTERDAY,
                None,
                False,
                None,
                None,
                None,
                0,
            ),
            ("incident_feed", 1, "absences", TODAY, None, False, 5, None, 2.0, 0),
            ("payroll_feed", 1, "payroll", TODAY, JANUARY, True, None, None, None, 0),
        ]
    first_row = store.read(EMPLOYEE_FEED).filter("seq = 1").first()
    assert first_row.jobs == [None, first_row.current_job]
    assert [first_row.current_job[name] for name in job] == [
        7,
        None,
        (None, "3"),
        "1.1",
    ]
    assert get_batch_statuses(store, "employees")[f"employees/{TODAY}"] == {
        "whole": False,
        "error": "denied on page 1",
    }


def test_recovers_unmapped_fields_from_stored_headers_without_source(
    spark, data_dir, tmp_path, batches
):
    def parse_date(text):
        try:
            return date(
                *map(
                    int,
                    re.fullmatch(
                        r"(\d{4})-(\d\d?)-(\d\d?)", text.strip()[:10]
                    ).groups(),
                )
            )
        except (AttributeError, ValueError):
            return None

    by_month = {
        month: rows
        for (_, month, feed), rows in batches.items()
        if feed == "payroll" and rows is not None
    }
    expected, source_records = [], []
    for month, records in sorted(by_month.items()):
        for record_no, record in enumerate(records, 1):
            row = coerce_to_type(record, StructType.fromDDL(PAYROLL_FEED.ddl)) or {
                "employee_id": None
            }
            if row["employee_id"] is None or len(row["rut"] or "") > 20:
                continue
            if row["closed"] is not None and row["closed"].strip() not in (
                "true",
                "false",
            ):
                continue
            payment = (
                record["payment"] if isinstance(record.get("payment"), dict) else {}
            )
            shares = (
                record["cost_allocation"]
                if isinstance(record.get("cost_allocation"), list)
                else None
            )
            valid_shares = [
                share
                for share in shares or []
                if share and number(share.get("percent")) is not None
            ]
            cost_center = max(
                valid_shares, key=lambda share: number(share["percent"]), default={}
            ).get("cost_center")
            cost = number(record.get("employer_cost"))
            pay_fields = (
                parse_date(payment.get("date")),
                payment.get("method"),
                None if cost is None else float(cost),
            )
            ids = month, record_no, row["liquidacion_id"], row["employee_id"]
            expected.append(
                (
                    *ids,
                    *pay_fields,
                    None if shares is None else len(shares),
                    cost_center,
                )
            )
            source_records.append(record)

    assert (
        values(
            recover_payslip_fields(
                spark, Warehouse(spark, data_dir / "sf0.01", tmp_path)
            )
        )
        == expected
    )
    without_source = Warehouse(spark, output=tmp_path)
    assert values(recover_payslip_fields(spark, without_source)) == expected
    stored_rows = values(
        without_source.read(SETTLEMENTS), "load_period", "record_no", "raw_payload"
    )
    assert [
        json.loads(payload, parse_int=str, parse_float=str)
        for *_, payload in stored_rows
    ] == source_records


def test_invalid_value_affects_only_its_own_field(spark):
    shares = '[null, 7, {"percent": "x"}, {"percent": " 5e1", "cost_center": 1.10}, {"percent": 50}, {"percent": 9}]'
    records = [
        f'{{"payment": {{"date": "2024-1-5", "method": " ñ "}}, "employer_cost": "1e3", "cost_allocation": {shares}}}',
        '{"payment": "{\\"method\\": \\"cash\\"}", "employer_cost": true, "cost_allocation": {"percent": 1}}',
        '{"payment": {"date": "2023-02-30", "method": [1]}, "employer_cost": 1, "employer_cost": 2}',
        '{"cost_allocation": [{"cost_center": "a"}]}',
        "[1]",
        "{",
        None,
    ]
    df = create_small_df(spark, "id int, raw_payload string", enumerate(records))
    assert values(with_json_fields(df, PAYMENT_FIELDS).drop("raw_payload")) == [
        (0, date(2024, 1, 5), " ñ ", 1000.0, 6, "1.10"),
        (1, None, None, None, None, None),
        (2, None, None, 2.0, None, None),
        (3, None, None, None, 1, None),
        *((n, None, None, None, None, None) for n in (4, 5, 6)),
    ]


def test_numbers_records_per_month_and_extracts_custom_json_paths(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 1)
    feed = [
        make_payslip(90, JANUARY, ["1", "2"]),
        make_payslip(5, employee_id=None),
        make_payslip(7, amounts=["3", "4"]),
        make_payslip(64),
    ]
    store = warehouse(payroll_feed=feed)
    backfill_payroll(spark, store, first_month=JANUARY)
    field_specs = {
        "second_line": {"path": "$.lines_settlement[1].amount", "type": "int"}
    }
    actual = values(stored_payslip_fields(spark, store, field_specs))
    assert actual == [
        (JANUARY, 1, 90, 90, 2),
        (FEBRUARY, 2, 7, 7, 4),
        (FEBRUARY, 3, 64, 64, None),
    ]
    assert values(store.read(SETTLEMENT_ITEMS), "id", "liquidacion_id") == list(
        enumerate([90, 90, 5, 7, 7, 64], 1)
    )
