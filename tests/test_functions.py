from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import date_add, lit, struct

from crewledger.clock import month_series, previous_month
from crewledger.functions import json_text, parsing, text
from crewledger.functions.periods import DAY, MONTH, WEEK
from crewledger.session import create_small_df

# RUTs and names are synthetic, and some are deliberately malformed.
CASES = {
    text.trimmed: {"\t a b\xa0\u2003": "a b", "  ": "", "\u200bx": "\u200bx"},
    text.clean_text: {" x ": "x", " - ": None, "": None, "--": "--"},
    text.fold_label: {" ÑU ": "ñu", None: ""},
    text.first_word: {"\xa0Ana\tMaría": "Ana", " ": None},
    text.has_text: {"\xa0\t": False, " a": True, None: False},
    text.single_spaced: {" a\xa0\t b ": "a b"},
    text.title_case: {"ÁLVARO o'ñEZ-de la 3RA": "Álvaro O'Ñez-De La 3ra", "": ""},
    text.national_id_key: {
        "12.345.678-K": "12345678-k",
        " 12 345678-9 ": "12345678-9",
        "-": None,
        "": None,
    },
    parsing.as_number: {
        **{"100.0": 100.0, " -1.9\t": -1.9, "+2e3": 2000.0, ".5": 0.5},
        **dict.fromkeys(
            [
                "N/A",
                "-",
                "",
                "null",
                "1,5",
                "1d",
                "NaN",
                "Infinity",
                "1e999",
                "0x1",
                "١",
            ]
        ),
    },
    parsing.as_whole: {
        **{"12": 12, "12.0": 12, "1.2e1": 12, "9007199254740993": 9007199254740993},
        **{
            "1e17": 10**17,
            "9007199254740993.0": 9007199254740993,
            "-9.223372036854775808e18": -(2**63),
        },
        **dict.fromkeys(
            [
                "12.5",
                "x",
                "9223372036854775808",
                "9007199254740993.5",
                "1e19",
                "1e999999999",
            ]
        ),
    },
    parsing.as_truncated: {
        "0.5": 0,
        "-1.9": -1,
        "99999999999": 99999999999,
        "1e999": float("inf"),
        "N/A": None,
    },
    parsing.as_flag: {"true": True, " false ": False, "1": None, "yes": None},
    parsing.as_measure: {
        "true": 1.0,
        " false": 0.0,
        "7": 7.0,
        " 7.25 ": 7.25,
        "$ 1.0": None,
        "": None,
    },
    parsing.as_date: {
        **dict.fromkeys(
            ["2024-01-05", " 2024-1-5 ", "2024-01-05T10:00:00Z"], date(2024, 1, 5)
        ),
        **dict.fromkeys(
            [
                "2023-02-30",
                "0000-00-00",
                "0000-01-01",
                "2024",
                "05/01/2024",
                "2024-1-5T10:00",
                " ",
            ]
        ),
    },
    parsing.as_local_time: {
        **dict.fromkeys(
            ["2024-01-05T10:00:00.5-03:00", "2024-01-05T10:00:00Z"],
            datetime(2024, 1, 5, 10),
        ),
        **dict.fromkeys(
            ["2024-01-05T10:00:00-03:00", "2024-01-05", "2024-01-05 25:00:00"]
        ),
    },
    parsing.as_instant: {
        "2024-01-05T10:00:00.25-03:00": datetime(
            2024, 1, 5, 13, 0, 0, 250000, timezone.utc
        ),
        "2024-01-05T10:00": datetime(2024, 1, 5, 10, tzinfo=timezone.utc),
        "2024-01-05": datetime(2024, 1, 5, tzinfo=timezone.utc),
        "now": None,
    },
}


def evaluate(spark, expression, inputs, dtype="string"):
    return (
        create_small_df(spark, f"value {dtype}", zip(inputs))
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_is_independent_of_session_config(spark, configure, function, ansi):
    configure(
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    cases = {None: None, **CASES[function]}
    assert dict(zip(cases, evaluate(spark, function("value"), cases))) == cases


def test_clean_text_truncates_after_trimming(spark):
    assert evaluate(spark, text.clean_text("value", 5), [" abcdefg "]) == ["abcde"]


def test_first_non_empty_treats_whitespace_as_non_empty(spark):
    assert evaluate(
        spark, text.first_non_empty("value", lit("next")), [None, "", " "]
    ) == ["next", "next", " "]


def test_parse_month_returns_null_for_invalid_month(spark):
    months = evaluate(
        spark, parsing.parse_month(lit("2024"), "value"), ["3", "13", "feb", None]
    )
    assert months == [date(2024, 3, 1), None, None, None]


def test_parse_json_object_requires_single_well_formed_object(spark):
    texts = [
        '{"a": 1}',
        "{}",
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        "[]",
        "null",
        '""',
        "",
    ]
    texts += [
        '{"id":5},"name":"x"',
        '{"a":1},{"a":2}',
        '{"a":1}],"seal":0}',
        '{"a": [tru], "b": 1}',
        '{"a":1}],"b":[',
    ]
    assert (
        evaluate(spark, json_text.parse_json_object("value", "a string"), texts)
        == [{"a": "1"}, {"a": None}] + [None] * 14
    )


def test_json_number_literals_are_preserved(spark):
    items = [
        "1.10",
        '{"a":[12345678.50,9007199254740993.0,-0,1E+2,7]}',
        '{"1.5":"\\\\","b":"\\":1.50,"}',
    ]
    assert evaluate(
        spark,
        json_text.extract_array_elements("value", "data"),
        [f'{{"data": [{" , ".join(items)}]}}'],
    ) == [items]
    quoted = [
        '{"a":["12345678.50","9007199254740993.0","-0","1E+2",7]}',
        items[2],
        "{1.5:01.5}",
    ]
    assert (
        evaluate(spark, json_text.quote_numbers("value"), [*items[1:], "{1.5:01.5}"])
        == quoted
    )


def test_round_to_cents_rounds_half_away_from_zero(spark):
    cents = evaluate(
        spark,
        parsing.round_to_cents("value"),
        [1.005, -0.125, 7.0, 1e20, None],
        "double",
    )
    assert cents == [
        Decimal("1.01"),
        Decimal("-0.13"),
        Decimal(7),
        Decimal(10**20),
        None,
    ]


@pytest.mark.parametrize("period", [DAY, WEEK, MONTH], ids=["day", "week", "month"])
def test_period_bitmasks_match_calendar(spark, period):
    days = [date(1969, 11, 20) + timedelta(days=step * 53) for step in range(400)]
    period_index = period.number("value")
    period_struct = struct(
        period.start(period_index).alias("start"),
        period.length(period_index).alias("length"),
        period.weekdays(period_index).alias("weekdays"),
        period.days_between(period_index, "value", date_add("value", 3)).alias(
            "next_four"
        ),
    )
    for day, actual in zip(days, evaluate(spark, period_struct, days, "date")):
        span = [
            actual["start"] + timedelta(days=offset)
            for offset in range(actual["length"])
        ]
        assert (
            actual["start"]
            == {
                DAY: day,
                WEEK: day - timedelta(days=day.weekday()),
                MONTH: day.replace(day=1),
            }[period]
        )
        assert actual["weekdays"] == sum(
            1 << bit for bit, other in enumerate(span) if other.weekday() < 5
        )
        assert actual["next_four"] == sum(
            1 << bit for bit, other in enumerate(span) if 0 <= (other - day).days <= 3
        )


def test_month_helpers_handle_year_boundary():
    assert previous_month(date(2024, 1, 31)) == date(2023, 12, 1)
    assert month_series(date(2023, 12, 15), date(2024, 1, 1)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    assert month_series(date(2024, 2, 1), date(2024, 1, 1)) == []
