"""Parse raw strings into typed values. Invalid input returns null and never raises.

Each parser validates the format first, because Spark's casts are too lenient: they accept `1d` as a
number, `yes` as a boolean and `2024` as a date. Nearly all values have a simple format, and those
take a fast path that is several times faster than the full regex.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    make_date,
    nanvl,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rint,
    when,
)

from crewledger.functions.text import ColumnOrName, to_column, trimmed

_SPACE = r"\p{IsWhite_Space}*+"
_END = _SPACE + r"\z"
_YEAR = r"(?!0000)\d{4}"

# Each pattern captures the substring to cast. A date is the first ten characters, so a shorter one must end the string.
_NUMBER = rf"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){_END}"
_FLAG = rf"(true|false){_END}"
_DATE = rf"({_YEAR}-(?:\d\d-\d\d|\d\d?-\d\d?(?={_END})))"
_LOCAL_TIMESTAMP = rf"({_YEAR}-\d\d?-\d\d?[T ]\d\d?:\d\d?:\d\d?)Z?(?:\.|{_END})"
_ISO_TIMESTAMP = rf"^({_YEAR}-\d\d?-\d\d?)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"

_PLAIN_NUMBER = r"-?\d{1,15}+(?:\.\d++)?"

MONEY_TYPE = "decimal(24,2)"


def _extract_and_cast(text: ColumnOrName, pattern: str, kind: str) -> Column:
    # A non-match must yield null, not an empty string: each failed cast incurs the cost of a JVM exception.
    return get(regexp_extract_all(text, lit(f"^{_SPACE}{pattern}")), 0).try_cast(kind)


def _when_full_match(text: Column, pattern: str, value: Column) -> Column:
    return when(text.rlike(rf"^{pattern}\z"), value)


def as_number(text: ColumnOrName) -> Column:
    """Parse a decimal number as a finite double."""
    text = to_column(text)
    number = _extract_and_cast(text, _NUMBER, "double")
    return _when_full_match(text, _PLAIN_NUMBER, text.try_cast("double")).when(
        F.abs(number) < math.inf, number
    )


def as_whole(text: ColumnOrName, kind: str = "bigint") -> Column:
    """Parse an integral value, such as `12`, `12.0` or `1.2e1`, if it fits the integer type `kind`."""
    text = to_column(text)
    number = _extract_and_cast(text, _NUMBER, "double")
    # A double represents integers exactly only up to 2^53.
    decimal = _extract_and_cast(text, _NUMBER, "decimal(38,18)")
    exact = when(F.abs(number) < 2**53, number.try_cast(kind)).when(
        decimal % 1 == 0, decimal.try_cast(kind)
    )
    return _when_full_match(text, r"-?\d++", text.try_cast(kind)).when(
        rint(number) == number, exact
    )


def as_truncated(text: ColumnOrName) -> Column:
    """Parse a number and truncate it toward zero. The result stays a double so a range check can still reject it."""
    text = to_column(text)
    number = _extract_and_cast(text, _NUMBER, "double")
    fast_path = _when_full_match(
        text, _PLAIN_NUMBER, text.try_cast("double").try_cast("bigint")
    )
    return fast_path.otherwise(nanvl(number - number % 1, number))


def as_flag(text: ColumnOrName) -> Column:
    """Parse `true` or `false` as a boolean."""
    text = to_column(text)
    return (
        when(text == "true", True)
        .when(text == "false", False)
        .otherwise(_extract_and_cast(text, _FLAG, "boolean"))
    )


def as_measure(text: ColumnOrName) -> Column:
    """Parse a payroll measure as a double, mapping booleans to 1 or 0."""
    text = to_column(text)
    boolean_value = when(
        text.rlike(f"^{_SPACE}{_FLAG}"), text.contains("true").cast("double")
    )
    return boolean_value.otherwise(as_number(text))


def as_date(text: ColumnOrName) -> Column:
    """Parse the leading year-month-day as a date, or null if it is not a valid calendar date."""
    text = to_column(text)
    return _when_full_match(
        text, r"[12]\d\d\d-\d\d-\d\d", text.try_cast("date")
    ).otherwise(_extract_and_cast(text, _DATE, "date"))


def as_local_time(text: ColumnOrName) -> Column:
    """Parse a local timestamp as `timestamp_ntz`, dropping fractional seconds and anything after them."""
    return _extract_and_cast(text, _LOCAL_TIMESTAMP, "timestamp_ntz")


def as_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp. A missing offset means UTC, regardless of the session time zone."""
    text = trimmed(text)

    def get_group(index: int, default: str) -> Column:
        return regexp_replace(
            regexp_extract(text, _ISO_TIMESTAMP, index), r"^\z", default
        )

    normalized = concat(
        get_group(1, ""),
        lit("T"),
        get_group(2, "00:00"),
        get_group(3, ":00"),
        get_group(4, "Z"),
    )
    return when(text.rlike(_ISO_TIMESTAMP), normalized.try_cast("timestamp"))


def parse_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the given month, or null if the year or month is invalid."""
    year = as_whole(year, "int")
    month = as_whole(month, "int")
    return when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )


def parse_as_type(text: ColumnOrName, kind: str) -> Column:
    """Parse a string as `kind`, the Spark SQL type of the target column."""
    if kind in ("int", "bigint"):
        return as_whole(text, kind)
    if kind == "double" or kind.startswith("decimal"):
        return as_number(text).try_cast(kind)
    parsers = {
        "date": as_date,
        "boolean": as_flag,
        "timestamp_ntz": as_local_time,
        "timestamp": as_instant,
    }
    return parsers[kind](text)


def round_to_cents(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal with two places, rounding half away from zero."""
    amount = to_column(amount)
    # Casting a double to decimal goes through a string, which integral amounts can skip.
    is_integral = (rint(amount) == amount) & (F.abs(amount) < 2**53)
    return when(is_integral, amount.cast("bigint").cast(MONEY_TYPE)).otherwise(
        amount.cast(MONEY_TYPE)
    )
