"""Strict JSON parsing that preserves numeric precision.

By default, Spark ignores trailing content after the first value and converts every number with a decimal
point or an exponent to a double, even when the target field is a string.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

from crewledger.functions.text import ColumnOrName, to_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_END_SENTINEL = '{"#end#":true}'

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Group 2 is the next unquoted number that conversion to double could alter; group 1 is the text before it.
_NEXT_INEXACT_NUMBER = rf'\G((?:[^"\d-]++|{JSON_STRING}|(?!-0)-?\d++(?![.eE]))*+)({JSON_NUMBER})(?=\s*[,\]}}])'


def _parse_with_sentinel(
    text: ColumnOrName, data_type: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse the text into `[value, sentinel]`, or null unless it is exactly one well-formed value of `data_type`.

    The text is wrapped in an array before the sentinel, so trailing content fails to parse or displaces the sentinel.
    """
    wrapped = concat(lit('{"#list#":['), text, lit(f",{_END_SENTINEL}]}}"))
    parsed = from_json(
        wrapped, f"`#list#` array<{data_type}>, fault string", _STRICT_JSON_OPTIONS
    )

    def is_valid(result: Column) -> Column:
        return (
            result["fault"].isNull()
            & (size(result["#list#"]) == 2)
            & is_sentinel(get(result["#list#"], 1))
        )

    return get(F.filter(array(parsed), is_valid), 0)["#list#"]


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse the text into a struct, or null unless it is exactly one well-formed JSON object matching `schema`."""
    elements = _parse_with_sentinel(
        text, f"struct<{schema}, `#end#` boolean>", lambda last: last["#end#"]
    )
    return get(transform(elements, lambda value: value.dropFields("`#end#`")), 0)


def is_valid_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one well-formed JSON value of any type."""
    return _parse_with_sentinel(
        text, "string", lambda last: last == _END_SENTINEL
    ).isNotNull()


def _replace_inexact_numbers(text: ColumnOrName, replacement: str) -> Column:
    """Replace numbers that conversion to double could alter. Most texts have none, so a cheap regex runs first."""
    text = to_column(text)
    return when(
        text.rlike(r"\d[.eE]|-0(?!\d)"),
        regexp_replace(text, _NEXT_INEXACT_NUMBER, replacement),
    ).otherwise(text)


def quote_numbers(text: ColumnOrName) -> Column:
    """Quote the JSON numbers that would otherwise be altered when parsed into a string field."""
    return _replace_inexact_numbers(text, '$1"$2"')


def extract_array_elements(text: ColumnOrName, field: str) -> Column:
    """Extract the elements of a JSON object's array field as strings, preserving numeric literals verbatim."""

    def unwrap_numbers(element: Column) -> Column:
        unwrapped = regexp_replace(element, r'\{"#exact#":"([^"]*)"\}', "$1")
        return when(element.contains("#exact#"), unwrapped).otherwise(element)

    wrapped = _replace_inexact_numbers(text, '$1{"#exact#":"$2"}')
    return transform(
        from_json(wrapped, f"`{field}` array<string>")[field], unwrap_numbers
    )
