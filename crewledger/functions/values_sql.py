"""DuckDB SQL fragments that mirror the cleaning and parsing rules for raw values.

Each `*_sql` module is a brute-force DuckDB reference implementation of its sibling module. It queries views
named after the tables and assumes the default run date. Tests compare the two; jobs never use the SQL version.
"""

from __future__ import annotations

from crewledger.clock import DEFAULT_RUN_DATE, NIGHTLY_START
from crewledger.table import Field

TODAY = f"DATE '{DEFAULT_RUN_DATE}'"
NOW = f"TIMESTAMP '{DEFAULT_RUN_DATE} {NIGHTLY_START}'"

_SPACE = r"[\s\x0B\x{85}\p{Z}]"


def trim_sql(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def collapse_whitespace_sql(text: str) -> str:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return f"trim(regexp_replace({text}, '{_SPACE}+', ' ', 'g'))"


def normalize_text_sql(text: str) -> str:
    """Trim and lowercase the text, replacing null with an empty string."""
    return f"coalesce(lower({trim_sql(text)}), '')"


def clean_text_sql(text: str) -> str:
    """Trim the text and replace placeholders with null."""
    return f"nullif(nullif({trim_sql(text)}, ''), '-')"


def rut_key(text: str) -> str:
    """Normalize a RUT into a join key by lowercasing it and removing dots and spaces."""
    return f"nullif(nullif(replace(replace(lower({trim_sql(text)}), '.', ''), ' ', ''), ''), '-')"


def active(status: str = "status") -> str:
    """Check whether the status is active."""
    return f"({normalize_text_sql(status)} = 'activo')"


def number(text: str) -> str:
    """Parse a decimal number as a double, or null if invalid."""
    return rf"try_cast(regexp_extract({trim_sql(text)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)"


def whole(text: str, kind: str = "BIGINT") -> str:
    """Parse an integral value, or null if invalid."""
    return f"(CASE WHEN {number(text)} % 1 = 0 THEN try_cast({number(text)} AS {kind}) END)"


def flag(text: str) -> str:
    """Parse `true` or `false` as a boolean, or null if invalid."""
    return f"(CASE {trim_sql(text)} WHEN 'true' THEN true WHEN 'false' THEN false END)"


def measure(text: str) -> str:
    """Parse a number, mapping booleans to 1 or 0."""
    return f"coalesce({number(text)}, {flag(text)}::DOUBLE)"


def day(text: str) -> str:
    """Parse the leading date in the text, or null if invalid."""
    date_prefix = f"regexp_replace(left({trim_sql(text)}, 10), '^0000', '')"
    return rf"try_cast(regexp_extract({date_prefix}, '^\d{{4}}-\d\d?-\d\d?$') AS DATE)"


def payslip_month_sql(year: str, month: str) -> str:
    """Return the first day of a payslip's month, or null if the year or month is invalid."""
    year, month = whole(year), whole(month)
    return f"(CASE WHEN {year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12 THEN make_date({year}, {month}, 1) END)"


def cents(amount: str) -> str:
    """Round an amount to cents."""
    return f"({amount})::VARCHAR::DECIMAL(24, 2)"


def sum_money_sql(amount: str, condition: str = "true") -> str:
    """Sum the amounts that match `condition`, rounding each to cents first."""
    return f"coalesce(sum({cents(amount)}) FILTER ({condition}), 0)::DECIMAL(24, 2)"


def month_start_sql(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"date_trunc('month', {date})::DATE"


def explode_days_sql(start_date: str, end_date: str) -> str:
    """Explode a date range into one row per day. A null or reversed range yields no rows."""
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE"


def cast_field_sql(field: Field) -> str:
    """Cast a field's raw string column to its declared type."""
    parsers = {"string": str, "date": day, "boolean": flag, "double": number}
    return (
        parsers[field.type](field.name)
        if field.type in parsers
        else whole(field.name, field.type)
    )


def broken_rule(field: Field) -> str:
    """Return the name of the validation rule that a field's raw string column violates, or null if it is valid."""
    return f"""CASE
        WHEN {field.name} IS NULL THEN {"'required'" if field.required else "NULL"}
        WHEN length({field.name}) > {field.limit or "NULL"} THEN 'length'
        WHEN {cast_field_sql(field)} IS NULL THEN 'type' END"""


def all_fields_valid_sql(fields: list[Field]) -> str:
    """Check whether every field passes validation."""
    return f"(coalesce({', '.join(map(broken_rule, fields))}) IS NULL)"


def cast_fields_sql(fields: list[Field]) -> str:
    """Build a select list that casts each field to its declared type."""
    return ", ".join(f"{cast_field_sql(field)} AS {field.name}" for field in fields)


def extract_json_fields_sql(record: str, fields: list[Field]) -> str:
    """Build a select list that extracts each field from a JSON object as a string."""
    return ", ".join(f"{record} ->> '{field.name}' AS {field.name}" for field in fields)
