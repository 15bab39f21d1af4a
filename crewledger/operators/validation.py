"""Schema validation: the type, length and not-null constraints that a database enforces but files do not."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, split, substring_index

from crewledger.functions.parsing import parse_as_type
from crewledger.table import Field, Table

_ERROR_SEPARATOR = "; "


def cast_and_validate(records: DataFrame, table: Table) -> DataFrame:
    """Cast the columns that `records` shares with `table` to their declared types, and validate them.

    Adds `error`, which lists each violation as `name: rule` and is null for a valid record, and
    `payload`, the uncast record as JSON where there is an error. The rules are `required`,
    `length` and `type`. Other columns pass through.
    """
    input_types = dict(records.dtypes)
    common_fields = [field for field in table.fields if field.name in input_types]
    fields_to_cast = [
        field for field in common_fields if input_types[field.name] != field.type
    ]
    typed = records.withColumns(
        {
            f"_typed_{field.name}": (
                parse_as_type(field.name, field.type)
                if input_types[field.name] == "string"
                else col(field.name).try_cast(field.type)
            )
            for field in fields_to_cast
        }
    )
    checks_sql = ", ".join(
        f"if({condition}, '{field.name}: {rule}', null)"
        for field in common_fields
        for rule, condition in _generate_validation_rules(
            field, field in fields_to_cast
        )
    )
    payload_cols_sql = ", ".join(f"`{field.name}`" for field in common_fields)
    validated = typed.withColumn(
        "error",
        expr(f"nullif(concat_ws('{_ERROR_SEPARATOR}', {checks_sql or 'null'}), '')"),
    )
    typed_exprs = {
        field.name: f"`_typed_{field.name}` as `{field.name}`"
        for field in fields_to_cast
    }
    return validated.selectExpr(
        *(typed_exprs.get(name, f"`{name}`") for name in input_types),
        "error",
        f"if(error is null, null, to_json(struct({payload_cols_sql}), map('ignoreNullFields', 'false'))) as payload",
    )


def _generate_validation_rules(
    field: Field, is_cast: bool
) -> Iterator[tuple[str, str]]:
    if field.required:
        yield "required", f"`{field.name}` is null"
    if field.limit is not None:
        yield "length", f"length(`{field.name}`) > {field.limit}"
    if is_cast:
        yield "type", f"`{field.name}` is not null and `_typed_{field.name}` is null"


def is_valid() -> Column:
    """Check whether a record from `cast_and_validate` passed every rule."""
    return col("error").isNull()


def filter_valid_records(validated: DataFrame) -> DataFrame:
    """Return the valid records, without the columns added by `cast_and_validate`."""
    return validated.filter(is_valid()).drop("error", "payload")


def explode_rule_violations(validated: DataFrame) -> DataFrame:
    """Return one row per record and rule violation, with `column_name` and `rule` added."""
    violations = validated.withColumn(
        "_broken", explode(split("error", _ERROR_SEPARATOR))
    )
    return violations.withColumns(
        {
            "column_name": substring_index("_broken", ": ", 1),
            "rule": substring_index("_broken", ": ", -1),
        }
    ).drop("_broken")
