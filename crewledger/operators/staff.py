"""Employee helpers: employment status, boss lookups, person deduplication and organisational units."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from crewledger.functions.text import fold_label
from crewledger.operators.coverage import clip_ranges
from crewledger.operators.keyed import get_latest_records, lookup
from crewledger.session import hint_shuffle_if_large

# Employment statuses: active, ended, and soft-deleted because the source no longer lists it.
ACTIVE = "activo"
INACTIVE = "inactivo"
DELETED = "eliminado"


def is_active() -> Column:
    """Check whether `status` is active, ignoring case and surrounding whitespace."""
    return fold_label("status") == ACTIVE


def has_valid_employment_dates() -> Column:
    """Check whether an employment has a start date and does not end before it."""
    return col("active_since") <= coalesce("active_until", "active_since")


def current_employment_order() -> list[Column]:
    """Return sort columns that put a person's current employment last: by active status, then by id."""
    return [is_active().alias("is_active"), col("id")]


def current_employment_id() -> Column:
    """Return an aggregate for the `id` of a group's current employment."""
    return coalesce(F.max(when(is_active(), col("id"))), F.max("id"))


def select_by_employee_id(employees: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` from `employees`, with `id` aliased to the join key `employee_id`."""
    return employees.select(col("id").alias("employee_id"), *columns)


def get_employment_ranges(
    employees: DataFrame, cutoff_date: date, *columns: str
) -> DataFrame:
    """Return each `employee_id` with its employment date range up to `cutoff_date`, regardless of status."""
    date_ranges = select_by_employee_id(
        employees,
        col("active_since").alias("start_date"),
        coalesce("active_until", lit(cutoff_date)).alias("end_date"),
        *columns,
    )
    return clip_ranges(date_ranges, last=lit(cutoff_date))


def with_org_units(df: DataFrame, areas: DataFrame, how: str = "left") -> DataFrame:
    """Add the company (`empresa`), `subarea` and `area` names by joining on `area_id`."""
    org_units = areas.selectExpr(
        "id as area_id",
        "first_level_name as empresa",
        "second_level_name as subarea",
        "name as area",
    )
    return df.join(org_units, "area_id", how)


def with_boss(
    df: DataFrame, employees: DataFrame, join_key: str = "rut_boss", /, **boss_cols: str
) -> DataFrame:
    """Add columns of the boss whose RUT is in `join_key`, specified as `new_name="employees column"`.

    RUTs are matched exactly. If several employments share a RUT, the current one is used.
    """
    columns = dict.fromkeys(["rut", "id", "status", *boss_cols.values()])
    current_by_rut = get_latest_records(
        employees.filter(col("rut") != "").select(*columns),
        ["rut"],
        current_employment_order(),
    )
    bosses = current_by_rut.select(
        col("rut").alias(join_key),
        *(col(source_col).alias(alias) for alias, source_col in boss_cols.items()),
    )
    return lookup(df, hint_shuffle_if_large(bosses), join_key)


def build_reporting_edges(employees: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one edge per employee who has a boss, with their id as `node` and the boss's id as `ahead`."""
    grouped_by_rut = employees.filter(col("rut") != "").groupBy(
        col("rut").alias("rut_boss")
    )
    joined = lookup(
        employees,
        hint_shuffle_if_large(
            grouped_by_rut.agg(current_employment_id().alias("ahead"))
        ),
        "rut_boss",
        "inner",
    )
    return joined.select(col("id").alias("node"), "ahead", *columns)


def current_employee_per_person(employees: DataFrame) -> DataFrame:
    """Return each `person_id` with the `employee_id` of their current employment."""
    return employees.groupBy("person_id").agg(
        current_employment_id().alias("employee_id")
    )


def deduplicate_by_person(
    records: DataFrame, person_keys: Sequence[Column | str], order: Sequence[str]
) -> DataFrame:
    """Keep all of a person's active records; if there are none, keep the first one as inactive.

    The status is matched exactly. The `order` columns must uniquely identify a record.
    """
    has_active_status = col("status").eqNullSafe(ACTIVE)
    persons = records.groupBy(*person_keys).agg(
        bool_or(has_active_status).alias("any_active"),
        F.min(struct(*order)).alias("first"),
    )
    fallback_keys = persons.filter(~col("any_active")).select(
        "first.*", lit(True).alias("_stands_in")
    )
    deduplicated = records.join(fallback_keys, list(order), "left").filter(
        has_active_status | col("_stands_in")
    )
    return deduplicated.withColumn(
        "status", when(has_active_status, ACTIVE).otherwise(INACTIVE)
    ).drop("_stands_in")


def nullify_unknown_areas(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Set `area_id` to null where it has no match in `areas`, keeping every record."""
    area_ids = areas.select(col("id").alias("_known_area"))
    joined = records.join(area_ids, col("area_id") == col("_known_area"), "left")
    return joined.withColumn("area_id", col("_known_area")).drop("_known_area")
