"""Data quality checks and change detection for employee records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from crewledger.functions.parsing import as_date
from crewledger.functions.text import clean_text, national_id_key, single_spaced
from crewledger.functions.totals import total
from crewledger.loads.employees import flatten_employees
from crewledger.operators.graph import connected_components
from crewledger.operators.keyed import get_latest_records, lookup, union_all
from crewledger.operators.similarity import find_similar_pairs
from crewledger.operators.staff import current_employment_id
from crewledger.schemas import (
    AREAS,
    CONTRACT_ALERTS,
    EMPLOYEE_FEED,
    EMPLOYEES,
    INCIDENTS,
    SETTLEMENT_ITEMS,
    SETTLEMENTS,
    VACATIONS,
)
from crewledger.session import materialize
from crewledger.sources.warehouse import Source, read_table, read_tables
from crewledger.table import Table

# Each entry is (child table, foreign key column, parent table, referenced column).
FOREIGN_KEYS = (
    (EMPLOYEES, "area_id", AREAS, "id"),
    (EMPLOYEES, "rut_boss", EMPLOYEES, "rut"),
    (SETTLEMENT_ITEMS, "liquidacion_id", SETTLEMENTS, "liquidacion_id"),
    (INCIDENTS, "employee_id", EMPLOYEES, "id"),
    (VACATIONS, "employee_id", EMPLOYEES, "id"),
    (CONTRACT_ALERTS, "employee_id", EMPLOYEES, "id"),
    (SETTLEMENTS, "employee_id", EMPLOYEES, "id"),
    (SETTLEMENT_ITEMS, "employee_id", EMPLOYEES, "id"),
)

TRACKED_FIELDS = (
    "rut",
    "full_name",
    "status",
    "email",
    "account_number",
    "active_until",
    "area_id",
    "name_role",
    "rut_boss",
    "contract_type",
    "base_wage",
)


def referential_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the total, null and orphaned rows for each foreign key in the stored tables."""

    def audit_foreign_key(
        table: Table, column: str, parent_table: Table, parent_column: str
    ) -> DataFrame:
        value_counts = (
            read_table(spark, source, table).groupBy(col(column).alias("value")).count()
        )
        parent_keys = read_table(spark, source, parent_table).select(
            col(parent_column).alias("target")
        )
        if list(parent_table.key) != [parent_column]:
            parent_keys = parent_keys.distinct()
        is_orphan = col("value").isNotNull() & col("target").isNull()
        return value_counts.join(
            parent_keys, col("value") == col("target"), "left"
        ).agg(
            lit(f"{table.name}.{column}").alias("link"),
            total("count").alias("total_rows"),
            total("count", col("value").isNull()).alias("null_rows"),
            total("count", is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )

    return union_all(audit_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS)


def employee_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return field-level differences between each stored employee and their latest record in today's snapshot."""
    feed, employees = read_tables(spark, source, EMPLOYEE_FEED, EMPLOYEES)
    latest_records = get_latest_records(
        flatten_employees(feed).select("id", "seq", *TRACKED_FIELDS), ["id"], ["seq"]
    ).withColumns(
        {
            "active_until": as_date("active_until"),
            "base_wage": col("base_wage").try_cast("decimal(38,0)"),
        }
    )

    def to_string_array(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "id",
            array(*(col(field).cast("string") for field in TRACKED_FIELDS)).alias(
                alias
            ),
        )

    return (
        to_string_array(employees, "old_value")
        .join(to_string_array(latest_records, "new_value"), "id")
        .withColumn("field", lit(list(TRACKED_FIELDS)))
        .select(
            col("id").alias("employee_id"),
            inline(arrays_zip("field", "old_value", "new_value")),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def likely_duplicate_persons(spark: SparkSession, source: Source) -> DataFrame:
    """Find employment pairs with different person IDs, the same birthday and names within edit distance 2."""
    person_columns = ["birthday", "name", "person_id"]
    employments = (
        read_table(spark, source, EMPLOYEES)
        .filter(col("birthday").isNotNull())
        .withColumn("name", lower(single_spaced("full_name")))
    )
    pairs = find_similar_pairs(
        employments.select(*person_columns), ["birthday"], "name"
    ).filter("a.person_id != b.person_id")
    for side in ("a", "b"):
        employment_struct = struct("id", national_id_key("rut").alias("rut_key")).alias(
            f"employment_{side}"
        )
        pairs = pairs.join(
            employments.select(
                struct(*person_columns).alias(side), employment_struct
            ).hint("merge"),
            side,
        )
    return pairs.selectExpr(
        "least(employment_a.id, employment_b.id) as id_a",
        "greatest(employment_a.id, employment_b.id) as id_b",
        "a.birthday",
        "distance",
        "coalesce(employment_a.rut_key = employment_b.rut_key, false) as same_rut",
    )


def _valid_account_number() -> Column:
    account = clean_text("account_number")
    return when(account.rlike("[^0]"), account)


def person_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster employments that are transitively linked by a shared person ID, RUT or bank account.

    `cluster_id` is the lowest employee ID in the cluster, and `current_id` is its current employment.
    """
    employees = read_table(spark, source, EMPLOYEES).withColumn(
        "rut_key", national_id_key("rut")
    )
    identifiers = array(
        col("person_id").cast("string"), "rut_key", _valid_account_number()
    )
    employee_identifiers = employees.select(
        "id", posexplode(identifiers).alias("kind", "value")
    ).dropna(subset=["value"])
    # Link each employment to the lowest ID sharing its identifier, connecting the group without generating all pairs.
    identifier_groups = employee_identifiers.groupBy("kind", "value").agg(
        F.min("id").alias("b"), count("*").alias("holders")
    )
    edges = lookup(
        employee_identifiers,
        identifier_groups.filter(col("holders") > 1),
        ["kind", "value"],
        "inner",
    ).selectExpr("id as a", "b")
    clusters = connected_components(edges).selectExpr("node as id", "component")
    clustered = employees.join(clusters, "id", "left").withColumn(
        "cluster_id", coalesce("component", "id")
    )
    members = materialize(
        clustered.select("id", "status", "rut_key", "cluster_id")
    ).rows
    cluster_stats = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        count_distinct("rut_key").alias("distinct_ruts"),
        current_employment_id().alias("current_id"),
    )
    return lookup(
        members.selectExpr("id as employee_id", "cluster_id"),
        cluster_stats,
        "cluster_id",
    )
