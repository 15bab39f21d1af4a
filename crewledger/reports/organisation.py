"""Reports on the management hierarchy.

An employee's boss is the employment record whose RUT matches their `rut_boss`; see `with_boss`. RUTs
are entered manually, so the hierarchy may have dangling references, cycles and arbitrary depth.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    lower,
    size,
    sort_array,
    struct,
    when,
)

from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.functions.text import has_text, trim_to_null
from crewledger.functions.totals import total
from crewledger.operators.graph import (
    find_roots,
    find_cycle_members,
    propagate_to_ancestors,
    aggregate_descendants,
)
from crewledger.operators.keyed import lookup
from crewledger.operators.staff import (
    select_by_employee_id,
    is_active,
    build_reporting_edges,
    with_boss,
)
from crewledger.schemas import CONTRACT_ALERTS, EMPLOYEES, SETTLEMENTS
from crewledger.session import materialize, hint_shuffle_if_large
from crewledger.sources.warehouse import (
    Source,
    read_table,
    read_tables,
    open_transaction,
)
from crewledger.table import Field, Table, fields

MANAGEMENT_HIERARCHY = Table(
    "management_hierarchy",
    [
        *fields("bigint", "employee_id", "ancestor_id"),
        Field("ancestor_name"),
        Field("depth", "int"),
    ],
    key=["employee_id", "ancestor_id"],
)


def employee_bosses(spark: SparkSession, source: Source) -> DataFrame:
    """Return every active employee with the name and email of their direct boss, if any."""
    employees = read_table(spark, source, EMPLOYEES)
    active_employees = select_by_employee_id(
        employees.filter(is_active()), "rut", "full_name", "rut_boss"
    )
    return with_boss(
        active_employees,
        employees,
        boss_id="id",
        boss_name="full_name",
        boss_email="email",
    )


def boss_span(spark: SparkSession, source: Source) -> DataFrame:
    """Count the active direct reports of each active boss, excluding self-references."""
    active_employees = read_table(spark, source, EMPLOYEES).filter(is_active())
    counts_by_boss = active_employees.groupBy("rut_boss").count()
    bosses = with_boss(
        counts_by_boss,
        active_employees,
        boss_id="id",
        full_name="full_name",
        name_role="name_role",
        own_boss="rut_boss",
    )
    report_count = col("count") - col("own_boss").eqNullSafe(col("rut_boss")).cast(
        "int"
    )
    return bosses.filter(col("boss_id").isNotNull() & (report_count > 0)).select(
        "boss_id",
        col("rut_boss").alias("rut"),
        "full_name",
        "name_role",
        report_count.alias("subordinados_directos"),
    )


def management_hierarchy(employees: DataFrame) -> DataFrame:
    """Return one row per employee and ancestor at any `depth`. In a cycle, traversal stops before revisiting a node."""
    edges = materialize(build_reporting_edges(employees)).rows
    ancestor_pairs = propagate_to_ancestors(edges, edges).filter(
        col("ancestor") != col("node")
    )
    ancestor_names = employees.selectExpr(
        "id as ancestor", "full_name as ancestor_name"
    )
    return lookup(
        ancestor_pairs, hint_shuffle_if_large(ancestor_names), "ancestor"
    ).selectExpr(
        "node as employee_id", "ancestor as ancestor_id", "ancestor_name", "depth"
    )


def refresh_management_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the closure table of every employee's bosses at every level."""
    with open_transaction(spark, source) as warehouse:
        return warehouse.replace(
            MANAGEMENT_HIERARCHY, management_hierarchy(warehouse.read(EMPLOYEES))
        ).rows


def boss_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Return employees whose reporting chain reaches a cycle, with the cycle's ID, size and distance."""
    edges = materialize(
        build_reporting_edges(read_table(spark, source, EMPLOYEES))
    ).rows
    cycle_members = find_cycle_members(edges)
    cycle_sizes = cycle_members.groupBy("loop_id").agg(
        count("*").cast("int").alias("loop_size")
    )
    entry_points = find_roots(
        edges.join(cycle_members, "node", "left_anti")
    ).unionByName(
        cycle_members.select("node", col("node").alias("end"), lit(0).alias("steps"))
    )
    cycles = lookup(cycle_members, cycle_sizes, "loop_id").withColumnRenamed(
        "node", "end"
    )
    return lookup(entry_points, cycles, "end", "inner").selectExpr(
        "node as employee_id", "loop_id", "loop_size", "int(steps) as steps_to_loop"
    )


def team_cost_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate headcount, wage bill and gross pay over each boss's direct and indirect reports."""
    employees, settlements = read_tables(spark, source, EMPLOYEES, SETTLEMENTS)
    gross_by_employee = settlements.groupBy(col("employee_id").alias("node")).agg(
        F.sum("ingreso_bruto").alias("gross")
    )
    members = build_reporting_edges(
        employees, is_active().alias("active"), "base_wage"
    ).join(gross_by_employee, "node", "left")
    metrics = {
        "team_size": lit(1),
        "active_members": col("active").cast("int"),
        "wage_bill": coalesce(when(col("active"), col("base_wage")), lit(0)),
        "gross_paid": coalesce("gross", lit(0.0)),
    }
    edges = materialize(
        members.withColumns(metrics).select("node", "ahead", *metrics)
    ).rows
    return aggregate_descendants(edges, list(metrics)).selectExpr(
        "node as boss_id",
        "team_size",
        "active_members",
        "int(levels) as levels",
        "wage_bill",
        "gross_paid",
    )


def alert_escalation_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Route each contract alert to the nearest boss in the reporting chain who is active and has an email."""
    alerts, employees = read_tables(spark, source, CONTRACT_ALERTS, EMPLOYEES)
    is_contactable = is_active() & has_text("email")
    edges = materialize(
        build_reporting_edges(employees, is_contactable.alias("reachable"))
    ).rows
    escalations = find_roots(edges.filter(~col("reachable")).drop("reachable"))
    routed_alerts = (
        alerts.join(select_by_employee_id(employees), "employee_id", "left_semi")
        .join(
            edges.selectExpr("node as employee_id", "ahead as node"),
            "employee_id",
            "left",
        )
        .transform(lookup, escalations, "node")
        .select(
            "employee_id", "alert_date", coalesce("end", "node").alias("id"), "steps"
        )
        .transform(lookup, employees.filter(is_contactable).select("id", "email"), "id")
    )
    has_target = col("email").isNotNull() & (col("id") != col("employee_id"))
    return routed_alerts.select(
        "employee_id",
        "alert_date",
        when(has_target, col("id")).alias("target_id"),
        when(has_target, col("email")).alias("target_email"),
        when(has_target, coalesce("steps", lit(0)) + 1).cast("int").alias("levels_up"),
    )


def get_due_alerts(
    alerts: DataFrame, employees: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return one row per unsent alert due by `cutoff_date` for an active employee, with its `recipient`."""
    due_alerts = alerts.filter(
        ~col("first_alert_sent").eqNullSafe(True) & (col("alert_date") <= cutoff_date)
    )
    recipient = lower(
        coalesce(trim_to_null("boss_email"), trim_to_null("boss_of_boss_email"))
    )
    return due_alerts.join(
        select_by_employee_id(employees.filter(is_active())), "employee_id", "left_semi"
    ).select(recipient.alias("recipient"), "alert_date", "employee_id")


def alerts_due_by_boss(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    notice_days: int = 30,
) -> DataFrame:
    """Group the unsent alerts due within `notice_days` by recipient.

    Each recipient's employee IDs form one array, which must fit in a row; use `get_due_alerts` for one row per alert.
    """
    due_alerts = get_due_alerts(
        *read_tables(spark, source, CONTRACT_ALERTS, EMPLOYEES),
        run_date + timedelta(days=notice_days),
    )
    daily_alerts = due_alerts.groupBy("recipient", "alert_date").agg(
        sort_array(collect_list("employee_id")).alias("ids")
    )
    return daily_alerts.groupBy("recipient").agg(
        total(size("ids")).alias("alerts"),
        total(size("ids"), col("alert_date") < run_date).alias("overdue"),
        F.min("alert_date").alias("earliest"),
        flatten(sort_array(collect_list(struct("alert_date", "ids")))["ids"]).alias(
            "employee_ids"
        ),
    )
