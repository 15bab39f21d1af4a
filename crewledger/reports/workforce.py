"""Workforce reports on headcount, turnover, retention, pay and recruitment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.functions.parsing import as_date, as_number, as_whole
from crewledger.functions.periods import MONTH
from crewledger.functions.text import contains_any, fold_label, national_id_key
from crewledger.loads.job_history import JOB_ORDER, explode_jobs
from crewledger.loads.recruitment import read_processes
from crewledger.operators.keyed import get_latest_records, lookup
from crewledger.operators.ordering import (
    apply_by_group_size,
    build_id_buckets,
    add_running_aggregates,
    running_max,
    running_sum,
)
from crewledger.operators.quantiles import median, cumulative_rank_and_total
from crewledger.operators.staff import (
    select_by_employee_id,
    has_valid_employment_dates,
    is_active,
    with_boss,
    with_org_units,
)
from crewledger.schemas import AREAS, CONTRACT_ALERTS, EMPLOYEE_FEED, EMPLOYEES
from crewledger.session import materialize, create_small_df
from crewledger.sources.pages import PAGE_ORDER
from crewledger.sources.warehouse import (
    Source,
    read_table,
    read_tables,
    open_transaction,
)

# Good-practice bonus criteria: keywords that identify an operational role, and the excluded division.
OPERATIONAL_ROLES = ("operario", "bodega", "peoneta", "chofer")
EXCLUDED_DIVISION = "Sabores"

# Recruitment process statuses.
RUNNING, FINISHED = "iniciado", "finalizado"


def bonus_eligibility(
    spark: SparkSession,
    source: Source,
    role_words: Sequence[str] = OPERATIONAL_ROLES,
    excluded_division: str = EXCLUDED_DIVISION,
) -> DataFrame:
    """Return active operational staff eligible for the good-practice bonus, with manager, company and area."""
    employees, areas = read_tables(spark, source, EMPLOYEES, AREAS)
    operational = with_org_units(
        employees.filter(is_active() & contains_any("name_role", role_words)), areas
    )
    eligible = operational.filter(~col("subarea").eqNullSafe(excluded_division))
    enriched = with_boss(eligible, employees, boss_name="full_name")
    return select_by_employee_id(
        enriched, "rut", "full_name", "name_role", "empresa", "area", "boss_name"
    )


def cost_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct combinations of company, sub-area, area, cost centre and role among active staff."""
    employees, areas = read_tables(spark, source, EMPLOYEES, AREAS)
    return (
        with_org_units(employees.filter(is_active()), areas, "inner")
        .selectExpr(
            "empresa",
            "subarea",
            "area",
            "cost_center as centro_costo",
            "name_role as cargo",
        )
        .distinct()
    )


def contacts_for_ruts(
    spark: SparkSession, source: Source, ruts: Sequence[str] | DataFrame | None = None
) -> DataFrame:
    """Return the name and both emails of every employee record whose RUT exactly matches one in `ruts`.

    `ruts` may be a sequence or a DataFrame with a `rut` column. It defaults to the RUTs in the contract alerts.
    """
    if ruts is None:
        ruts = read_table(spark, source, CONTRACT_ALERTS).filter(col("rut") != "")
    elif not isinstance(ruts, DataFrame):
        ruts = create_small_df(spark, "rut string", zip(ruts))
    matched = lookup(
        read_table(spark, source, EMPLOYEES),
        ruts.select("rut").distinct(),
        "rut",
        "semi",
    )
    return select_by_employee_id(matched, "full_name", "rut", "email", "personal_email")


def headcount_turnover(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute opening and closing headcount, hires, exits and turnover per company for each completed month."""
    employees, areas = read_tables(spark, source, EMPLOYEES, AREAS)
    monthly_changes = (
        with_org_units(employees.filter(has_valid_employment_dates()), areas)
        .select(
            "empresa",
            posexplode(array("active_since", "active_until")).alias("is_exit", "day"),
        )
        .filter(col("day") < run_date.replace(day=1))
        .groupBy("empresa", MONTH.number("day").alias("moved_in"))
        .agg(F.sum(1 - col("is_exit")).alias("hires"), F.sum("is_exit").alias("exits"))
    )
    company_window = Window.partitionBy("empresa").orderBy("moved_in")
    headcounts = monthly_changes.withColumns(
        {
            "closing": F.sum(col("hires") - col("exits")).over(company_window),
            "quiet_until": coalesce(
                lead("moved_in").over(company_window), MONTH.number(lit(run_date))
            )
            - 1,
        }
    )
    has_changes = col("month") == col("moved_in")
    hires, exits = (
        when(has_changes, col(name)).otherwise(0) for name in ("hires", "exits")
    )
    opening = col("closing") - hires + exits
    return headcounts.withColumn(
        "month", explode(sequence("moved_in", "quiet_until"))
    ).select(
        "empresa",
        MONTH.start(col("month")).alias("month_start"),
        opening.alias("opening"),
        hires.alias("hires"),
        exits.alias("exits"),
        "closing",
        try_divide(exits, (opening + col("closing")) / 2).alias("turnover"),
    )


def hire_cohort_retention(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    horizons: Sequence[int] = (90, 180, 365, 730),
) -> DataFrame:
    """Compute retention by quarterly hire cohort and contract type at each elapsed horizon (in days)."""
    horizon = col("horizon_days")
    is_retained = coalesce("days_stayed", horizon) >= horizon
    return (
        read_table(spark, source, EMPLOYEES)
        .filter(has_valid_employment_dates())
        .select(
            trunc("active_since", "quarter").alias("cohort"),
            fold_label("contract_type").alias("contract"),
            datediff(lit(run_date), "active_since").alias("days_observed"),
            datediff("active_until", "active_since").alias("days_stayed"),
        )
        .withColumn("horizon_days", explode(lit(sorted(set(horizons)))))
        .filter(horizon <= col("days_observed"))
        .groupBy("cohort", "contract", "horizon_days")
        .agg(count("*").alias("observed"), count_if(is_retained).alias("retained"))
        .withColumn("retention", col("retained") / col("observed"))
    )


def rehire_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rehire of a RUT with the gap in days since its previous employment (negative if they overlap)."""
    employments = (
        read_table(spark, source, EMPLOYEES)
        .select(
            "id",
            "person_id",
            "active_since",
            "active_until",
            national_id_key("rut").alias("rut_key"),
        )
        .dropna(subset=["rut_key", "active_since"])
    )
    order_cols = ["active_since", "id"]

    def add_previous_employment(df: DataFrame, buckets: Sequence[Column]) -> DataFrame:
        previous = running_max(struct(*order_cols, "active_until", "person_id"))
        return add_running_aggregates(
            df,
            ["rut_key"],
            order_cols,
            buckets,
            previous=previous,
            earlier=running_sum(lit(1)),
        )

    with_previous = apply_by_group_size(
        employments,
        ["rut_key"],
        [col("active_since"), *build_id_buckets("id")],
        add_previous_employment,
    )
    return select_by_employee_id(
        with_previous.filter(col("earlier") > 0),
        "rut_key",
        (col("earlier") + 1).cast("int").alias("employment_no"),
        col("previous.id").alias("previous_id"),
        (datediff("active_since", "previous.active_until") - 1).alias("gap_days"),
        (col("person_id") == col("previous.person_id")).alias("same_person_id"),
    )


def career_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each transition between consecutive jobs, with role and area changes, wage ratio and gap in days."""
    exploded_jobs = explode_jobs(
        read_table(spark, source, EMPLOYEE_FEED), "person_id"
    ).drop("boss_person_id", "boss_rut")
    wage = as_number("base_wage")
    parsed_jobs = get_latest_records(exploded_jobs, ["job_id"], JOB_ORDER).select(
        "job_id",
        "person_id",
        "area_id",
        as_date("start_date").alias("start_date"),
        as_date("end_date").alias("end_date"),
        fold_label("name_role").alias("role"),
        when(wage > 0, wage).alias("wage"),
    )
    jobs = materialize(parsed_jobs).rows.dropna(subset=["person_id", "start_date"])
    order_cols = ["start_date", "job_id"]

    def add_previous_job(df: DataFrame, buckets: Sequence[Column]) -> DataFrame:
        previous = running_max(
            struct(*order_cols, "area_id", "end_date", "role", "wage")
        )
        return add_running_aggregates(
            df, ["person_id"], order_cols, buckets, previous=previous
        )

    with_previous = apply_by_group_size(
        jobs,
        ["person_id"],
        [col("start_date"), *build_id_buckets("job_id")],
        add_previous_job,
    )
    return with_previous.filter(col("previous").isNotNull()).select(
        "job_id",
        "person_id",
        col("previous.job_id").alias("previous_job_id"),
        "start_date",
        col("previous.role").alias("from_role"),
        col("role").alias("to_role"),
        (~col("area_id").eqNullSafe(col("previous.area_id"))).alias("area_changed"),
        (col("wage") / col("previous.wage")).alias("wage_ratio"),
        (datediff("start_date", "previous.end_date") - 1).alias("gap_days"),
    )


def gender_pay_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median base wages of active women and men, and their ratio, per company and role."""
    employees, areas = read_tables(spark, source, EMPLOYEES, AREAS)
    gender_codes = {"women": "F", "men": "M"}
    paid_employees = employees.filter(
        is_active()
        & (col("base_wage") > 0)
        & col("gender").isin(*gender_codes.values())
    )
    group_cols = ["empresa", "cargo"]
    return (
        with_org_units(paid_employees, areas)
        .groupBy("empresa", fold_label("name_role").alias("cargo"), "base_wage")
        .agg(
            *(
                count_if(col("gender") == code).alias(name)
                for name, code in gender_codes.items()
            )
        )
        .withColumns(
            {
                f"{name}_span": cumulative_rank_and_total(group_cols, "base_wage", name)
                for name in gender_codes
            }
        )
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in gender_codes),
            *(
                median("base_wage", f"{name}_span").alias(f"median_{name}")
                for name in gender_codes
            ),
        )
        .withColumn("pay_ratio", col("median_women") / col("median_men"))
    )


def recruitment_time_to_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Count running and finished recruitment processes per company and role, with mean and max days to fill."""
    with open_transaction(spark, source) as store:
        versions = read_processes(store).select(
            *PAGE_ORDER,
            as_whole("id_proceso").alias("id"),
            "name_role",
            "area_id",
            "status",
            "start_date",
            "end_date",
        )
    processes = get_latest_records(
        versions.dropna(subset=["id"]), ["id"], PAGE_ORDER
    ).select(
        as_whole("area_id").alias("area_id"),
        fold_label("name_role").alias("cargo"),
        fold_label("status").alias("status"),
        datediff(as_date("end_date"), as_date("start_date")).alias("days"),
    )
    is_finished = col("status") == FINISHED
    days_to_fill = when(is_finished & (col("days") >= 0), col("days"))
    return (
        with_org_units(processes, store.read(AREAS))
        .groupBy("empresa", "cargo")
        .agg(
            count("*").alias("processes"),
            count_if(col("status") == RUNNING).alias("running"),
            count_if(is_finished).alias("finished"),
            avg(days_to_fill).alias("mean_days"),
            F.max(days_to_fill).alias("max_days"),
        )
    )
