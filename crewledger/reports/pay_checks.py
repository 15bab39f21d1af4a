"""Check stored payroll for internal consistency and reconcile it with the source feed and employee records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    trunc,
    when,
)

from crewledger.functions.parsing import MONEY_TYPE, as_date, as_number, round_to_cents
from crewledger.functions.periods import MONTH
from crewledger.functions.totals import sum_money, total
from crewledger.loads.job_history import explode_jobs
from crewledger.loads.payroll import filter_by_extracts, get_latest_successful_extracts
from crewledger.operators.keyed import get_latest_records, union_all
from crewledger.operators.staff import select_by_employee_id, has_valid_employment_dates
from crewledger.schemas import (
    DEDUCTION,
    EARNING,
    EMPLOYEE_FEED,
    EMPLOYEES,
    PAYROLL_FEED,
    SETTLEMENT_ITEMS,
    SETTLEMENTS,
)
from crewledger.session import run_in_parallel
from crewledger.sources.warehouse import Source, read_tables


def payslip_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each payslip's header totals with its line items, to the cent, and report the result in `verdict`."""
    settlements, items = (
        df.filter(col("liquidacion_id").isNotNull())
        for df in read_tables(spark, source, SETTLEMENTS, SETTLEMENT_ITEMS)
    )
    deductions = sum_money(round_to_cents("total_descuentos_legales")) + sum_money(
        round_to_cents("total_otros_descuentos")
    )
    header_totals = settlements.groupBy("liquidacion_id").agg(
        count("*").alias("headers"),
        sum_money(round_to_cents("ingreso_bruto")).alias("header_gross"),
        deductions.cast(MONEY_TYPE).alias("header_deductions"),
    )
    line_totals = items.groupBy("liquidacion_id").agg(
        count("*").alias("lines"),
        sum_money(round_to_cents("amount"), col("item_type") == EARNING).alias(
            "line_gross"
        ),
        sum_money(round_to_cents("amount"), col("item_type") == DEDUCTION).alias(
            "line_deductions"
        ),
    )
    verdict = (
        when(col("headers") == 0, "no_header")
        .when(col("lines") == 0, "no_lines")
        .when(col("headers") > 1, "repeated")
        .when(
            expr("header_gross != line_gross or header_deductions != line_deductions"),
            "mismatch",
        )
        .otherwise("ok")
    )
    metric_cols = [
        "headers",
        "lines",
        "header_gross",
        "line_gross",
        "header_deductions",
        "line_deductions",
    ]
    joined_totals = header_totals.join(line_totals, "liquidacion_id", "full").fillna(
        0, metric_cols
    )
    return joined_totals.select(
        "liquidacion_id", *metric_cols, verdict.alias("verdict")
    )


def payroll_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Find employees whose pay would change if stored months were reloaded from their latest successful extracts."""
    feed, settlements = read_tables(spark, source, PAYROLL_FEED, SETTLEMENTS)
    stored_periods = settlements.select("pay_period").distinct()
    extracts, period_rows = run_in_parallel(
        spark, lambda: get_latest_successful_extracts(feed), stored_periods.collect
    )
    extracts_to_compare = {
        month: extracts[month] for (month,) in period_rows if extracts.get(month)
    }
    stored_payslips = settlements.filter(
        col("pay_period").isin(list(extracts_to_compare))
    ).select(
        "pay_period",
        "employee_id",
        round_to_cents("ingreso_bruto").alias("gross"),
        lit(True).alias("is_stored"),
    )
    fetched_payslips = filter_by_extracts(feed, extracts_to_compare).select(
        col("load_period").alias("pay_period"),
        "employee_id",
        round_to_cents(as_number("income_gross")).alias("gross"),
        lit(False).alias("is_stored"),
    )
    is_stored = col("is_stored")
    metrics = {
        "stored_payslips": count_if(is_stored),
        "fetched_payslips": count_if(~is_stored),
        "stored_gross": sum_money("gross", is_stored),
        "fetched_gross": sum_money("gross", ~is_stored),
    }
    change_type = when(col("stored_payslips") == 0, "added").when(
        col("fetched_payslips") == 0, "removed"
    )
    return (
        stored_payslips.unionByName(fetched_payslips)
        .filter(col("employee_id").isNotNull())
        .groupBy("pay_period", "employee_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .filter("stored_payslips != fetched_payslips or stored_gross != fetched_gross")
        .select(
            "pay_period",
            "employee_id",
            change_type.otherwise("changed").alias("change"),
            *metrics,
        )
    )


def payroll_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find employees who were employed but not paid, or paid but not employed, in months with payroll data."""
    employees, settlements = read_tables(spark, source, EMPLOYEES, SETTLEMENTS)
    month = col("month")
    start_month = MONTH.number("active_since")
    end_month = MONTH.number("active_until")
    payments = settlements.filter(col("pay_period").isNotNull()).select(
        "employee_id",
        MONTH.number("pay_period").alias("month"),
        lit(False).alias("employed"),
        "ingreso_bruto",
    )
    employed_months = (
        employees.filter(has_valid_employment_dates())
        .withColumn("months", payments.agg(collect_set("month")).scalar())
        .withColumn(
            "month",
            explode(
                F.filter(
                    "months", lambda m: m.between(start_month, coalesce(end_month, m))
                )
            ),
        )
    )
    mismatches = (
        union_all(
            [
                payments,
                select_by_employee_id(
                    employed_months, "month", lit(True).alias("employed")
                ),
            ]
        )
        .groupBy("employee_id", "month")
        .agg(
            bool_or("employed").alias("was_employed"),
            count_if(~col("employed")).alias("payslips"),
            total("ingreso_bruto").alias("gross"),
        )
        .filter(col("was_employed") != (col("payslips") > 0))
    )
    finding = when(col("was_employed"), "unpaid").when(
        col("known"), "paid_not_employed"
    )
    return mismatches.join(
        select_by_employee_id(employees, lit(True).alias("known")),
        "employee_id",
        "left",
    ).select(
        "employee_id",
        MONTH.start(month).alias("pay_month"),
        finding.otherwise("unknown_employee").alias("finding"),
        "payslips",
        "gross",
    )


def payslip_job_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Join each payslip to the employee's most recently started job as of the end of the pay month."""
    settlements, feed = read_tables(spark, source, SETTLEMENTS, EMPLOYEE_FEED)
    latest_records = feed.join(
        feed.groupBy("id").agg(F.max("seq").alias("seq")), ["id", "seq"], "left_semi"
    )
    # Each employee's jobs now come from a single record, so the following steps can share one shuffle on `id`.
    exploded_jobs = (
        explode_jobs(latest_records, "id")
        .drop("boss_person_id", "boss_rut", "end_date")
        .repartition("id")
    )
    jobs = get_latest_records(exploded_jobs, ["id", "job_id"], ["pos"]).select(
        col("id").alias("holder"),
        "job_id",
        as_date("start_date").alias("job_start"),
        "area_id",
        "name_role",
        as_number("base_wage").alias("contract_wage"),
    )
    dated_jobs = jobs.dropna(subset=["job_start"]).withColumn(
        "from_month", trunc("job_start", "month")
    )
    job_intervals = get_latest_records(
        dated_jobs, ["holder", "from_month"], ["job_start", "job_id"]
    ).withColumn(
        "next_from",
        lead("from_month").over(Window.partitionBy("holder").orderBy("from_month")),
    )
    # Use null-safe equality so Spark can split partitions skewed by an employee with many payslips; see `lookup`.
    join_condition = "employee_id <=> holder and pay_period >= from_month and (next_from is null or pay_period < next_from)"
    return settlements.join(job_intervals, expr(join_condition), "left").selectExpr(
        "id as settlement_id",
        "employee_id",
        "pay_period",
        "ingreso_bruto",
        *jobs.drop("holder").columns,
    )
