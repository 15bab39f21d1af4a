"""Estimate the employer's liability if every employment were terminated on the run date.

This is an accounting estimate based on the Chilean Labour Code (articles 67, 68, 161 to
163 and 172), not an individual settlement. All statutory parameters are fields of `SeveranceRules`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    count_distinct,
    datediff,
    floor,
    greatest,
    least,
    lit,
    max_by,
    months_between,
    struct,
    when,
)

from crewledger.clock import DEFAULT_RUN_DATE, PAID_DAYS_PER_MONTH
from crewledger.functions.periods import inclusive_days
from crewledger.functions.text import fold_label
from crewledger.functions.totals import total
from crewledger.operators.coverage import clip_ranges
from crewledger.operators.keyed import get_latest_records, lookup
from crewledger.operators.staff import select_by_employee_id, is_active
from crewledger.reports.pay import OVERTIME_CODE
from crewledger.schemas import (
    EARNING,
    EMPLOYEES,
    SETTLEMENT_ITEMS,
    SETTLEMENTS,
    UF_VALUES,
    VACATION_BALANCES,
    VACATIONS,
)
from crewledger.sources.warehouse import Source, open_warehouse, read_tables


@dataclass(frozen=True)
class SeveranceRules:
    """Severance provision parameters. `fallback_pay_cap`, in early-2024 pesos, applies if no UF value is available."""

    pay_cap_in_uf: float = 90
    fallback_pay_cap: float = 3_318_000
    max_years: int = 11
    notice_months: int = 1
    averaged_months: int = 3
    vacation_days_per_year: int = 15
    years_before_extra_vacation: int = 10
    years_per_extra_day: int = 3
    open_ended_contract: str = "indefinido"
    regular_income_types: tuple[str, ...] = ("fijo", "variable")
    accrued_vacation_types: tuple[str, ...] = ("legales", "progresivas")


def _compute_regular_pay(
    settlements: DataFrame, items: DataFrame, run_date: date, rules: SeveranceRules
) -> DataFrame:
    """Average each employee's recurring earnings over their recent full-month payslips."""
    month_start = lit(run_date.replace(day=1))
    recent_settlements = settlements.filter(
        (col("pay_period") >= add_months(month_start, -rules.averaged_months))
        & (col("pay_period") < month_start)
        & (col("dias_trabajados") >= PAID_DAYS_PER_MONTH)
    )
    payslips = get_latest_records(
        recent_settlements.select("liquidacion_id", "id", "employee_id"),
        ["liquidacion_id"],
        ["id"],
    )
    recurring_earnings = items.filter(
        (col("item_type") == EARNING)
        & col("income_type").isin(*rules.regular_income_types)
        & ~col("item_code").eqNullSafe(OVERTIME_CODE)
    ).select("liquidacion_id", "item_code", "name", "amount")
    return (
        lookup(recurring_earnings, payslips, "liquidacion_id", "inner")
        .distinct()
        .groupBy("employee_id")
        .agg((total("amount") / count_distinct("liquidacion_id")).alias("regular_pay"))
    )


def _pay_cap(uf_values: DataFrame, run_date: date, rules: SeveranceRules) -> Column:
    published_values = uf_values.filter(
        col("uf_value").isNotNull() & (col("valid_from") <= run_date)
    )
    current_uf = published_values.agg(
        max_by("uf_value", struct("valid_from", "id"))
    ).scalar()
    return coalesce(current_uf * rules.pay_cap_in_uf, lit(rules.fallback_pay_cap))


def _add_opening_balance(
    staff: DataFrame, balances: DataFrame, run_date: date, default_start_date: Column
) -> DataFrame:
    """Add the vacation accrual start date (`counted_since`) and the balance on that date (`opening_days`)."""
    valid_balances = balances.filter(
        col("days").isNotNull() & (col("balance_date") <= run_date)
    )
    latest_balances = get_latest_records(
        valid_balances, ["employee_id"], ["balance_date", "id"]
    ).drop("id")
    return staff.join(latest_balances, "employee_id", "left").withColumns(
        {
            "counted_since": greatest(
                "active_since", coalesce("balance_date", default_start_date)
            ),
            "opening_days": coalesce("days", lit(0.0)),
        }
    )


def _compute_vacation_taken(
    vacations: DataFrame, staff: DataFrame, run_date: date, rules: SeveranceRules
) -> DataFrame:
    """Sum the working days of each employee's deduplicated approved requests from `counted_since` to the run date."""
    staff_requests = lookup(
        clip_ranges(vacations),
        staff.select("employee_id", "counted_since"),
        "employee_id",
        "inner",
    )
    approved_requests = staff_requests.filter(
        (fold_label("status") == "approved")
        & fold_label("type").isin(*rules.accrued_vacation_types)
        & (col("start_date") >= col("counted_since"))
        & (col("start_date") < run_date)
    )
    elapsed_fraction = least(
        datediff(lit(run_date), "start_date")
        / inclusive_days("start_date", "end_date"),
        lit(1),
    )
    unique_requests = approved_requests.groupBy(
        "employee_id", "start_date", "end_date"
    ).agg(F.max("working_days").alias("days"))
    return unique_requests.groupBy("employee_id").agg(
        total(col("days") * elapsed_fraction).alias("vacation_days_taken")
    )


def _accrued_vacation_days(as_of_date: Column, rules: SeveranceRules) -> Column:
    """Return the days accrued from the hire date to `as_of_date`. Each extra day accrues only once the employee qualifies."""
    service_years = months_between(as_of_date, "active_since") / 12
    years_past_threshold = greatest(
        service_years - rules.years_before_extra_vacation, lit(0)
    )
    extra_days = floor(years_past_threshold / rules.years_per_extra_day)
    mean_accrual_years = (
        years_past_threshold - rules.years_per_extra_day * (extra_days + 1) / 2
    )
    return (
        service_years * rules.vacation_days_per_year + extra_days * mean_accrual_years
    )


def _compute_entitlements(
    staff: DataFrame, run_date: date, rules: SeveranceRules
) -> DataFrame:
    """Compute each employee's monthly pay, severance and notice months, and accrued vacation days."""
    today, zero = lit(run_date), lit(0)
    service_years = months_between(today, "active_since") / 12
    is_open_ended = fold_label("contract_type") == rules.open_ended_contract
    severance_years = when(
        is_open_ended & (service_years >= 1),
        least(ceil(service_years - 0.5), lit(rules.max_years)),
    )
    accrued_days = _accrued_vacation_days(today, rules) - _accrued_vacation_days(
        least("counted_since", today), rules
    )
    return staff.select(
        "employee_id",
        "area_id",
        service_years.alias("service_years"),
        greatest("regular_pay", "base_wage", zero).alias("monthly_pay"),
        severance_years.otherwise(0).cast("int").alias("severance_months"),
        when(is_open_ended, rules.notice_months).otherwise(0).alias("notice_months"),
        (col("opening_days") + accrued_days).alias("vacation_days_accrued"),
        coalesce("vacation_days_taken", zero).alias("vacation_days_taken"),
    )


def severance_provision(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    rules: SeveranceRules = SeveranceRules(),
    vacations_since: date | None = None,
) -> DataFrame:
    """Compute severance, pay in lieu of notice, unused vacation pay and their total for each current employee.

    Monthly pay is the average of recent recurring earnings, floored at the base wage. Open-ended contracts
    earn one month of capped pay as notice and, after the first year, one per year of service as severance;
    fractions over half a year round up. Vacation accrues on top of the employee's latest recorded balance.
    Without a balance it accrues from `vacations_since`, which defaults to the earliest vacation start date.
    """
    employees, settlements, items, vacations = read_tables(
        spark, source, EMPLOYEES, SETTLEMENTS, SETTLEMENT_ITEMS, VACATIONS
    )
    today = lit(run_date)
    is_employed = (
        is_active()
        & (col("active_since") <= today)
        & (coalesce("active_until", today) >= today)
    )
    warehouse = open_warehouse(spark, source)
    default_start_date = (
        lit(vacations_since)
        if vacations_since
        else clip_ranges(vacations).agg(F.min("start_date")).scalar()
    )
    staff = select_by_employee_id(
        employees.filter(is_employed),
        "area_id",
        "contract_type",
        "active_since",
        "base_wage",
    )
    staff = _add_opening_balance(
        staff, warehouse.read_or_empty(VACATION_BALANCES), run_date, default_start_date
    )
    staff = staff.join(
        _compute_vacation_taken(vacations, staff, run_date, rules),
        "employee_id",
        "left",
    )
    staff = staff.join(
        _compute_regular_pay(settlements, items, run_date, rules), "employee_id", "left"
    )
    capped_pay = least(
        "monthly_pay", _pay_cap(warehouse.read_or_empty(UF_VALUES), run_date, rules)
    )
    # Vacation is counted in working days and paid in calendar days.
    unused_calendar_days = (
        greatest(col("vacation_days_accrued") - col("vacation_days_taken"), lit(0))
        * 7
        / 5
    )
    amounts = _compute_entitlements(staff, run_date, rules).withColumns(
        {
            "severance": F.round(capped_pay * col("severance_months")),
            "notice_pay": F.round(capped_pay * col("notice_months")),
            "vacation_pay": F.round(
                unused_calendar_days * col("monthly_pay") / PAID_DAYS_PER_MONTH
            ),
        }
    )
    return amounts.withColumn(
        "provision", col("severance") + col("notice_pay") + col("vacation_pay")
    )
