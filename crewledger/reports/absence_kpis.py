"""Persisted absence reports: totals per person, and monthly and weekly KPIs per area.

Each refresh overwrites its report atomically, so a failed refresh leaves the previous report in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count_if,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    floor,
    greatest,
    lit,
    try_divide,
)

from crewledger.clock import DEFAULT_RUN_DATE, run_timestamp
from crewledger.functions.periods import MONTH, WEEK, Period, inclusive_days
from crewledger.functions.totals import total
from crewledger.operators.coverage import (
    clip_ranges,
    compute_coverage_masks,
    headcount_by_period,
    split_by_period,
)
from crewledger.operators.keyed import union_all
from crewledger.operators.staff import get_employment_ranges
from crewledger.schemas import AREAS, AUDIT_COLUMNS, EMPLOYEES, INCIDENTS
from crewledger.session import create_small_df
from crewledger.sources.warehouse import Source, Warehouse, open_transaction
from crewledger.table import Field, Table, fields

ABSENTEEISM_REPORT = Table(
    "absenteeism_report",
    [
        *fields("string", "rut", "full_name"),
        Field("active_since", "date"),
        *fields("int", "dias_corridos_contratado", "dias_habiles_transcurridos"),
        *fields("bigint", "dias_totales_ausentismo", "dias_totales_habiles_ausentismo"),
        *fields("timestamp_ntz", *AUDIT_COLUMNS),
    ],
)

KPI_MONTHLY = Table(
    "kpi_monthly",
    [
        Field("mes", "date"),
        *fields("string", "area", "periodo", "cost_center"),
        Field("dotacion_teorica", "bigint"),
        Field("dias_habiles_mes", "int"),
        *fields(
            "bigint",
            "dias_habiles_dotacion",
            "personas_con_inasistencia",
            "dias_totales_inasistencia",
        ),
        *fields("double", "pct_dotacion_afectada", "pct_dias_perdidos"),
    ],
    key=["mes", "area"],
)

KPI_WEEKLY = Table(
    "kpi_weekly",
    [
        Field("semana_inicio", "date"),
        Field("area"),
        Field("semana_fin", "date"),
        Field("semana_del_mes", "int"),
        Field("dotacion_teorica", "bigint"),
        Field("dias_habiles_semana", "int"),
        *fields("bigint", "personas_ausentes", "personas_presentes", "dias_ausencia"),
        *fields("double", "pct_ausente", "pct_presente", "pct_dias_perdidos"),
    ],
    key=["semana_inicio", "area"],
)


def absenteeism_report(
    employees: DataFrame, incidents: DataFrame, run_date: date
) -> DataFrame:
    """Compute days employed and days absent per RUT, name and hire date.

    Incident durations are summed without merging, so overlapping days are double-counted. Working
    days employed are estimated as 5/7 of calendar days.
    """
    absence_totals = incidents.groupBy(col("employee_id").alias("id")).agg(
        F.sum(coalesce(inclusive_days("start_date", "end_date"), "days_count")).alias(
            "calendar_days"
        ),
        F.sum("days_count").alias("working_days"),
    )
    tenure_days = greatest(datediff(lit(run_date), "active_since"), lit(0))
    return (
        employees.dropna(subset=["rut"])
        .join(absence_totals, "id", "left")
        .groupBy("rut", "full_name", "active_since")
        .agg(
            tenure_days.alias("dias_corridos_contratado"),
            floor(tenure_days * 5 / 7).cast("int").alias("dias_habiles_transcurridos"),
            total("calendar_days").alias("dias_totales_ausentismo"),
            total("working_days").alias("dias_totales_habiles_ausentismo"),
        )
    )


def _compute_area_attendance(
    store: Warehouse, period: Period, run_date: date, holidays: Sequence[date]
) -> DataFrame:
    """Aggregate `headcount`, absent `people` and `lost_days` per area name and period.

    Groups with no headcount are dropped. A lost day is a working day on which an employee was both
    employed and covered by an incident. It counts once even if incidents overlap.
    """
    period_index = col("period")
    holiday_ranges = create_small_df(
        store.spark, "start_date date, end_date date", zip(holidays, holidays)
    )
    holiday_masks = (
        split_by_period(holiday_ranges, period)
        .groupBy("period")
        .agg(bit_or("days").alias("days_off"))
    )
    working_days_mask = period.weekdays(period_index).bitwiseAND(
        bitwise_not(coalesce("days_off", lit(0)))
    )
    scheduled_days_mask = period.days_between(
        period_index, "start_date", "end_date"
    ).bitwiseAND(working_days_mask)

    areas = (
        store.read(AREAS)
        .dropna(subset=["name"])
        .selectExpr("id as area_id", "name as area", "cost_center")
    )
    employment_ranges = get_employment_ranges(
        store.read(EMPLOYEES), run_date, "area_id"
    ).join(areas, "area_id")
    absences = (
        compute_coverage_masks(
            clip_ranges(store.read(INCIDENTS), last=lit(run_date)), period
        )
        .join(employment_ranges, "employee_id")
        .join(holiday_masks, "period", "left")
        .select(
            "area",
            "period",
            bit_count(col("days").bitwiseAND(scheduled_days_mask)).alias("lost"),
        )
        .groupBy("area", "period")
        .agg(
            count_if(col("lost") > 0).alias("people"), F.sum("lost").alias("lost_days")
        )
    )
    return (
        union_all(
            [
                headcount_by_period(employment_ranges, ["area", "cost_center"], period),
                absences,
            ]
        )
        .groupBy("area", "period")
        .agg(
            F.sum("headcount").alias("headcount"),
            F.min("cost_center").alias("cost_center"),
            total("people").alias("people"),
            total("lost_days").alias("lost_days"),
        )
        .filter(col("headcount") > 0)
        .join(holiday_masks, "period", "left")
        .withColumns(
            {
                "first_day": period.start(period_index),
                "working_days": bit_count(working_days_mask),
            }
        )
        .withColumn("capacity", col("working_days") * col("headcount"))
    )


def _percent(numerator: Column, denominator: str) -> Column:
    return try_divide(100 * numerator, denominator)


def refresh_absenteeism_report(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rebuild the stored report of days employed and days absent per person."""
    with open_transaction(spark, source) as store:
        report = absenteeism_report(
            store.read(EMPLOYEES), store.read(INCIDENTS), run_date
        )
        timestamped_report = report.withColumns(
            dict.fromkeys(AUDIT_COLUMNS, run_timestamp(run_date))
        )
        return store.replace(ABSENTEEISM_REPORT, timestamped_report).rows.drop(
            *AUDIT_COLUMNS
        )


def refresh_absence_kpi_monthly(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    holidays: Sequence[date] = (),
) -> DataFrame:
    """Rebuild the monthly KPIs per area: headcount, capacity and the percentage of each affected by absence.

    Working days are Monday to Friday, excluding `holidays`.
    """
    with open_transaction(spark, source) as store:
        report = _compute_area_attendance(store, MONTH, run_date, holidays).select(
            col("first_day").alias("mes"),
            "area",
            date_format("first_day", "yyyy-MM").alias("periodo"),
            "cost_center",
            col("headcount").alias("dotacion_teorica"),
            col("working_days").alias("dias_habiles_mes"),
            col("capacity").alias("dias_habiles_dotacion"),
            col("people").alias("personas_con_inasistencia"),
            col("lost_days").alias("dias_totales_inasistencia"),
            _percent(col("people"), "headcount").alias("pct_dotacion_afectada"),
            _percent(col("lost_days"), "capacity").alias("pct_dias_perdidos"),
        )
        return store.replace(KPI_MONTHLY, report).rows


def refresh_absence_kpi_weekly(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    holidays: Sequence[date] = (),
) -> DataFrame:
    """Rebuild the weekly KPIs per area: employees absent, employees present and days lost.

    Weeks run from Monday to Sunday. Working days are Monday to Friday, excluding `holidays`.
    """
    present_count = col("headcount") - col("people")
    with open_transaction(spark, source) as store:
        report = _compute_area_attendance(store, WEEK, run_date, holidays).select(
            col("first_day").alias("semana_inicio"),
            "area",
            date_add("first_day", 6).alias("semana_fin"),
            ceil(dayofmonth("first_day") / 7).cast("int").alias("semana_del_mes"),
            col("headcount").alias("dotacion_teorica"),
            col("working_days").alias("dias_habiles_semana"),
            col("people").alias("personas_ausentes"),
            present_count.alias("personas_presentes"),
            col("lost_days").alias("dias_ausencia"),
            _percent(col("people"), "headcount").alias("pct_ausente"),
            _percent(present_count, "headcount").alias("pct_presente"),
            _percent(col("lost_days"), "capacity").alias("pct_dias_perdidos"),
        )
        return store.replace(KPI_WEEKLY, report).rows
