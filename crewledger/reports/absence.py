"""Absence reports: spells, availability, cost and overlaps.

Incidents and vacations are included regardless of status. Ranges with missing or reversed dates cover
no days, and a day covered by several ranges is counted once.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    explode,
    getbit,
    last_day,
    least,
    lit,
    sequence,
    when,
)

from crewledger.clock import DEFAULT_RUN_DATE, PAID_DAYS_PER_MONTH
from crewledger.functions.periods import DAY, MONTH, inclusive_days
from crewledger.functions.totals import total
from crewledger.operators.coverage import (
    clip_ranges,
    compute_coverage_masks,
    headcount_by_period,
    merge_overlapping_ranges,
    split_by_period,
)
from crewledger.operators.keyed import get_latest_records, lookup, union_all
from crewledger.operators.staff import (
    select_by_employee_id,
    get_employment_ranges,
    is_active,
    with_org_units,
)
from crewledger.schemas import AREAS, EMPLOYEES, INCIDENTS, SETTLEMENTS, VACATIONS
from crewledger.sources.warehouse import Source, read_table, read_tables


def absence_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each employee's overlapping or adjacent incidents into continuous absence spells."""
    incidents = read_table(spark, source, INCIDENTS).dropna(subset=["employee_id"])
    return merge_overlapping_ranges(clip_ranges(incidents)).select(
        "employee_id",
        col("start_date").alias("spell_start"),
        col("end_date").alias("spell_end"),
        inclusive_days("start_date", "end_date").alias("days"),
        col("ranges").alias("incidents"),
    )


def absence_disruption_score(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each active employee's Bradford factor over the last 12 months and rank it within their area.

    The score is spells squared times days absent, so many short absences score higher than one long one.
    """
    employees, incidents = read_tables(spark, source, EMPLOYEES, INCIDENTS)
    recent_incidents = clip_ranges(
        incidents, add_months(lit(run_date), -12), lit(run_date - timedelta(days=1))
    )
    absences = (
        merge_overlapping_ranges(recent_incidents)
        .groupBy("employee_id")
        .agg(
            count("*").cast("int").alias("spells"),
            F.sum(inclusive_days("start_date", "end_date")).cast("int").alias("days"),
        )
    )
    scores = (
        select_by_employee_id(employees.filter(is_active()), "area_id")
        .join(absences, "employee_id", "left")
        .fillna(0, ["spells", "days"])
        .withColumn("score", col("spells").cast("bigint") * col("spells") * col("days"))
    )
    # Rank each area's distinct scores instead of its employees, so a large area does not skew a single task.
    higher_scores_window = (
        Window.partitionBy("area_id")
        .orderBy(desc("score"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(higher_scores_window), lit(0)) + 1
    ranks = (
        scores.groupBy("area_id", "score")
        .count()
        .select("area_id", "score", rank.alias("area_rank"))
    )
    return lookup(scores, ranks, ["area_id", "score"], nulls_match=True)


def daily_availability(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    first_day: date = date(2022, 1, 1),
) -> DataFrame:
    """Count the staff who are employed, absent, on vacation and available per area and day, up to the run date.

    An employee who is both absent and on vacation is counted as absent.
    """
    employees, incidents, vacations = read_tables(
        spark, source, EMPLOYEES, INCIDENTS, VACATIONS
    )
    employment_ranges = clip_ranges(
        get_employment_ranges(employees, run_date, "area_id"), lit(first_day)
    )

    def build_day_masks(ranges: DataFrame, mask_col: str) -> DataFrame:
        monthly_ranges = split_by_period(
            clip_ranges(ranges, lit(first_day), lit(run_date)), MONTH
        )
        return monthly_ranges.select(
            "employee_id", "period", col("days").alias(mask_col)
        )

    monthly_masks = (
        union_all(
            [
                build_day_masks(incidents, "absent"),
                build_day_masks(vacations, "on_vacation"),
            ]
        )
        .fillna(0, ["absent", "on_vacation"])
        .groupBy("employee_id", "period")
        .agg(
            bit_or("absent").alias("absent"), bit_or("on_vacation").alias("on_vacation")
        )
    )
    month, offset = col("period"), col("offset")
    away_mask = col("absent").bitwiseOR(col("on_vacation"))
    daily_counts = (
        monthly_masks.join(employment_ranges, "employee_id")
        .withColumn(
            "away",
            away_mask.bitwiseAND(MONTH.days_between(month, "start_date", "end_date")),
        )
        .withColumn("offset", explode(sequence(lit(0), lit(30))))
        .filter(getbit("away", offset) == 1)
        .groupBy("area_id", "period", "offset")
        .agg(F.sum(getbit("absent", offset)).alias("absent"), count("*").alias("away"))
        .withColumn("period", DAY.number(MONTH.start(month)) + offset)
    )
    return (
        union_all(
            [headcount_by_period(employment_ranges, ["area_id"], DAY), daily_counts]
        )
        .groupBy("area_id", DAY.start(col("period")).alias("work_date"))
        .agg(
            total("headcount").alias("employed"),
            total("absent").alias("absent"),
            total(col("away") - col("absent")).alias("on_vacation"),
            (total("headcount") - total("away")).alias("available"),
        )
    )


def absence_cost(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the cost of days lost up to the run date at the daily wage, by month, company and incident type.

    A day covered by several incidents is attributed to the one with the highest id.
    """
    incidents, employees, areas = read_tables(
        spark, source, INCIDENTS, EMPLOYEES, AREAS
    )
    monthly_ranges = split_by_period(clip_ranges(incidents, last=lit(run_date)), MONTH)
    # A month has under 500 distinct ranges, so deduplicating bounds the window size for any number of incidents.
    dedup_keys = ["employee_id", "period", "days"]
    distinct_ranges = get_latest_records(
        monthly_ranges.select(*dedup_keys, "id", col("type_permission").alias("kind")),
        dedup_keys,
        ["id"],
    )
    priority_window = Window.partitionBy("employee_id", "period").orderBy(desc("id"))
    attributed_mask = coalesce(
        bit_or("days").over(priority_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    lost_days = (
        distinct_ranges.withColumn(
            "lost", bit_count(col("days").bitwiseAND(bitwise_not(attributed_mask)))
        )
        .filter(col("lost") > 0)
        .groupBy("employee_id", "period", "kind")
        .agg(F.sum("lost").alias("lost"))
    )
    staff = with_org_units(
        select_by_employee_id(employees, "area_id", "base_wage"), areas
    )
    return (
        lost_days.join(staff, "employee_id")
        .groupBy(MONTH.start(col("period")).alias("loss_month"), "empresa", "kind")
        .agg(
            F.sum("lost").alias("days"),
            count("*").alias("people"),
            (
                total(col("lost") * col("base_wage").cast("double"))
                / PAID_DAYS_PER_MONTH
            ).alias("cost"),
        )
    )


def vacation_incident_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the vacations that overlap the same employee's incidents, with the number of overlapping days."""
    vacations, incidents = read_tables(spark, source, VACATIONS, INCIDENTS)
    vacations = clip_ranges(vacations)
    month = col("period")
    starts_in_month = month == MONTH.number("start_date")
    # Deduplicate identical vacations, and incidents that cover the same days of a month. The join size
    # is then bounded by the number of distinct date ranges, however many records one employee has.
    incident_masks = (
        split_by_period(
            clip_ranges(incidents, last=vacations.agg(F.max("end_date")).scalar()),
            MONTH,
        )
        .groupBy(
            "employee_id",
            "period",
            col("days").alias("incident_days"),
            starts_in_month.alias("incident_starts"),
        )
        .agg(count("*").alias("copies"), F.min("id").alias("lowest_id"))
    )
    overlap_mask = col("days").bitwiseAND(col("incident_days"))
    vacation_keys = ["employee_id", "start_date", "end_date"]
    monthly_overlaps = (
        split_by_period(vacations.select(*vacation_keys).distinct(), MONTH)
        .withColumn("vacation_starts", starts_in_month)
        .transform(lookup, incident_masks, ["employee_id", "period"], "inner")
        .filter(overlap_mask != 0)
        .groupBy(*vacation_keys, "period")
        .agg(
            # Count each pair once, in the month its overlap begins, which is when one of the two ranges starts.
            total("copies", col("incident_starts") | col("vacation_starts")).alias(
                "incidents"
            ),
            F.min("lowest_id").alias("lowest_id"),
            bit_count(bit_or(overlap_mask)).alias("days"),
            bit_count(bit_or(overlap_mask).bitwiseAND(MONTH.weekdays(month))).alias(
                "weekdays"
            ),
        )
    )
    overlaps = monthly_overlaps.groupBy(*vacation_keys).agg(
        F.sum("incidents").alias("incidents"),
        F.min("lowest_id").alias("first_incident_id"),
        F.sum("days").cast("int").alias("overlap_days"),
        F.sum("weekdays").cast("int").alias("overlap_weekdays"),
    )
    return lookup(
        vacations.selectExpr("id as vacation_id", *vacation_keys),
        overlaps,
        vacation_keys,
        "inner",
    )


def unworked_days_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payslips whose unworked days differ from the days covered by incidents in the same month."""
    settlements, incidents = read_tables(spark, source, SETTLEMENTS, INCIDENTS)
    payslips = settlements.dropna(subset=["pay_period", "dias_no_trabajados"])
    coverage_masks = compute_coverage_masks(
        clip_ranges(
            incidents, last=payslips.agg(last_day(F.max("pay_period"))).scalar()
        ),
        MONTH,
    )
    joined_df = lookup(
        payslips.withColumn("period", MONTH.number("pay_period")),
        coverage_masks,
        ["employee_id", "period"],
    )
    incident_days = least(coalesce(bit_count("days"), lit(0)), lit(PAID_DAYS_PER_MONTH))
    unworked_days = col("dias_no_trabajados")
    return joined_df.filter(unworked_days != incident_days).select(
        col("id").alias("settlement_id"),
        "employee_id",
        "pay_period",
        unworked_days,
        incident_days.alias("incident_days"),
        when(unworked_days > incident_days, "more_in_payroll")
        .otherwise("more_in_incidents")
        .alias("finding"),
    )
