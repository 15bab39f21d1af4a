"""Absence forecasting by area and clustering of employees by absence profile."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    try_divide,
    when,
)

from crewledger.functions.periods import MONTH, inclusive_days, is_valid_range
from crewledger.functions.totals import total
from crewledger.operators.coverage import clip_ranges, headcount_by_period
from crewledger.operators.keyed import union_all
from crewledger.operators.staff import select_by_employee_id, get_employment_ranges
from crewledger.schemas import EMPLOYEES, INCIDENTS
from crewledger.session import run_in_parallel, materialize
from crewledger.sources.warehouse import Source, read_tables, open_transaction
from crewledger.table import Table

# Smoothing prior: at this many incidents, an area's own rate and the company-wide rate have equal weight.
_PRIOR_INCIDENTS = 20

_MAX_COUNTED_DAYS = 365


def _build_area_monthly_series(
    incidents: DataFrame, employees: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Return `incidents` and headcount (`heads`) per area and `month`, an offset from `first_month`.

    Only employment dates before `first_month` are used, to avoid data leakage. From that month on,
    the headcount is fixed at the number of employees who had not yet left.
    """
    cutoff = lit(first_month)
    cutoff_period = MONTH.number(lit(first_month))
    horizon_end = add_months(cutoff, months)
    employees_with_area = employees.filter(col("area_id").isNotNull())
    employees_at_cutoff = employees_with_area.filter(
        col("active_since") < cutoff
    ).withColumn(
        "active_until", when(col("active_until") < cutoff, col("active_until"))
    )
    employment_ranges = clip_ranges(
        get_employment_ranges(employees_at_cutoff, date.max, "area_id"),
        last=date_sub(horizon_end, 1),
    )
    incident_counts = (
        incidents.filter(col("start_date") < horizon_end)
        .groupBy("employee_id", MONTH.number("start_date").alias("period"))
        .count()
        .join(select_by_employee_id(employees_with_area, "area_id"), "employee_id")
    )
    all_months = explode(sequence(cutoff_period - 12, cutoff_period + months - 1))
    month_spine = (
        employees_with_area.select("area_id")
        .distinct()
        .withColumn("period", all_months)
    )
    return (
        union_all(
            [
                month_spine,
                incident_counts,
                headcount_by_period(employment_ranges, ["area_id"], MONTH),
            ]
        )
        .groupBy(
            "area_id",
            (col("period") - cutoff_period).alias("month"),
            (col("period") % 12).alias("season"),
        )
        .agg(
            total("count").alias("incidents"),
            greatest(total("headcount"), lit(0.1)).alias("heads"),
        )
    )


def _add_expected_incidents(series: DataFrame) -> DataFrame:
    """Add `usual`, the area's expected incident count at the company-wide rate for that calendar month."""
    rate = try_divide(F.sum("incidents"), F.sum("heads"))
    last_year_rate = series.filter(col("month").between(-12, -1)).agg(rate).scalar()
    seasonal_rates = (
        series.filter(col("month") < 0)
        .groupBy("month", "season")
        .agg(F.sum("incidents").alias("incidents"), F.sum("heads").alias("heads"))
        # Exclude months that predate incident tracking, as they carry no seasonal signal.
        .filter(col("incidents") > col("heads") * last_year_rate / 4)
        .groupBy("season")
        .agg(rate.alias("rate"))
    )
    return series.join(seasonal_rates, "season", "left").withColumn(
        "usual", col("heads") * coalesce("rate", last_year_rate)
    )


def absence_forecast(
    spark: SparkSession,
    source: Source,
    first_month: date = date(2023, 11, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast monthly incidents per area over `months` months, using only data from before `first_month`.

    The forecast is the product of headcount, the historical company-wide rate per employee for that
    calendar month, and the area's smoothed ratio of actual to expected incidents over the last year.
    `baseline` is the last year's monthly mean.
    """

    def sum_last_year(col_name: str) -> Column:
        return F.sum(when(col("month").between(-12, -1), col(col_name))).over(
            Window.partitionBy("area_id")
        )

    first_month = first_month.replace(day=1)
    area_factor = (sum_last_year("incidents") + _PRIOR_INCIDENTS) / (
        sum_last_year("usual") + _PRIOR_INCIDENTS
    )
    error_aggs = {
        f"{name}_error": total(F.abs(col(name) - col("actual")))
        for name in ("forecast", "baseline")
    }
    with open_transaction(spark, source) as store:
        series = materialize(
            _build_area_monthly_series(
                store.read(INCIDENTS), store.read(EMPLOYEES), first_month, months
            )
        ).rows
        fitted = _add_expected_incidents(series).select(
            "area_id",
            add_months(lit(first_month), "month").alias("forecast_month"),
            col("incidents").alias("actual"),
            (sum_last_year("incidents") / 12).alias("baseline"),
            (col("usual") * area_factor).alias("forecast"),
        )
        predictions = fitted.filter(col("forecast_month") >= first_month)
        forecast, metrics = store.replace(
            Table.like("absence_forecast", predictions), predictions, **error_aggs
        )
        store.report("absence_forecast", **metrics)
    return forecast


def absence_profile_clusters(
    spark: SparkSession, source: Source, segments: int = 5, starts: int = 3
) -> DataFrame:
    """Cluster all employees by number of absences, number of single-day absences and total days absent.

    K-means runs on the distinct log-scaled profiles, each weighted by its employee count. It is fitted
    with `starts` different seeds, and the model with the lowest training cost is used.
    """
    employees, incidents = read_tables(spark, source, EMPLOYEES, INCIDENTS)
    duration_days = inclusive_days("start_date", "end_date")
    feature_cols = ["incidents", "single_days", "days"]
    absences = (
        incidents.filter(is_valid_range())
        .groupBy("employee_id")
        .agg(
            count("*").alias("incidents"),
            count_if(duration_days == 1).alias("single_days"),
            F.sum(least(duration_days, lit(_MAX_COUNTED_DAYS))).alias("days"),
        )
    )
    profiles = materialize(
        select_by_employee_id(employees)
        .join(absences, "employee_id", "left")
        .fillna(0, feature_cols)
    ).rows
    distinct_profiles, stats = materialize(profiles.groupBy(*feature_cols).count())
    segments = min(segments, stats["rows"])
    if segments < 2:
        return profiles.withColumn("segment", lit(0))

    features = array_to_vector(array(*(log1p(name) for name in feature_cols)))
    kmeans = KMeans(
        k=segments, weightCol="count", predictionCol="segment", maxIter=50, tol=1e-3
    )
    fit_tasks = [
        partial(
            kmeans.fit,
            distinct_profiles.withColumn("features", features),
            {kmeans.seed: seed},
        )
        for seed in range(starts)
    ]
    best_model = min(
        run_in_parallel(spark, *fit_tasks), key=lambda model: model.summary.trainingCost
    )
    return best_model.transform(profiles.withColumn("features", features)).drop(
        "features"
    )
