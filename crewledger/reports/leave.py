"""Incident and vacation listings, plus reports on late-arriving incidents and their version history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    trunc,
    unix_date,
)

from crewledger.clock import (
    DEFAULT_RUN_DATE,
    INCIDENT_WINDOW_DAYS,
    VACATION_WINDOW_DAYS,
)
from crewledger.functions.parsing import as_date
from crewledger.functions.periods import inclusive_days
from crewledger.functions.text import (
    clean_text,
    contains_any,
    fold_label,
    single_spaced,
    title_case,
)
from crewledger.loads.incidents import has_id
from crewledger.operators.keyed import lookup
from crewledger.operators.ordering import (
    apply_by_group_size,
    build_id_buckets,
    add_running_aggregates,
    running_max,
    running_min,
    running_sum,
)
from crewledger.operators.quantiles import percentile, cumulative_rank_and_total
from crewledger.operators.staff import select_by_employee_id
from crewledger.schemas import EMPLOYEES, INCIDENT_FEED, INCIDENTS, VACATIONS
from crewledger.session import hint_shuffle_if_large
from crewledger.sources.warehouse import (
    Source,
    read_table,
    read_tables,
    open_transaction,
)
from crewledger.table import Field, Table

# Substrings of `type_permission` that identify postnatal leave and any child-related leave, respectively.
POSTNATAL_LEAVE_TYPE = "Post Natal"
PARENTAL_LEAVE_KEYWORDS = (
    "parental",
    "pre natal",
    "prenatal",
    "post natal",
    "postnatal",
    "niño",
)

ABSENT_PEOPLE_SKETCHES = Table(
    "absent_people_sketches",
    [
        Field("month", "date"),
        Field("kind"),
        Field("incidents", "bigint"),
        Field("people", "binary"),
    ],
    key=["month", "kind"],
)

# 2^14 registers give a HyperLogLog sketch a standard error below 1%.
_SKETCH_BITS = 14


def scan_recent_leave(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    incident_days: int | None = INCIDENT_WINDOW_DAYS,
    vacation_days: int = VACATION_WINDOW_DAYS,
) -> DataFrame:
    """Return the incidents and vacations within the nightly load's lookback windows.

    If `incident_days` is None, all incidents are included.
    """
    incidents, vacations = read_tables(spark, source, INCIDENTS, VACATIONS)
    if incident_days is not None:
        window_start = run_date - timedelta(days=incident_days)
        incidents = incidents.filter(
            (col("start_date") <= run_date) & (col("end_date") >= window_start)
        )
    vacations = vacations.filter(
        col("end_date") > run_date - timedelta(days=vacation_days)
    )

    def to_leave_schema(df: DataFrame, source_name: str, type_column: str) -> DataFrame:
        return df.selectExpr(
            f"'{source_name}' as source",
            "id",
            "employee_id",
            f"{type_column} as kind",
            "status",
            "start_date",
            "end_date",
        )

    return to_leave_schema(incidents, "incident", "type_permission").unionByName(
        to_leave_schema(vacations, "vacation", "type")
    )


def _get_incidents_with_names(
    spark: SparkSession, source: Source, condition: Column
) -> DataFrame:
    incidents, employees = read_tables(spark, source, INCIDENTS, EMPLOYEES)
    names = hint_shuffle_if_large(select_by_employee_id(employees, "rut", "full_name"))
    enriched = lookup(incidents.filter(condition), names, "employee_id")
    return enriched.selectExpr(
        "id as incident_id",
        "employee_id",
        "rut",
        "full_name",
        "type_permission",
        "start_date",
        "end_date",
    )


def postnatal_returns(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    notice_days: int = 3,
) -> DataFrame:
    """Return postnatal leaves that have ended or will end within `notice_days`."""
    is_ending = col("end_date") <= run_date + timedelta(days=notice_days)
    leaves = _get_incidents_with_names(
        spark, source, col("type_permission").contains(POSTNATAL_LEAVE_TYPE) & is_ending
    )
    return leaves.withColumn("days_left", datediff("end_date", lit(run_date)))


def current_parental_leaves(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the parental, prenatal, postnatal and child-care leaves active on the run date."""
    is_ongoing = (col("start_date") <= run_date) & (col("end_date") >= run_date)
    return _get_incidents_with_names(
        spark,
        source,
        is_ongoing & contains_any("type_permission", PARENTAL_LEAVE_KEYWORDS),
    )


def incident_listing(
    spark: SparkSession, source: Source, lazy: bool = False
) -> DataFrame:
    """List the incidents of known employees with normalized names, numbered by start date descending, nulls first.

    With `lazy`, no intermediate results are materialized, so the listing can back a view. Each day is then
    split into a single level of ID buckets.
    """
    incidents, employees = read_tables(spark, source, INCIDENTS, EMPLOYEES)
    names = select_by_employee_id(
        employees, "rut", title_case(single_spaced("full_name")).alias("employee_name")
    )
    date_sort_key = coalesce(-unix_date("start_date"), lit(-(2**31)))
    enriched = lookup(incidents, hint_shuffle_if_large(names), "employee_id", "inner")
    buckets = [date_sort_key, *build_id_buckets("id")[-1 if lazy else 0 :]]
    numbered = add_running_aggregates(
        enriched, [], ["id"], buckets, before=running_sum(lit(1))
    )
    return numbered.selectExpr(
        "id as incident_id",
        "coalesce(before, 0) + 1 as position",
        "employee_id",
        "rut",
        "employee_name",
        "type_permission",
        "status",
        "start_date",
        "end_date",
        "days_count",
    )


def enrich_vacations(spark: SparkSession, source: Source) -> DataFrame:
    """Write the vacations reporting table, enriched with the employee's name and RUT and the calendar day count."""
    with open_transaction(spark, source) as store:
        names = select_by_employee_id(store.read(EMPLOYEES), "full_name", "rut")
        enriched = lookup(
            store.read(VACATIONS).dropna(subset=["employee_id"]), names, "employee_id"
        ).select(
            "id",
            "employee_id",
            "full_name",
            "rut",
            "working_days",
            inclusive_days("start_date", "end_date").alias("calendar_days"),
            "workday_stage",
            "type",
            "status",
            "start_date",
            "end_date",
        )
        return store.replace(Table.like("vacaciones", enriched), enriched).rows


def late_incident_arrivals(
    spark: SparkSession, source: Source, window_days: int = INCIDENT_WINDOW_DAYS
) -> DataFrame:
    """Summarize the delay from incident start to record creation, and count incidents the lookback window would miss."""
    incidents = read_table(spark, source, INCIDENTS).dropna(
        subset=["start_date", "end_date", "created_at"]
    )
    created_date = col("created_at").cast("date")
    group_keys = ["start_month", "type_permission"]
    histogram = incidents.groupBy(
        trunc("start_date", "month").alias("start_month"),
        "type_permission",
        datediff(created_date, "start_date").alias("delay"),
    ).agg(
        count("*").alias("cases"),
        count_if(datediff(created_date, "end_date") > window_days).alias("missed"),
    )
    return (
        histogram.withColumn(
            "span", cumulative_rank_and_total(group_keys, "delay", "cases")
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("cases").alias("incidents"),
            F.sum("missed").alias("missed"),
            (F.sum(col("cases") * col("delay")) / F.sum("cases")).alias("mean_delay"),
            percentile("delay", "span", 95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def incident_version_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each incident from the feed, including the versions that the load overwrites."""
    state_columns = ["employee_id", "start_date", "end_date", "status"]
    parsed_columns = {
        "start_date": as_date("start_date"),
        "end_date": as_date("end_date"),
        "status": clean_text("status"),
    }

    def build_versions(df: DataFrame, buckets: Sequence[Column]) -> DataFrame:
        records = (
            df.withColumns(parsed_columns)
            .select("id", "seq", "batch_date", *state_columns)
            .distinct()
        )
        records = records.withColumn("state", struct(*state_columns))
        with_previous = add_running_aggregates(
            records,
            ["id"],
            ["seq"],
            buckets,
            before=running_max(struct("seq", "state")),
        )
        with_change_flag = with_previous.withColumn(
            "opens", (~col("state").eqNullSafe(col("before.state"))).cast("int")
        )
        with_change_count = add_running_aggregates(
            with_change_flag,
            ["id"],
            ["seq"],
            buckets,
            earlier=running_sum(col("opens")),
        )
        version = (
            (coalesce("earlier", lit(0)) + col("opens")).cast("int").alias("version")
        )
        versions = with_change_count.groupBy("id", version, *state_columns).agg(
            min_by("batch_date", "seq").alias("valid_from"),
            count("*").alias("sightings"),
        )
        version_buckets = build_id_buckets("version", falling=True) if buckets else []
        next_version = running_min(struct("version", "valid_from"))
        return add_running_aggregates(
            versions, ["id"], [desc("version")], version_buckets, following=next_version
        )

    feed = read_table(spark, source, INCIDENT_FEED).filter(has_id("id"))
    return apply_by_group_size(
        feed, ["id"], build_id_buckets("seq"), build_versions
    ).select(
        "id",
        "version",
        *state_columns,
        "valid_from",
        col("following.valid_from").alias("valid_to"),
        "sightings",
    )


def absent_people_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up the stored monthly sketches into monthly, yearly and overall counts."""
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period", "kind")
        .agg(
            F.sum("incidents").alias("incidents"),
            hll_sketch_estimate(hll_union_agg("people")).alias("people"),
        )
    )


def approx_absent_people(spark: SparkSession, source: Source) -> DataFrame:
    """Persist monthly HyperLogLog sketches and use them to estimate distinct employees per incident type."""
    with open_transaction(spark, source) as store:
        monthly_sketches = (
            store.read(INCIDENTS)
            .dropna(subset=["employee_id", "start_date"])
            .groupBy(
                trunc("start_date", "month").alias("month"),
                fold_label("type_permission").alias("kind"),
            )
            .agg(
                count("*").alias("incidents"),
                hll_sketch_agg("employee_id", _SKETCH_BITS).alias("people"),
            )
        )
        return absent_people_by_period(
            store.replace(ABSENT_PEOPLE_SKETCHES, monthly_sketches).rows
        )
