"""Job history: flatten the jobs nested in the employee snapshot to one row per job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, posexplode

from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.functions.text import clean_text, trim_to_null
from crewledger.loads.keyed_load import get_source_columns, load_records
from crewledger.operators.keyed import get_latest_records, lookup
from crewledger.operators.staff import current_employee_per_person
from crewledger.schemas import EMPLOYEE_FEED, EMPLOYEES, JOB_HISTORY
from crewledger.session import hint_shuffle_if_large
from crewledger.sources.warehouse import Source, Warehouse, open_transaction

JOB_ORDER = ["seq", "pos"]


def explode_jobs(feed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one flat row per job with a non-null id, keeping the parent record's `passthrough_columns`.

    `current_job` sorts first in `JOB_ORDER`, so an entry in `jobs` with the same id overrides it.
    """
    all_jobs = concat(array("current_job"), coalesce("jobs", array()))
    jobs = feed.select(
        "seq", *passthrough_columns, posexplode(all_jobs).alias("pos", "job")
    )
    return jobs.filter(col("job.id").isNotNull()).selectExpr(
        *JOB_ORDER,
        *passthrough_columns,
        "job.id as job_id",
        *(f"job.{name}" for name in ("area_id", "start_date", "end_date", "base_wage")),
        "job.role.name as name_role",
        "job.boss.id as boss_person_id",
        "job.boss.rut as boss_rut",
    )


def resolve_job_keys(jobs: DataFrame, employees: DataFrame) -> DataFrame:
    """Replace the job holder's and boss's person ids with their current employee ids, or null if unmatched."""
    current_ids_df = hint_shuffle_if_large(current_employee_per_person(employees))
    resolved_df = (
        lookup(jobs, current_ids_df, "person_id")
        .drop("person_id")
        .withColumnRenamed("employee_id", "person_id")
    )
    return lookup(
        resolved_df, current_ids_df.toDF("boss_person_id", "boss_id"), "boss_person_id"
    ).drop("boss_person_id")


def load_job_history(store: Warehouse, feed: DataFrame, run_date: date) -> DataFrame:
    """Merge the latest version of each job in a snapshot into `job_history`."""
    jobs = get_latest_records(
        explode_jobs(feed, "person_id", "rut").drop("area_id"), ["job_id"], JOB_ORDER
    )
    cleaned_df = jobs.withColumns(
        {
            **{
                name: clean_text(name, JOB_HISTORY.field(name).limit)
                for name in ("rut", "boss_rut", "name_role")
            },
            **{name: trim_to_null(name) for name in ("start_date", "end_date")},
        }
    )
    records = resolve_job_keys(cleaned_df, store.read(EMPLOYEES))
    merged_df, counts = load_records(
        store, JOB_HISTORY, records, [], run_date, skip=col("person_id").isNull()
    )
    store.report(
        "sync_job_history", loaded=counts["inserted"] + counts["updated"], **counts
    )
    return merged_df


def sync_job_history(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert every known person's jobs into `job_history`, where `person_id` is an employee id."""
    with open_transaction(spark, source) as store:
        return load_job_history(store, store.read(EMPLOYEE_FEED), run_date).select(
            get_source_columns(JOB_HISTORY)
        )
