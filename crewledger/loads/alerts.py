"""Alerts that notify managers when a fixed-term contract is about to expire."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from crewledger.clock import DEFAULT_RUN_DATE, run_timestamp
from crewledger.functions.text import fold_label
from crewledger.operators.keyed import KEPT, action_counts, upsert
from crewledger.operators.staff import select_by_employee_id, is_active, with_boss
from crewledger.schemas import AUDIT_COLUMNS, CONTRACT_ALERTS, EMPLOYEES
from crewledger.session import run_in_parallel
from crewledger.sources.warehouse import Source, Warehouse, open_transaction
from crewledger.table import Field, Table, fields

# Alerts apply to employees on a fixed-term contract who are paid by bank transfer.
FIXED_TERM = "fijo"
BANK_TRANSFER = "transferencia bancaria"

# (alert type, reason) for the contract that follows the first term: a second term or an open-ended contract.
SECOND_TERM = ("SEGUNDO_PLAZO", "Renovacion a segundo plazo")
OPEN_ENDED = ("INDEFINIDO", "Paso a contrato indefinido")

SENT_FLAGS = ("first_alert_sent", "second_alert_sent")

ALERT_TRACKING = Table(
    "contract_alert_tracking",
    [
        Field("employee_id", "bigint", required=True),
        Field("alert_date", "date", required=True),
        *fields(
            "string",
            "rut",
            "employee_name",
            "employee_role",
            "boss_name",
            "boss_email",
            "alert_type",
        ),
        Field("opened_in_run", "int"),
    ],
    key=["employee_id", "alert_date"],
)


def filter_alert_candidates(employees: DataFrame) -> DataFrame:
    """Return the employees who qualify for a contract alert."""
    return employees.dropna(
        subset=["active_since", "contract_finishing_date_1"]
    ).filter(
        is_active()
        & (fold_label("payment_method") == BANK_TRANSFER)
        & (fold_label("contract_type") == FIXED_TERM)
    )


def build_alerts(employees: DataFrame, run_date: date) -> DataFrame:
    """Build unsent alerts for `run_date` in the `contract_alerts` schema, with two levels of managers."""
    with_manager_df = with_boss(
        filter_alert_candidates(employees),
        employees,
        boss_name="first_name",
        boss_email="email",
        next_rut="rut_boss",
    )
    hierarchy_df = with_boss(
        with_manager_df,
        employees,
        "next_rut",
        boss_of_boss_name="first_name",
        boss_of_boss_email="email",
    )
    term_end = col("contract_finishing_date_1")
    today = lit(run_date)
    is_renewed = col("contract_finishing_date_2") > term_end
    return hierarchy_df.withColumns(
        {
            "employee_id": col("id"),
            "employee_name": col("full_name"),
            "employee_role": col("name_role"),
            "employee_start_date": col("start_date"),
            "employee_contract_type": col("contract_type"),
            "alert_date": term_end,
            "alert_type": when(is_renewed, SECOND_TERM[0]).otherwise(OPEN_ENDED[0]),
            "alert_reason": when(is_renewed, SECOND_TERM[1]).otherwise(OPEN_ENDED[1]),
            "expiration": datediff(today, term_end),
            "days_since_start": datediff(today, "active_since"),
            **dict.fromkeys(SENT_FLAGS, lit(False)),
            **dict.fromkeys(AUDIT_COLUMNS, run_timestamp(run_date)),
        }
    ).select(CONTRACT_ALERTS.columns)


def sync_contract_alerts(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert the alerts for `run_date` into `contract_alerts`, preserving the sent flags set by the mailer.

    An alert is retained when its employee stops qualifying. It is deleted only when the employee
    no longer exists in `employees`.
    """
    with open_transaction(spark, source) as store:
        employees = store.read(EMPLOYEES)
        existing_df = store.read_or_empty(CONTRACT_ALERTS)
        retained_df = existing_df.join(
            select_by_employee_id(employees), "employee_id", "left_semi"
        )
        merged_df = upsert(
            retained_df,
            build_alerts(employees, run_date),
            ["employee_id"],
            [*SENT_FLAGS, "created_at"],
        )
        sent_flag_default = when(col("action") != KEPT, False)
        merged_df = merged_df.withColumns(
            {flag: coalesce(flag, sent_flag_default) for flag in SENT_FLAGS}
        )
        (alerts, counts), employee_count, existing_count = run_in_parallel(
            spark,
            lambda: store.replace(CONTRACT_ALERTS, merged_df, **action_counts()),
            employees.count,
            existing_df.count,
        )
        store.report(
            "sync_contract_alerts",
            employees=employee_count,
            written=counts["inserted"] + counts["updated"],
            orphans_deleted=existing_count + counts["inserted"] - counts["rows"],
        )
    return alerts.select(CONTRACT_ALERTS.columns)


def insert_alert_tracking(store: Warehouse, alerts: DataFrame, run: int) -> int:
    """Insert a tracking row for each untracked employee and alert date; return the number inserted."""
    tracked_df = store.read_or_empty(ALERT_TRACKING)
    untracked_df = alerts.dropna(subset=["alert_date"]).join(
        tracked_df, list(ALERT_TRACKING.key), "left_anti"
    )
    inserts_df = ALERT_TRACKING.shape(
        untracked_df.withColumn("opened_in_run", lit(run))
    )
    return store.append(ALERT_TRACKING, inserts_df).measures["rows"]


def open_alert_tracking(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Snapshot the stored alerts (run 1), then those for `run_date` (run 2). The tracking table is append-only."""
    with open_transaction(spark, source) as store:
        from_stored = insert_alert_tracking(store, store.read(CONTRACT_ALERTS), run=1)
        from_today = insert_alert_tracking(
            store, build_alerts(store.read(EMPLOYEES), run_date), run=2
        )
        store.report(
            "open_alert_tracking", from_stored=from_stored, from_today=from_today
        )
    return store.read(ALERT_TRACKING)
