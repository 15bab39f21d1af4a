"""Log failed API requests by cause, to distinguish authentication errors, timeouts and malformed bodies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, struct

from crewledger.operators.keyed import lookup
from crewledger.operators.ordering import (
    apply_by_group_size,
    build_id_buckets,
    add_running_aggregates,
    running_sum,
)
from crewledger.schemas import API_PAGES
from crewledger.session import materialize
from crewledger.sources.pages import EXTRACT_COLUMNS, summarize_responses
from crewledger.sources.warehouse import Source, Warehouse, open_transaction
from crewledger.table import Field, Table, name_date_partition_expr

FAILED_REQUESTS = Table(
    "failed_requests",
    [
        *map(
            API_PAGES.field,
            [
                "response_id",
                *EXTRACT_COLUMNS,
                "page",
                "url",
                "fetched_at",
                "http_status",
            ],
        ),
        Field("attempt", "int"),
        Field("cause"),
        Field("recovered", "boolean"),
    ],
    key=["response_id"],
    filed_by=name_date_partition_expr("feed", "batch_date"),
)


def log_failures(warehouse: Warehouse, summary_df: DataFrame) -> DataFrame:
    """Upsert the failures in a materialized `summarize_responses` result into the log, and return them."""

    def count_prior_attempts(df: DataFrame, buckets: Sequence[Column]) -> DataFrame:
        return add_running_aggregates(
            df, ["asked"], ["response_id"], buckets, earlier=running_sum(lit(1))
        )

    summary_df = summary_df.withColumn("asked", struct(*EXTRACT_COLUMNS, "page"))
    failed_df = apply_by_group_size(
        summary_df, ["asked"], build_id_buckets("response_id"), count_prior_attempts
    ).filter("good_id is null")
    last_success_df = summary_df.groupBy("asked").agg(
        F.max("good_id").alias("last_good")
    )
    enriched_df = lookup(failed_df, last_success_df, "asked").withColumns(
        {
            "attempt": expr("coalesce(earlier, 0) + 1"),
            "recovered": expr("coalesce(last_good > response_id, false)"),
        }
    )
    failures_df, metrics = materialize(
        FAILED_REQUESTS.shape(enriched_df), parts=collect_set(FAILED_REQUESTS.part)
    )
    unchanged_df = warehouse.read_parts(FAILED_REQUESTS, metrics["parts"]).join(
        failures_df, "response_id", "left_anti"
    )
    warehouse.replace_parts(FAILED_REQUESTS, unchanged_df.unionByName(failures_df))
    return failures_df


def failed_request_log(spark: SparkSession, source: Source) -> DataFrame:
    """Log every saved response that failed, with its cause and whether a later retry succeeded.

    `attempt` numbers all requests for that page, starting at 1. The `cause` is `timeout`, `denied`,
    `throttled`, `server_error`, `other_status`, `malformed_body` or `no_data`.
    """
    with open_transaction(spark, source) as warehouse:
        return log_failures(
            warehouse, materialize(summarize_responses(warehouse.read(API_PAGES))).rows
        )
