"""Replay dead letters through their loaders, since many failures are transient."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from crewledger.clock import DEFAULT_RUN_DATE, run_timestamp
from crewledger.functions.json_text import parse_json_object, quote_numbers
from crewledger.functions.parsing import as_date, as_local_time
from crewledger.functions.periods import inclusive_days
from crewledger.loads.incidents import merge_incidents, flag_known_employees
from crewledger.loads.keyed_load import get_source_columns, merge_into
from crewledger.loads.vacations import clean_vacations
from crewledger.operators.keyed import union_all
from crewledger.operators.validation import cast_and_validate, is_valid
from crewledger.schemas import AREAS, DEAD_LETTERS, EMPLOYEES, INCIDENTS, VACATIONS
from crewledger.session import run_in_parallel, materialize
from crewledger.sources.dead_letters import logged_date
from crewledger.sources.pages import build_string_schema
from crewledger.sources.warehouse import Source, Warehouse, open_transaction
from crewledger.table import Table

RECOVERED = "recovered"
FAILED = "failed"
SKIPPED = "skipped"


def _validate_areas(store: Warehouse, records: DataFrame) -> DataFrame:
    return cast_and_validate(records, AREAS).withColumn("is_stray", lit(False))


def _validate_vacations(store: Warehouse, records: DataFrame) -> DataFrame:
    return cast_and_validate(clean_vacations(records), VACATIONS).withColumn(
        "is_stray", lit(False)
    )


def _validate_incidents(store: Warehouse, records: DataFrame) -> DataFrame:
    """Validate incidents, nulling unparseable dates and times. `is_stray` flags a missing id or unknown employee."""
    cleaned_df = records.withColumns(
        {name: as_date(name) for name in ("start_date", "end_date")}
    ).withColumns(
        {
            "days_count": coalesce(
                "days_count", inclusive_days("start_date", "end_date").cast("string")
            ),
            "created_at": as_local_time("created_at"),
            "has_id": col("id").isNotNull(),
        }
    )
    validated_df = flag_known_employees(
        cast_and_validate(cleaned_df, INCIDENTS), store.read(EMPLOYEES)
    )
    return validated_df.withColumn("is_stray", ~(col("has_id") & col("is_known")))


class _EntityLoader(NamedTuple):
    """An entity's target table, payload columns, validation function and merge strategy."""

    table: Table
    columns: Sequence[str]
    check: Callable[[Warehouse, DataFrame], DataFrame]
    supersedes: bool = False

    def merge(self, store: Warehouse, records: DataFrame, run_date: date) -> None:
        if self.supersedes:
            merge_incidents(store, records)
        else:
            merge_into(store, self.table, records, ["seq"], run_date)


_LOADERS = {
    AREAS.entity: _EntityLoader(AREAS, get_source_columns(AREAS), _validate_areas),
    VACATIONS.entity: _EntityLoader(
        VACATIONS, get_source_columns(VACATIONS), _validate_vacations
    ),
    INCIDENTS.entity: _EntityLoader(
        INCIDENTS, INCIDENTS.columns, _validate_incidents, supersedes=True
    ),
}


def _retry_dead_letters(
    store: Warehouse, loader: _EntityLoader, dead_letters: DataFrame
) -> DataFrame:
    """Revalidate dead letters; return each typed record, its `outcome` and the original `letter` with an updated error."""
    record = parse_json_object(
        quote_numbers("payload"), build_string_schema(loader.columns)
    ).alias("record")
    records = dead_letters.select(struct("*").alias("letter"), record).selectExpr(
        "letter", "letter.seq", "record is not null as is_object", "record.*"
    )
    is_object = col("is_object")
    outcome = (
        when(~is_object, FAILED)
        .when(col("is_stray"), SKIPPED)
        .when(is_valid(), RECOVERED)
        .otherwise(FAILED)
    )
    error = when(is_object, col("error")).otherwise("payload: not a JSON object")
    return loader.check(store, records).withColumns(
        {"outcome": outcome, "letter": col("letter").withField("error", error)}
    )


def _replay(
    store: Warehouse,
    loader: _EntityLoader,
    is_due: Column,
    run_date: date,
    limit: int | None,
) -> DataFrame:
    entity = loader.table.entity
    outcome = col("outcome")
    dead_letters = store.read_or_empty(DEAD_LETTERS).filter(col("entidad") == entity)
    latest_date = dead_letters.filter(is_due).agg(F.max(logged_date())).first()[0]
    dead_letters = dead_letters.filter(logged_date() == lit(latest_date))
    due_df = dead_letters.filter(is_due)
    deferred_df = dead_letters.filter(~is_due)
    if limit is not None:
        due_df = due_df.orderBy(DEAD_LETTERS.columns).limit(max(limit, 0))
        deferred_df = dead_letters.exceptAll(due_df)

    count_exprs = {
        name: count_if(outcome == name) for name in (RECOVERED, FAILED, SKIPPED)
    }
    retried_df, counts = materialize(
        _retry_dead_letters(store, loader, due_df), **count_exprs
    )
    remaining_df = deferred_df.unionByName(
        retried_df.filter(outcome == FAILED).select("letter.*")
    )
    writes = (
        [
            partial(
                store.replace_parts,
                DEAD_LETTERS,
                remaining_df,
                [f"{entity}-{latest_date}"],
            )
        ]
        if counts["rows"]
        else []
    )
    if counts[RECOVERED]:
        writes.append(
            partial(
                loader.merge, store, retried_df.filter(outcome == RECOVERED), run_date
            )
        )
    run_in_parallel(store.spark, *writes)
    store.report(f"replay_{loader.table.name}", retried=counts.pop("rows"), **counts)
    record_id = when(outcome == RECOVERED, col("id"))
    return retried_df.select(
        "seq", "letter.entidad", "outcome", record_id.alias("record_id")
    )


def replay_dead_letters(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    entities: Sequence[str] = tuple(_LOADERS),
    limit: int | None = None,
    skip_own: bool = False,
) -> DataFrame:
    """Retry the latest area, vacation and incident dead letters; return the outcome of each retry.

    For each entity, up to `limit` dead letters from its latest logged date are retried in arrival
    order. Those that fail again or are not retried are kept; recovered and skipped ones are removed.
    `skip_own` excludes dead letters just written by this run date's loads, which would only fail again.
    """
    is_from_current_run = col("pos").isNotNull() & (
        col("logged_at") == run_timestamp(run_date)
    )
    is_due = ~is_from_current_run if skip_own else lit(True)
    with open_transaction(spark, source) as store:
        replay_tasks = [
            partial(_replay, store, _LOADERS[entity], is_due, run_date, limit)
            for entity in entities
        ]
        return union_all(run_in_parallel(spark, *replay_tasks))
