"""Dead-letter table for records that a load rejected, stored with their errors so they can be retried."""

from __future__ import annotations

import zlib
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, row_number

from crewledger.clock import run_timestamp
from crewledger.operators.keyed import get_latest_records, lookup
from crewledger.operators.ordering import (
    BLOCK_BITS,
    build_id_buckets,
    add_running_aggregates,
    running_sum,
)
from crewledger.operators.validation import is_valid
from crewledger.schemas import DEAD_LETTERS
from crewledger.session import materialize
from crewledger.sources.warehouse import Source, Warehouse, read_table
from crewledger.table import Table

# Placeholder for records with a null key.
MISSING_KEY = "sin_clave"

_SEQ_PER_BATCH = 10**11
# Entities that the loads write dead letters for. Any other entity gets its index from a hash of its name.
_ENTITIES = (
    *(
        "areas",
        "areas_peru",
        "consolidado_incidencias",
        "contract_alerts",
        "directory",
        "employees",
        "employees_peru",
    ),
    *(
        "job_history",
        "selection_processes",
        "settlement_items",
        "settlements",
        "settlements_peru",
        "vacations",
    ),
)
# Deduplication key for a day's dead letters. Also the sort order used to assign `seq`.
_DEDUP_COLUMNS = ["record_seq", "pos", "clave", "error", "payload"]


def first_seq(entity: str, day: date) -> int:
    """Return the start of an entity's `seq` range for a day. Separate ranges keep concurrent loads from colliding."""
    entity_index = (
        _ENTITIES.index(entity)
        if entity in _ENTITIES
        else 100 + zlib.crc32(entity.encode()) % 900
    )
    return ((day - date(1970, 1, 1)).days * 1000 + entity_index) * _SEQ_PER_BATCH


def file_dead_letters(
    store: Warehouse, conformed: DataFrame, table: Table, run_date: date, key: str = ""
) -> None:
    """Append invalid records to the table's dead-letter partition for `run_date`, skipping any already there.

    Each dead letter is identified by the record's `key` column, which defaults to the table's key.
    """
    entity = table.entity
    dead_letters = conformed.filter(~is_valid()).withColumns(
        {
            "record_seq": col("seq"),
            "pos": col("pos") if "pos" in conformed.columns else lit(0),
            "logged_at": run_timestamp(run_date),
            "entidad": lit(entity),
            "clave": coalesce(
                col(key or table.key[0]).cast("string"), lit(MISSING_KEY)
            ),
        }
    )
    existing = store.read_parts(DEAD_LETTERS, [f"{entity}-{run_date}"])
    existing = existing.filter((col("entidad") == entity) & (logged_date() == run_date))
    new_rows = lookup(
        DEAD_LETTERS.shape(dead_letters).distinct(),
        existing.select(*_DEDUP_COLUMNS),
        _DEDUP_COLUMNS,
        "anti",
        nulls_match=True,
    )
    new_rows, metrics = materialize(new_rows)

    buckets = (
        build_id_buckets("record_seq") if metrics["rows"] > 1 << BLOCK_BITS else []
    )
    ranked = add_running_aggregates(
        new_rows, ["entidad"], _DEDUP_COLUMNS, buckets, seq=running_sum(lit(1))
    )
    last_seq = greatest(
        existing.agg(F.max("seq")).scalar(), lit(first_seq(entity, run_date))
    )
    numbered = ranked.withColumn("seq", last_seq + coalesce("seq", lit(0)) + 1)
    store.replace_parts(DEAD_LETTERS, existing.unionByName(numbered))


def logged_date() -> Column:
    """Return `logged_at` cast to a date."""
    return col("logged_at").cast("date")


def get_latest_batches(dead_letters: DataFrame) -> DataFrame:
    """Return each entity's dead letters from its most recent day, with their count as `batch_size`."""
    with_day = dead_letters.withColumn("day", logged_date())
    batch_sizes = with_day.groupBy("entidad", "day").agg(count("*").alias("batch_size"))
    return lookup(
        with_day,
        get_latest_records(batch_sizes, ["entidad"], ["day"]),
        ["entidad", "day"],
        "inner",
    ).drop("day")


def latest_dead_letters(
    spark: SparkSession, source: Source, limit: int = 100
) -> DataFrame:
    """Return the first `limit` dead letters of each entity's latest batch, for triage."""
    dead_letters = get_latest_batches(read_table(spark, source, DEAD_LETTERS))
    position = row_number().over(Window.partitionBy("entidad").orderBy("seq", "pos"))
    # Spark applies the rank limit in each task before the shuffle, so a large batch never lands in one partition.
    top_n = dead_letters.withColumn("position", position).filter(
        col("position") <= max(limit, 0)
    )
    return top_n.select(
        "seq",
        "entidad",
        "position",
        "batch_size",
        "logged_at",
        "clave",
        "error",
        "payload",
    )
