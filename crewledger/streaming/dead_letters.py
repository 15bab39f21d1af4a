"""Sessionize a stream of load failures (dead letters) into bursts, so that one outage raises one alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    floor,
    lit,
    make_dt_interval,
    timestamp_diff,
    to_date,
)

from crewledger.operators.coverage import assign_island_ids
from crewledger.operators.keyed import lookup, union_all
from crewledger.schemas import DEAD_LETTERS
from crewledger.session import materialize
from crewledger.sources.warehouse import Source, Warehouse, open_warehouse
from crewledger.streaming.runner import (
    FileStreamSource,
    process_available_batches,
    read_file_stream,
)
from crewledger.table import Field, Table, fields

_WINDOW_STATS_FIELDS = [
    *fields("timestamp_ntz", "first_at", "last_at"),
    Field("letters", "bigint"),
]
_BUCKET_KEY_COLUMNS = ("entidad", "slot", "clave")

DEAD_LETTER_BUCKETS = Table(
    "dead_letter_slots",
    [Field("entidad"), Field("slot", "bigint"), Field("clave"), *_WINDOW_STATS_FIELDS],
    filed_by="date(first_at)",
)

DEAD_LETTER_BURSTS = Table(
    "dead_letter_bursts",
    [Field("entidad"), *_WINDOW_STATS_FIELDS, Field("distinct_keys", "bigint")],
    key=["entidad", "first_at"],
    filed_by="date(last_at)",
)


def _span() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("letters").alias("letters"),
    ]


def _sessionize_bursts(buckets_df: DataFrame, gap: Column) -> DataFrame:
    """Sessionize rows of `DEAD_LETTER_BUCKETS` into bursts."""
    islands_df = assign_island_ids(
        buckets_df.groupBy("entidad", "slot").agg(*_span()),
        ["entidad"],
        "first_at",
        "last_at",
        gap,
    )
    sessionized_df = lookup(
        buckets_df,
        islands_df.select("entidad", "slot", "run"),
        ["entidad", "slot"],
        "inner",
    )
    return sessionized_df.groupBy("entidad", "run").agg(
        *_span(), count_distinct("clave").alias("distinct_keys")
    )


def _update_bursts(
    warehouse: Warehouse, dead_letters_df: DataFrame, gap: Column
) -> None:
    """Merge new dead letters into their time buckets and recompute the bursts within `gap` of them."""
    new_buckets_df, batch_metrics = materialize(
        dead_letters_df.groupBy(*_BUCKET_KEY_COLUMNS).agg(*_span()),
        days=collect_set(DEAD_LETTER_BUCKETS.part),
        reached_day=to_date(F.min("first_at") - gap).cast("string"),
    )
    if not batch_metrics["rows"]:
        return
    combined_df = warehouse.read_parts(
        DEAD_LETTER_BUCKETS, batch_metrics["days"]
    ).unionByName(new_buckets_df)
    warehouse.replace_parts(
        DEAD_LETTER_BUCKETS,
        combined_df.groupBy(*_BUCKET_KEY_COLUMNS).agg(*_span()),
        batch_metrics["days"],
    )

    burst_days = [
        day
        for day in warehouse.parts(DEAD_LETTER_BURSTS)
        if day >= batch_metrics["reached_day"]
    ]
    batch_bounds_df = new_buckets_df.groupBy("entidad").agg(
        F.min("first_at").alias("since"), F.max("last_at").alias("until")
    )
    recent_bursts_df = lookup(
        warehouse.read_parts(DEAD_LETTER_BURSTS, burst_days), batch_bounds_df, "entidad"
    )
    is_affected = (col("last_at") + gap >= col("since")) & (
        col("first_at") - gap <= col("until")
    )
    affected_ranges_df, day_range = materialize(
        union_all([new_buckets_df, recent_bursts_df.filter(is_affected)])
        .groupBy("entidad")
        .agg(*_span()),
        first=F.min(DEAD_LETTER_BUCKETS.part),
        last=F.max(DEAD_LETTER_BURSTS.part),
    )

    bucket_days = [
        day
        for day in warehouse.parts(DEAD_LETTER_BUCKETS)
        if day_range["first"] <= day <= day_range["last"]
    ]
    bounds_df = affected_ranges_df.selectExpr(
        "entidad", "first_at as since", "last_at as until"
    )
    candidates_df = lookup(
        warehouse.read_parts(DEAD_LETTER_BUCKETS, bucket_days),
        bounds_df,
        "entidad",
        "inner",
    )
    recomputed_df = _sessionize_bursts(
        candidates_df.filter(col("first_at").between(col("since"), col("until"))), gap
    )
    unchanged_df = recent_bursts_df.filter(col("since").isNull() | ~is_affected)
    warehouse.replace_parts(
        DEAD_LETTER_BURSTS,
        DEAD_LETTER_BURSTS.shape(union_all([unchanged_df, recomputed_df])),
        burst_days,
    )


def stream_dead_letter_bursts(
    spark: SparkSession,
    source: Source,
    inbox: FileStreamSource | str,
    gap_seconds: int = 300,
) -> DataFrame:
    """Sessionize each entity's dead letters into bursts with no gap longer than `gap_seconds`.

    Time is split into buckets as wide as the gap. Dead letters in one bucket always share a burst, so
    bursts are built from buckets rather than individual rows. Both tables are partitioned by day, and a
    micro-batch, however late, reads only the bucket partitions spanned by it and the bursts it affects.
    Dead letters with no entity or timestamp are ignored.
    """
    gap = make_dt_interval(secs=lit(gap_seconds))

    def process_batch(txn: Warehouse, batch_df: DataFrame) -> None:
        # Migrate tables that were written unpartitioned to daily partitions first.
        if "all" in txn.parts(DEAD_LETTER_BURSTS):
            for table in (DEAD_LETTER_BUCKETS, DEAD_LETTER_BURSTS):
                txn.replace(table, txn.read(table))
        _update_bursts(txn, batch_df, gap)

    warehouse = open_warehouse(spark, source)
    seconds = timestamp_diff(
        "second", lit("0001-01-01").cast("timestamp_ntz"), "logged_at"
    )
    valid_df = read_file_stream(spark, inbox, DEAD_LETTERS).dropna(
        subset=["entidad", "logged_at"]
    )
    dead_letters_df = valid_df.select(
        "entidad",
        floor(seconds / gap_seconds).alias("slot"),
        "clave",
        col("logged_at").alias("first_at"),
        col("logged_at").alias("last_at"),
        lit(1).alias("letters"),
    )
    process_available_batches(
        warehouse, "dead_letter_bursts", dead_letters_df, process_batch
    )
    return warehouse.read_or_empty(DEAD_LETTER_BURSTS)
