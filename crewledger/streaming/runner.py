"""Shared stream runner: read the available files, apply each micro-batch exactly once, and stop.

Checkpoints are stored in the warehouse's output directory. Each micro-batch's writes are committed
together with its batch id, so a micro-batch that Spark replays after a crash is not applied twice. No
stream uses a watermark, because corrections must be applied however late they arrive.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct

from crewledger.sources.warehouse import Warehouse
from crewledger.table import Table


class FileStreamSource(NamedTuple):
    """A directory where complete files arrive, oldest first. `max_files` limits the files per micro-batch."""

    folder: str | os.PathLike
    format: str = "parquet"
    max_files: int | None = None


def read_file_stream(
    spark: SparkSession, inbox: FileStreamSource | str, feed: Table
) -> DataFrame:
    """Read incoming files as a stream with the feed's declared schema."""
    inbox = inbox if isinstance(inbox, FileStreamSource) else FileStreamSource(inbox)
    options = {"maxFilesPerTrigger": inbox.max_files} if inbox.max_files else {}
    return spark.readStream.load(
        os.fspath(inbox.folder), inbox.format, feed.ddl, **options
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. In a stream,
    `current_timestamp` is the micro-batch timestamp, which stays the same on replay after a crash.
    """
    grouped = stream_df.withColumn("_at", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_at") == F.max("_at")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def deduplicate_stream_by_key(
    stream_df: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Emit each key's earliest row by `order_by`, in the micro-batch where the key first appears."""
    value_cols = [name for name in stream_df.columns if name not in (key, order_by)]
    grouped = stream_df.withColumn("_at", current_timestamp()).groupBy(key)
    earliest_df = grouped.agg(
        F.min(struct("_at", order_by, *value_cols)).alias("_first"),
        F.max("_at").alias("_now"),
    )
    return earliest_df.filter("_first._at = _now").select(key, "_first.*").drop("_at")


def process_available_batches(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_fn: Callable[[Warehouse, DataFrame], object],
) -> None:
    """Call `batch_fn` on every available micro-batch of `stream_df`, blocking until all are processed."""
    if warehouse.is_draft:
        raise ValueError(
            "A stream publishes delivery by delivery, so it cannot run inside an update."
        )
    progress_key = f"stream/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.update() as txn:
            if batch_id <= txn.note(progress_key, -1):
                # Already committed, but the rows must still be consumed to update Spark's state store.
                batch_df.write.format("noop").mode("append").save()
                return
            batch_fn(txn, batch_df)
            txn.set_note(progress_key, batch_id)

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{warehouse.output}/_checkpoints/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
