"""Spark session configuration, scratch storage that survives executor loss, and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from typing import Any, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger.sources import files

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The nightly run has several hundred distinct stages, far more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep the last value of a duplicate JSON key when parsing to a variant, as other JSON parsing does.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The streaming queries never drop late data, so their state keeps growing and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Maximum row count for broadcasting a narrow DataFrame (a few numeric columns).
BROADCAST_ROWS = 500_000

# Maximum total size of a table's files for broadcasting a subset of its columns.
BROADCAST_FILE_BYTES = 8 * 2**20

# Output directories are only read after the write returns, so no _SUCCESS marker is needed.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Maximum table partitions a task writes concurrently. Beyond this, it falls back to sorting its remaining rows.
MAX_CONCURRENT_WRITERS = 16
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_APP_TEMP_DIRS: dict[tuple[str, str], str] = {}


class MaterializedResult(NamedTuple):
    """A DataFrame read back from scratch storage, and the metrics observed while writing it."""

    rows: DataFrame
    measures: dict[str, Any]

    @property
    def is_few(self) -> bool:
        """Whether the row count is low enough to broadcast, assuming narrow rows."""
        return self.measures["rows"] <= BROADCAST_ROWS

    def broadcast_if_few(self) -> DataFrame:
        """Return the rows with a broadcast hint if small enough, else a sort-merge hint. Assumes narrow rows."""
        return broadcast(self.rows) if self.is_few else self.rows.hint("merge")


def hint_shuffle_if_large(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast when the input files exceed `BROADCAST_FILE_BYTES`.

    Use this for join inputs that grow with their table. Spark estimates a projection's size as its share
    of the compressed files. That badly underestimates names and IDs, so it would otherwise collect them
    on the driver for every join.
    """
    cumulative_sizes = accumulate(
        files.size(rows.sparkSession, unquote(path)) for path in rows.inputFiles()
    )
    return (
        rows.hint("merge")
        if any(size > BROADCAST_FILE_BYTES for size in cumulative_sizes)
        else rows
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("crewledger").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already configures them.

    By default a task first sorts its rows by partition, buffering them uncompressed at many times the
    size of its input files. The setting is never restored, because another thread may have planned a
    write without the sort that depends on it.
    """
    if spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None:
        spark.conf.set(MAX_CONCURRENT_WRITERS_KEY, MAX_CONCURRENT_WRITERS)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession) -> str:
    """A new path under `spark.checkpoint.dir` that lasts until the application ends."""
    cache_key = (spark.sparkContext.applicationId, _get_checkpoint_dir(spark))
    if cache_key not in _APP_TEMP_DIRS:
        _APP_TEMP_DIRS[cache_key] = files.make_temp_dir(
            spark, cache_key[1], "crewledger"
        )
    return f"{_APP_TEMP_DIRS[cache_key]}/{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="crewledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def observe_metrics(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach metrics to be computed during the next action. A `rows` count is always included."""
    observation = Observation()
    metric_cols = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *metric_cols), observation


def materialize(rows: DataFrame, /, **metrics: Column) -> MaterializedResult:
    """Write `rows` to Parquet in shared scratch storage and read them back, so they are computed only once.

    Downstream steps benefit from column pruning, and Spark picks their join strategy from the actual
    file size instead of an estimate.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark)
    observed, observation = observe_metrics(rows, metrics)
    observed.write.save(scratch_path, "parquet", **NO_SUCCESS_MARKER_OPTIONS)
    return MaterializedResult(
        spark.read.schema(rows.schema).parquet(scratch_path), observation.get
    )


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
