"""Deduplicate lines shared by many documents, using an LSM-style index of line hashes.

Each run is an immutable Parquet table, bucketed and sorted by hash. A new batch is sort-merge
anti-joined against the entries that have already reached the threshold, since further occurrences
cannot affect them, and the remainder is written as a new run. Once a level has enough runs, they are
compacted into one run at the next level. All runs use the same bucketing, so only the new batch is
ever shuffled.
"""

from __future__ import annotations

import contextlib
import itertools
import json
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from crewledger.llm.corpus import (
    WHITE_SPACE,
    carried,
    null_to_empty,
    row_key,
    unpack_with_results,
)
from crewledger.operators.keyed import lookup
from crewledger.session import materialize, new_scratch_path, create_small_df
from crewledger.sources import files

_HASH_COLUMNS = ["high", "low"]
_INDEX_SCHEMA = "high bigint, low bigint, n_docs bigint, keeper bigint, batch int"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineDedupSettings(NamedTuple):
    """A line is common if its key has at least `min_chars` code points and occurs in at least `min_docs` documents.

    Every `fan_in` runs at a level are compacted into one. `buckets` defaults to the shuffle partition count.
    """

    min_chars: int = 40
    min_docs: int = 5
    fan_in: int = 4
    buckets: int | None = None


class IndexRun(NamedTuple):
    """The compaction level and directory name of a sorted run."""

    level: int
    name: str


def hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per line whose normalized key has at least `min_chars` characters, with the key's 128-bit hash."""
    lines = docs.select(row_key(), "text").select(
        "row_key", posexplode(split("text", "\n"))
    )
    stripped = btrim("col", lit(WHITE_SPACE))
    # For ASCII input, `lower` gives the same result as `translate` and is much faster.
    is_ascii = length("col") == octet_length("col")
    key = when(is_ascii, F.lower(stripped)).otherwise(
        translate(stripped, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    keyed = lines.filter(length(stripped) >= min_chars).select(
        "row_key", "pos", key.alias("key")
    )
    hashes = xxhash64("key").alias("high"), xxhash64(lit(1), "key").alias("low")
    return keyed.select("row_key", col("pos").alias("line_no"), *hashes)


class LineIndex:
    """Incremental index of each line's document count and the document that retains it (`keeper`).

    The keeper is the largest `doc_id` containing the line in the first batch where it appeared. The
    index is persisted in `folder`, and reopening it restores its original settings. A batch is
    committed only when its state file is written, so a failed batch can be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: LineDedupSettings = LineDedupSettings(),
    ):
        if rules.fan_in < 2:
            raise ValueError("fan_in must be at least 2.")
        self.spark, self.folder = spark, folder
        self.rules = rules._replace(
            buckets=rules.buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.batches = 0
        self.runs = []
        self.batch_ids = []
        if latest_state_file := files.last_name(spark, folder, "state-*.json"):
            state = json.loads(files.read_text(spark, f"{folder}/{latest_state_file}"))
            self.rules = LineDedupSettings(**state["rules"])
            self.batches = state["batches"]
            self.runs = [IndexRun(*run) for run in state["runs"]]
            self.batch_ids = state.get("batch_ids", [])

    def add(self, docs: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Index a batch of new documents and return it with the lines that are now common removed.

        Indexing is idempotent, so it is safe to retry a batch, for example after failing to write the
        result. Batches are identified by `batch_id`, which defaults to a digest of the documents.
        """
        digest = F.sum(xxhash64("row_key").cast("decimal(38, 0)"))
        lines, metrics = materialize(
            hash_lines(docs, self.rules.min_chars), digest=digest
        )
        batch_id = batch_id or f"{metrics['rows']} lines, digest {metrics['digest']}"
        if batch_id not in self.batch_ids:
            self.add_lines(lines, batch_id)
        return self.without_common_lines(docs, lines)

    def add_lines(self, lines: DataFrame, batch_id: str | None = None) -> None:
        """Index a batch of `hash_lines` output, compact runs as needed and commit the new state."""
        runs = [*self.runs, self._write(self.unsettled_entries(lines), 0)]
        fan_in = self.rules.fan_in
        while len(runs) >= fan_in and runs[-fan_in].level == runs[-1].level:
            runs[-fan_in:] = [
                self._write(self._merged(runs[-fan_in:]), runs[-1].level + 1)
            ]

        batch_ids = [*self.batch_ids, batch_id]
        state = {
            "rules": self.rules._asdict(),
            "batches": self.batches + 1,
            "runs": runs,
            "batch_ids": batch_ids,
        }
        files.create_text(
            self.spark, self.folder, f"state-{self.batches:010}.json", json.dumps(state)
        )
        self.batches, self.runs, self.batch_ids = self.batches + 1, runs, batch_ids

    def unsettled_entries(self, lines: DataFrame) -> DataFrame:
        """Aggregate `hash_lines` output into index entries, excluding lines that are already common in any run."""
        line_docs = lines.select(
            *_HASH_COLUMNS, col("row_key.doc_id").cast("bigint").alias("doc_id")
        ).distinct()
        entries = line_docs.groupBy(*_HASH_COLUMNS).agg(
            count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        # Referencing the count stops Spark from pushing the join below the aggregation, where frequent lines would cause skew.
        join_condition = expr("high = run_high and low = run_low and n_docs > 0")
        for run in self.runs:
            common_lines = self._read([run]).filter(
                col("n_docs") >= self.rules.min_docs
            )
            common_lines = common_lines.selectExpr("high as run_high", "low as run_low")
            entries = entries.join(
                common_lines.hint("merge"), join_condition, "left_anti"
            )
        return entries.withColumn("batch", lit(self.batches))

    def without_common_lines(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove common lines from `text`, given the `hash_lines` output for `docs`, and add `n_lines` and `n_dropped`."""
        common_lines = (
            self._merged(self.runs)
            .filter(col("n_docs") >= self.rules.min_docs)
            .select(*_HASH_COLUMNS, "keeper")
        )
        matched_lines = lookup(
            lines, materialize(common_lines).broadcast_if_few(), _HASH_COLUMNS, "inner"
        )
        lines_to_drop = matched_lines.filter(
            ~col("row_key.doc_id").eqNullSafe(col("keeper"))
        )
        lines_to_drop = lines_to_drop.groupBy("row_key").agg(
            collect_set("line_no").alias("lost")
        )

        # A shuffle hash join streams the texts, whereas a sort-merge join would sort and spill them.
        joined = lookup(
            docs.select(carried(), row_key()),
            lines_to_drop.hint("shuffle_hash"),
            "row_key",
        )
        joined = joined.select(
            "carried", "lost", split(null_to_empty("carried.text"), "\n").alias("lines")
        )
        retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "lost")
        deduplicated_text = array_join(
            transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
        )
        result_columns = {
            "text": when(col("lost").isNull(), col("carried.text")).otherwise(
                deduplicated_text
            ),
            "n_lines": size("lines").cast("bigint"),
            "n_dropped": coalesce(array_size("lost"), lit(0)).cast("bigint"),
        }
        return unpack_with_results(joined, result_columns)

    def _merged(self, runs: Sequence[IndexRun]) -> DataFrame:
        entries = (
            self._read(runs) if runs else create_small_df(self.spark, _INDEX_SCHEMA, [])
        )
        return entries.groupBy(*_HASH_COLUMNS).agg(
            F.sum("n_docs").alias("n_docs"),
            min_by("keeper", "batch").alias("keeper"),
            F.min("batch").alias("batch"),
        )

    @contextlib.contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only through its catalog. Dropping an external table preserves its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, entries: DataFrame, level: int) -> IndexRun:
        run = IndexRun(level, f"run-{level}-{uuid.uuid4().hex}")
        writer = entries.repartition(self.rules.buckets, *_HASH_COLUMNS).write.bucketBy(
            self.rules.buckets, *_HASH_COLUMNS
        )
        with self._table_name() as name:
            writer.sortBy(*_HASH_COLUMNS).saveAsTable(
                name, "parquet", path=f"{self.folder}/{run.name}"
            )
        return run

    def _read(self, runs: Sequence[IndexRun]) -> DataFrame:
        """Read multiple runs as a single bucketed table.

        A union is not safe here: Spark 4.1 plans a union of bucketed scans as if it preserved the
        bucketing but does not preserve it at runtime, so equal hashes would land in different partitions.
        """
        bucket_spec = f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self.rules.buckets} BUCKETS"
        with self._table_name() as name:
            statement = f"CREATE TABLE {name} ({_INDEX_SCHEMA}) USING parquet {bucket_spec} LOCATION {{folder}}"
            self.spark.sql(
                statement,
                folder=f"{self.folder}/{{{','.join(run.name for run in runs)}}}",
            )
            return self.spark.table(name)


def drop_common_lines(
    docs: DataFrame, rules: LineDedupSettings = LineDedupSettings(), batches: int = 4
) -> DataFrame:
    """Remove each common line from all documents except the one with the largest `doc_id` containing it.

    Text is split on newlines. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. The corpus is loaded into a new index in `batches` id ranges, in descending order. All
    input rows and columns are returned, with `text` rewritten and `n_lines` and `n_dropped` set.

    A null or empty text counts as one empty line and is unchanged; a text with all lines removed becomes
    empty. Rows with the same id count as one document, as do rows with a null id, which rank lowest.
    """
    index = LineIndex(docs.sparkSession, new_scratch_path(docs.sparkSession), rules)
    lines = materialize(hash_lines(docs, rules.min_chars)).rows
    doc_id = col("row_key.doc_id")
    boundaries = lines.select(doc_id).approxQuantile(
        "doc_id", [step / batches for step in range(1, batches)], 0.01
    )
    for upper, lower in itertools.pairwise(
        [None, *sorted(set(boundaries), reverse=True), None]
    ):
        is_below_upper = (
            lit(True) if upper is None else (doc_id < upper) | doc_id.isNull()
        )
        index.add_lines(
            lines.filter(
                is_below_upper if lower is None else is_below_upper & (doc_id >= lower)
            )
        )
    return index.without_common_lines(docs, lines)
