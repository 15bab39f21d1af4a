"""Transactional storage for the tables that a job reads and writes.

A warehouse pairs a read-only input with an output directory. Reading a table returns the latest data
written to the output, falling back to the input.

Data files are immutable, so every write goes to a new directory, and the manifest that lists the
current directories is committed last. A job that fails midway therefore leaves every table
unchanged, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import copy
import logging
import os
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from crewledger.operators.keyed import union_all
from crewledger.session import (
    NO_SUCCESS_MARKER_OPTIONS,
    MaterializedResult,
    materialize,
    observe_metrics,
    new_scratch_path,
)
from crewledger.sources import files, manifest
from crewledger.sources.key_ranges import KeyRanges
from crewledger.table import Table

log = logging.getLogger(__name__)

Inputs = str | os.PathLike | Mapping[str, DataFrame]


class Warehouse:
    """A catalog of named tables. Only one process at a time may write to an output directory.

    `inputs` is a directory of `<table>.parquet` files or directories, or a mapping of table names to DataFrames.
    Without an `output`, writes go to scratch space that lasts until the application ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs | None = None,
        output: str | os.PathLike | None = None,
    ):
        self.spark = spark
        self.inputs = (
            os.fspath(inputs) if isinstance(inputs, os.PathLike) else inputs or {}
        )
        self._output = os.fspath(output) if output else None
        self._draft: dict | None = None

    @property
    def output(self) -> str:
        """The root directory for all writes."""
        if self._output is None:
            self._output = new_scratch_path(self.spark)
        return self._output

    @property
    def is_draft(self) -> bool:
        """Whether this is an open transaction, whose writes are committed when its `update` block exits."""
        return self._draft is not None

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the output or the input."""
        return table.name in self._manifest()["parts"] or self._in_input(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows with its declared schema."""
        if not self.has(table):
            raise FileNotFoundError(
                f"Table {table.name} is in neither the input nor the output."
            )
        return self.read_or_empty(table)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist yet."""
        return self._read(table, None)

    def read_parts(self, table: Table, parts: Iterable[str]) -> DataFrame:
        """Read the given partitions of a partitioned table without scanning the other partition directories."""
        return self._read(table, list(parts))

    def read_without(self, table: Table, skipped: Collection[str]) -> DataFrame:
        """Read the table except for the `skipped` output partitions, whose directories are not scanned."""
        return self._read(table, None, skipped)

    def parts(self, table: Table) -> dict[str, str]:
        """Map each of the table's non-empty output partitions to its directory."""
        partition_dirs = self._manifest()["parts"].get(table.name, {})
        return {
            partition: f"{self.output}/{directory}"
            for partition, directory in partition_dirs.items()
            if directory
        }

    def version(self, table: Table) -> tuple:
        """Return a version token that changes with every write to the table."""
        current_manifest = self._manifest()
        return (
            current_manifest["parts"].get(table.name),
            table.name in current_manifest["whole"],
        )

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's unreferenced directories. They are safe to delete while no job is running."""
        table_dir = f"{self.output}/{table.name}"
        referenced_dirs = {
            directory.removeprefix(f"{table_dir}/").partition("/")[0]
            for directory in self.parts(table).values()
        }
        existing_dirs = (
            files.list_dir(self.spark, table_dir)
            if files.exists(self.spark, table_dir)
            else []
        )
        return [
            f"{table_dir}/{name}"
            for name in sorted(existing_dirs)
            if name not in referenced_dirs
        ]

    def create(self, table: Table) -> None:
        """Create an empty table in the output if it does not already exist there."""
        if table.name not in self._manifest()["parts"]:
            self._record(table, {}, whole=True)

    def replace(
        self, table: Table, rows: DataFrame, /, **metrics: Column
    ) -> MaterializedResult:
        """Overwrite the entire table with `rows`.

        Columns outside the declared schema are included in the returned rows, but `read` omits them.
        """
        with self.update() as txn:
            if table.range_rows:
                rows = materialize(rows).rows
                ranges = txn._record_ranges(KeyRanges.cut(table, rows))
                table, rows = ranges.filed, ranges.gathered(rows)
            result, parts = txn._write(table, rows, metrics)
            txn._record(table, parts, whole=True, keep_others=False)
        return result

    def replace_parts(
        self,
        table: Table,
        rows: DataFrame,
        truncated_parts: Iterable[str] = (),
        /,
        **metrics: Column,
    ) -> MaterializedResult:
        """Overwrite the partitions present in `rows`. Existing rows in `truncated_parts` are also removed."""
        result, parts = self._write(table, rows, metrics)
        self._record(table, dict.fromkeys(truncated_parts) | parts)
        return result

    def ranges(self, table: Table) -> KeyRanges:
        """Return the key ranges of a table with `range_rows`. Each transaction recomputes them until one is written."""
        with self.update() as txn:
            if table.name not in txn._draft["ranges"]:
                if txn.parts(table):
                    txn.replace(table, txn.read(table))
                else:
                    txn._record_ranges(KeyRanges.cut(table, txn.read_or_empty(table)))
            return _get_key_ranges(txn._draft, table)

    def replace_ranges(
        self, ranges: KeyRanges, rows: DataFrame, replaced_parts: Iterable[str]
    ) -> MaterializedResult:
        """Overwrite the key ranges in `replaced_parts` with `rows`. `ranges` may have split them further."""
        with self.update() as txn:
            return txn.replace_parts(
                txn._record_ranges(ranges).filed, rows, replaced_parts
            )

    def append(
        self, table: Table, rows: DataFrame, /, **metrics: Column
    ) -> MaterializedResult:
        """Append rows to an unpartitioned table."""
        if table.filed_by or table.range_rows:
            raise ValueError(
                f"Table {table.name} is filed in parts; replace those instead."
            )
        result, parts = self._write(table, rows, metrics)
        self._record(table, {directory: directory for directory in parts.values()})
        return result

    def take_over(self, table: Table) -> None:
        """Copy the rows that exist only in the input, so that the output holds the entire table."""
        input_df = self._left_in_input(table, self._manifest())
        if input_df is None:
            return
        with self.update() as txn:
            if table.range_rows:
                ranges = txn.ranges(table)
                table, input_df = ranges.filed, ranges.gathered(input_df)
            txn._record(table, txn._write(table, input_df, {})[1], whole=True)

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value stored by `set_note`."""
        return self._manifest()["notes"].get(name, default)

    def set_note(self, name: str, value: Any) -> None:
        """Store a small JSON metadata value, such as a job's progress, in the manifest."""
        with self.update() as txn:
            txn._draft["notes"][name] = value

    def report(self, job: str, /, **metrics: Any) -> None:
        """Log a job's metrics and store them as metadata under the job's name."""
        log.info(
            "%s: %s",
            job,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )
        self.set_note(job, metrics)

    @contextmanager
    def update(self) -> Iterator[Warehouse]:
        """Open a transaction whose writes are committed atomically when the block exits."""
        if self.is_draft:
            yield self
            return
        txn = Warehouse(self.spark, self.inputs, self.output)
        old_manifest = self._manifest()
        txn._draft = copy.deepcopy(old_manifest)
        yield txn
        new_manifest, txn._draft = txn._draft, None
        new_manifest["ranges"] = {
            name: sizes
            for name, sizes in new_manifest["ranges"].items()
            if name in new_manifest["parts"]
        }
        manifest.publish_manifest(self.spark, self.output, old_manifest, new_manifest)

    def _manifest(self) -> dict:
        if self.is_draft:
            return self._draft
        return (
            manifest.load(self.spark, self._output)
            if self._output
            else manifest.empty()
        )

    def _record(
        self, table: Table, parts: dict, whole: bool = False, keep_others: bool = True
    ) -> None:
        with self.update() as txn:
            parts_by_table = txn._draft["parts"]
            if whole or not (table.name in parts_by_table or self._in_input(table)):
                txn._draft["whole"][table.name] = True
            parts_by_table[table.name] = (
                parts_by_table.get(table.name, {}) if keep_others else {}
            ) | parts

    def _record_ranges(self, ranges: KeyRanges) -> KeyRanges:
        self._draft["ranges"][ranges.table.name] = {
            str(lower_bound): row_count
            for lower_bound, row_count in sorted(ranges.sizes.items())
        }
        return ranges

    def _write(
        self, table: Table, rows: DataFrame, metrics: Mapping[str, Column]
    ) -> tuple[MaterializedResult, dict[str, str]]:
        relative_dir = f"{table.name}/{uuid.uuid4().hex}"
        path = f"{self.output}/{relative_dir}"
        observed_df, observation = observe_metrics(rows, metrics)
        if table.filed_by:
            observed_df.withColumn("part", table.part).write.partitionBy("part").save(
                path, table.format, **NO_SUCCESS_MARKER_OPTIONS
            )
            partition_dirs = [
                name
                for name in files.list_dir(self.spark, path)
                if name.startswith("part=")
            ]
            parts = {
                unquote(name.removeprefix("part=")): f"{relative_dir}/{name}"
                for name in sorted(partition_dirs)
            }
        else:
            observed_df.write.save(path, table.format, **NO_SUCCESS_MARKER_OPTIONS)
            parts = {"all": relative_dir}
        written_df = self.spark.read.load(
            path, table.format, rows.schema, recursiveFileLookup=True
        )
        return MaterializedResult(written_df, observation.get), parts

    def _read(
        self,
        table: Table,
        requested_parts: list[str] | None,
        skipped: Collection[str] = (),
    ) -> DataFrame:
        current_manifest = self._manifest()
        parts = current_manifest["parts"].get(table.name, {})
        selected_parts = (
            [part for part in parts if part not in skipped]
            if requested_parts is None
            else requested_parts
        )
        paths = [
            f"{self.output}/{parts[part]}" for part in selected_parts if parts.get(part)
        ]
        dfs = [self.spark.read.load(paths, table.format, table.ddl)] if paths else []
        input_df = self._left_in_input(table, current_manifest)
        if input_df is not None and requested_parts is None:
            dfs.append(input_df)
        elif input_df is not None and (
            input_parts := [part for part in requested_parts if part not in parts]
        ):
            is_requested = (
                _get_key_ranges(current_manifest, table).within(input_parts)
                if table.range_rows
                else table.part.isin(input_parts)
            )
            dfs.append(input_df.filter(is_requested))
        return union_all(dfs) if dfs else table.empty(self.spark)

    def _in_input(self, table: Table) -> bool:
        if isinstance(self.inputs, str):
            return files.exists(self.spark, f"{self.inputs}/{table.name}.parquet")
        return table.name in self.inputs

    def _left_in_input(self, table: Table, current_manifest: dict) -> DataFrame | None:
        """Return the input rows that no write has replaced, or None if the input is missing or fully superseded."""
        if table.name in current_manifest["whole"]:
            return None
        if not self._in_input(table):
            if table.name in current_manifest["parts"]:
                log.warning(
                    "Some rows of %s were left in an input that is not given now; see take_over.",
                    table.name,
                )
            return None
        if isinstance(self.inputs, str):
            input_df = self.spark.read.schema(table.ddl).parquet(
                f"{self.inputs}/{table.name}.parquet"
            )
        else:
            input_df = table.shape(self.inputs[table.name])
        replaced_parts = current_manifest["parts"].get(table.name)
        if replaced_parts and table.range_rows:
            return input_df.filter(
                _get_key_ranges(current_manifest, table).without(replaced_parts)
            )
        return (
            input_df.filter(~table.part.isin(list(replaced_parts)))
            if replaced_parts and table.filed_by
            else input_df
        )


def _get_key_ranges(current_manifest: dict, table: Table) -> KeyRanges:
    return KeyRanges(
        table,
        {
            int(lower_bound): row_count
            for lower_bound, row_count in current_manifest["ranges"][table.name].items()
        },
    )


Source = Inputs | Warehouse


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Resolve a job's `source` argument to a warehouse."""
    return source if isinstance(source, Warehouse) else Warehouse(spark, source)


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read one table from a job's `source`."""
    return open_warehouse(spark, source).read(table)


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    """Read several tables from a job's `source`, in the order given."""
    return [read_table(spark, source, table) for table in tables]


def open_transaction(
    spark: SparkSession, source: Source
) -> AbstractContextManager[Warehouse]:
    """Open a transaction on a job's `source`; see `Warehouse.update`."""
    return open_warehouse(spark, source).update()
