"""Read and publish the JSON manifest that tracks an output's current data directories.

Manifests are versioned and immutable; the highest version is the current one.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from crewledger.sources import files

log = logging.getLogger(__name__)

_PUBLISH_LOCK = threading.Lock()
_MISSING = object()
_COMMIT_LISTENERS: dict[SparkSession, tuple[str, Callable[[], None]]] = {}


class WriteConflict(RuntimeError):
    """Another job committed a conflicting change to the same table. Nothing was published, so it is safe to retry."""


def _read_latest_manifest(spark: SparkSession, output: str) -> tuple[int, dict]:
    filename = files.last_name(spark, f"{output}/_published", "[0-9]*.json")
    if filename is None:
        return 0, empty()
    text = files.read_text(spark, f"{output}/_published/{filename}")
    return int(filename.removesuffix(".json")), empty() | json.loads(text)


def empty() -> dict:
    """Return an empty manifest.

    `parts` maps a table's partitions to their directories, or to None if a partition was emptied. `whole`
    marks the tables whose output fully supersedes the input. `ranges` has the boundaries of range-partitioned
    tables, and `notes` holds job progress and metrics.
    """
    return {"parts": {}, "whole": {}, "ranges": {}, "notes": {}}


def load(spark: SparkSession, output: str) -> dict:
    """Load the current manifest of an output directory."""
    return _read_latest_manifest(spark, output)[1]


def _diff_entries(before: dict, after: dict) -> dict[str, Any]:
    after = dict.fromkeys(before, _MISSING) | after
    return {
        key: value for key, value in after.items() if value != before.get(key, _MISSING)
    }


def _get_changed_tables(before: dict, after: dict) -> set[str]:
    return {
        table
        for section in ("parts", "ranges")
        for table in _diff_entries(before[section], after[section])
    }


def publish_manifest(
    spark: SparkSession, output: str, before: dict, after: dict
) -> None:
    """Commit a job's changes, merging them with what other jobs have published since `before`."""
    if before == after:
        return
    with _PUBLISH_LOCK:
        version, current = _read_latest_manifest(spark, output)
        # Partitions of a table may overlap if they were written with different range boundaries.
        for table in (
            _get_changed_tables(before, after)
            & _get_changed_tables(before, current)
            & after["ranges"].keys()
        ):
            raise WriteConflict(table)
        for table, partitions in _diff_entries(before["parts"], after["parts"]).items():
            base_partitions, current_partitions = before["parts"].get(
                table, {}
            ), current["parts"].get(table, {})
            changes = _diff_entries(base_partitions, partitions)
            if (
                changes.keys()
                & _diff_entries(base_partitions, current_partitions).keys()
            ):
                raise WriteConflict(table)
            merged = current_partitions | changes
            current["parts"][table] = {
                partition: path
                for partition, path in merged.items()
                if path is not _MISSING
            }
        for section in ("whole", "ranges", "notes"):
            current[section] |= _diff_entries(before[section], after[section])
        files.create_text(
            spark,
            f"{output}/_published",
            f"{version + 1:012d}.json",
            json.dumps(current, indent=1),
        )
    watched_uri, listener = _COMMIT_LISTENERS.get(spark, (None, None))
    if watched_uri and watched_uri == files.uri(spark, output):
        try:
            listener()
        except Exception:
            log.exception(
                "The changes to %s are published, but the session could not follow them.",
                output,
            )


def set_commit_listener(
    spark: SparkSession, output: str, listener: Callable[[], None]
) -> None:
    """Call `listener` after each commit the session makes to `output`. Replaces the session's previous listener."""
    _COMMIT_LISTENERS[spark] = files.uri(spark, output), listener
