"""Operations on keyed rows: deduplication, lookup joins and upserts."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, max_by, min_by, struct, when

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row by `order` for each key.

    Rows are partially aggregated before the shuffle, so a key may have any number of versions.
    """
    return _deduplicate_by_key(rows, keys, order, max_by)


def earliest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row by `order` for each key."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join to a lookup table with one row per key, tolerating key skew in `rows`.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions of `rows`.
    It can only split when both sides come directly from a shuffle, which a plain join on the grouping
    keys of an aggregated table prevents. The null-safe comparison forces a separate shuffle of the table.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    table = (table if nulls_match else table.dropna(subset=keys)).withColumnsRenamed(
        key_aliases
    )
    join_condition = expr(
        " and ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(table, join_condition, how).drop(*key_aliases.values())


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    preserve_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert `batch` into `target`: overwrite matching rows, even with nulls, and insert new keys.

    Both sides must have the same columns and one row per key. Updated rows keep their existing values
    in `preserve_cols`. The added `action` column records what happened to each row. Full target
    rows only go through an anti-join, so a small batch does not cause them to be shuffled.
    """
    existing = target.select(*keys, struct(*keys, *preserve_cols).alias("_before"))
    is_update = col("_before").isNotNull()
    upserted = batch.join(existing, list(keys), "left").withColumns(
        {
            **{
                name: when(is_update, col("_before")[name]).otherwise(col(name))
                for name in preserve_cols
            },
            "action": when(is_update, UPDATED).otherwise(INSERTED),
        }
    )
    unchanged = target.join(batch.select(*keys), list(keys), "left_anti").withColumn(
        "action", lit(KEPT)
    )
    return unchanged.unionByName(upserted.drop("_before"))


def action_counts() -> dict[str, Column]:
    """Return aggregate expressions that count the rows inserted and updated by an upsert."""
    return {action: count_if(col("action") == action) for action in (INSERTED, UPDATED)}
