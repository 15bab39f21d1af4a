"""Running aggregates over ordered groups that may be too large for one task.

A window function processes a whole group in one task. Here a large group is split into order-preserving
buckets. Each bucket runs its own window, and only one summary row per bucket is combined across buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from crewledger.operators.keyed import lookup
from crewledger.session import materialize

BLOCK_BITS = 16


class Running(NamedTuple):
    """A running aggregate: its input value, its aggregate function, and a function to merge partial results."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Running:
    """Define the sum of `value` over the preceding rows."""
    return Running(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(value: Column) -> Running:
    """Define the minimum of `value` over the preceding rows."""
    return Running(value, F.min, least)


def running_max(value: Column) -> Running:
    """Define the maximum of `value` over the preceding rows.

    For a struct that starts with the sort columns, this gives the previous row, like `lag`.
    """
    return Running(value, F.max, greatest)


def build_id_buckets(number: Column | str, falling: bool = False) -> list[Column]:
    """Return coarse-to-fine buckets for ids or sequence numbers. Fan-out is bounded however sparse the values are."""
    buckets = [shiftright(number, level * BLOCK_BITS) for level in (3, 2, 1)]
    return [-bucket for bucket in buckets] if falling else buckets


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    buckets: Sequence[Column],
    /,
    **aggregates: Running,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of the same group.

    The result is null where there are no preceding rows. `buckets` lists coarse-to-fine splits of a group,
    each ascending with `order`; if it is empty, this is a plain window. Keys and buckets must not be null.
    """
    levels = [f"_block{level}" for level in range(len(buckets))]
    values = {name: spec.value for name, spec in aggregates.items()}
    rows = rows.withColumns({**dict(zip(levels, buckets)), **values})
    if len(levels) > 2:
        # Each level rescans the input, so without materializing, chained calls would multiply copies of the plan.
        rows = materialize(rows).rows
    return _accumulate(rows, keys, levels, order, aggregates).drop(*levels)


def _accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    levels: list[str],
    order: Sequence[Column | str],
    aggregates: dict[str, Running],
) -> DataFrame:
    partition_cols = [*keys, *levels]
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    windowed = rows.withColumns(
        {name: spec.aggregate(name).over(window) for name, spec in aggregates.items()}
    )
    if not levels:
        return windowed
    bucket_totals = rows.groupBy(*partition_cols).agg(
        *(spec.aggregate(name).alias(name) for name, spec in aggregates.items())
    )
    prefix_totals = _accumulate(
        bucket_totals, keys, levels[:-1], levels[-1:], aggregates
    )
    # Every row matches a bucket, but an outer join adds no filter, so both sides can reuse the upstream work.
    joined = windowed.join(
        prefix_totals.select(*partition_cols, struct(*aggregates).alias("_carried")),
        partition_cols,
        "left",
    )
    return joined.withColumns(
        {
            name: spec.combine(col("_carried")[name], col(name))
            for name, spec in aggregates.items()
        }
    ).drop("_carried")


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    buckets: Sequence[Column],
    transform: Callable[[DataFrame, Sequence[Column]], DataFrame],
    max_rows: int | None = None,
) -> DataFrame:
    """Apply `transform` with `buckets` to groups larger than one bucket, and without buckets to the rest.

    Bucketing adds shuffles, so it is limited to skewed groups. `rows` is scanned more than once, unless
    the upper bound `max_rows` shows that it fits in one bucket.
    """
    if max_rows is not None and max_rows <= 1 << BLOCK_BITS:
        return transform(rows, [])
    group_sizes = rows.groupBy(*keys).count()
    skewed_keys, counts = materialize(
        group_sizes.filter(col("count") > 1 << BLOCK_BITS).select(*keys)
    )
    if not counts["rows"]:
        return transform(rows, [])
    # A plain join could leave the rows partitioned by key, and Spark would then colocate all of a group's buckets.
    non_skewed = transform(lookup(rows, skewed_keys, keys, "anti"), [])
    return non_skewed.unionByName(
        transform(lookup(rows, skewed_keys, keys, "semi"), buckets)
    )


def add_row_index(rows: DataFrame, name: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add a consecutive zero-based index within each group, following the current row order.

    A group's rows must be contiguous within each partition. Only one count per group and
    partition is shuffled, so a group may be of any size. Keys must not be null.
    """
    materialized = materialize(
        rows.withColumns(
            {name: monotonically_increasing_id(), "_part": spark_partition_id()}
        )
    )
    partition_stats = materialized.rows.groupBy(*keys, "_part").agg(
        F.min(name).alias("_first"), count("*").alias("_rows")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_part")
    ) - col("_rows")
    offsets = partition_stats.select(
        *keys, "_part", (preceding_count - col("_first")).alias("_shift")
    )
    # Without keys there is only one offset per partition, so broadcasting is safe.
    joined = materialized.rows.join(
        materialize(offsets).broadcast_if_few() if keys else broadcast(offsets),
        [*keys, "_part"],
    )
    return joined.select(*rows.columns, (col(name) + col("_shift")).alias(name))


def add_sorted_row_index(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    crowded: bool,
) -> DataFrame:
    """Add a zero-based index by `order` within each group. Set `crowded` to sort skewed groups across several tasks."""
    if crowded:
        return add_row_index(rows.orderBy(*keys, *order), name, keys)
    return rows.withColumn(
        name,
        row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint") - 1,
    )
