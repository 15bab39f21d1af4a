"""Compute the distinct days covered by date ranges without exploding to one row per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from crewledger.functions.periods import Period, is_valid_range


def clip_ranges(
    ranges: DataFrame, first: Column | None = None, last: Column | None = None
) -> DataFrame:
    """Clip `start_date` and `end_date` to the inclusive bounds, dropping invalid and out-of-bounds ranges."""
    ranges = ranges.filter(is_valid_range())
    if first is not None:
        ranges = ranges.filter(col("end_date") >= first)
        ranges = ranges.withColumn("start_date", greatest("start_date", first))
    if last is not None:
        ranges = ranges.filter(col("start_date") <= last).withColumn(
            "end_date", least("end_date", last)
        )
    return ranges


def split_by_period(ranges: DataFrame, period: Period) -> DataFrame:
    """Explode each clipped range to one row per overlapping `period`, with the covered `days` as a bitmask."""
    overlapping_periods = sequence(
        period.number("start_date"), period.number("end_date")
    )
    exploded = ranges.withColumn("period", explode(overlapping_periods))
    return exploded.withColumn(
        "days", period.days_between(col("period"), "start_date", "end_date")
    )


def compute_coverage_masks(ranges: DataFrame, period: Period) -> DataFrame:
    """Return the bitmask of `days` covered by any clipped range, per `employee_id` and `period`."""
    exploded = split_by_period(ranges, period)
    return exploded.groupBy("employee_id", "period").agg(bit_or("days").alias("days"))


def assign_island_ids(
    ranges: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
) -> DataFrame:
    """Add `run`, a gaps-and-islands id shared by ranges that start at most `max_gap` after an earlier one ends.

    All ranges for a key are processed in one task, so pre-aggregate them to one per day or time slot.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "run", when(col(start_col) <= prev_max_end + max_gap, 0).otherwise(1)
    )
    return flagged.withColumn(
        "run", F.sum("run").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each employee's overlapping or adjacent clipped ranges. The `ranges` column counts those merged."""
    ranges_by_start = ranges.groupBy("employee_id", "start_date").agg(
        F.max("end_date").alias("end_date"), count("*").alias("ranges")
    )
    islands = assign_island_ids(
        ranges_by_start, ["employee_id"], "start_date", "end_date", lit(1)
    )
    merged = islands.groupBy("employee_id", "run").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum("ranges").alias("ranges"),
    )
    return merged.drop("run")


def headcount_by_period(
    ranges: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Return `headcount`, the number of clipped ranges overlapping each `period`, per key. Zero counts are omitted.

    Each range emits +1 in its first period and -1 after its last, and the headcount is the running sum,
    so a long employment costs no more to process than a short one.
    """
    deltas = array(
        struct(period.number("start_date").alias("period"), lit(1).alias("change")),
        struct(
            (period.number("end_date") + 1).alias("period"), lit(-1).alias("change")
        ),
    )
    net_changes = (
        ranges.select(*keys, inline(deltas))
        .groupBy(*keys, "period")
        .agg(F.sum("change").alias("net"))
    )
    window = Window.partitionBy(*keys).orderBy("period")
    running_totals = net_changes.withColumns(
        {
            "headcount": F.sum("net").over(window),
            "until": lead("period").over(window) - 1,
        }
    )
    return running_totals.filter(col("headcount") > 0).select(
        *keys, explode(sequence("period", "until")).alias("period"), "headcount"
    )
