"""Exact quantiles from a histogram, so that no task holds more than a group's distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def cumulative_rank_and_total(
    keys: Sequence[str], value_col: str, count_col: str
) -> Column:
    """Return a struct of a histogram row's cumulative count (`through`) and its group's total count (`size`)."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return struct(
        F.sum(count_col).over(window).alias("through"),
        F.sum(count_col).over(unbounded_window).alias("size"),
    )


def percentile(value_col: str, rank_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile: the smallest value covering at least `percent` of the group."""
    cumulative_count = col(rank_col)["through"]
    total_count = col(rank_col)["size"]
    return F.min(
        when(
            (cumulative_count > 0) & (cumulative_count * 100 >= total_count * percent),
            col(value_col),
        )
    )


def median(value_col: str, rank_col: str) -> Column:
    """Return an aggregate for the middle value, or the mean of the middle two; null for an empty group."""
    upper_median = F.min(
        when(col(rank_col)["through"] * 2 > col(rank_col)["size"], col(value_col))
    )
    return (percentile(value_col, rank_col, 50).cast("double") + upper_median) / 2
