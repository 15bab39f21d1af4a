"""Sum aggregates that return zero instead of null when there are no values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from crewledger.functions.parsing import MONEY_TYPE
from crewledger.functions.text import ColumnOrName, to_column


def total(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum `value` over a group, optionally filtered by `condition`. Never returns null."""
    return coalesce(
        F.sum(value if condition is None else when(condition, to_column(value))), lit(0)
    )


def sum_money(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum decimal amounts like `total` and cast the result to `MONEY_TYPE`."""
    return total(amount, condition).cast(MONEY_TYPE)
