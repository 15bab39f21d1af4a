"""Represent days, weeks and months as consecutive indices, and the days within a period as a bitmask.

Bit 0 of a mask is the period's first day. Bitmasks make set operations on days cheap: OR is union, AND
is intersection and `bit_count` is cardinality, all without exploding to one row per day.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bitwise_not,
    call_function,
    date_from_unix_date,
    datediff,
    floor,
    greatest,
    least,
    lit,
    unix_date,
    weekday,
    year,
)

from crewledger.functions.text import ColumnOrName, to_column

# Monday to Friday for six consecutive weeks, which is enough to span any month.
_WEEKDAY_MASK = sum(0b0011111 << 7 * week for week in range(6))


def _low_bit_mask(n_bits: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), n_bits) - 1


@dataclass(frozen=True)
class Period:
    """A calendar granularity: `number` maps a date to its period index, and `start` maps an index to its first day."""

    number: Callable[[ColumnOrName], Column]
    start: Callable[[Column], Column]

    def length(self, period: Column) -> Column:
        """Return the number of days in a period."""
        return datediff(self.start(period + 1), self.start(period))

    def days_between(
        self, period: Column, start_date: ColumnOrName, end_date: ColumnOrName
    ) -> Column:
        """Return the bitmask of a period's days from `start_date` to `end_date`, inclusive. Neither may be null."""
        period_start = self.start(period)
        period_length = self.length(period)

        def mask_before(offset: Column) -> Column:
            return _low_bit_mask(least(greatest(offset, lit(0)), period_length))

        mask_through_end = mask_before(datediff(end_date, period_start) + 1)
        return mask_through_end.bitwiseAND(
            bitwise_not(mask_before(datediff(start_date, period_start)))
        )

    def weekdays(self, period: Column) -> Column:
        """Return the bitmask of a period's weekdays (Monday to Friday)."""
        aligned_mask = call_function(
            "shiftright", lit(_WEEKDAY_MASK), weekday(self.start(period))
        )
        return aligned_mask.bitwiseAND(_low_bit_mask(self.length(period)))


DAY = Period(unix_date, date_from_unix_date)

# Weeks start on Monday, and 1970-01-01 was a Thursday.
WEEK = Period(
    lambda day: floor((unix_date(day) + 3) / 7).cast("int"),
    lambda week: date_from_unix_date(week * 7 - 3),
)

MONTH = Period(
    lambda day: (year(day) - 1970) * 12 + F.month(day) - 1,
    lambda month: add_months(lit("1970-01-01").cast("date"), month),
)


def inclusive_days(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the days in a date range, including both endpoints. A reversed range returns zero or less."""
    return datediff(end_date, start_date) + 1


def is_valid_range(
    start_date: ColumnOrName = "start_date", end_date: ColumnOrName = "end_date"
) -> Column:
    """Check whether a date range covers at least one day. Returns false if reversed and null if either date is null."""
    return to_column(start_date) <= to_column(end_date)
