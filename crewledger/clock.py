"""Run date constants and helpers.

Jobs never read the system clock. The run date is always a parameter, so reruns are deterministic.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit

DEFAULT_RUN_DATE = date(2024, 3, 1)
NIGHTLY_START = time(2, 0)

# Lookback windows for the nightly load, to pick up late corrections.
INCIDENT_WINDOW_DAYS = 7
VACATION_WINDOW_DAYS = 91

# Payroll counts every month as thirty days.
PAID_DAYS_PER_MONTH = 30


def run_timestamp(run_date: date) -> Column:
    """Return the `timestamp_ntz` audit timestamp for the rows written by a run."""
    return lit(datetime.combine(run_date, NIGHTLY_START).isoformat()).cast(
        "timestamp_ntz"
    )


def previous_month(day: date) -> date:
    """Return the first day of the month before the one containing `day`."""
    return (day.replace(day=1) - timedelta(days=1)).replace(day=1)


def month_series(first: date, last: date) -> list[date]:
    """Return the first day of each month from the month of `first` to the month of `last`, inclusive."""
    month_indices = range(
        first.year * 12 + first.month - 1, last.year * 12 + last.month
    )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]
