"""Calendar helpers for report windows.

Windows are half-open and computed once on the driver from ``as_of``, so the
bounds reach the plan as literals that Parquet pushdown and row-group
statistics can use.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplyledger.session import as_utc


def add_months(value: datetime, months: int) -> datetime:
    """``value`` moved by ``months`` calendar months, clamping the day."""
    index = value.year * 12 + (value.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    day = min(value.day, calendar.monthrange(year, month)[1])
    return value.replace(year=year, month=month, day=day)


def window_start(as_of: datetime, months: int) -> datetime:
    """Start of the rolling window of ``months`` months ending at ``as_of``."""
    return add_months(as_utc(as_of), -months)


def month_start(value: datetime) -> datetime:
    return value.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def as_date(value: datetime) -> date:
    return as_utc(value).date()


def month_of(c: Column) -> Column:
    """First day of the calendar month of a date or timestamp column."""
    return F.trunc(F.to_date(c), "month")


def lit_timestamp(value: datetime) -> Column:
    return F.lit(as_utc(value))


def lit_date(value: datetime | date) -> Column:
    if isinstance(value, datetime):
        value = as_date(value)
    return F.lit(value)
