"""Calendar period expressions for date columns."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def semester(day: Column) -> Column:
    """Return the half-year: 1 for January to June, 2 for July to December."""
    return F.ceil(F.month(day) / 6).cast("int")


def month_start(day: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def month_index(day: Column) -> Column:
    """Return a sequential index that increments with each calendar month."""
    return F.year(day) * 12 + F.month(day)


def weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build a predicate matching ``column`` against ``dates`` that supports partition pruning."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)
