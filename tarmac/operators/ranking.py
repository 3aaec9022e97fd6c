"""Order statistics that avoid a full row-level sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based ``position``.

    Each task keeps only its local top rows, and only the final ``n`` rows are numbered.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each value's ``occurrences``, cumulative count ``up_to`` and ``total`` per group.

    The window runs over distinct values, so its cost does not depend on a group's row count.
    """
    group_window = Window.partitionBy(*keys)
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))
    return value_counts.withColumns(
        {
            "up_to": F.sum("occurrences").over(group_window.orderBy(value_col)),
            "total": F.sum("occurrences").over(group_window),
        }
    )


def value_at(value_col: str, rank: Column) -> Column:
    """Aggregate a `cumulative_histogram` to the value at 1-based ``rank`` in ascending order."""
    return F.min(F.when(F.col("up_to") >= rank, F.col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a `cumulative_histogram` to the exact nearest-rank percentile."""
    return value_at(value_col, F.expr(f"(total * {percent} + 99) div 100"))


def median(value_col: str) -> Column:
    """Aggregate a `cumulative_histogram` to its middle value, or the mean of the middle two."""
    lower = F.expr("(total + 1) div 2")
    upper = F.expr("total div 2 + 1")
    return (value_at(value_col, lower).cast("double") + value_at(value_col, upper)) / 2
