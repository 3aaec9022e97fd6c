"""Time-based window helpers that keep partitions small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def assign_time_slices(
    df: DataFrame, time_col: str, width: int, back: int = 0, ahead: int = 0
) -> DataFrame:
    """Bucket the integer ``time_col`` into slices of ``width`` that can be processed independently.

    Adds ``slice`` and ``is_home``, which is true in a row's own slice. Each row is also replicated
    to any slice that needs it for a lookback of ``back`` or a lookahead of ``ahead``. For rows with
    ``is_home`` set, a window partitioned by slice then matches one over the full time range.
    """

    def get_slice_id(offset: int) -> Column:
        return F.floor((F.col(time_col) + offset) / width)

    exploded = df.withColumn(
        "slice", F.explode(F.sequence(get_slice_id(-ahead), get_slice_id(back)))
    )
    return exploded.withColumn("is_home", F.col("slice") == get_slice_id(0))


def days_window(key: Column | str, start: int, end: int) -> WindowSpec:
    """Return a window spanning ``start`` to ``end`` calendar days relative to ``dt``.

    Expects one row per ``key`` and ``dt``.
    """
    return Window.partitionBy(key).orderBy(F.unix_date("dt")).rangeBetween(start, end)


def assign_run_ids(df: DataFrame, window: WindowSpec, continues: Column) -> DataFrame:
    """Add a ``run`` ID that increments in ``window`` order when ``continues`` is false or null."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("_starts_run", ~continues.eqNullSafe(True))
        .withColumn("run", F.count_if("_starts_run").over(cumulative_window))
        .drop("_starts_run")
    )
