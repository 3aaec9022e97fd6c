"""A projection that blocks predicate pushdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_without_inlining(
    rows: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Select ``columns`` and the named ``derived`` expressions, evaluating each once per row.

    Spark pushes a filter below a projection by inlining the projected expressions, so a filter on
    a scheduled arrival would parse the same string dozens of times. Passing the row through a
    generator blocks this pushdown. Apply any filters that should be pushed down to the table scan
    before calling this function.
    """
    aliased = [expr.alias(name) for name, expr in derived.items()]
    return rows.select(*columns, *aliased).select(F.inline(F.array(F.struct("*"))))
