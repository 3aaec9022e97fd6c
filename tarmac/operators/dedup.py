"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by`` ascending with nulls first.

    The remaining columns break ties, so the result does not depend on input order. This uses an
    aggregation, so each task shuffles only one row per key. ``aggregates`` are additional
    aggregations over all rows of a key; they replace columns of the same name.
    """
    return _deduplicate_by(F.min, df, keys, order_by, aggregates)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Keep the last row per key, sorted by ``order_by`` with nulls first; see `keep_first`."""
    return _deduplicate_by(F.max, df, keys, order_by, aggregates)


def _deduplicate_by(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    sortable_row = F.struct(
        F.struct(*order_by).alias("rank"), F.struct(*value_columns).alias("row")
    )
    agg_columns = [expr.alias(name) for name, expr in aggregates.items()]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(sortable_row).alias("_winner"), *agg_columns
    )
    return deduplicated.select(*keys, "_winner.row.*", *aggregates)
