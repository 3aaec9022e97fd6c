"""Additive delay and cancellation metrics, and the rates derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import safe_divide

COUNT_COLUMNS = ("flights", "delayed", "cancelled")
DELAY_METRIC_COLUMNS = ("flights", "delayed", "delay_sum", "delay_count")
METRIC_COLUMNS = (*DELAY_METRIC_COLUMNS, "cancelled")


def delay_aggregates() -> list[Column]:
    """Return the aggregates for `DELAY_METRIC_COLUMNS`, which require only ``delay_time``."""
    return [
        F.count("*").alias("flights"),
        F.count_if(F.col("delay_time") > 0).alias("delayed"),
        F.sum("delay_time").alias("delay_sum"),
        F.count("delay_time").alias("delay_count"),
    ]


def aggregate_flights(
    flights: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Group fact rows by ``keys`` and compute `METRIC_COLUMNS` and the named ``extra_aggs``."""
    aliased_aggs = [expr.alias(name) for name, expr in extra_aggs.items()]
    cancellations = F.count_if("is_cancelled").alias("cancelled")
    return flights.groupBy(*keys).agg(*delay_aggregates(), cancellations, *aliased_aggs)


def sum_metrics(grouped: GroupedData, *columns: str) -> DataFrame:
    """Sum ``columns`` (default: `METRIC_COLUMNS`), preserving their names."""
    return grouped.agg(*[F.sum(name).alias(name) for name in columns or METRIC_COLUMNS])


def mean_delay() -> Column:
    """Compute the mean departure delay from aggregated metrics, ignoring null delays."""
    return safe_divide("delay_sum", "delay_count")


def compute_rates(metrics: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``keys``, `COUNT_COLUMNS`, ``delay_rate``, ``cancel_rate`` and ``mean_delay``."""
    return metrics.select(
        *keys,
        *COUNT_COLUMNS,
        safe_divide("delayed").alias("delay_rate"),
        safe_divide("cancelled").alias("cancel_rate"),
        mean_delay().alias("mean_delay"),
    )
