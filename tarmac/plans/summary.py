"""Monthly airline summary for dashboards, refreshed incrementally for new or redelivered days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.periods import is_in_dates, month_start
from tarmac.model.views import read_archive_flights, read_incoming_flights
from tarmac.operators.tallies import COUNT_COLUMNS, aggregate_flights
from tarmac.plans.gate import latest_batch_per_day
from tarmac.storage.table import PartitionValue, Table
from tarmac.storage.warehouse import Warehouse
from tarmac.workspace import checkpoint

_SCHEMA = (
    "month_start date, airline_iata_code string, flights long, delayed long, cancelled long, "
    "max_delay int"
)


def monthly_summary_table(warehouse: Warehouse) -> Table:
    """Return the summary table, with one row per month and airline."""
    return warehouse.table("airline_months", _SCHEMA, "month_start")


def _daily_summary_table(warehouse: Warehouse) -> Table:
    """Return the daily summary table, needed to recompute a monthly maximum when a day changes."""
    return warehouse.table("airline_days", f"dt date, {_SCHEMA}", "month_start")


def build_summary(warehouse: Warehouse, flights: DataFrame) -> None:
    """Rebuild the whole summary from ``flights``, ignoring rows with a null date."""
    _daily_summary_table(warehouse).replace(_aggregate_daily(flights))
    monthly_summary_table(warehouse).replace(
        _aggregate_monthly(_daily_summary_table(warehouse).read())
    )


def refresh_summary(warehouse: Warehouse, flights: DataFrame) -> list[PartitionValue]:
    """Recompute each day in ``flights`` from its latest batch, and return the affected months.

    Only those month partitions are read and rewritten; the fact table is never scanned.
    """
    incoming_daily = checkpoint(_aggregate_daily(flights, "batch_date"))
    latest_batches = latest_batch_per_day(incoming_daily)
    updates = incoming_daily.join(
        latest_batches, ["dt", "batch_date"], "left_semi"
    ).drop("batch_date")

    daily_table = _daily_summary_table(warehouse)
    months = daily_table.partitions_of(incoming_daily)
    daily_table.rewrite(
        lambda df: df.join(latest_batches, "dt", "left_anti").unionByName(updates),
        months,
    )
    monthly_summary_table(warehouse).replace_partitions(
        _aggregate_monthly(daily_table.read(months))
    )
    return months


def _aggregate_daily(flights: DataFrame, *extra_keys: str) -> DataFrame:
    dated_df = flights.filter(F.col("dt").isNotNull())
    daily_df = aggregate_flights(
        dated_df, "dt", "airline_iata_code", *extra_keys, max_delay=F.max("delay_time")
    )
    return daily_df.drop("delay_sum", "delay_count").withColumn(
        "month_start", month_start(F.col("dt"))
    )


def _aggregate_monthly(daily_df: DataFrame) -> DataFrame:
    return daily_df.groupBy("month_start", "airline_iata_code").agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        F.max("max_delay").alias("max_delay"),
    )


def refresh_monthly_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Return the monthly summary of the archive's history, refreshed with its incoming days."""
    warehouse = Warehouse.scratch(spark)
    build_summary(warehouse, read_archive_flights(spark, archive))
    months = refresh_summary(warehouse, read_incoming_flights(spark, archive))
    summary = monthly_summary_table(warehouse).read()
    return summary.withColumn("refreshed", is_in_dates("month_start", months))
