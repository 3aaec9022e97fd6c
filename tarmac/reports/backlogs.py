"""Departure backlog reports: how long airports take to clear overdue departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import minutes_to_timestamp_ntz
from tarmac.model.flights import ORIGIN, is_flight_cancelled, scheduled_departure
from tarmac.model.views import read_archive_flights
from tarmac.operators.dedup import keep_last
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.timeline import assign_run_ids


def backlogs(flights: DataFrame, min_waiting: int = 2) -> DataFrame:
    """Return each origin's continuous backlog periods that peak at ``min_waiting`` flights or more.

    A flight is in the backlog from its scheduled departure for the delay in its latest record.
    Backlog changes are aggregated per minute before sorting, so even a hub's window partition
    holds at most one row per minute.
    """
    derived_columns = {
        "start": scheduled_departure(),
        "cancelled": is_flight_cancelled(),
    }
    records = select_without_inlining(
        flights, "pk", ORIGIN, "batch_date", "delay_time", **derived_columns
    )
    records = records.dropna(subset=[ORIGIN, "start"])
    latest_records = keep_last(
        records, ["pk", ORIGIN], ["batch_date", "cancelled", "delay_time"]
    )
    events_expr = "stack(2, start, 1, delay_time, start + delay_time, -1, 0) AS (minute, change, delay)"
    changes_per_minute = (
        latest_records.filter("NOT cancelled AND delay_time > 0")
        .selectExpr(ORIGIN, events_expr)
        .groupBy(ORIGIN, "minute")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("flights"),
            F.sum("delay").alias("delay"),
        )
    )
    origin_window = Window.partitionBy(ORIGIN).orderBy("minute")
    backlog_sizes = changes_per_minute.withColumn(
        "waiting", F.sum("change").over(origin_window)
    )
    peak_minute = F.max_by("minute", F.struct("waiting", -F.col("minute")))
    return (
        assign_run_ids(
            backlog_sizes, origin_window, continues=F.col("waiting") > F.col("change")
        )
        .groupBy(ORIGIN, "run")
        .agg(
            minutes_to_timestamp_ntz(F.min("minute")).alias("backlog_start"),
            minutes_to_timestamp_ntz(F.max("minute")).alias("backlog_end"),
            F.sum("flights").alias("flights"),
            F.sum("delay").alias("delay_minutes"),
            F.max("waiting").alias("peak_waiting"),
            minutes_to_timestamp_ntz(peak_minute).alias("peak_time"),
        )
        .filter(F.col("peak_waiting") >= min_waiting)
        .drop("run")
    )


def departure_backlogs(spark: SparkSession, archive: str) -> DataFrame:
    """Report the start, peak size and end of each departure backlog.

    Runs `backlogs` on an archive's flights.
    """
    return backlogs(read_archive_flights(spark, archive))
