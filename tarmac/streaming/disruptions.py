"""Streaming disruption detection: airport alerts and airline cancellation waves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import minutes_to_timestamp_ntz
from tarmac.functions.periods import month_start
from tarmac.model.flights import (
    is_flight_cancelled,
    is_flight_disrupted,
    scheduled_departure,
    to_facts,
)
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.timeline import assign_run_ids
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse
from tarmac.streaming.runner import StreamRunner

# A window triggers an alert when disrupted departures reach both the minimum count and share.
ALERT_WINDOW, ALERT_STEP = "3 hours", "1 hour"
ALERT_MIN_DISRUPTED, ALERT_MIN_SHARE = 2, 0.25

# A wave is a session of cancellations, which ends after a gap of more than this many minutes.
SESSION_GAP_MINUTES = 360


def _monitored_windows_table(warehouse: Warehouse) -> Table:
    schema = (
        "origin_airport string, window_start timestamp_ntz, flights long, disrupted long, "
        "is_alert boolean, month_start date"
    )
    return warehouse.table("watched_windows", schema, "month_start")


def start_airport_alerts(runner: StreamRunner, delivered: DataFrame) -> None:
    """Monitor each airport over sliding windows of scheduled departures; see `airport_alerts`.

    A window is stored once its disrupted count reaches the threshold. That count never decreases,
    but the disrupted share can, in which case the alert is retracted by clearing ``is_alert``.
    """
    departures = select_without_inlining(
        to_facts(delivered),
        "origin_airport",
        departure=minutes_to_timestamp_ntz(scheduled_departure()),
        is_disrupted=is_flight_disrupted(),
    ).dropna()
    monitored_windows = (
        departures.groupBy(
            "origin_airport", F.window("departure", ALERT_WINDOW, ALERT_STEP)
        )
        .agg(
            F.count("*").alias("flights"), F.count_if("is_disrupted").alias("disrupted")
        )
        .filter(F.col("disrupted") >= ALERT_MIN_DISRUPTED)
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "is_alert": F.col("disrupted") >= ALERT_MIN_SHARE * F.col("flights"),
                "month_start": month_start(F.col("window.start").cast("date")),
            }
        )
    )
    table = _monitored_windows_table(runner.warehouse)
    runner.upsert(monitored_windows, table, ["origin_airport", "window_start"])


def airport_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the airports and three-hour windows flagged for long delays and cancellations."""
    return (
        _monitored_windows_table(warehouse)
        .read()
        .filter("is_alert")
        .drop("is_alert", "month_start")
    )


def _cancellation_slots_table(warehouse: Warehouse) -> Table:
    schema = (
        "airline_iata_code string, slot long, origin_airport string, earliest long, latest long, "
        "cancelled long, month_start date"
    )
    return warehouse.table("cancellation_slots", schema, "month_start")


def start_cancellation_waves(runner: StreamRunner, delivered: DataFrame) -> None:
    """Aggregate each airline's cancellations into fixed time slots for `cancellation_waves`.

    The slot length equals the session gap, so all cancellations in a slot belong to one wave.
    Keying state by slot avoids skew from large airlines, and a late row that merges two waves
    only updates its own slot.
    """
    cancellations = select_without_inlining(
        to_facts(delivered).filter(is_flight_cancelled()),
        "airline_iata_code",
        "origin_airport",
        departure=scheduled_departure(),
    ).dropna(subset=["airline_iata_code", "departure"])
    keys = ["airline_iata_code", "slot", "origin_airport"]
    slot_date = minutes_to_timestamp_ntz(F.col("slot") * SESSION_GAP_MINUTES).cast(
        "date"
    )
    slots = (
        cancellations.withColumn(
            "slot", F.floor(F.col("departure") / SESSION_GAP_MINUTES)
        )
        .groupBy(*keys)
        .agg(
            F.min("departure").alias("earliest"),
            F.max("departure").alias("latest"),
            F.count("*").alias("cancelled"),
        )
        .withColumn("month_start", month_start(slot_date))
    )
    runner.upsert(slots, _cancellation_slots_table(runner.warehouse), keys)


def cancellation_waves(warehouse: Warehouse, min_cancelled: int = 2) -> DataFrame:
    """Sessionize each airline's cancellations so far into waves by scheduled departure."""
    slots = _cancellation_slots_table(warehouse).read()
    keys = ["airline_iata_code", "slot"]
    spans = slots.groupBy(*keys).agg(
        F.min("earliest").alias("start"), F.max("latest").alias("end")
    )
    window_spec = Window.partitionBy("airline_iata_code").orderBy("slot")
    is_same_session = (
        F.col("start") - F.lag("end").over(window_spec) <= SESSION_GAP_MINUTES
    )
    return (
        slots.join(assign_run_ids(spans, window_spec, is_same_session), keys)
        .groupBy("airline_iata_code", "run")
        .agg(
            minutes_to_timestamp_ntz(F.min("earliest")).alias("wave_start"),
            minutes_to_timestamp_ntz(F.max("latest")).alias("wave_end"),
            F.sum("cancelled").alias("cancelled"),
            F.count_distinct("origin_airport").cast("int").alias("airports"),
        )
        .filter(F.col("cancelled") >= min_cancelled)
        .drop("run")
    )
