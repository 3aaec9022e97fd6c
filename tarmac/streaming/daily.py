"""Streaming daily aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.periods import month_start
from tarmac.model.flights import lag_days, to_facts
from tarmac.operators.star import join_dimension
from tarmac.operators.tallies import compute_rates, aggregate_flights
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse
from tarmac.streaming.runner import StreamRunner, upsert_by_key

_DAILY_COUNTS_SCHEMA = "flights long, delayed long, cancelled long"


def daily_airline_rates_table(warehouse: Warehouse) -> Table:
    """Return the table of delay and cancellation rates, with one row per day and airline."""
    schema = (
        f"dt date, airline_iata_code string, name string, {_DAILY_COUNTS_SCHEMA}, delay_rate double, "
        "cancel_rate double, mean_delay double, month_start date"
    )
    return warehouse.table("daily_airline_rates", schema, "month_start")


def start_daily_airline_rates(runner: StreamRunner, delivered: DataFrame) -> None:
    """Upsert into `daily_airline_rates_table`, refreshing updated rows' names from dim_airlines."""
    table = daily_airline_rates_table(runner.warehouse)
    keys = ["dt", "airline_iata_code"]

    def upsert_batch(updates_df: DataFrame) -> None:
        enriched_df = join_dimension(
            updates_df,
            runner.warehouse.airlines.read(),
            "airline_iata_code",
            name="name",
        )
        month = month_start(F.col("dt")).alias("month_start")
        upsert_by_key(table, compute_rates(enriched_df, *keys, "name", month), keys)

    flights = to_facts(delivered).filter(F.col("dt").isNotNull())
    runner.each_batch(aggregate_flights(flights, *keys), table, upsert_batch)


def closed_days_table(warehouse: Warehouse) -> Table:
    """Return the table of daily counts of rows received within the grace period or ``too_late``."""
    schema = f"dt date, {_DAILY_COUNTS_SCHEMA}, too_late long, max_lag_days int, month_start date"
    return warehouse.table("closed_days", schema, "month_start")


def dead_letter_flights_table(warehouse: Warehouse) -> Table:
    """Return the table of ``too_late`` and ``undated`` rows excluded from `closed_days_table`."""
    return warehouse.table(
        "diverted_flights", f"{warehouse.flights.schema}, reason string"
    )


def start_closed_days(
    runner: StreamRunner, delivered: DataFrame, grace_days: int = 7
) -> None:
    """Count each day's rows received within ``grace_days``, and dead-letter late or undated rows.

    Lateness is based on ``batch_date`` rather than processing time, so catching up after an outage
    or replaying all files produces the same results.
    """
    flights = to_facts(delivered).withColumn("lag", lag_days())
    in_grace_period = F.col("lag") <= grace_days
    daily_counts = (
        flights.filter(F.col("dt").isNotNull())
        .groupBy("dt")
        .agg(
            F.count_if(in_grace_period).alias("flights"),
            F.count_if(in_grace_period & F.col("is_delayed")).alias("delayed"),
            F.count_if(in_grace_period & F.col("is_cancelled")).alias("cancelled"),
            F.count_if(~in_grace_period).alias("too_late"),
            F.max("lag").alias("max_lag_days"),
        )
        .withColumn("month_start", month_start(F.col("dt")))
    )
    reason = F.when(F.col("dt").isNull(), "undated").when(~in_grace_period, "too_late")
    dead_letter_df = flights.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )
    runner.upsert(daily_counts, closed_days_table(runner.warehouse), ["dt"])
    runner.append(dead_letter_df, dead_letter_flights_table(runner.warehouse))
