"""Idempotent daily load by partition overwrite, for sources that always deliver complete days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.model.flights import ROUTE_COLUMNS
from tarmac.model.views import read_archive_flights, read_incoming_flights
from tarmac.operators.lookup import Lookup
from tarmac.plans.gate import BatchCheck, check_batches, latest_batch_per_day
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse


def undated_flights_table(warehouse: Warehouse) -> Table:
    """Return the side table for rows with a null date, which cannot overwrite a date partition."""
    return warehouse.table("undated_flights", warehouse.flights.schema, "batch_date")


def reload_days(warehouse: Warehouse, flights: DataFrame) -> BatchCheck:
    """Overwrite each date partition with its rows from the latest accepted batch that covers it.

    This is equivalent to applying the batches in date order, but writes each partition only once.
    No existing data is read, so rerunning after an interruption repairs any partial write.
    """
    check = check_batches(flights)
    accepted = flights.filter(check.is_accepted())
    latest_batches = latest_batch_per_day(check.days.filter(check.is_accepted()))
    latest_flights = Lookup(latest_batches, ["dt", "batch_date"]).join(
        accepted, "left_semi"
    )
    undated_flights_table(warehouse).replace_partitions(
        accepted.filter(F.col("dt").isNull())
    )
    warehouse.flights.replace_partitions(latest_flights)
    return check


def reload_flight_days(spark: SparkSession, archive: str) -> DataFrame:
    """Load the archive's history, overwrite it with the incoming days and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.flights.append(read_archive_flights(spark, archive))
    reload_days(warehouse, read_incoming_flights(spark, archive))
    output_columns = (
        "pk",
        "dt",
        *ROUTE_COLUMNS,
        "delay_time",
        "is_cancelled",
        "batch_date",
    )
    return warehouse.flights.read().select(*output_columns)
