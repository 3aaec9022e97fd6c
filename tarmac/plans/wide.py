"""Denormalized flights table for reporting tools that do not support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.periods import semester
from tarmac.model.views import (
    read_archive_airlines,
    read_archive_airports,
    read_archive_flights,
)
from tarmac.operators.star import join_dimension_to_flights
from tarmac.sources.schemas import column_names
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse

WIDE_SCHEMA = (
    "pk string, dt date, airline_iata_code string, origin_airport string, "
    "destination_airport string, delay_time int, is_cancelled boolean, main_delay_reason string, "
    "airline_name string, airline_active boolean, origin_name string, origin_country string, "
    "destination_name string, destination_country string, year int, semester int, quarter int"
)


def wide_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the output of `denormalize_flights`."""
    return warehouse.table("wide_flights", WIDE_SCHEMA, "year")


def denormalize_flights(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return one row per flight, with airline, airport and calendar attributes where available."""
    columns = column_names(WIDE_SCHEMA)
    wide_df = flights.select(*[name for name in columns if name in flights.columns])
    wide_df = join_dimension_to_flights(
        wide_df,
        airlines,
        "airline_iata_code",
        airline_name="name",
        airline_active="active",
    )
    for role in ("origin", "destination"):
        attributes = {f"{role}_name": "name", f"{role}_country": "iso_country"}
        wide_df = join_dimension_to_flights(
            wide_df, airports, f"{role}_airport", **attributes
        )
    day = F.col("dt")
    periods = {
        "year": F.year(day),
        "semester": semester(day),
        "quarter": F.quarter(day),
    }
    return wide_df.withColumns(periods).select(*columns)


def write_wide_table(
    warehouse: Warehouse, flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> None:
    """Overwrite the wide table. Flights are not shuffled as long as the dimensions are small."""
    wide_table(warehouse).replace(
        denormalize_flights(flights, airlines, airports), shuffle=False
    )


def publish_wide_flights(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the archive's flights to the wide table and return its contents."""
    warehouse = Warehouse.scratch(spark)
    flights = read_archive_flights(spark, archive)
    write_wide_table(
        warehouse,
        flights,
        read_archive_airlines(spark, archive),
        read_archive_airports(spark, archive),
    )
    return wide_table(warehouse).read()
