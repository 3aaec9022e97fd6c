"""Delay and cancellation reports by calendar period and time of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.periods import semester, weekday
from tarmac.model.dates import build_date_dimension
from tarmac.model.flights import scheduled_departure_hour
from tarmac.model.views import read_archive_airports, read_archive_flights
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.star import join_dimension
from tarmac.operators.tallies import (
    COUNT_COLUMNS,
    METRIC_COLUMNS,
    compute_rates,
    aggregate_flights,
)
from tarmac.storage.warehouse import Warehouse


def calendar_rollup(flights: DataFrame) -> DataFrame:
    """Compute rates at each rollup ``level``: month, quarter, semester, year and total.

    Flights with a null date are excluded.
    """
    flight_date = F.col("dt")
    period_columns = {
        "year": F.year(flight_date),
        "semester": semester(flight_date),
        "quarter": F.quarter(flight_date),
        "month": F.month(flight_date),
    }
    level_exprs = [
        F.when(F.grouping(name) == 0, name) for name in reversed(period_columns)
    ]
    rolled_up = (
        aggregate_flights(flights.filter(flight_date.isNotNull()), flight_date)
        .withColumns(period_columns)
        .rollup(*period_columns)
        .agg(
            F.coalesce(*level_exprs, F.lit("total")).alias("level"),
            *[F.sum(name).alias(name) for name in METRIC_COLUMNS],
        )
    )
    return compute_rates(rolled_up, "level", *period_columns)


def period_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Report rates per month, quarter, semester and year.

    Runs `calendar_rollup` on an archive.
    """
    return calendar_rollup(read_archive_flights(spark, archive))


def daily_rates(warehouse: Warehouse, date_filter: Column) -> DataFrame:
    """Compute rates for each stored day whose dim_date row matches ``date_filter``.

    Dates are resolved first to prune the fact table, so other partitions are not read or listed.
    """
    partitions = warehouse.flights.partitions_of(
        warehouse.dates.read().filter(date_filter)
    )
    return compute_rates(
        aggregate_flights(warehouse.flights.read(partitions), "dt"), "dt"
    )


def quarter_rates(warehouse: Warehouse, year: int, quarter: int) -> DataFrame:
    """Compute `daily_rates` for one quarter."""
    return daily_rates(
        warehouse, (F.col("year") == year) & (F.col("quarter") == quarter)
    )


def quarter_daily_rates(
    spark: SparkSession, archive: str, year: int = 2016, quarter: int = 1
) -> DataFrame:
    """Report daily rates for one quarter.

    Stores an archive's flights and dates, then runs `quarter_rates` on the stored tables.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.flights.append(read_archive_flights(spark, archive))
    warehouse.dates.replace(build_date_dimension(warehouse.flight_days()))
    return quarter_rates(warehouse, year, quarter)


def weekday_hour_rates(flights: DataFrame) -> DataFrame:
    """Compute rates by weekday and scheduled departure hour."""
    time_columns = {"weekday": weekday(F.col("dt")), "hour": scheduled_departure_hour()}
    valid_flights = select_without_inlining(
        flights, "delay_time", "is_cancelled", **time_columns
    ).dropna(subset=list(time_columns))
    return compute_rates(aggregate_flights(valid_flights, *time_columns), *time_columns)


def delay_by_weekday_hour(spark: SparkSession, archive: str) -> DataFrame:
    """Report rates by weekday and departure hour.

    Runs `weekday_hour_rates` on an archive.
    """
    return weekday_hour_rates(read_archive_flights(spark, archive))


def dashboard_cube(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Build a cube of counts by airline, origin region and year, including all subtotals.

    ``rolled_up`` is a bitmask that distinguishes subtotal nulls from nulls in the data: 4 means
    all airlines, 2 all regions and 1 all years. Flights are pre-aggregated, so the cube never
    expands individual flight rows.
    """
    delay_minutes = F.sum(F.greatest(F.col("delay_time"), F.lit(0)))
    year = F.year("dt").alias("year")
    base_metrics = aggregate_flights(
        flights,
        "airline_iata_code",
        "origin_airport",
        year,
        delay_minutes=delay_minutes,
    )
    dimensions = ("airline_iata_code", "origin_region", "year")
    measures = (*COUNT_COLUMNS, "delay_minutes")
    return (
        join_dimension(
            base_metrics, airports, "origin_airport", origin_region="iso_region"
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .select("rolled_up", *dimensions, *measures)
    )


def performance_cube(spark: SparkSession, archive: str) -> DataFrame:
    """Report counts for every combination of airline, region and year.

    Runs `dashboard_cube` on an archive.
    """
    return dashboard_cube(
        read_archive_flights(spark, archive), read_archive_airports(spark, archive)
    )
