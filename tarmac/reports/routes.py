"""Flight performance reports by route, country pair and distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import safe_divide
from tarmac.functions.geo import distance_km
from tarmac.model.airports import get_airport_coordinates
from tarmac.model.flights import DESTINATION, ORIGIN, ROUTE_COLUMNS, is_flight_cancelled
from tarmac.model.views import (
    read_archive_airlines,
    read_archive_airports,
    read_archive_flights,
)
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.ranking import cumulative_histogram, percentile, top_n
from tarmac.operators.star import join_dimension, filter_by_dimension
from tarmac.operators.tallies import sum_metrics, compute_rates, aggregate_flights


def country_pair_rates(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute rates by origin and destination country; unknown countries are null."""
    routes = join_dimension(
        aggregate_flights(flights, *ROUTE_COLUMNS),
        airports,
        ORIGIN,
        origin_country="iso_country",
    )
    routes = join_dimension(
        routes, airports, DESTINATION, destination_country="iso_country"
    )
    group_keys = ("origin_country", "destination_country")
    return compute_rates(sum_metrics(routes.groupBy(*group_keys)), *group_keys)


def rates_by_country_pair(spark: SparkSession, archive: str) -> DataFrame:
    """Report rates for each pair of origin and destination countries.

    Runs `country_pair_rates` on an archive.
    """
    return country_pair_rates(
        read_archive_flights(spark, archive), read_archive_airports(spark, archive)
    )


def distance_band_rates(
    flights: DataFrame, airports: DataFrame, band_km: int = 500
) -> DataFrame:
    """Compute rates by route distance band; routes of unknown distance have a null band."""
    coordinates = get_airport_coordinates(airports)
    routes = join_dimension(
        aggregate_flights(flights, *ROUTE_COLUMNS), coordinates, ORIGIN, start="place"
    )
    routes = join_dimension(routes, coordinates, DESTINATION, end="place")
    band = F.floor(distance_km(F.col("start"), F.col("end")) / band_km) * band_km
    return compute_rates(
        sum_metrics(routes.groupBy(band.cast("int").alias("band_km"))), "band_km"
    )


def rates_by_distance_band(spark: SparkSession, archive: str) -> DataFrame:
    """Report rates by distance band to compare short-haul and long-haul flights.

    Runs `distance_band_rates` on an archive.
    """
    return distance_band_rates(
        read_archive_flights(spark, archive), read_archive_airports(spark, archive)
    )


def route_rates(
    flights: DataFrame, airlines: DataFrame, origins: DataFrame
) -> DataFrame:
    """Compute rates per route, limited to the filtered ``airlines`` and ``origins`` dimensions."""
    metrics = aggregate_flights(flights, "airline_iata_code", *ROUTE_COLUMNS)
    filtered_metrics = filter_by_dimension(
        filter_by_dimension(metrics, airlines, "airline_iata_code"), origins, ORIGIN
    )
    return compute_rates(
        sum_metrics(filtered_metrics.groupBy(*ROUTE_COLUMNS)), *ROUTE_COLUMNS
    )


def major_route_rates(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compute `route_rates` for active airlines departing from large airports."""
    large_airports = airports.filter(F.col("type") == "large_airport")
    return route_rates(flights, airlines.filter("active"), large_airports)


def active_airline_route_rates(spark: SparkSession, archive: str) -> DataFrame:
    """Report route rates for active airlines departing from large airports.

    Runs `major_route_rates` on an archive.
    """
    flights = read_archive_flights(spark, archive)
    return major_route_rates(
        flights,
        read_archive_airlines(spark, archive),
        read_archive_airports(spark, archive),
    )


def most_delayed_routes(
    flights: DataFrame, airports: DataFrame, count: int = 20, min_flights: int = 50
) -> DataFrame:
    """Return the top ``count`` routes by delay rate with at least ``min_flights`` flights."""
    routes = (
        aggregate_flights(flights.dropna(subset=ROUTE_COLUMNS), *ROUTE_COLUMNS)
        .filter(F.col("flights") >= min_flights)
        .select(
            *ROUTE_COLUMNS,
            "flights",
            "delayed",
            safe_divide("delayed").alias("delay_rate"),
        )
    )
    top_routes = top_n(routes, count, [F.desc("delay_rate"), *ROUTE_COLUMNS])
    top_routes = join_dimension(top_routes, airports, ORIGIN, origin_name="name")
    top_routes = join_dimension(
        top_routes, airports, DESTINATION, destination_name="name"
    )
    return top_routes.select(
        "position",
        *ROUTE_COLUMNS,
        "origin_name",
        "destination_name",
        "flights",
        "delayed",
        "delay_rate",
    ).orderBy("position")


def worst_routes(spark: SparkSession, archive: str) -> DataFrame:
    """Report the 20 routes with the highest delay rate.

    Runs `most_delayed_routes` on an archive.
    """
    return most_delayed_routes(
        read_archive_flights(spark, archive), read_archive_airports(spark, archive)
    )


def delay_percentiles(
    flights: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact departure delay percentiles per route, excluding cancelled flights."""
    delays = select_without_inlining(
        flights.filter(~is_flight_cancelled()), *ROUTE_COLUMNS, "delay_time"
    ).dropna()
    return (
        cumulative_histogram(delays, ROUTE_COLUMNS, "delay_time")
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum("occurrences").alias("flights"),
            *[
                percentile("delay_time", percent).alias(f"p{percent}")
                for percent in percents
            ],
            F.max("delay_time").alias("max_delay"),
        )
    )


def route_delay_percentiles(spark: SparkSession, archive: str) -> DataFrame:
    """Report departure delay percentiles for each route.

    Runs `delay_percentiles` on an archive.
    """
    return delay_percentiles(read_archive_flights(spark, archive))


def best_airlines(
    flights: DataFrame, airlines: DataFrame, min_flights: int = 20
) -> DataFrame:
    """Return each route's top two airlines by on-time rate (neither delayed nor cancelled)."""
    group_keys = [*ROUTE_COLUMNS, "airline_iata_code"]
    on_time_count = F.count_if(~F.col("is_delayed") & ~is_flight_cancelled())
    rank_window = Window.partitionBy(*ROUTE_COLUMNS).orderBy(
        F.desc("on_time_rate"), F.desc("flights"), "airline_iata_code"
    )
    ranked = (
        aggregate_flights(
            flights.dropna(subset=group_keys),
            *group_keys,
            on_time_rate=on_time_count / F.count("*"),
        )
        .filter(F.col("flights") >= min_flights)
        .withColumn("place", F.row_number().over(rank_window))
    )

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(column)))

    agg_exprs = {
        "flights": get_value_at_rank(1, "flights"),
        "on_time_rate": get_value_at_rank(1, "on_time_rate"),
        "competitors": F.count("*").cast("int"),
        "runner_up": get_value_at_rank(2, "airline_iata_code"),
        "runner_up_rate": get_value_at_rank(2, "on_time_rate"),
    }
    routes = ranked.groupBy(*ROUTE_COLUMNS).agg(
        get_value_at_rank(1, "airline_iata_code").alias("airline_iata_code"),
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    )
    enriched_routes = join_dimension(
        routes, airlines, "airline_iata_code", airline_name="name"
    )
    return enriched_routes.select(*group_keys, "airline_name", *agg_exprs)


def best_airline_per_route(spark: SparkSession, archive: str) -> DataFrame:
    """Report the airline with the best on-time rate on each route, and the runner-up.

    Runs `best_airlines` on an archive.
    """
    return best_airlines(
        read_archive_flights(spark, archive), read_archive_airlines(spark, archive)
    )
