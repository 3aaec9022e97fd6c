"""Path searches on the flight network: fewest legs, highest reliability and earliest arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clock import minutes_to_timestamp_ntz
from tarmac.model.flights import (
    DESTINATION,
    ORIGIN,
    arrival_delay,
    scheduled_arrival,
    scheduled_departure,
)
from tarmac.model.views import read_archive_flights
from tarmac.network.legs import build_flight_edges, resolve_start_airport
from tarmac.operators.lookup import Lookup
from tarmac.operators.paths import propagate_min_labels
from tarmac.operators.projection import select_without_inlining


def leg_counts(flights: DataFrame) -> DataFrame:
    """Return the minimum number of ``legs`` and the ``first_stop`` for each reachable airport pair.

    Ties between equally short paths are broken by the smallest first stop code.
    """
    routes = Lookup(
        build_flight_edges(flights).select("airport", "next").distinct(), ["airport"]
    )
    columns = [ORIGIN, "airport", "legs", "first_stop"]

    def extend_paths(frontier: DataFrame) -> DataFrame:
        candidates = frontier.filter(F.col("next") != F.col(ORIGIN))
        return candidates.select(ORIGIN, "next", F.col("legs") + 1, "first_stop").toDF(
            *columns
        )

    direct_paths = routes.table.select("airport", "next", F.lit(1), "next").toDF(
        *columns
    )
    paths = propagate_min_labels(
        direct_paths, [ORIGIN, "airport"], ["legs", "first_stop"], routes, extend_paths
    )
    return paths.withColumnRenamed("airport", DESTINATION)


def fewest_legs(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the minimum number of flights between each pair of airports.

    Runs `leg_counts` on an archive.
    """
    return leg_counts(read_archive_flights(spark, archive))


def reliable_paths(
    flights: DataFrame, source: str | None = None, late_minutes: int = 15
) -> DataFrame:
    """Find the path from ``source`` to each airport that is most likely to have no late arrivals.

    The source defaults to the busiest airport. A route's on-time probability uses Laplace
    smoothing, ``(on_time + 1) / (flights + 2)``, so a small sample cannot give a probability of 1.
    Follow ``previous_airport`` backwards to reconstruct the full path.
    """
    on_time_count = F.count_if(arrival_delay() < late_minutes)
    routes = Lookup(
        build_flight_edges(flights)
        .groupBy("airport", "next")
        .agg(
            F.count("*").alias("flights"),
            ((on_time_count + 1) / (F.count("*") + 2)).alias("chance"),
        ),
        ["airport"],
    )
    start_airport = resolve_start_airport(source, routes.table)

    def extend_paths(frontier: DataFrame) -> DataFrame:
        # The search minimizes labels, so reliability is negated in order to maximize it.
        return frontier.filter(F.col("next") != start_airport).select(
            F.col("next").alias("airport"),
            (F.col("negated") * F.col("chance")).alias("negated"),
            F.col("airport").alias("previous_airport"),
        )

    start_routes = routes.table.filter(F.col("airport") == start_airport)
    direct_paths = extend_paths(start_routes.withColumn("negated", F.lit(-1.0)))
    return propagate_min_labels(
        direct_paths, ["airport"], ["negated"], routes, extend_paths
    ).select(
        "airport",
        start_airport.alias("source"),
        F.abs("negated").alias("reliability"),
        "previous_airport",
    )


def most_reliable_paths(spark: SparkSession, archive: str) -> DataFrame:
    """Find the paths with the highest probability that every leg is on time.

    Runs `reliable_paths` from an archive's busiest airport.
    """
    return reliable_paths(read_archive_flights(spark, archive))


def first_arrivals(
    flights: DataFrame, source: str | None = None, min_layover: int = 45
) -> DataFrame:
    """Return the earliest scheduled arrival from ``source`` at every other airport, per day.

    The source defaults to the busiest airport. All days are searched together, and each iteration
    adds one flight to the paths improved by the previous one. There is at most one path per day
    and airport, so the join moves the paths rather than shuffling the timetable.
    """
    time_columns = {"departure": scheduled_departure(), "arrival": scheduled_arrival()}
    timetable = Lookup(
        select_without_inlining(
            build_flight_edges(flights), "dt", "airport", "next", **time_columns
        )
        .dropna()
        .groupBy("dt", "airport", "next", "departure")
        .agg(F.min("arrival").alias("arrival"), F.count("*").alias("flights")),
        ["dt", "airport"],
    )
    start_airport = resolve_start_airport(source, timetable.table)

    def aggregate_arrivals(legs: DataFrame, is_connection: bool) -> DataFrame:
        return (
            legs.filter(F.col("next") != start_airport)
            .groupBy("dt", F.col("next").alias("airport"))
            .agg(
                F.min("arrival").alias("reached"), F.lit(is_connection).alias("changed")
            )
        )

    def extend_paths(frontier: DataFrame) -> DataFrame:
        meets_min_layover = F.col("departure") >= F.col("reached") + min_layover
        return aggregate_arrivals(
            frontier.filter(meets_min_layover), is_connection=True
        )

    direct_paths = aggregate_arrivals(
        timetable.table.filter(F.col("airport") == start_airport), is_connection=False
    )
    return propagate_min_labels(
        direct_paths, ["dt", "airport"], ["reached", "changed"], timetable, extend_paths
    ).select(
        "dt",
        "airport",
        start_airport.alias("source"),
        minutes_to_timestamp_ntz(F.col("reached")).alias("earliest_arrival"),
        (~F.col("changed")).alias("nonstop"),
    )


def earliest_arrivals(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the earliest arrival at each airport on each day.

    Runs `first_arrivals` from an archive's busiest airport.
    """
    return first_arrivals(read_archive_flights(spark, archive))
