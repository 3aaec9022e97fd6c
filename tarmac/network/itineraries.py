"""Itinerary recommendations that trade off travel time, connections and disruption risk.

All costs are in minutes. A leg costs its scheduled duration plus the traveller's late arrival and
cancellation penalties, weighted by their probabilities. A connection costs its layover plus a fixed
penalty. The search uses the schedule for the travel date, so every itinerary is feasible.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import minutes_to_timestamp_ntz
from tarmac.functions.periods import is_in_dates
from tarmac.model.flights import (
    DESTINATION,
    ORIGIN,
    ROUTE_COLUMNS,
    arrival_delay,
    is_flight_cancelled,
    scheduled_arrival,
    scheduled_departure,
)
from tarmac.model.views import (
    read_archive_airlines,
    read_archive_airports,
    read_archive_flights,
)
from tarmac.operators.dedup import keep_first, keep_last
from tarmac.operators.lookup import Lookup
from tarmac.operators.paths import propagate_min_labels
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.star import join_dimension, filter_by_dimension
from tarmac.workspace import checkpoint, checkpoint_with_metrics, create_local_df


class TravellerProfile(NamedTuple):
    """A traveller's penalties, in minutes, for a connection, a late arrival and a cancellation."""

    name: str
    change: float
    late_arrival: float
    cancellation: float


class TripRequest(NamedTuple):
    """The origin airport and departure date of a trip."""

    origin: str
    travel_date: date


TRAVELLER_PROFILES = (
    TravellerProfile("hurried", change=0, late_arrival=45, cancellation=300),
    TravellerProfile("balanced", change=60, late_arrival=180, cancellation=900),
    TravellerProfile("cautious", change=120, late_arrival=900, cancellation=4500),
)

LATE_MINUTES = 15
MIN_LAYOVER = 45
_PRIOR_FLIGHTS = 20
_AIRLINE_ROUTE_KEY = ["airline_iata_code", *ROUTE_COLUMNS]


def get_bookable_legs(flights: DataFrame, days: set[date]) -> DataFrame:
    """Return the flights scheduled on ``days``, with probabilities ``p_late`` and ``p_cancelled``.

    Probabilities are estimated per airline and route over all ``flights``. Small samples are
    smoothed towards the global rates, so a route with a single flight can still be recommended.
    """
    disruption_flags = {
        "late": ~is_flight_cancelled() & (arrival_delay() >= LATE_MINUTES),
        "cancelled": is_flight_cancelled(),
    }
    route_stats, global_rates = checkpoint_with_metrics(
        select_without_inlining(flights, *_AIRLINE_ROUTE_KEY, **disruption_flags)
        .groupBy(*_AIRLINE_ROUTE_KEY)
        .agg(
            F.count("*").alias("flights"),
            *(F.count_if(name).alias(name) for name in disruption_flags),
        ),
        **{
            name: F.zeroifnull(F.sum(name) / F.sum("flights"))
            for name in disruption_flags
        },
    )
    probabilities = {
        f"p_{name}": (F.col(name) + _PRIOR_FLIGHTS * prior_rate)
        / (F.col("flights") + _PRIOR_FLIGHTS)
        for name, prior_rate in global_rates.items()
    }
    time_columns = {"departure": scheduled_departure(), "arrival": scheduled_arrival()}
    leg_columns = ("dt", *_AIRLINE_ROUTE_KEY, "flight_number", "crs_elapsed_time")
    legs = (
        select_without_inlining(
            flights.filter(is_in_dates("dt", days)), *leg_columns, **time_columns
        )
        .dropna()
        .distinct()
    )
    legs = legs.filter(
        (F.col(ORIGIN) != F.col(DESTINATION)) & (F.col("crs_elapsed_time") > 0)
    )
    return legs.join(
        route_stats.withColumns(probabilities).select(
            *_AIRLINE_ROUTE_KEY, *probabilities
        ),
        _AIRLINE_ROUTE_KEY,
    )


def find_cheapest_itineraries(
    legs: DataFrame,
    requests: Sequence[TripRequest],
    travellers: Sequence[TravellerProfile],
    days: int,
) -> DataFrame:
    """Return the itinerary with the lowest ``cost`` per traveller, request and destination.

    ``legs`` comes from `get_bookable_legs`. The first leg departs on ``travel_date``, and all legs
    depart within a window of ``days`` days starting on that date. Each connection departs at least
    `MIN_LAYOVER` minutes after the previous leg's scheduled arrival.
    """
    leg, penalties = F.col("leg"), F.col("prices")

    def append_leg(ways: DataFrame, layover: Column, changes: int) -> DataFrame:
        added_minutes = layover + leg["crs_elapsed_time"]
        risk_cost = (
            leg["p_late"] * penalties["late_arrival"]
            + leg["p_cancelled"] * penalties["cancellation"]
        )
        flight_code = F.concat_ws(" ", leg["airline_iata_code"], leg["flight_number"])
        updated_columns = {
            DESTINATION: leg[DESTINATION],
            "departure": F.coalesce("departure", leg["departure"]),
            "arrival": leg["arrival"],
            "path": F.concat_ws(">", "path", leg[DESTINATION]),
            "flights": F.concat_ws(">", "flights", flight_code),
            "changes": F.col("changes") + changes,
            "travel_minutes": F.col("travel_minutes") + added_minutes,
            "smooth_chance": F.col("smooth_chance")
            * (1 - leg["p_late"] - leg["p_cancelled"]),
            "cost": F.col("cost")
            + added_minutes
            + changes * penalties["change"]
            + risk_cost,
        }
        return (
            ways.filter(leg[DESTINATION] != F.col(ORIGIN))
            .withColumns(updated_columns)
            .drop("leg")
        )

    def append_connection(ways: DataFrame) -> DataFrame:
        layover = leg["departure"] - F.col("arrival")
        return append_leg(ways.filter(layover >= MIN_LAYOVER), layover, changes=1)

    travel_dates = F.array(*(F.date_sub("dt", offset) for offset in range(days)))
    onward = legs.select(
        F.col(ORIGIN).alias(DESTINATION), F.struct("*").alias("leg"), "dt"
    )
    onward = onward.withColumn("travel_date", F.explode(travel_dates)).drop("dt")
    onward = Lookup(onward, [DESTINATION, "travel_date"])

    requests_df = create_local_df(
        legs.sparkSession, requests, f"{DESTINATION} string, travel_date date"
    )
    profile_structs = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in traveller._asdict().items())
        )
        for traveller in travellers
    ]
    initial_columns = {
        "prices": F.explode(F.array(*profile_structs)),
        ORIGIN: F.col(DESTINATION),
        "departure": F.lit(None).cast("long"),
        "path": F.col(DESTINATION),
        "flights": F.lit(None).cast("string"),
        "changes": F.lit(0),
        "travel_minutes": F.lit(0).cast("long"),
        "smooth_chance": F.lit(1.0),
        "cost": F.lit(0.0),
    }
    first_legs = onward.table.filter(leg["dt"] == F.col("travel_date")).join(
        requests_df, onward.on, "semi"
    )
    seeds = append_leg(first_legs.withColumns(initial_columns), F.lit(0), changes=0)
    trip_key = ["prices", "travel_date", *ROUTE_COLUMNS]
    order_by = ["cost", "changes"]
    departures = checkpoint(
        onward.table.select(*onward.on, leg["departure"].alias("minute")).distinct()
    )
    join_connections = partial(
        _find_best_connections, onward=onward, departures=departures
    )
    itineraries = propagate_min_labels(
        seeds,
        [*trip_key, "arrival"],
        order_by,
        onward,
        append_connection,
        join_connections,
    )
    return keep_first(itineraries, trip_key, [*order_by, "arrival"]).select(
        *ROUTE_COLUMNS,
        "travel_date",
        penalties["name"].alias("traveller"),
        *(
            minutes_to_timestamp_ntz(F.col(name)).alias(name)
            for name in ("departure", "arrival")
        ),
        *("path", "flights", "changes", "travel_minutes", "smooth_chance", "cost"),
    )


def _find_best_connections(
    ways: DataFrame, onward: Lookup, departures: DataFrame
) -> DataFrame:
    """Join each ``onward`` leg to each trip's cheapest connecting itinerary, if it is ``_fresh``.

    Waiting costs the same per minute for all itineraries, so the best one that arrives in time
    minimizes cost minus arrival time. A running minimum over time at each airport finds it without
    joining every itinerary to every leg.
    """
    trip_key = ["prices", "travel_date", *ROUTE_COLUMNS]
    detail_columns = [name for name in ways.columns if name not in trip_key]
    tiebreakers = [
        "changes",
        "departure",
        *(F.concat(name, F.lit(">")) for name in ("path", "flights")),
    ]
    sort_key = F.struct(F.col("cost") - F.col("arrival"), *tiebreakers)
    arrival_events = ways.select(
        *trip_key,
        (F.col("arrival") + MIN_LAYOVER).alias("minute"),
        F.struct(sort_key.alias("rank"), F.struct(*detail_columns).alias("way")).alias(
            "landed"
        ),
    )
    departure_events = (
        ways.filter("_fresh").select(*trip_key).distinct().join(departures, onward.on)
    )
    best_arrival = F.min("landed").over(Window.partitionBy(*trip_key).orderBy("minute"))
    connections = (
        arrival_events.unionByName(departure_events, allowMissingColumns=True)
        .withColumn("best", best_arrival)
        .filter(F.col("landed").isNull() & F.col("best.way._fresh"))
        .select(*trip_key, "minute", "best.way.*")
    )
    legs = onward.table.withColumn("minute", F.col("leg.departure"))
    legs = F.broadcast(legs) if onward.is_small else legs
    return connections.join(legs, [*onward.on, "minute"]).drop("minute", "_fresh")


def recommend_itineraries(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    travellers: Sequence[TravellerProfile] = TRAVELLER_PROFILES,
    origin: str | None = None,
    travel_date: date | None = None,
    origins: int = 3,
    days: int = 2,
) -> DataFrame:
    """Run `find_cheapest_itineraries` for listed airports and active airlines; add airport names.

    If ``origin`` is omitted, trips start from the top ``origins`` airports by traffic. If
    ``travel_date`` is omitted, each origin's busiest day is used. ``departure`` and ``arrival`` are
    local times, and ``smooth_chance`` is the probability that no leg is cancelled or arrives late.
    """
    airports = checkpoint(airports.select("iata_code", "name"))
    daily_counts = (
        select_without_inlining(flights, ORIGIN, "dt")
        .dropna()
        .groupBy(ORIGIN, "dt")
        .count()
    )
    for column, filter_value in ((ORIGIN, origin), ("dt", travel_date)):
        daily_counts = (
            daily_counts
            if filter_value is None
            else daily_counts.filter(F.col(column) == filter_value)
        )
    busiest = filter_by_dimension(
        keep_last(daily_counts, [ORIGIN], ["count", "dt"]), airports, ORIGIN
    )
    busiest = busiest.orderBy(F.desc("count"), ORIGIN).select(ORIGIN, "dt")
    requests = [TripRequest(*row) for row in busiest.take(origins)]

    search_dates = {
        request.travel_date + timedelta(offset)
        for request in requests
        for offset in range(days)
    }
    legs = filter_by_dimension(
        get_bookable_legs(flights, search_dates),
        airlines.filter("active"),
        "airline_iata_code",
    )
    legs = filter_by_dimension(
        filter_by_dimension(legs, airports, ORIGIN), airports, DESTINATION
    )
    itineraries = find_cheapest_itineraries(legs, requests, travellers, days)
    enriched = join_dimension(itineraries, airports, ORIGIN, origin_name="name")
    enriched = join_dimension(enriched, airports, DESTINATION, destination_name="name")
    detail_columns = [name for name in itineraries.columns if name not in ROUTE_COLUMNS]
    return enriched.select(
        *ROUTE_COLUMNS, "origin_name", "destination_name", *detail_columns
    )


def itinerary_recommendations(spark: SparkSession, archive: str) -> DataFrame:
    """Recommend itineraries from the three busiest airports for each default traveller profile.

    Runs `recommend_itineraries` on an archive.
    """
    flights = read_archive_flights(spark, archive)
    return recommend_itineraries(
        flights,
        read_archive_airlines(spark, archive),
        read_archive_airports(spark, archive),
    )
