"""Reports on how delays and cancellations affect passenger connections and rebooking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.model.flights import (
    DESTINATION,
    ORIGIN,
    ROUTE_COLUMNS,
    arrival_delay,
    is_flight_cancelled,
    scheduled_arrival,
    scheduled_departure,
)
from tarmac.model.views import read_archive_flights, get_session_for_flights
from tarmac.operators.lookup import Lookup
from tarmac.operators.pair_counts import count_pairs
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.timeline import assign_time_slices

_WAITS_PER_SLICE = 10


def connection_outcomes(
    flights: DataFrame,
    min_layover: int = 45,
    max_layover: int = 180,
    change_minutes: int = 30,
) -> DataFrame:
    """Count scheduled, cancelled and missed connections per airport and airline.

    A connection pairs an arrival with a departure scheduled ``min_layover`` to ``max_layover``
    minutes later that does not return to the inbound origin. It is missed if the actual layover
    is shorter than ``change_minutes``. A hub's connections grow quadratically with its flights,
    so the pairs are counted without being materialized.
    """
    legs = select_without_inlining(
        flights,
        "airline_iata_code",
        *ROUTE_COLUMNS,
        departure=scheduled_departure(),
        arrival=scheduled_arrival(),
        departure_delay=F.zeroifnull("delay_time"),
        arrival_delay=F.zeroifnull(arrival_delay()),
        operated=~is_flight_cancelled(),
    ).dropna()

    def build_event(is_arrival: bool, position: Column, actual_time: Column) -> Column:
        airport, other_airport = (
            (DESTINATION, ORIGIN) if is_arrival else (ORIGIN, DESTINATION)
        )
        return F.struct(
            F.col(airport).alias("airport"),
            F.col(other_airport).alias("kin"),
            F.lit(is_arrival).alias("is_probe"),
            position.alias("position"),
            F.when(F.col("operated"), actual_time).alias("value"),
        )

    arrival = F.col("arrival")
    departure = F.col("departure")
    earliest_boarding_time = arrival + F.col("arrival_delay") + change_minutes
    leg_events = F.array(
        build_event(True, arrival + min_layover, earliest_boarding_time),
        build_event(False, departure, departure + F.col("departure_delay")),
    )
    group_keys = ["airport", "airline_iata_code"]
    events = legs.select("airline_iata_code", F.inline(leg_events))
    scheduled = F.col("pairs")
    operated = F.col("valued_pairs")
    missed = F.col("lower_pairs")
    return count_pairs(events, group_keys, width=max_layover - min_layover + 1).select(
        *group_keys,
        scheduled.alias("connections"),
        (scheduled - operated).alias("cancelled"),
        missed.alias("missed"),
        ((operated - missed) / scheduled).alias("success_rate"),
    )


def connection_reliability(spark: SparkSession, archive: str) -> DataFrame:
    """Report connection reliability per airport and airline.

    Runs `connection_outcomes` on an archive.
    """
    return connection_outcomes(
        read_archive_flights(get_session_for_flights(spark, archive), archive)
    )


def replacement_flights(flights: DataFrame, max_wait: int = 2880) -> DataFrame:
    """Find the next operated flight on each cancelled flight's route within ``max_wait`` minutes.

    The search uses one row per route and scheduled minute, partitioned into time slices of a few
    weeks.
    """
    slot_keys = ["departure", *ROUTE_COLUMNS]
    scheduled_flights = select_without_inlining(
        flights,
        "pk",
        *ROUTE_COLUMNS,
        departure=scheduled_departure(),
        is_cancelled=is_flight_cancelled(),
    ).dropna()
    slots = scheduled_flights.groupBy(*slot_keys).agg(
        F.min(F.when(~F.col("is_cancelled"), F.col("pk"))).alias("operated_pk"),
        F.bool_or("is_cancelled").alias("has_cancellation"),
    )

    # In descending departure order, the next operated flight is the frame's last non-null value.
    later_slots_window = (
        Window.partitionBy(*ROUTE_COLUMNS, "slice")
        .orderBy(F.desc("departure"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    operated_departure = F.when(F.col("operated_pk").isNotNull(), F.col("departure"))
    next_pk = F.last("operated_pk", ignorenulls=True).over(later_slots_window)
    wait_minutes = F.last(operated_departure, ignorenulls=True).over(
        later_slots_window
    ) - F.col("departure")
    replacements = (
        assign_time_slices(
            slots, "departure", max_wait * _WAITS_PER_SLICE, ahead=max_wait
        )
        .withColumns({"next_pk": next_pk, "wait_minutes": wait_minutes.cast("int")})
        .filter(
            F.col("is_home")
            & F.col("has_cancellation")
            & (F.col("wait_minutes") <= max_wait)
        )
        .select(*slot_keys, "next_pk", "wait_minutes")
    )
    cancelled_flights = select_without_inlining(
        flights.filter(is_flight_cancelled()),
        "pk",
        *ROUTE_COLUMNS,
        departure=scheduled_departure(),
    )
    rebooked = Lookup(replacements, slot_keys).join(cancelled_flights.dropna())
    return rebooked.select("pk", *ROUTE_COLUMNS, "next_pk", "wait_minutes")


def rebooking_wait(spark: SparkSession, archive: str) -> DataFrame:
    """Report the wait from each cancelled flight to the next operated flight on its route.

    Runs `replacement_flights` on an archive.
    """
    return replacement_flights(read_archive_flights(spark, archive))
