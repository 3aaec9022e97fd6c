"""Flight legs that form the edges of the network graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.model.flights import DESTINATION, ORIGIN, is_flight_cancelled


def filter_operated_legs(flights: DataFrame) -> DataFrame:
    """Return operated flights between distinct airports, including airports not in dim_airports."""
    return flights.filter(
        (F.col(ORIGIN) != F.col(DESTINATION)) & ~is_flight_cancelled()
    )


def build_flight_edges(flights: DataFrame) -> DataFrame:
    """Return the output of `filter_operated_legs` as edges from ``airport`` to ``next``."""
    return filter_operated_legs(flights).withColumnsRenamed(
        {ORIGIN: "airport", DESTINATION: "next"}
    )


def resolve_start_airport(source: str | None, edges: DataFrame) -> Column:
    """Return ``source``, or else the ``airport`` with most ``flights`` (smallest code on a tie)."""
    if source is None:
        flight_counts = edges.groupBy("airport").agg(F.sum("flights").alias("flights"))
        busiest = flight_counts.orderBy(F.desc("flights"), "airport").first()
        source = busiest.airport if busiest else None
    return F.lit(source).cast("string")
