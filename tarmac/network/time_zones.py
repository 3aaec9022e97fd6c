"""Airport time zone offsets, inferred from the schedule because no data source provides them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clock import parse_minute_of_day, signed_minute_diff
from tarmac.model.views import read_archive_flights
from tarmac.network.legs import build_flight_edges, resolve_start_airport
from tarmac.operators.dedup import keep_last
from tarmac.operators.lookup import Lookup
from tarmac.operators.paths import propagate_min_labels
from tarmac.operators.projection import select_without_inlining


def clock_offsets(flights: DataFrame, source: str | None = None) -> DataFrame:
    """Return each airport's time zone offset in minutes ahead of ``source``, from -720 to 719.

    A flight's scheduled local times differ by its scheduled duration plus the time zone offset.
    The most frequent offset of each route is summed from the source (by default the busiest
    airport) along the routes supported by the most flights. To account for daylight saving time,
    pass flights from a single season.
    """
    arrival_in_origin_tz = parse_minute_of_day(F.col("crs_departure_time")).cast(
        "long"
    ) + F.col("crs_elapsed_time")
    leg_offset = signed_minute_diff(
        arrival_in_origin_tz, parse_minute_of_day(F.col("crs_arrival_time"))
    )
    offset_counts = (
        select_without_inlining(
            build_flight_edges(flights), "airport", "next", shift=leg_offset
        )
        .dropna()
        .groupBy("airport", "next", "shift")
        .agg(F.count("*").alias("flights"))
    )
    forward_edge = F.struct("airport", "next", "shift")
    reverse_edge = F.struct(
        F.col("next").alias("airport"),
        F.col("airport").alias("next"),
        F.negate("shift").alias("shift"),
    )
    most_common_offsets = keep_last(offset_counts, ["airport", "next"], ["flights"])
    routes = Lookup(
        most_common_offsets.select(
            F.inline(F.array(forward_edge, reverse_edge)), "flights"
        ),
        ["airport"],
    )
    start_airport = resolve_start_airport(source, routes.table)

    def extend_paths(frontier: DataFrame) -> DataFrame:
        return frontier.select(
            F.col("next").alias("airport"),
            (F.col("doubt") + 1 / F.col("flights")).alias("doubt"),
            (F.col("offset") + F.col("shift")).alias("offset"),
        )

    seeds = routes.table.filter(F.col("airport") == start_airport).select(
        "airport", F.lit(0.0).alias("doubt"), F.lit(0).cast("long").alias("offset")
    )
    offset = signed_minute_diff(F.lit(0), F.col("offset")).cast("int")
    return propagate_min_labels(
        seeds, ["airport"], ["doubt"], routes, extend_paths
    ).select("airport", start_airport.alias("source"), offset.alias("offset_minutes"))


def airport_clock_offsets(spark: SparkSession, archive: str) -> DataFrame:
    """Infer the time zone offset of each airport.

    Runs `clock_offsets` from an archive's busiest airport.
    """
    return clock_offsets(read_archive_flights(spark, archive))
