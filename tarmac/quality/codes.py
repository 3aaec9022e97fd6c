"""Data quality reports on the codes that join flights to the airline and airport dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.geo import distance_km
from tarmac.functions.labels import is_valid_code
from tarmac.functions.parsing import blank_to_null
from tarmac.model.airlines import JUNK_AIRLINE_CODES
from tarmac.model.airports import JUNK_AIRPORT_CODES, get_airport_coordinates
from tarmac.model.flights import DESTINATION, ORIGIN, ROUTE_COLUMNS
from tarmac.model.views import (
    read_archive_airlines,
    read_archive_airports,
    read_archive_flights,
)
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.ranking import cumulative_histogram, median
from tarmac.operators.star import join_dimension
from tarmac.sources.archive import read_raw


def unlisted_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the codes in ``flights``, including null, with no dimension match, per ``role``."""
    roles = {
        "airline_iata_code": "airline",
        "origin_airport": "origin",
        "destination_airport": "destination",
    }
    code_usage = (
        flights.withColumnsRenamed(roles)
        .unpivot("dt", list(roles.values()), "role", "code")
        .groupBy("role", "code")
        .agg(
            F.count("*").alias("flights"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )

    def explode_roles(dimension: DataFrame, *role_names: str) -> DataFrame:
        role = F.explode(F.lit(list(role_names)))
        return dimension.select(role.alias("role"), F.col("iata_code").alias("code"))

    dimension_codes = explode_roles(airlines, "airline").union(
        explode_roles(airports, "origin", "destination")
    )
    return code_usage.join(dimension_codes, ["role", "code"], "left_anti")


def orphan_codes(spark: SparkSession, archive: str) -> DataFrame:
    """Report codes that flights reference but that are missing from the dimensions.

    Runs `unlisted_codes` on an archive.
    """
    flights = read_archive_flights(spark, archive)
    return unlisted_codes(
        flights,
        read_archive_airlines(spark, archive),
        read_archive_airports(spark, archive),
    )


def dropped_dimension_rows(
    listed: DataFrame, register: DataFrame, flights: DataFrame
) -> DataFrame:
    """Count the raw airline (``listed``) and airport (``register``) rows that the dimensions drop.

    Returns one row per ``dimension`` and ``code``, with the ``reason`` and the number of
    ``flights`` of that airline or from that airport, to show where the choice of row matters.
    """

    def count_dropped_rows(
        source: DataFrame, dimension: str, key: Column, junk_codes: Sequence[str]
    ) -> DataFrame:
        code = F.col("code")
        is_valid = is_valid_code(code, junk_codes)
        reason = F.when(is_valid, "shared_code").when(code.isNull(), "no_code")
        return (
            source.select(key.alias("code"))
            .groupBy(code)
            .agg((F.count("*") - is_valid.cast("int")).alias("dropped_rows"))
            .filter(F.col("dropped_rows") > 0)
            .withColumns(
                {"dimension": F.lit(dimension), "reason": reason.otherwise("junk_code")}
            )
        )

    dropped = count_dropped_rows(
        listed, "airlines", blank_to_null(F.col("iata")), JUNK_AIRLINE_CODES
    ).union(
        count_dropped_rows(register, "airports", F.col("iata_code"), JUNK_AIRPORT_CODES)
    )
    code_usage = (
        flights.withColumnsRenamed(
            {"airline_iata_code": "airlines", "origin_airport": "airports"}
        )
        .unpivot([], ["airlines", "airports"], "dimension", "code")
        .groupBy("dimension", "code")
        .count()
    )
    return dropped.join(code_usage, ["dimension", "code"], "left").select(
        "dimension",
        "code",
        "reason",
        "dropped_rows",
        F.zeroifnull("count").alias("flights"),
    )


def dimension_drop_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report the airline and airport rows dropped from the dimensions, and the flights affected.

    Runs `dropped_dimension_rows` on an archive.
    """
    raw_airlines = read_raw(spark, archive, "raw_airlines")
    raw_airports = read_raw(spark, archive, "raw_airports")
    return dropped_dimension_rows(
        raw_airlines, raw_airports, read_archive_flights(spark, archive)
    )


def location_checks(
    flights: DataFrame, airports: DataFrame, min_kmh: float = 100, max_kmh: float = 1200
) -> DataFrame:
    """Check each airport's coordinates against the air time of its inbound and outbound flights.

    A route is implausible if its distance and median air time imply a speed outside the limits. An
    airport is flagged ``is_suspect`` if most of its routes are implausible, typically because
    deduplication kept the wrong row for its code. Airports without valid coordinates are excluded.
    """
    air_times = select_without_inlining(flights, *ROUTE_COLUMNS, "air_time").filter(
        (F.col(ORIGIN) != F.col(DESTINATION)) & (F.col("air_time") > 0)
    )
    routes = cumulative_histogram(air_times, ROUTE_COLUMNS, "air_time").groupBy(
        *ROUTE_COLUMNS
    )
    routes = routes.agg(median("air_time").alias("minutes"))
    coordinates = get_airport_coordinates(airports)
    routes = join_dimension(
        join_dimension(routes, coordinates, ORIGIN, start="place"),
        coordinates,
        DESTINATION,
        end="place",
    )
    speed_kmh = 60 * distance_km(F.col("start"), F.col("end")) / F.col("minutes")
    return (
        routes.dropna(subset=["start", "end"])
        .select(
            F.explode(F.array(*ROUTE_COLUMNS)).alias("airport"), speed_kmh.alias("kmh")
        )
        .groupBy("airport")
        .agg(
            F.count("*").alias("routes"),
            F.count_if(~F.col("kmh").between(min_kmh, max_kmh)).alias(
                "implausible_routes"
            ),
        )
        .withColumn("is_suspect", 2 * F.col("implausible_routes") > F.col("routes"))
    )


def airport_location_check(spark: SparkSession, archive: str) -> DataFrame:
    """Flag airports whose coordinates are inconsistent with flight air times.

    Runs `location_checks` on an archive.
    """
    return location_checks(
        read_archive_flights(spark, archive), read_archive_airports(spark, archive)
    )
