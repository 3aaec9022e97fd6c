"""Low-cost reports for dashboards and exploration: sketches, heavy hitters and sampling."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.periods import month_start
from tarmac.model.flights import ROUTE_COLUMNS, is_flight_cancelled
from tarmac.model.views import read_archive_flights
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.sampling import stratified_sample
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse
from tarmac.workspace import checkpoint_with_metrics

# A Theta sketch with 2**14 entries is exact up to that cardinality, with about 0.8% error above it.
_SKETCH_BITS = 14


def service_sketch_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the output of `build_service_sketches`."""
    return warehouse.table(
        "service_sketches", "year int, month int, flights long, sketch binary"
    )


def build_service_sketches(flights: DataFrame) -> DataFrame:
    """Build a bounded-size Theta sketch of services (airline, flight number, route) per month."""
    service_keys = ["airline_iata_code", "flight_number", *ROUTE_COLUMNS]
    sketch = F.theta_sketch_agg(F.xxhash64(*service_keys), _SKETCH_BITS)
    return (
        select_without_inlining(flights, "dt", *service_keys)
        .dropna()
        .groupBy(F.year("dt").alias("year"), F.month("dt").alias("month"))
        .agg(F.count("*").alias("flights"), sketch.alias("sketch"))
    )


def distinct_services(sketches: DataFrame) -> DataFrame:
    """Estimate distinct services per month, per year and overall, using only the sketches."""
    level = F.when(F.grouping("month") == 0, "month").when(
        F.grouping("year") == 0, "year"
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS))
    return (
        sketches.rollup("year", "month")
        .agg(
            level.otherwise("total").alias("level"),
            F.sum("flights").alias("flights"),
            estimate.alias("services"),
        )
        .select("level", "year", "month", "flights", "services")
    )


def approx_distinct_services(spark: SparkSession, archive: str) -> DataFrame:
    """Report the approximate number of distinct services per month and year.

    Stores the output of `build_service_sketches` for an archive, then runs `distinct_services`
    on the stored table.
    """
    table = service_sketch_table(Warehouse.scratch(spark))
    table.replace(build_service_sketches(read_archive_flights(spark, archive)))
    return distinct_services(table.read())


def delay_quantiles(
    flights: DataFrame,
    percents: tuple[int, ...] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate departure delay percentiles per airline and month, to within ``rank_error``."""
    group_keys = ["airline_iata_code", "month_start"]
    delays = select_without_inlining(
        flights.filter(~is_flight_cancelled()),
        "airline_iata_code",
        "delay_time",
        month_start=month_start(F.col("dt")),
    ).dropna(subset=["month_start", "delay_time"])
    probabilities = [percent / 100 for percent in percents]
    estimates = F.percentile_approx(
        "delay_time", probabilities, math.ceil(1 / rank_error)
    )
    return delays.groupBy(*group_keys).agg(
        F.count("*").alias("flights"),
        *[
            estimates[index].alias(f"p{percent}")
            for index, percent in enumerate(percents)
        ],
    )


def approx_delay_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Report approximate median and tail delays per airline and month.

    Runs `delay_quantiles` on an archive.
    """
    return delay_quantiles(read_archive_flights(spark, archive))


def heavy_delay_routes(
    flights: DataFrame, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return the routes that each account for at least ``min_share`` of all delayed flights.

    Counts are exact: each task shuffles one partial count per route, which costs no more than a
    sketch would.
    """
    delayed_flights = flights.filter("is_delayed").dropna(subset=ROUTE_COLUMNS)
    route_counts, metrics = checkpoint_with_metrics(
        delayed_flights.groupBy(*ROUTE_COLUMNS).agg(F.count("*").alias("delayed")),
        total=F.sum("delayed"),
    )
    total_delayed = metrics["total"] or 0
    heavy_hitters = route_counts.filter(
        F.col("delayed") >= math.ceil(total_delayed * min_share)
    )
    return heavy_hitters.withColumn("total_delayed", F.lit(total_delayed).cast("long"))


def frequent_delayed_routes(spark: SparkSession, archive: str) -> DataFrame:
    """Report the routes that contribute the most delayed flights.

    Runs `heavy_delay_routes` on an archive.
    """
    return heavy_delay_routes(read_archive_flights(spark, archive))


def flight_sample(flights: DataFrame, one_in: int = 50, seed: int = 0) -> DataFrame:
    """Return a deterministic, weighted stratified sample covering every airline and month."""
    month = month_start(F.col("dt")).alias("month_start")
    population = flights.select(
        "airline_iata_code", month, "pk", *ROUTE_COLUMNS, "delay_time"
    )
    return stratified_sample(
        population, ["airline_iata_code", "month_start"], one_in, seed
    )


def stratified_flight_sample(spark: SparkSession, archive: str) -> DataFrame:
    """Return a deterministic 2% sample of flights, stratified by airline and month.

    Runs `flight_sample` on an archive.
    """
    return flight_sample(read_archive_flights(spark, archive))
