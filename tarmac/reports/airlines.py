"""Airline performance comparisons and trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import safe_divide, zero_if_negligible
from tarmac.functions.periods import month_index, month_start
from tarmac.model.editions import build_scd2_history
from tarmac.model.flights import ROUTE_COLUMNS, is_flight_cancelled
from tarmac.model.views import read_archive_airlines, read_archive_flights
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.star import join_dimension
from tarmac.operators.tallies import (
    COUNT_COLUMNS,
    sum_metrics,
    compute_rates,
    aggregate_flights,
)
from tarmac.sources.archive import read_raw

AIRLINE = "airline_iata_code"


def airline_rates(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute delay rate, cancellation rate and mean delay for each airline code in ``flights``."""
    totals = aggregate_flights(flights, AIRLINE)
    enriched = join_dimension(
        totals, airlines, AIRLINE, name="name", country="country", active="active"
    )
    return compute_rates(enriched, AIRLINE, "name", "country", "active")


def rates_by_airline(spark: SparkSession, archive: str) -> DataFrame:
    """Report delay and cancellation metrics by airline.

    Runs `airline_rates` on an archive.
    """
    return airline_rates(
        read_archive_flights(spark, archive), read_archive_airlines(spark, archive)
    )


def code_holder_counts(flights: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate flight counts by the airline that held the code on the flight date.

    Uses a point-in-time join to the SCD Type 2 history in ``periods``. ``listed`` is false for
    flights whose code was unassigned on that date.
    """
    join_condition = (
        (F.col(AIRLINE) == F.col("iata_code"))
        & (F.col("dt") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("dt") < F.col("valid_to")))
    )
    daily_totals = aggregate_flights(flights, AIRLINE, "dt").join(
        periods, join_condition, "left"
    )
    is_listed = F.col("iata_code").isNotNull().alias("listed")
    return sum_metrics(
        daily_totals.groupBy(AIRLINE, is_listed, "name", "active"), *COUNT_COLUMNS
    )


def rates_by_airline_as_of(spark: SparkSession, archive: str) -> DataFrame:
    """Report each airline's performance for the period in which it held its code.

    Runs `code_holder_counts` on an archive's flights and airline list snapshots.
    """
    airline_history = build_scd2_history(read_raw(spark, archive, "airline_editions"))
    return code_holder_counts(read_archive_flights(spark, archive), airline_history)


def monthly_ranking(flights: DataFrame, min_flights: int = 10) -> DataFrame:
    """Rank airlines by monthly delay rate, adding the prior month's rank and prior year's rate."""
    projected = select_without_inlining(
        flights, AIRLINE, "is_delayed", month_start=month_start(F.col("dt"))
    )
    ranked = (
        projected.dropna()
        .groupBy("month_start", AIRLINE)
        .agg(
            F.count("*").alias("flights"),
            (F.count_if("is_delayed") / F.count("*")).alias("delay_rate"),
        )
        .filter(F.col("flights") >= min_flights)
        .withColumn(
            "position",
            F.rank().over(Window.partitionBy("month_start").orderBy("delay_rate")),
        )
    )
    month_window = Window.partitionBy(AIRLINE).orderBy(
        month_index(F.col("month_start"))
    )

    def lag_by_months(column: str, months: int) -> Column:
        return F.first(column).over(month_window.rangeBetween(-months, -months))

    return ranked.withColumns(
        {
            "previous_position": lag_by_months("position", 1),
            "year_ago_rate": lag_by_months("delay_rate", 12),
        }
    )


def airline_monthly_ranking(spark: SparkSession, archive: str) -> DataFrame:
    """Report airline punctuality rankings with month-over-month and year-over-year comparisons.

    Runs `monthly_ranking` on an archive.
    """
    return monthly_ranking(read_archive_flights(spark, archive))


def route_adjusted_delay(flights: DataFrame) -> DataFrame:
    """Compare each airline's delayed flights with the number expected for its routes and months.

    A ``delay_index`` below 1 means the airline outperforms the average on the same routes.
    """
    projected = select_without_inlining(
        flights, AIRLINE, *ROUTE_COLUMNS, "is_delayed", month=month_start(F.col("dt"))
    )
    route_month_counts = (
        projected.dropna()
        .groupBy(AIRLINE, *ROUTE_COLUMNS, "month")
        .agg(F.count("*").alias("flights"), F.count_if("is_delayed").alias("delayed"))
    )
    route_month_window = Window.partitionBy(*ROUTE_COLUMNS, "month")
    baseline_rate = F.sum("delayed").over(route_month_window) / F.sum("flights").over(
        route_month_window
    )
    with_expected = route_month_counts.withColumn(
        "expected_delayed", F.col("flights") * baseline_rate
    )
    totals = sum_metrics(
        with_expected.groupBy(AIRLINE), "flights", "delayed", "expected_delayed"
    )
    return totals.withColumn("delay_index", safe_divide("delayed", "expected_delayed"))


def route_adjusted_airline_delay(spark: SparkSession, archive: str) -> DataFrame:
    """Report each airline's delays relative to the average for the same routes and months.

    Runs `route_adjusted_delay` on an archive.
    """
    return route_adjusted_delay(read_archive_flights(spark, archive))


def padding(flights: DataFrame) -> DataFrame:
    """Compute each airline's schedule padding and how often it absorbs a departure delay."""
    scheduled_duration = F.col("crs_elapsed_time")
    actual_duration = F.col("actual_elapsed_time")
    delay = F.col("delay_time")
    padding_minutes = scheduled_duration - actual_duration
    columns = ("delay_time", "crs_elapsed_time", "actual_elapsed_time", "is_cancelled")
    return (
        select_without_inlining(flights, AIRLINE, *columns)
        .filter(
            ~is_flight_cancelled()
            & delay.isNotNull()
            & (scheduled_duration > 0)
            & (actual_duration > 0)
        )
        .groupBy(AIRLINE)
        .agg(
            F.count("*").alias("flights"),
            F.avg(padding_minutes).alias("mean_padding"),
            (F.sum(padding_minutes) / F.sum(scheduled_duration)).alias("padding_share"),
            F.count_if(delay > 0).alias("delayed"),
            F.count_if((delay > 0) & (padding_minutes >= delay)).alias("recovered"),
        )
        .withColumn("recovery_rate", safe_divide("recovered", "delayed"))
    )


def schedule_padding(spark: SparkSession, archive: str) -> DataFrame:
    """Report schedule padding and delay recovery rate by airline.

    Runs `padding` on an archive.
    """
    return padding(read_archive_flights(spark, archive))


def delay_trend(flights: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute the least-squares slope of departure delay over time for each airline.

    The regression is fitted from daily aggregates. Both variables are mean-centred first, which
    keeps it numerically stable for any number of flights.
    """
    daily_totals = (
        select_without_inlining(
            flights.filter(~is_flight_cancelled()),
            AIRLINE,
            "delay_time",
            day=F.unix_date("dt"),
        )
        .dropna()
        .groupBy(AIRLINE, "day")
        .agg(F.count("*").alias("flights"), F.sum("delay_time").alias("delay_sum"))
    )
    airline_window = Window.partitionBy(AIRLINE)
    weight = F.col("flights")

    def centre_daily_mean(daily_sum: Column) -> Column:
        return daily_sum / weight - F.sum(daily_sum).over(airline_window) / F.sum(
            weight
        ).over(airline_window)

    x, y = F.col("x"), F.col("y")
    slope = F.try_divide(F.sum(weight * x * y), F.sum(weight * x * x))
    return (
        daily_totals.withColumns(
            {
                "x": centre_daily_mean(F.col("day") * weight),
                "y": centre_daily_mean(F.col("delay_sum")),
            }
        )
        .groupBy(AIRLINE)
        .agg(
            F.sum(weight).alias("flights"),
            F.count("*").alias("days"),
            (F.sum("delay_sum") / F.sum(weight)).alias("mean_delay"),
            zero_if_negligible(365 * slope).alias("minutes_per_year"),
        )
        .filter(F.col("days") >= min_days)
    )


def airline_delay_trend(spark: SparkSession, archive: str) -> DataFrame:
    """Report the trend in each airline's departure delays.

    Runs `delay_trend` on an archive.
    """
    return delay_trend(read_archive_flights(spark, archive))
