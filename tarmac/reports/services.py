"""Reports on scheduled services, tracking each flight number across legs and days.

Flights are first reduced to one row per month, day or scheduled minute, so window partition size
is bounded by the time range, regardless of how many records a flight has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import parse_minute_of_day, signed_minute_diff
from tarmac.functions.periods import month_index, month_start
from tarmac.model.flights import (
    ROUTE_COLUMNS,
    arrival_delay,
    is_flight_cancelled,
    scheduled_departure,
)
from tarmac.model.views import read_archive_flights
from tarmac.operators.dedup import keep_first
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.timeline import assign_run_ids

FLIGHT_NUMBER = ("airline_iata_code", "flight_number")


def chronic_delays(
    flights: DataFrame, min_flights: int = 10, late_minutes: int = 30
) -> DataFrame:
    """Find services with most flights late or cancelled in a month, counting consecutive months."""
    service_keys = [*FLIGHT_NUMBER, *ROUTE_COLUMNS]
    is_disrupted = is_flight_cancelled() | (arrival_delay() > late_minutes)
    disrupted_months = (
        select_without_inlining(
            flights,
            *service_keys,
            month_start=month_start(F.col("dt")),
            is_bad=is_disrupted,
        )
        .dropna(subset=[*service_keys, "month_start"])
        .groupBy(*service_keys, "month_start")
        .agg(F.count("*").alias("flights"), F.count_if("is_bad").alias("bad_flights"))
        .filter(
            (F.col("flights") >= min_flights)
            & (2 * F.col("bad_flights") > F.col("flights"))
        )
    )
    month = month_index(F.col("month_start"))
    service_window = Window.partitionBy(*service_keys).orderBy("month_start")
    run_window = Window.partitionBy(*service_keys, "run").orderBy("month_start")
    return (
        assign_run_ids(
            disrupted_months,
            service_window,
            F.lag(month).over(service_window) == month - 1,
        )
        .withColumn("months_running", F.row_number().over(run_window))
        .drop("run")
    )


def chronically_late_flights(spark: SparkSession, archive: str) -> DataFrame:
    """Report chronically delayed flight numbers and the number of consecutive months affected.

    Runs `chronic_delays` on an archive.
    """
    return chronic_delays(read_archive_flights(spark, archive))


def bad_streaks(flights: DataFrame, min_days: int = 5) -> DataFrame:
    """Find streaks of consecutive operating days on which a departure was delayed or cancelled.

    Days on which the departure was not scheduled neither extend nor break a streak.
    """
    departure_keys = [*FLIGHT_NUMBER, "origin_airport"]
    is_disrupted = F.col("is_delayed") | is_flight_cancelled()
    daily_status = (
        select_without_inlining(
            flights, *departure_keys, "dt", "delay_time", is_bad=is_disrupted
        )
        .dropna(subset=[*departure_keys, "dt"])
        .groupBy(*departure_keys, "dt")
        .agg(
            F.bool_or("is_bad").alias("is_bad"), F.max("delay_time").alias("max_delay")
        )
    )
    departure_window = Window.partitionBy(*departure_keys).orderBy("dt")
    return (
        assign_run_ids(daily_status, departure_window, continues=F.col("is_bad"))
        .filter("is_bad")
        .groupBy(*departure_keys, "run")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.count("*").cast("int").alias("days"),
            F.max("max_delay").alias("max_delay"),
        )
        .filter(F.col("days") >= min_days)
        .drop("run")
    )


def delay_streaks(spark: SparkSession, archive: str) -> DataFrame:
    """Report flights that were delayed or cancelled on many consecutive operating days.

    Runs `bad_streaks` on an archive.
    """
    return bad_streaks(read_archive_flights(spark, archive))


def timetable(flights: DataFrame) -> DataFrame:
    """Return each service's periods of unchanged scheduled departure time, with delay rates.

    ``shift_minutes`` and ``previous_delay_rate`` compare each period with the previous one to show
    whether rescheduling helped. If a day has several scheduled times, the earliest is used.
    """
    service_keys = [*FLIGHT_NUMBER, *ROUTE_COLUMNS]
    scheduled_minute = parse_minute_of_day(F.col("crs_departure_time"))
    daily_metrics = (
        select_without_inlining(
            flights, *service_keys, "dt", "is_delayed", minute=scheduled_minute
        )
        .dropna()
        .groupBy(*service_keys, "dt")
        .agg(
            F.min("minute").alias("departure_minute"),
            F.count("*").alias("flights"),
            F.count_if("is_delayed").alias("delayed"),
        )
    )
    minute = F.col("departure_minute")
    day_window, period_window = (
        Window.partitionBy(*service_keys).orderBy(date_column)
        for date_column in ("dt", "first_dt")
    )
    return (
        assign_run_ids(
            daily_metrics,
            day_window,
            continues=F.lag(minute).over(day_window) == minute,
        )
        .groupBy(*service_keys, "run", minute)
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.sum("flights").alias("flights"),
            (F.sum("delayed") / F.sum("flights")).alias("delay_rate"),
        )
        .withColumn(
            "shift_minutes",
            signed_minute_diff(F.lag(minute).over(period_window), minute),
        )
        .withColumn("previous_delay_rate", F.lag("delay_rate").over(period_window))
        .drop("run")
    )


def timetable_periods(spark: SparkSession, archive: str) -> DataFrame:
    """Report each service's schedule changes and its delay rates before and after.

    Runs `timetable` on an archive's flights.
    """
    return timetable(read_archive_flights(spark, archive))


def turn_delays(flights: DataFrame) -> DataFrame:
    """Aggregate departure delays by airline and the previous leg's arrival delay band.

    A *turn* is two consecutive legs with the same date and flight number, where the second
    departs from the first one's destination.
    """
    rotation_keys = ["dt", *FLIGHT_NUMBER]
    operated_flights = select_without_inlining(
        flights.filter(~is_flight_cancelled()),
        *rotation_keys,
        *ROUTE_COLUMNS,
        "delay_time",
        departure=scheduled_departure(),
        arrival_delay=arrival_delay(),
    ).dropna()
    legs = keep_first(
        operated_flights,
        [*rotation_keys, "departure"],
        ["delay_time", "arrival_delay", *ROUTE_COLUMNS],
    )

    rotation_window = Window.partitionBy(*rotation_keys).orderBy("departure")
    turns = legs.withColumns(
        {
            "inbound_to": F.lag("destination_airport").over(rotation_window),
            "inbound_delay": F.lag("arrival_delay").over(rotation_window),
        }
    ).filter(F.col("inbound_to") == F.col("origin_airport"))
    inbound_band = (
        F.when(F.col("inbound_delay") <= 0, "on_time")
        .when(F.col("inbound_delay") < 15, "1_14")
        .when(F.col("inbound_delay") < 60, "15_59")
        .otherwise("60_plus")
    )
    return turns.groupBy("airline_iata_code", inbound_band.alias("inbound_band")).agg(
        F.count("*").alias("turns"),
        F.count_if(F.col("delay_time") > 0).alias("next_delayed"),
        F.avg("delay_time").alias("mean_next_delay"),
    )


def knock_on_delay(spark: SparkSession, archive: str) -> DataFrame:
    """Report how much arrival delay propagates to the next leg.

    Runs `turn_delays` on an archive.
    """
    return turn_delays(read_archive_flights(spark, archive))
