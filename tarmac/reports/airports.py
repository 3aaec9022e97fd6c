"""Reports on airport performance, disruptions and nearby alternatives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import exact_product, safe_divide, zero_if_negligible
from tarmac.functions.clock import MINUTES_PER_DAY, parse_minute_of_day, minutes_until
from tarmac.model.airports import get_airport_coordinates
from tarmac.model.flights import (
    DESTINATION,
    ORIGIN,
    ROUTE_COLUMNS,
    arrival_delay,
    is_flight_cancelled,
    is_flight_disrupted,
    scheduled_departure,
)
from tarmac.model.views import read_archive_airports, read_archive_flights
from tarmac.operators.correlation import compute_pairwise_correlations
from tarmac.operators.nearest import find_nearest_within_radius
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.ranking import cumulative_histogram, median
from tarmac.operators.star import join_dimension
from tarmac.operators.tallies import (
    DELAY_METRIC_COLUMNS,
    sum_metrics,
    delay_aggregates,
    mean_delay,
    aggregate_flights,
)
from tarmac.operators.timeline import days_window, assign_time_slices
from tarmac.workspace import checkpoint


def airport_rates(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute departure and arrival metrics for each airport in a single pass."""
    route_totals = aggregate_flights(
        flights.withColumn("arrival_delay", arrival_delay()),
        *ROUTE_COLUMNS,
        late=F.count_if(F.col("arrival_delay") > 0),
        arrival_sum=F.sum("arrival_delay"),
        arrival_count=F.count("arrival_delay"),
    )
    route_endpoints = route_totals.select(
        F.posexplode(F.array(*ROUTE_COLUMNS)).alias("end", "airport"), "*"
    )

    def sum_outbound(column: str) -> Column:
        return F.sum(F.when(F.col("end") == 0, F.col(column)).otherwise(0))

    def sum_inbound(column: str) -> Column:
        return F.sum(F.when(F.col("end") == 1, F.col(column)).otherwise(0))

    metrics = {
        "departures": sum_outbound("flights"),
        "delayed_departures": sum_outbound("delayed"),
        "cancelled_departures": sum_outbound("cancelled"),
        "arrivals": sum_inbound("flights"),
        "late_arrivals": sum_inbound("late"),
        "mean_departure_delay": F.try_divide(
            sum_outbound("delay_sum"), sum_outbound("delay_count")
        ),
        "mean_arrival_delay": F.try_divide(
            sum_inbound("arrival_sum"), sum_inbound("arrival_count")
        ),
    }
    airport_metrics = (
        route_endpoints.filter(F.col("airport").isNotNull())
        .groupBy("airport")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    enriched = join_dimension(
        airport_metrics, airports, "airport", name="name", municipality="municipality"
    )
    return enriched.select("airport", "name", "municipality", *metrics)


def rates_by_airport(spark: SparkSession, archive: str) -> DataFrame:
    """Report departure and arrival performance by airport.

    Runs `airport_rates` on an archive.
    """
    return airport_rates(
        read_archive_flights(spark, archive), read_archive_airports(spark, archive)
    )


def _aggregate_by_airport_day(
    flights: DataFrame, **extra_aggregates: Column
) -> DataFrame:
    """Aggregate flights by origin and day, so downstream windows hold at most one row per day."""
    return aggregate_flights(
        flights.dropna(subset=[ORIGIN, "dt"]), ORIGIN, "dt", **extra_aggregates
    )


def rolling_rates(flights: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Compute pooled rates per origin and day over trailing windows of ``spans`` calendar days."""
    metrics = []
    for span in spans:
        rolling_window = days_window(ORIGIN, 1 - span, 0)
        flight_count = F.sum("flights").over(rolling_window)
        metrics += [
            flight_count.alias(f"flights_{span}d"),
            (F.sum("delayed").over(rolling_window) / flight_count).alias(
                f"delay_rate_{span}d"
            ),
            (F.sum("cancelled").over(rolling_window) / flight_count).alias(
                f"cancel_rate_{span}d"
            ),
        ]
    return _aggregate_by_airport_day(flights).select(ORIGIN, "dt", *metrics)


def rolling_airport_rates(spark: SparkSession, archive: str) -> DataFrame:
    """Report each airport's rolling 7-day and 28-day delay and cancellation rates.

    Runs `rolling_rates` on an archive.
    """
    return rolling_rates(read_archive_flights(spark, archive))


def disruption_days(
    flights: DataFrame,
    baseline_days: int = 28,
    factor: int = 3,
    min_disrupted: int = 2,
    min_baseline_flights: int = 20,
) -> DataFrame:
    """Return the days on which an origin's disruption rate exceeded ``factor`` times its baseline.

    ``weather_led`` counts the day's disrupted flights whose main delay reason is weather.
    """
    is_weather_disruption = is_flight_disrupted() & (
        F.col("main_delay_reason") == "weather"
    )
    daily_totals = _aggregate_by_airport_day(
        flights,
        disrupted=F.count_if(is_flight_disrupted()),
        weather_led=F.count_if(is_weather_disruption),
    )
    baseline_window = days_window(ORIGIN, -baseline_days, -1)
    with_baseline = daily_totals.select(
        ORIGIN,
        "dt",
        "flights",
        "disrupted",
        F.sum("flights").over(baseline_window).alias("baseline_flights"),
        F.sum("disrupted").over(baseline_window).alias("baseline_disrupted"),
        "weather_led",
    )
    scaled_daily_rate = exact_product("disrupted", "baseline_flights")
    scaled_baseline_rate = exact_product("baseline_disrupted", "flights")
    return with_baseline.filter(
        (F.col("disrupted") >= min_disrupted)
        & (F.col("baseline_flights") >= min_baseline_flights)
        & (scaled_daily_rate > factor * scaled_baseline_rate)
    )


def airport_disruption_days(spark: SparkSession, archive: str) -> DataFrame:
    """Report each airport's days of abnormally high disruption, with weather-related counts.

    Runs `disruption_days` on an archive.
    """
    return disruption_days(read_archive_flights(spark, archive))


def delay_correlation(flights: DataFrame, min_days: int = 30) -> DataFrame:
    """Correlate the daily delay rates of each pair of origins over their common days."""
    daily_rates = (
        _aggregate_by_airport_day(flights)
        .withColumn("days", F.count("*").over(Window.partitionBy(ORIGIN)))
        .filter(F.col("days") >= min_days)
        .select(ORIGIN, F.unix_date("dt"), safe_divide("delayed"))
        .toDF("series", "time", "value")
    )
    pairs = compute_pairwise_correlations(daily_rates, min_days).toDF(
        "airport_a", "airport_b", "days", "correlation"
    )
    return pairs.withColumn("correlation", zero_if_negligible(F.col("correlation")))


def airport_delay_correlation(spark: SparkSession, archive: str) -> DataFrame:
    """Report the correlation of daily delay rates between airports.

    Runs `delay_correlation` on an archive.
    """
    return delay_correlation(read_archive_flights(spark, archive))


def taxi_times(flights: DataFrame, max_plausible: int = 300) -> DataFrame:
    """Summarise taxi minutes per airport: ``out`` before takeoff and ``in`` after landing."""

    def build_taxi_struct(
        direction: str, airport_column: str, start_column: str, end_column: str
    ) -> Column:
        minutes = minutes_until(
            parse_minute_of_day(F.col(start_column)),
            parse_minute_of_day(F.col(end_column)),
        )
        return F.struct(
            F.col(airport_column).alias("airport"),
            F.lit(direction).alias("direction"),
            minutes.alias("minutes"),
        )

    taxi_structs = F.array(
        build_taxi_struct("out", ORIGIN, "departure_time", "wheels_off_time"),
        build_taxi_struct("in", DESTINATION, "wheels_on_time", "arrival_time"),
    )
    taxi_durations = (
        flights.filter(~is_flight_cancelled())
        .select(F.inline(taxi_structs))
        .filter(F.col("airport").isNotNull() & (F.col("minutes") <= max_plausible))
    )
    group_keys = ["airport", "direction"]
    flight_count = F.sum("occurrences")
    return (
        cumulative_histogram(taxi_durations, group_keys, "minutes")
        .groupBy(*group_keys)
        .agg(
            flight_count.alias("flights"),
            (F.sum(F.col("minutes") * F.col("occurrences")) / flight_count).alias(
                "mean_minutes"
            ),
            median("minutes").alias("median_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )


def airport_taxi_times(spark: SparkSession, archive: str) -> DataFrame:
    """Report taxi-out and taxi-in times by airport.

    Runs `taxi_times` on an archive.
    """
    return taxi_times(read_archive_flights(spark, archive))


def congestion(flights: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Compute delay metrics by origin and departure load.

    Load is the number of departures scheduled within ``within_minutes`` of a flight, bucketed by
    powers of two. Flights are pre-aggregated per minute and partitioned into weekly slices, so even
    the largest hub has only about a week of per-minute rows in each window partition.
    """
    departures = select_without_inlining(
        flights, ORIGIN, "delay_time", minute=scheduled_departure()
    )
    group_keys = [ORIGIN, "minute"]
    minute_totals = (
        departures.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(*delay_aggregates())
    )
    sliced = assign_time_slices(
        minute_totals, "minute", 7 * MINUTES_PER_DAY, within_minutes, within_minutes
    )
    slice_window = Window.partitionBy(ORIGIN, "slice").orderBy("minute")
    load = F.sum("flights").over(
        slice_window.rangeBetween(-within_minutes, within_minutes)
    )
    load_band = F.pow(F.lit(2), F.length(F.bin(load)) - 1).cast("long")
    band_groups = (
        sliced.withColumn("load_band", load_band)
        .filter("is_home")
        .groupBy(ORIGIN, "load_band")
    )
    return sum_metrics(band_groups, *DELAY_METRIC_COLUMNS).select(
        ORIGIN, "load_band", "flights", "delayed", mean_delay().alias("mean_delay")
    )


def departure_congestion(spark: SparkSession, archive: str) -> DataFrame:
    """Report how delays vary with the number of departures scheduled around the same time.

    Runs `congestion` on an archive.
    """
    return congestion(read_archive_flights(spark, archive))


def alternative_airports(
    flights: DataFrame, airports: DataFrame, count: int = 3, radius_km: float = 150
) -> DataFrame:
    """Find each airport's nearest alternatives that have departures, with both delay rates."""
    delay_rates = checkpoint(
        aggregate_flights(flights, F.col(ORIGIN).alias("iata_code")).select(
            "iata_code", safe_divide("delayed").alias("rate")
        )
    )
    coordinates = checkpoint(get_airport_coordinates(airports))
    served_airports = coordinates.join(delay_rates, "iata_code", "left_semi")
    nearby_airports = find_nearest_within_radius(
        coordinates, served_airports, "iata_code", count, radius_km
    ).toDF("airport", "position", "alternative", "distance_km")
    with_rates = join_dimension(
        nearby_airports, delay_rates, "alternative", alternative_delay_rate="rate"
    )
    with_rates = join_dimension(with_rates, delay_rates, "airport", delay_rate="rate")
    return with_rates.select(
        *nearby_airports.columns, "alternative_delay_rate", "delay_rate"
    )


def nearby_alternative_airports(spark: SparkSession, archive: str) -> DataFrame:
    """Report nearby airports that have departures and compare their delay rates.

    Runs `alternative_airports` on an archive.
    """
    return alternative_airports(
        read_archive_flights(spark, archive), read_archive_airports(spark, archive)
    )
