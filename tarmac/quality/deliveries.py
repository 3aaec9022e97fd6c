"""Data quality reports on flight batches: late, partial, restated and missing days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.periods import is_in_dates, weekday
from tarmac.model.flights import ROUTE_COLUMNS, lag_days
from tarmac.model.views import read_archive_flights, read_incoming_flights
from tarmac.operators.lookup import Lookup
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.ranking import cumulative_histogram, percentile
from tarmac.operators.timeline import days_window
from tarmac.plans.gate import latest_batch_per_day
from tarmac.workspace import checkpoint, checkpoint_with_metrics


def missing_days(flights: DataFrame) -> DataFrame:
    """Return the date ranges with no flights between each airline's first and last reported day.

    ``silent_days`` counts the days on which no airline reported, which indicates a missing
    delivery rather than a pause in operations.
    """
    airline_days = checkpoint(
        select_without_inlining(flights, "airline_iata_code", "dt").dropna().distinct()
    )
    previous_date = F.lag("dt").over(
        Window.partitionBy("airline_iata_code").orderBy("dt")
    )
    gaps = airline_days.select(
        "airline_iata_code",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("dt", 1).alias("gap_end"),
    ).filter(F.col("gap_start") <= F.col("gap_end"))

    epoch_days = F.sequence(F.unix_date("gap_start"), F.unix_date("gap_end"))
    airlines_per_day = airline_days.groupBy(F.unix_date("dt").alias("day")).count()
    return (
        gaps.withColumn("day", F.explode(epoch_days))
        .join(airlines_per_day, "day", "left")
        .groupBy(*gaps.columns)
        .agg(
            F.count("*").cast("int").alias("missing_days"),
            F.count_if(F.col("count").isNull()).cast("int").alias("silent_days"),
        )
    )


def reporting_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Report the date ranges for which an airline has no data.

    Runs `missing_days` on an archive's flights.
    """
    return missing_days(read_archive_flights(spark, archive))


def daily_volumes(
    flights: DataFrame, weeks: int = 6, tolerance: float = 0.25
) -> DataFrame:
    """Compare each day's flight count with the same weekday's median over the previous ``weeks``.

    Schedules repeat weekly, so a count more than ``tolerance`` below (``thin``) or above
    (``swollen``) the median suggests a partial or duplicate delivery. A day before the latest date
    that has a baseline but no flights is ``absent``. The median excludes days without flights and
    requires at least three observations, so that one outlier does not get later days flagged.
    With fewer observations, the verdict is ``unknown``.
    """
    flight_count = F.col("flights")
    baseline = F.col("usual_flights")
    daily_counts, metrics = checkpoint_with_metrics(
        select_without_inlining(flights, "dt").dropna().groupBy("dt").count(),
        last=F.max(F.unix_date("dt")),
    )
    zero_filled_counts = (
        daily_counts.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
        .groupBy(F.date_add("dt", 7 * F.col("week")).alias("dt"))
        .agg(
            F.sum(F.when(F.col("week") == 0, F.col("count")).otherwise(0)).alias(
                "flights"
            )
        )
        .filter(F.unix_date("dt") <= F.lit(metrics["last"]))
    )
    baseline_window = days_window(weekday(F.col("dt")), -7 * weeks, -1)
    nonzero_count = F.nullifzero(flight_count)
    median = F.when(
        F.count(nonzero_count).over(baseline_window) >= 3,
        F.percentile(nonzero_count, 0.5).over(baseline_window),
    )
    verdict = (
        F.when(baseline.isNull(), "unknown")
        .when(flight_count == 0, "absent")
        .when(flight_count < (1 - tolerance) * baseline, "thin")
        .when(flight_count > (1 + tolerance) * baseline, "swollen")
        .otherwise("usual")
    )
    with_baseline = zero_filled_counts.withColumn("usual_flights", median).filter(
        (flight_count > 0) | baseline.isNotNull()
    )
    return with_baseline.withColumn("verdict", verdict)


def daily_volume_check(spark: SparkSession, archive: str) -> DataFrame:
    """Flag days whose flight volume is anomalous for their weekday.

    Runs `daily_volumes` on an archive's flights.
    """
    return daily_volumes(read_archive_flights(spark, archive))


def reporting_lags(
    flights: DataFrame, percents: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute delivery lag percentiles in days for each airline, excluding undated flights.

    These show how long to wait for late-arriving data before treating a day's metrics as final.
    """
    lags = select_without_inlining(flights, "airline_iata_code", lag=lag_days()).dropna(
        subset="lag"
    )
    return (
        cumulative_histogram(lags, ["airline_iata_code"], "lag")
        .groupBy("airline_iata_code")
        .agg(
            F.sum("occurrences").alias("flights"),
            *[
                percentile("lag", percent).alias(f"p{percent}_days")
                for percent in percents
            ],
            F.max("lag").alias("max_days"),
        )
    )


def delivery_lag(spark: SparkSession, archive: str) -> DataFrame:
    """Report how long each airline's flight records take to be delivered.

    Runs `reporting_lags` on an archive's flights.
    """
    return reporting_lags(read_archive_flights(spark, archive))


def restatements(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the flights added, removed or changed by the latest batch for each incoming day.

    A flight has changed if its key has different sets of route, delay and cancellation values in
    ``stored`` and ``incoming``. Duplicate rows and number formatting differences are ignored. Only
    the incoming days are read from the stored table.
    """
    compare_columns = ["dt", "pk", *ROUTE_COLUMNS, "delay_time", "is_cancelled"]
    latest_batches = Lookup(latest_batch_per_day(incoming), ["dt", "batch_date"])
    is_redelivered = is_in_dates(
        "dt", [row.dt for row in latest_batches.table.collect()]
    )
    old_rows = stored.filter(is_redelivered).select(
        *compare_columns, F.lit(False).alias("is_new")
    )
    new_rows = latest_batches.join(incoming, "left_semi").select(
        *compare_columns, F.lit(True).alias("is_new")
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    change_type = (
        F.when(~F.bool_or(in_old), "added")
        .when(~F.bool_or(in_new), "removed")
        .when(F.bool_or(in_old != in_new), "changed")
    )
    return (
        old_rows.unionByName(new_rows)
        .groupBy(*compare_columns)
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
        .groupBy("dt", "pk")
        .agg(
            change_type.alias("change"),
            F.max(F.when(in_old, F.col("delay_time"))).alias("old_delay"),
            F.max(F.when(in_new, F.col("delay_time"))).alias("new_delay"),
        )
        .filter(F.col("change").isNotNull())
    )


def flight_restatements(spark: SparkSession, archive: str) -> DataFrame:
    """Report the flights that redelivered days would add, remove or change.

    Runs `restatements` on an archive's stored flights and incoming batches.
    """
    return restatements(
        read_archive_flights(spark, archive), read_incoming_flights(spark, archive)
    )
