"""Reports on delay and cancellation causes, and the conditions associated with delays."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import exact_product, safe_divide
from tarmac.functions.periods import month_start, weekday
from tarmac.model.flights import is_flight_cancelled, scheduled_departure_hour
from tarmac.model.views import read_archive_flights
from tarmac.operators.lookup import Lookup
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.tallies import sum_metrics, aggregate_flights
from tarmac.workspace import checkpoint, checkpoint_with_metrics


def reason_mix(flights: DataFrame) -> DataFrame:
    """Aggregate delayed flights by airline and main reason, including carrier involvement."""
    reason_counts = (
        flights.filter("is_delayed")
        .groupBy("airline_iata_code", "main_delay_reason")
        .agg(
            F.count("*").alias("flights"),
            F.count_if("delay_is_carrier").alias("carrier_involved"),
            F.sum("delay_time").alias("delay_minutes"),
        )
    )
    total_delayed = F.sum("flights").over(Window.partitionBy("airline_iata_code"))
    return reason_counts.withColumn("share", F.col("flights") / total_delayed)


def delay_reason_mix(spark: SparkSession, archive: str) -> DataFrame:
    """Report the breakdown of delay reasons for each airline.

    Runs `reason_mix` on an archive.
    """
    return reason_mix(read_archive_flights(spark, archive))


def cancellation_mix(flights: DataFrame) -> DataFrame:
    """Count cancellations by month and cancellation code.

    ``share`` is relative to the month's cancellations, and ``rate`` to all of its flights.
    Codes include free-text remarks, so their cardinality per month is unbounded. Monthly totals
    are therefore joined from a lookup instead of computed with a window.
    """
    # Wrap the join key in a struct so that flights with a null date still match.
    month = F.struct(month_start(F.col("dt")).alias("month_start")).alias("month")
    code = F.when(is_flight_cancelled(), F.col("cancellation_code")).alias(
        "cancellation_code"
    )
    code_counts = checkpoint(
        aggregate_flights(flights, month, code).drop(
            "delayed", "delay_sum", "delay_count"
        )
    )
    total_exprs = [
        F.sum(name).alias(f"month_{name}") for name in ("cancelled", "flights")
    ]
    monthly_totals = Lookup(code_counts.groupBy("month").agg(*total_exprs), ["month"])
    return monthly_totals.join(code_counts.filter(F.col("cancelled") > 0)).select(
        "month.month_start",
        "cancellation_code",
        "cancelled",
        safe_divide("cancelled", "month_cancelled").alias("share"),
        safe_divide("cancelled", "month_flights").alias("rate"),
    )


def cancellation_code_mix(spark: SparkSession, archive: str) -> DataFrame:
    """Report the monthly breakdown of cancellation codes.

    Runs `cancellation_mix` on an archive.
    """
    return cancellation_mix(read_archive_flights(spark, archive))


def delay_patterns(
    flights: DataFrame,
    max_attributes: int = 3,
    min_flights: int = 30,
    min_support: Fraction = Fraction(1, 1000),
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Find frequent attribute combinations with an unusually high delay rate.

    A pattern specifies up to ``max_attributes`` of airline, origin, month, weekday and six-hour
    time bucket; the others are null. ``lift`` is its delay rate divided by the overall rate.
    """
    time_columns = {
        "month": F.month("dt"),
        "weekday": weekday(F.col("dt")),
        "day_part": F.floor(scheduled_departure_hour() / 6).cast("int"),
    }
    code_columns = ["airline_iata_code", "origin_airport"]
    attributes = [*code_columns, *time_columns]
    base_counts, totals = checkpoint_with_metrics(
        select_without_inlining(flights, *code_columns, "is_delayed", **time_columns)
        .dropna()
        .groupBy(*attributes)
        .agg(F.count("*").alias("flights"), F.count_if("is_delayed").alias("delayed")),
        all_flights=F.zeroifnull(F.sum("flights")),
        all_delayed=F.zeroifnull(F.sum("delayed")),
    )

    sizes = range(1, max_attributes + 1)
    grouping_sets = [
        subset for size in sizes for subset in combinations(attributes, size)
    ]
    patterns = sum_metrics(
        base_counts.groupingSets(grouping_sets, *attributes), "flights", "delayed"
    )
    observed = exact_product("delayed", "all_flights") * min_lift.denominator
    threshold = exact_product("flights", "all_delayed") * min_lift.numerator
    lift = safe_divide("delayed") / safe_divide("all_delayed", "all_flights")
    return (
        patterns.withColumns({name: F.lit(total) for name, total in totals.items()})
        .filter(
            F.col("flights")
            >= max(min_flights, math.ceil(totals["all_flights"] * min_support))
        )
        .filter((F.col("all_delayed") > 0) & (observed >= threshold))
        .select(*patterns.columns, lift.alias("lift"))
    )


def frequent_delay_patterns(spark: SparkSession, archive: str) -> DataFrame:
    """Report the attribute combinations for which delays are unusually likely.

    Runs `delay_patterns` on an archive.
    """
    return delay_patterns(read_archive_flights(spark, archive))
