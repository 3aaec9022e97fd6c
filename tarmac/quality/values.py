"""Column profiling and cross-field consistency checks for flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clock import parse_minute_of_day, minutes_until
from tarmac.functions.parsing import has_fraction, to_date, to_number
from tarmac.model.flights import TIME_SOURCE_COLUMNS, is_flight_cancelled
from tarmac.model.views import read_archive_flights
from tarmac.sources.archive import read_raw
from tarmac.sources.schemas import FLIGHT_NUMBER_COLUMNS


def value_profile(delivered: DataFrame) -> DataFrame:
    """Count the values in each typed flight column that are missing, silently nulled or truncated.

    The columns have low cardinality, so values are counted first and each distinct value is parsed
    only once.
    """
    typed_columns = ["fl_date", *FLIGHT_NUMBER_COLUMNS]
    unpivoted = delivered.unpivot([], typed_columns, "column_name", "text")
    value_counts = unpivoted.groupBy("column_name", "text").count()
    # These rows keep every column in the report when there are no flights.
    placeholder_rows = delivered.sparkSession.range(1).select(
        F.explode(F.lit(typed_columns)).alias("column_name"), F.lit(0).alias("count")
    )
    text, number = F.col("text"), F.col("number")
    is_date = F.col("column_name") == "fl_date"
    is_missing = text.isNull() | (text == "")
    is_parseable = F.when(is_date, to_date(text).isNotNull()).otherwise(
        number.isNotNull()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .withColumn("number", F.when(~is_date, to_number(text)))
        .groupBy("column_name")
        .agg(
            count_where(is_missing).alias("missing"),
            count_where(~is_missing & ~is_parseable).alias("unreadable"),
            count_where(is_parseable).alias("readable"),
            count_where(number.isNotNull() & has_fraction(text)).alias("truncated"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )


def raw_value_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Report how many raw values are nulled or truncated by type casting.

    Runs `value_profile` on an archive's flights.
    """
    return value_profile(read_raw(spark, archive, "raw_flights"))


def rule_violations() -> dict[str, Column]:
    """Map each consistency rule to a predicate that is true when a fact row violates it.

    A null result is not a violation.
    """
    minute_of_day = {
        name: parse_minute_of_day(F.col(name)) for name in TIME_SOURCE_COLUMNS
    }
    invalid_time_flags = [
        F.col(name).isNotNull() & minute_of_day[name].isNull() for name in minute_of_day
    ]
    implied_departure = minute_of_day["crs_departure_time"] + F.col("delay_time").cast(
        "long"
    )
    return {
        "bad_clock": F.greatest(*invalid_time_flags),
        "delay_mismatch": minutes_until(
            implied_departure, minute_of_day["departure_time"]
        )
        != 0,
        "air_exceeds_elapsed": F.col("air_time") > F.col("actual_elapsed_time"),
        "cancelled_but_flown": is_flight_cancelled() & F.col("air_time").isNotNull(),
        "code_mismatch": is_flight_cancelled()
        != F.col("cancellation_code").isNotNull(),
        "no_arrival": ~is_flight_cancelled() & F.col("actual_elapsed_time").isNull(),
    }


def rule_checks(flights: DataFrame) -> DataFrame:
    """Count each airline's flights and its violations of each rule in `rule_violations`."""
    violation_counts = [
        F.count_if(is_violated).alias(rule)
        for rule, is_violated in rule_violations().items()
    ]
    return flights.groupBy("airline_iata_code").agg(
        F.count("*").alias("flights"), *violation_counts
    )


def flight_rule_checks(spark: SparkSession, archive: str) -> DataFrame:
    """Report consistency rule violations by airline.

    Runs `rule_checks` on an archive's flights.
    """
    return rule_checks(read_archive_flights(spark, archive))
