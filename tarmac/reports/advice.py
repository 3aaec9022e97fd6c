"""Backtest of recommending the airline with the best on-time rate on each route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import safe_divide
from tarmac.functions.periods import month_start
from tarmac.model.flights import ROUTE_COLUMNS, is_flight_cancelled
from tarmac.model.views import read_archive_flights
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.tallies import sum_metrics

_AIRLINE = "airline_iata_code"


def advice_outcomes(flights: DataFrame, min_flights: int = 20) -> DataFrame:
    """Evaluate the airline with the best historical on-time rate for each month and route.

    The history includes only flights flown and reported before the month began. ``competitors``
    counts the airlines that have at least ``min_flights`` of them and also fly during the month.
    The top airline's historical on-time rate (``promised_rate``) is returned with its rate for the
    month (``actual_rate``) and the combined rate of all other airlines (``other_rate``).
    """
    derived_columns = {
        "month": month_start(F.col("dt")),
        "known_from": F.add_months(month_start(F.greatest("dt", "batch_date")), 1),
        "on_time": ~F.col("is_delayed") & ~is_flight_cancelled(),
    }
    # Emit each count twice: as actuals in its own month, and as history in its known_from month.
    stack_expr = """
        stack(2, month, n, good, 0L, 0L, known_from, 0L, 0L, n, good)
        AS (month_start, flights, on_time, known, known_on_time)
    """
    monthly_groups = (
        select_without_inlining(flights, *ROUTE_COLUMNS, _AIRLINE, **derived_columns)
        .dropna()
        .groupBy(*ROUTE_COLUMNS, _AIRLINE, "month", "known_from")
        .agg(F.count("*").alias("n"), F.count_if("on_time").alias("good"))
        .selectExpr(*ROUTE_COLUMNS, _AIRLINE, stack_expr)
        .groupBy("month_start", *ROUTE_COLUMNS, _AIRLINE)
    )
    cumulative_window = Window.partitionBy(*ROUTE_COLUMNS, _AIRLINE).orderBy(
        "month_start"
    )
    route_month_window = Window.partitionBy("month_start", *ROUTE_COLUMNS)
    rank_window = route_month_window.orderBy(
        F.desc("promised_rate"), F.desc("known"), _AIRLINE
    )
    actual_columns = ("flights", "on_time")
    history_columns = ("known", "known_on_time")
    return (
        sum_metrics(monthly_groups, *actual_columns, *history_columns)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in history_columns}
        )
        .withColumns(
            {
                f"other_{name}": F.sum(name).over(route_month_window) - F.col(name)
                for name in actual_columns
            }
        )
        .filter((F.col("known") >= min_flights) & (F.col("flights") > 0))
        .withColumn("promised_rate", safe_divide("known_on_time", "known"))
        .withColumn("competitors", F.count("*").over(route_month_window).cast("int"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select(
            *(
                "month_start",
                *ROUTE_COLUMNS,
                "competitors",
                _AIRLINE,
                "promised_rate",
                "flights",
            ),
            safe_divide("on_time").alias("actual_rate"),
            "other_flights",
            safe_divide("other_on_time", "other_flights").alias("other_rate"),
        )
    )


def backtest_airline_advice(spark: SparkSession, archive: str) -> DataFrame:
    """Backtest booking the airline with the best historical on-time rate on each route.

    Runs `advice_outcomes` on an archive's flights.
    """
    return advice_outcomes(read_archive_flights(spark, archive))
