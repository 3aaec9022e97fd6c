"""Attribution of departure delay minutes to the airline, origin airport and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.learning.additive import SQUARED_LOSS, circumstance, fit_effects
from tarmac.model.flights import is_flight_cancelled
from tarmac.model.views import read_archive_flights
from tarmac.operators.projection import select_without_inlining
from tarmac.workspace import checkpoint_with_metrics

FACTORS = {"airline": "airline_iata_code", "origin": "origin_airport", "day": "dt"}


def factor_effects(flights: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Estimate each factor ``level``'s ``effect`` on departure delay, controlling for other factors.

    This is a ridge regression that models the delay as its mean plus one effect per factor. It
    minimises the squared errors plus ``penalty`` times the squared effects. Flights with identical
    levels are pre-aggregated, which does not change the solution. The solver's residual tolerance
    keeps every effect within 0.001 minutes of the exact solution.
    """
    aggregated_df, metrics = checkpoint_with_metrics(
        select_without_inlining(
            flights.filter(~is_flight_cancelled()), *FACTORS.values(), "delay_time"
        )
        .dropna()
        .groupBy(*FACTORS.values())
        .agg(F.count("*").alias("weight"), F.sum("delay_time").alias("delay_sum")),
        mean=F.zeroifnull(F.sum("delay_sum") / F.sum("weight")),
    )
    factors = {factor: F.col(column) for factor, column in FACTORS.items()}
    centered_delay = F.col("delay_sum") / F.col("weight") - metrics["mean"]
    effects_df = fit_effects(
        aggregated_df, factors, [centered_delay], SQUARED_LOSS, penalty, F.col("weight")
    )

    levels = F.explode(F.array(*(circumstance(*factor) for factor in factors.items())))
    factor, level = (F.split("circumstance", "=", 2)[part] for part in (0, 1))
    return (
        aggregated_df.select(levels.alias("circumstance"), "weight")
        .groupBy("circumstance")
        .agg(F.sum("weight").alias("flights"))
        .join(effects_df, "circumstance")
        .select(factor, level, "flights", F.col("effects")[0])
        .toDF("factor", "level", "flights", "effect")
    )


def delay_effects(spark: SparkSession, archive: str) -> DataFrame:
    """Attribute delay minutes to the airline, airport and day, each controlling for the others.

    Runs `factor_effects` on an archive.
    """
    return factor_effects(read_archive_flights(spark, archive))
