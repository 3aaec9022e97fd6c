"""Day-ahead forecast of delayed departures per airport."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import safe_divide
from tarmac.functions.periods import weekday
from tarmac.learning.predictors import DEFAULT_CUTOFF
from tarmac.model.views import read_archive_flights
from tarmac.operators.tallies import sum_metrics, aggregate_flights
from tarmac.operators.timeline import days_window
from tarmac.workspace import checkpoint, checkpoint_with_metrics

_PRIOR_FLIGHTS = 20
_DEFAULT_DELAY_RATE = 0.5
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def delay_forecast(flights: DataFrame, start: date) -> DataFrame:
    """Return ``flights``, ``delayed`` and its ``forecast`` per origin and day from ``start`` on.

    The forecast is a linear regression on lagged delay rates: the airport's over several trailing
    windows, and the network's for the same weekday and calendar month. The model is trained on the
    days before ``start``, so no forecast uses data from on or after its own date.
    """
    is_train = F.col("dt") < start
    group_keys = ["origin_airport", "dt"]
    daily_df, train_metrics = checkpoint_with_metrics(
        aggregate_flights(flights.dropna(subset=group_keys), *group_keys).select(
            *group_keys, "flights", "delayed"
        ),
        rate=F.sum(F.when(is_train, F.col("delayed")))
        / F.sum(F.when(is_train, F.col("flights"))),
    )
    base_rate = train_metrics["rate"]
    if base_rate is None:
        airport_excess = _excess_rate(
            days_window("origin_airport", _UNBOUNDED_PRECEDING, -1), _DEFAULT_DELAY_RATE
        )
        return daily_df.withColumn(
            "forecast", F.col("flights") * (_DEFAULT_DELAY_RATE + airport_excess)
        )

    features_df = checkpoint(_with_lagged_rate_features(daily_df, base_rate))
    regression = LinearRegression(weightCol="flights", solver="normal", regParam=1e-4)
    model = regression.fit(
        features_df.filter(is_train).withColumn(
            "label", safe_divide("delayed") - base_rate
        )
    )
    predicted_rate = F.greatest(
        F.lit(0.0), F.least(base_rate + F.col("prediction"), F.lit(1.0))
    )
    forecast = (F.col("flights") * predicted_rate).alias("forecast")
    return model.transform(features_df.filter(~is_train)).select(
        *daily_df.columns, forecast
    )


def _with_lagged_rate_features(daily_df: DataFrame, base_rate: float) -> DataFrame:
    """Add a ``features`` vector of excess delay rates over the days preceding each row."""
    airport_features = {
        f"own_{name}": _excess_rate(
            days_window("origin_airport", start_offset, -1), base_rate
        )
        for name, start_offset in {
            "day": -1,
            "days": -3,
            "month": -28,
            "ever": _UNBOUNDED_PRECEDING,
        }.items()
    }
    seasonal_features = {
        f"same_{name}": _excess_rate(
            days_window(season, _UNBOUNDED_PRECEDING, -1), base_rate
        )
        for name, season in {
            "weekday": weekday(F.col("dt")),
            "month": F.month("dt"),
        }.items()
    }
    network_df = sum_metrics(daily_df.groupBy("dt"), "flights", "delayed").withColumns(
        seasonal_features
    )
    rates_df = daily_df.withColumns(airport_features).join(
        network_df.select("dt", *seasonal_features), "dt"
    )
    assembler = VectorAssembler(
        inputCols=[*airport_features, *seasonal_features], outputCol="features"
    )
    return assembler.transform(rates_df).select(*daily_df.columns, "features")


def _excess_rate(window: WindowSpec, base_rate: float) -> Column:
    """Return the delay rate over ``window`` minus ``base_rate``, shrunk towards 0 for small samples."""
    flights, delayed = (
        F.zeroifnull(F.sum(name).over(window)) for name in ("flights", "delayed")
    )
    return (delayed - base_rate * flights) / (flights + _PRIOR_FLIGHTS)


def forecast_airport_delays(
    spark: SparkSession, archive: str, start: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast the number of delayed departures per airport, one day ahead.

    Runs `delay_forecast` on an archive.
    """
    return delay_forecast(read_archive_flights(spark, archive), start)
