"""Per-flight predictors for departure delay, cancellation, arrival delay and delay reason.

A predictor saves its model to a folder and loads it for scoring, so training and scoring can run in
separate jobs. Backtests train on the flights before a cutoff date and score the rest.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clock import MINUTES_PER_DAY
from tarmac.functions.periods import weekday
from tarmac.learning.additive import (
    LOGISTIC_LOSS,
    AdditiveModel,
    circumstance,
    fit_effects,
    huber_loss,
    probability,
)
from tarmac.model.flights import (
    DELAY_REASONS,
    KEY_FIELDS,
    ROUTE_COLUMNS,
    arrival_delay,
    is_flight_cancelled,
    scheduled_departure_hour,
)
from tarmac.model.views import read_archive_flights
from tarmac.operators.projection import select_without_inlining
from tarmac.workspace import new_run_dir

DEFAULT_CUTOFF = date(2016, 10, 1)

_BOOKING_COLUMNS = (*KEY_FIELDS, *ROUTE_COLUMNS)


class Predictor(ABC):
    """Base class for models stored in ``model_folder``, which must not exist before training."""

    # Fact columns the model requires in addition to the booking columns.
    OUTCOMES: tuple[str, ...]

    def __init__(self, model_folder: str) -> None:
        self.model_folder = model_folder

    def train(self, flights: DataFrame) -> None:
        """Train on flights with a known outcome and save the model."""
        projected_df = select_without_inlining(
            flights, *_BOOKING_COLUMNS, *self.OUTCOMES
        )
        self._fit(projected_df.filter(self.has_outcome())).write.parquet(
            self.model_folder
        )

    def predict(self, flights: DataFrame) -> DataFrame:
        """Return each flight's key, route and outcome along with the saved model's prediction."""
        model = AdditiveModel(flights.sparkSession, self.model_folder)
        level_cols = self.circumstances()
        features_df = select_without_inlining(
            flights, "pk", *ROUTE_COLUMNS, *self.OUTCOMES, **level_cols
        )
        scored_df = model.with_effects(features_df, level_cols)
        return scored_df.select(
            "pk", *ROUTE_COLUMNS, *self._results(*model.scores(level_cols))
        )

    def circumstances(self) -> dict[str, Column]:
        """Encode `features` as the ``feature=value`` keys used to look up effects."""
        return {
            name: circumstance(name, value) for name, value in self.features().items()
        }

    def back_test(self, flights: DataFrame, cutoff: date) -> DataFrame:
        """Train on flights before ``cutoff`` and score the remaining flights with a known outcome."""
        self.train(flights.filter(F.col("dt") < cutoff))
        test_df = select_without_inlining(
            flights.filter(F.col("dt") >= cutoff),
            "pk",
            *_BOOKING_COLUMNS,
            *self.OUTCOMES,
        )
        return self.predict(test_df.filter(self.has_outcome()))

    def features(self) -> dict[str, Column]:
        """Return the model's input features; by default, those available at booking time."""
        return {
            "airline": F.col("airline_iata_code"),
            "origin": F.col("origin_airport"),
            "destination": F.col("destination_airport"),
            "hour": scheduled_departure_hour(),
            "weekday": weekday(F.col("dt")),
            "month": F.month("dt"),
        }

    @abstractmethod
    def has_outcome(self) -> Column:
        """Return whether the flight's target outcome is known."""

    @abstractmethod
    def _fit(self, flights: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _results(self, *scores: Column) -> list[Column | str]: ...


class DepartureDelayPredictor(Predictor):
    """Predicts the ``probability`` that a flight departs late, given that it operates."""

    OUTCOMES = ("is_cancelled", "delay_time", "is_delayed")

    def features(self) -> dict[str, Column]:
        """Add the flight number to the booking features, since some flights are consistently late."""
        return {**super().features(), "flight": _flight_designator()}

    def has_outcome(self) -> Column:
        """Return whether the flight operated and has a non-null departure delay."""
        return ~is_flight_cancelled() & F.col("delay_time").isNotNull()

    def _fit(self, flights: DataFrame) -> DataFrame:
        return fit_effects(
            flights, self.features(), [F.col("is_delayed")], LOGISTIC_LOSS
        )

    def _results(self, *scores: Column) -> list[Column | str]:
        return ["is_delayed", probability(scores[0]).alias("probability")]


class CancellationPredictor(Predictor):
    """Predicts the ``probability`` that a flight is cancelled. Classes are not rebalanced."""

    OUTCOMES = ("is_cancelled",)

    def has_outcome(self) -> Column:
        """Return whether the flight's cancellation status is known."""
        return F.col("is_cancelled").isNotNull()

    def _fit(self, flights: DataFrame) -> DataFrame:
        return fit_effects(
            flights, self.features(), [F.col("is_cancelled")], LOGISTIC_LOSS
        )

    def _results(self, *scores: Column) -> list[Column | str]:
        return ["is_cancelled", probability(scores[0]).alias("probability")]


class ArrivalDelayPredictor(Predictor):
    """Predicts the arrival delay (``predicted_delay``) once a flight has left the gate.

    The model learns the minutes gained or lost en route and adds them to the departure delay.
    """

    OUTCOMES = ("is_cancelled", "delay_time", "crs_elapsed_time", "actual_elapsed_time")

    # Huber loss threshold. Larger gains and losses are outliers, so their gradient is clipped.
    TYPICAL_MINUTES = 45

    def features(self) -> dict[str, Column]:
        """Return the booking features plus indicators of schedule padding."""
        return {
            **super().features(),
            "flight": _flight_designator(),
            "route": F.concat_ws(">", *ROUTE_COLUMNS),
            "half_hours": F.floor(F.col("crs_elapsed_time") / 30),
        }

    def has_outcome(self) -> Column:
        """Return whether the flight operated and has a non-null delay and valid durations."""
        scheduled = F.col("crs_elapsed_time")
        actual = F.col("actual_elapsed_time")
        has_valid_durations = scheduled.between(1, MINUTES_PER_DAY) & actual.between(
            1, MINUTES_PER_DAY
        )
        return (
            ~is_flight_cancelled()
            & F.col("delay_time").isNotNull()
            & has_valid_durations
        )

    def _fit(self, flights: DataFrame) -> DataFrame:
        en_route_delay = F.col("actual_elapsed_time") - F.col("crs_elapsed_time")
        return fit_effects(
            flights, self.features(), [en_route_delay], huber_loss(self.TYPICAL_MINUTES)
        )

    def _results(self, *scores: Column) -> list[Column | str]:
        predicted = F.col("delay_time") + scores[0]
        actual = arrival_delay().alias("arrival_delay")
        return ["delay_time", actual, predicted.alias("predicted_delay")]


class DelayReasonPredictor(Predictor):
    """Predicts the probability ``p_<reason>`` of each main delay reason for a delayed flight."""

    OUTCOMES = ("delay_time", "is_delayed", "main_delay_reason")

    def features(self) -> dict[str, Column]:
        """Return the booking features plus the delay in log-scale buckets about 40% apart."""
        return {**super().features(), "delay_step": F.floor(2 * F.log2("delay_time"))}

    def has_outcome(self) -> Column:
        """Return whether the flight was delayed. Flights with no reason are scored but not trained on."""
        return F.col("is_delayed")

    def back_test(self, flights: DataFrame, cutoff: date) -> DataFrame:
        """Run the backtest, filtering out the on-time majority before their other fields are cast."""
        return super().back_test(flights.filter(self.has_outcome()), cutoff)

    def _fit(self, flights: DataFrame) -> DataFrame:
        reason = F.col("main_delay_reason")
        labels = [reason == name for name in DELAY_REASONS]
        return fit_effects(
            flights.filter(reason.isNotNull()), self.features(), labels, LOGISTIC_LOSS
        )

    def _results(self, *scores: Column) -> list[Column | str]:
        # Reasons are fitted one-vs-rest, so their probabilities must be normalised to sum to 1.
        probs = dict(zip(DELAY_REASONS, map(probability, scores), strict=True))
        total = sum(probs.values())
        normalized_probs = [
            (prob / total).alias(f"p_{name}") for name, prob in probs.items()
        ]
        return ["main_delay_reason", *normalized_probs]


def _flight_designator() -> Column:
    return F.concat(
        "airline_iata_code", F.lit(" "), F.col("flight_number").cast("string")
    )


def _back_test(
    predictor_cls: type[Predictor], spark: SparkSession, archive: str, cutoff: date
) -> DataFrame:
    return predictor_cls(new_run_dir(spark, "model")).back_test(
        read_archive_flights(spark, archive), cutoff
    )


def predict_departure_delay(
    spark: SparkSession, archive: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each flight's probability of a late departure from booking-time features.

    Trains `DepartureDelayPredictor` on an archive's flights before ``cutoff``, and scores the rest.
    """
    return _back_test(DepartureDelayPredictor, spark, archive, cutoff)


def predict_cancellation(
    spark: SparkSession, archive: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each flight's cancellation probability from booking-time features.

    Trains `CancellationPredictor` on an archive's flights before ``cutoff``, and scores the rest.
    """
    return _back_test(CancellationPredictor, spark, archive, cutoff)


def predict_arrival_delay(
    spark: SparkSession, archive: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each flight's arrival delay as of gate departure.

    Trains `ArrivalDelayPredictor` on an archive's flights before ``cutoff``, and scores the rest.
    """
    return _back_test(ArrivalDelayPredictor, spark, archive, cutoff)


def infer_delay_reason(
    spark: SparkSession, archive: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Infer the likely reason for each delayed flight, including those with no reported reason.

    Trains `DelayReasonPredictor` on an archive's flights before ``cutoff``, and scores the rest.
    """
    return _back_test(DelayReasonPredictor, spark, archive, cutoff)
