"""Feature attributions for a flight's predicted departure delay risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.learning.additive import AdditiveModel, probability
from tarmac.learning.predictors import DEFAULT_CUTOFF, DepartureDelayPredictor
from tarmac.model.flights import ROUTE_COLUMNS
from tarmac.model.views import read_archive_flights
from tarmac.operators.projection import select_without_inlining
from tarmac.workspace import new_run_dir


def explain_delay_risk(
    predictor: DepartureDelayPredictor, flights: DataFrame, typical_flights: DataFrame
) -> DataFrame:
    """Decompose each flight's delay ``probability`` into one ``<feature>_effect`` per feature.

    An effect is the feature's log-odds contribution relative to its mean over ``typical_flights``.
    The model is additive, so these are exact Shapley values: adding them to the log-odds of
    ``typical_probability`` gives the log-odds of ``probability``. ``main_risk`` is the feature
    level with the largest positive contribution, or null if none is positive.
    """
    model = AdditiveModel(flights.sparkSession, predictor.model_folder)
    level_cols = predictor.circumstances()
    effect_cols = [f"{name}_effect" for name in level_cols]

    def with_effects(df: DataFrame, *passthrough_cols: str) -> DataFrame:
        df = model.with_effects(
            select_without_inlining(df, *passthrough_cols, **level_cols), level_cols
        )
        return df.withColumns({name: F.col(name)[0] for name in effect_cols})

    mean_exprs = [F.zeroifnull(F.avg(name)) for name in effect_cols]
    means = with_effects(typical_flights).agg(*mean_exprs).first()
    typical_log_odds = F.lit(model.baseline[0] + sum(means))
    max_effect = F.greatest(*effect_cols)
    main_risk = F.get(
        F.array(*level_cols),
        F.array_position(F.array(*effect_cols), max_effect).cast("int") - 1,
    )
    return (
        with_effects(flights, "pk", *ROUTE_COLUMNS)
        .withColumns(
            {
                name: F.col(name) - mean
                for name, mean in zip(effect_cols, means, strict=True)
            }
        )
        .select(
            "pk",
            *ROUTE_COLUMNS,
            probability(sum(map(F.col, effect_cols), typical_log_odds)).alias(
                "probability"
            ),
            probability(typical_log_odds).alias("typical_probability"),
            F.when(max_effect > 0, main_risk).alias("main_risk"),
            *effect_cols,
        )
    )


def explain_delay_predictions(
    spark: SparkSession, archive: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on an archive's flights before ``cutoff``, and explain the predictions for the rest."""
    flights = read_archive_flights(spark, archive)
    train_df = flights.filter(F.col("dt") < cutoff)
    test_df = flights.filter(F.col("dt") >= cutoff)
    predictor = DepartureDelayPredictor(new_run_dir(spark, "model"))
    predictor.train(train_df)
    return explain_delay_risk(predictor, test_df, typical_flights=train_df)
