"""Calibration metrics to check whether predicted probabilities can be shown to travellers as is."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.learning.predictors import DEFAULT_CUTOFF, predict_departure_delay


def compute_calibration(
    predictions: DataFrame, label_col: str, bands: int = 20
) -> DataFrame:
    """Compare predicted and observed rates in ``bands`` equal-width bins of ``probability``.

    In a well-calibrated model, ``mean_probability`` and ``observed_rate`` agree in every bin. The
    ``brier_score`` is the mean squared difference between the probability and the label.
    """
    probability = F.col("probability")
    label = F.col(label_col).cast("int")
    bin_idx = F.least(F.floor(probability * bands), F.lit(bands - 1))
    return predictions.groupBy((bin_idx / bands).alias("band_start")).agg(
        F.count("*").alias("flights"),
        F.avg(probability).alias("mean_probability"),
        F.avg(label).alias("observed_rate"),
        F.avg(F.pow(probability - label, 2)).alias("brier_score"),
    )


def delay_risk_calibration(
    spark: SparkSession, archive: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Run `compute_calibration` on an archive's departure delay predictions from ``cutoff`` on."""
    return compute_calibration(
        predict_departure_delay(spark, archive, cutoff), "is_delayed"
    )
