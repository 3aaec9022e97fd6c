"""Clustering of airports by delay rate, cancellation rate and delay reasons."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.concurrency import run_concurrently
from tarmac.model.flights import is_flight_cancelled
from tarmac.model.views import read_archive_flights
from tarmac.workspace import checkpoint_with_metrics

_MAX_ITERATIONS = 10_000


def airport_types(
    flights: DataFrame, clusters: int = 4, min_flights: int = 50, starts: int = 8
) -> DataFrame:
    """Return each origin's delay, cancellation and delay reason rates, and its k-means ``cluster``.

    Rates are scaled to unit standard deviation so they carry equal weight. K-means can converge to
    a poor local optimum, so it is run with ``starts`` seeds and the lowest-cost model is used.
    """
    reason = F.col("main_delay_reason")
    conditions = {
        "delay_rate": F.col("is_delayed"),
        "cancel_rate": is_flight_cancelled(),
        **{f"{name}_rate": reason == name for name in ("carrier", "weather", "nas")},
    }
    rates = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    profiles_df, stddevs = checkpoint_with_metrics(
        flights.dropna(subset="origin_airport")
        .groupBy("origin_airport")
        .agg(F.count("*").alias("flights"), *rates)
        .filter(F.col("flights") >= min_flights)
        .drop("flights"),
        **{
            name: F.when(F.max(name) > F.min(name), F.stddev_pop(name))
            for name in conditions
        },
    )
    scaled_cols = [F.col(name) / stddev for name, stddev in stddevs.items() if stddev]
    if not scaled_cols:
        return profiles_df.withColumn("cluster", F.lit(0))

    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    # Each initialisation step finds a new centroid, so even a small dataset fills all clusters.
    params = {"k": clusters, "initSteps": clusters - 1, "predictionCol": "cluster"}
    estimators = [
        KMeans(seed=seed, maxIter=_MAX_ITERATIONS, **params) for seed in range(starts)
    ]
    models = run_concurrently(
        flights.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    if any(model.summary.numIter >= _MAX_ITERATIONS for model in models):
        raise RuntimeError(f"k-means did not converge in {_MAX_ITERATIONS} passes")
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def cluster_airports(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster airports by their departure delay and cancellation patterns.

    Runs `airport_types` on an archive.
    """
    return airport_types(read_archive_flights(spark, archive))
