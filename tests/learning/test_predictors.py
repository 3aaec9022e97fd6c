"""Tests for per-flight predictors, evaluated on held-out flights."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.learning import predictors
from tarmac.learning.calibration import compute_calibration, delay_risk_calibration
from tarmac.learning.explanations import explain_delay_predictions, explain_delay_risk
from tarmac.learning.predictors import DEFAULT_CUTOFF
from tarmac.model.flights import DELAY_REASONS, scheduled_departure_hour
from tarmac.model.views import read_archive_flights
from tarmac.sources.schemas import FLIGHT_COLUMNS
from tests.support.compare import assert_same_rows, collect_rows, collect_values
from tests.support.rows import make_facts_df, flight, make_df

PREDICTOR_CLASSES = [
    predictors.DepartureDelayPredictor,
    predictors.CancellationPredictor,
    predictors.ArrivalDelayPredictor,
    predictors.DelayReasonPredictor,
]


@pytest.fixture(scope="module")
def dated(spark, sample_archive):
    flights = read_archive_flights(spark, sample_archive).where(F.col("dt").isNotNull())
    derived_cols = {
        "hour": scheduled_departure_hour(),
        "is_past": F.col("dt") < DEFAULT_CUTOFF,
    }
    return flights.withColumns(derived_cols).toArrow().to_pandas()


def area_under_curve(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_departure_delay_auc_beats_hourly_baseline(spark, sample_archive, dated):
    labeled = dated[dated.is_cancelled.ne(True) & dated.delay_time.notna()]
    train = labeled[labeled.is_past]
    holdout = labeled[~labeled.is_past]
    hourly_rates = holdout.hour.map(train.groupby("hour").is_delayed.mean()).fillna(
        train.is_delayed.mean()
    )

    predictions_df = predictors.predict_departure_delay(spark, sample_archive)
    result = predictions_df.toPandas()
    assert sorted(result.pk) == sorted(holdout.pk)
    baseline_auc = area_under_curve(holdout.is_delayed, hourly_rates)
    assert (
        area_under_curve(result.is_delayed, result.probability) >= baseline_auc + 0.02
    )

    bins = compute_calibration(predictions_df, "is_delayed").toPandas()
    calibration_errors = (bins.mean_probability - bins.observed_rate).abs()
    assert np.average(calibration_errors, weights=bins.flights) < 0.05


def test_cancellation_predictions_meet_min_auc_and_stay_near_base_rate(
    spark, sample_archive, dated
):
    labeled = dated.dropna(subset="is_cancelled")
    result = predictors.predict_cancellation(spark, sample_archive).toPandas()
    assert sorted(result.pk) == sorted(labeled[~labeled.is_past].pk)
    assert area_under_curve(result.is_cancelled, result.probability) >= 0.6
    assert (
        0.5
        < result.probability.mean() / labeled[labeled.is_past].is_cancelled.mean()
        < 2
    )


def test_arrival_delay_mae_beats_departure_delay_baseline(spark, sample_archive):
    result = predictors.predict_arrival_delay(spark, sample_archive).toPandas()
    baseline_mae = (result.delay_time - result.arrival_delay).abs().mean()
    assert (result.predicted_delay - result.arrival_delay).abs().mean(
        skipna=False
    ) <= 0.95 * baseline_mae


def test_delay_reason_log_loss_beats_class_prior_baseline(spark, sample_archive, dated):
    delayed = dated[dated.is_delayed]
    priors = delayed[delayed.is_past].main_delay_reason.value_counts(normalize=True)
    result = predictors.infer_delay_reason(spark, sample_archive).toPandas()
    assert sorted(result.pk) == sorted(delayed[~delayed.is_past].pk)

    probabilities = result.filter(regex="^p_")
    reason = result.main_delay_reason
    assert (probabilities > 0).all(axis=None) and np.allclose(
        probabilities.sum(axis=1), 1
    )
    log_loss = -sum(
        np.log(result[reason == name][f"p_{name}"]).sum() for name in DELAY_REASONS
    )
    assert log_loss <= 0.97 * -np.log(reason.dropna().map(priors)).sum()


@pytest.mark.parametrize("kind", PREDICTOR_CLASSES)
def test_predictions_have_no_target_leakage(spark, tmp_path, kind):
    delay_fields = {"dep_delay": "20", "nas_delay": "20"}
    train_rows = [flight(1, **delay_fields), flight(2), flight(3, cancelled="1")]
    kind(str(tmp_path / "model")).train(make_facts_df(spark, train_rows))

    outcome_fields = {
        "cancelled": "1",
        "actual_elapsed_time": "300",
        "weather_delay": "240",
    }
    pair_df = make_facts_df(
        spark,
        [
            flight(**delay_fields),
            flight(**delay_fields, **outcome_fields, arr_time="1450", air_time="1"),
        ],
    )
    predictions_df = kind(str(tmp_path / "model")).predict(pair_df)
    first, second = predictions_df.drop(*pair_df.columns, "arrival_delay").collect()
    assert first == second


@pytest.mark.parametrize("kind", PREDICTOR_CLASSES)
def test_predictions_are_finite_for_unseen_flights_without_history(
    spark, tmp_path, kind
):
    populated_cols = (
        "fl_date",
        "dep_delay",
        "cancelled",
        "crs_elapsed_time",
        "actual_elapsed_time",
    )
    null_fields = {name: None for name in FLIGHT_COLUMNS if name not in populated_cols}
    flights = make_facts_df(
        spark, [flight(dep_delay="5", **null_fields), flight(dep_delay="2147483647")]
    )
    predictions_df = kind(str(tmp_path / "model")).back_test(
        flights, cutoff=date(2016, 1, 1)
    )
    predicted_values = predictions_df.drop(*flights.columns).collect()
    assert len(predicted_values) == 2 and np.isfinite(predicted_values).all()


def test_explanations_match_predictions_and_identify_main_risk(spark, tmp_path):
    rows = [
        flight(
            number,
            origin=origin,
            op_carrier=carrier,
            dep_delay="30" if origin == "FOG" else "0",
        )
        for number in range(20)
        for origin in ("FOG", "SUN", None)
        for carrier in ("AA", "BB")
    ]
    flights = make_facts_df(spark, rows)
    predictor = predictors.DepartureDelayPredictor(str(tmp_path / "model"))
    predictor.train(flights)
    explanations_df = explain_delay_risk(predictor, flights, typical_flights=flights)

    columns = ("pk", "origin_airport", "probability")
    assert_same_rows(
        collect_rows(explanations_df, *columns),
        collect_rows(predictor.predict(flights), *columns),
    )
    assert set(
        collect_values(explanations_df.where("origin_airport = 'FOG'"), "main_risk")
    ) == {"origin=FOG"}
    assert np.allclose(explanations_df.toPandas().filter(regex="_effect$").mean(), 0)


def test_explanations_cover_holdout_and_calibration_bins_are_valid(
    spark, messy_archive
):
    cutoff = date(2016, 3, 20)
    holdout_df = read_archive_flights(spark, messy_archive).where(F.col("dt") >= cutoff)
    explanations_df = explain_delay_predictions(spark, messy_archive, cutoff)
    assert collect_values(explanations_df, "pk") == collect_values(holdout_df, "pk")
    bins = delay_risk_calibration(spark, messy_archive, cutoff).collect()
    assert bins and all(
        0 <= row.mean_probability - row.band_start < 0.05 for row in bins
    )


def test_calibration_bins_cover_zero_to_one_inclusive(spark):
    rows = [(0.0, False), (0.4, True), (0.5, True), (1.0, True)]
    bins = compute_calibration(
        make_df(spark, rows, "probability double, late boolean"), "late", bands=2
    )
    assert_same_rows(
        bins.collect(), [(0.0, 2, 0.2, 0.5, 0.18), (0.5, 2, 0.75, 1.0, 0.125)]
    )
