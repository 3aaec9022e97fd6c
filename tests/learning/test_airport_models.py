from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.learning.attribution import FACTORS, delay_effects, factor_effects
from tarmac.learning.clusters import airport_types, cluster_airports
from tarmac.learning.forecast import delay_forecast, forecast_airport_delays
from tarmac.learning.predictors import DEFAULT_CUTOFF
from tarmac.model.flights import is_flight_cancelled
from tarmac.model.views import read_archive_flights
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_facts_df, flight


def assert_ridge_solution(flights):
    valid_df = (
        flights.where(~is_flight_cancelled())
        .select(*FACTORS.values(), "delay_time")
        .dropna()
    )
    pdf = valid_df.toDF(*FACTORS, "delay").toArrow().to_pandas()
    one_hot = pd.get_dummies(
        pdf[list(FACTORS)].astype(str), prefix_sep="=", dtype=float
    )
    design = one_hot.to_numpy()
    centered_delay = pdf.delay - pdf.delay.mean()
    expected = np.linalg.solve(
        design.T @ design + 100 * np.eye(design.shape[1]), design.T @ centered_delay
    )

    actual = factor_effects(flights).collect()
    assert {
        f"{row.factor}={row.level}": (row.flights, row.effect) for row in actual
    } == {
        level: (one_hot[level].sum(), pytest.approx(effect, rel=1e-3, abs=0.01))
        for level, effect in zip(one_hot, expected)
    }


@pytest.mark.parametrize("archive", ["sample", "messy"], indirect=True)
def test_effects_match_ridge_solution(spark, archive):
    assert_ridge_solution(read_archive_flights(spark, archive))


def test_effects_match_ridge_solution_with_many_nearly_collinear_levels(spark):
    # Airline and origin are almost perfectly correlated, and the dates span four years.
    rows = [
        flight(
            day=str(date(2012, 1, 1) + timedelta(n % 1461)),
            op_carrier=f"A{n % 5}",
            origin=f"O{n % 5 if n % 997 else 0}",
            dep_delay=str(40 * (n % 5) + n * n % 31),
        )
        for n in range(6000)
    ]
    assert_ridge_solution(make_facts_df(spark, rows))


def test_constant_delays_have_zero_effects(spark):
    effects_df = factor_effects(
        make_facts_df(spark, [flight(dep_delay="7", origin="A=B")] * 2)
    )
    expected = [("airline", "AA"), ("day", "2016-01-01"), ("origin", "A=B")]
    assert collect_rows(effects_df) == [(*level, 2, 0.0) for level in expected]


def test_forecast_beats_overall_rate_baseline(spark, sample_archive):
    train_df = read_archive_flights(spark, sample_archive).where(
        F.col("dt") < DEFAULT_CUTOFF
    )
    base_rate = train_df.agg(F.avg(F.col("is_delayed").cast("int"))).first()[0]
    result = forecast_airport_delays(spark, sample_archive).toPandas()
    assert result.forecast.between(0, result.flights).all()
    baseline_mse = ((base_rate * result.flights - result.delayed) ** 2).mean()
    assert ((result.forecast - result.delayed) ** 2).mean() <= 0.95 * baseline_mse


def test_forecast_does_not_leak_same_day_or_future_data(spark, messy_archive):
    start, day = date(2016, 3, 5), date(2016, 3, 10)
    flights = read_archive_flights(spark, messy_archive)
    delay = F.when(F.col("dt") >= day, 99).otherwise(F.col("delay_time"))
    altered_flights = flights.withColumns(
        {"delay_time": delay, "is_delayed": delay > 0}
    )
    forecasts = [
        delay_forecast(df, start).where(F.col("dt") <= day).drop("delayed").collect()
        for df in (flights, altered_flights)
    ]
    assert forecasts[0]
    assert_same_rows(*forecasts)


@pytest.mark.parametrize("history", [[], [flight(day="2015-12-31", origin="OLD")]])
def test_forecast_handles_airport_without_history(spark, history):
    (row,) = delay_forecast(
        make_facts_df(spark, [*history, flight()]), date(2016, 1, 1)
    ).collect()
    assert 0 <= row.forecast <= 1


def make_airport_flights(spark, disruption_counts):
    """Build 50 flights per airport from each airport's (delayed, cancelled) counts."""
    rows = [
        flight(
            origin=f"A{index}",
            dep_delay=str(n_delayed - n),
            cancelled=str(int(n < n_cancelled)),
        )
        for index, (n_delayed, n_cancelled) in enumerate(disruption_counts)
        for n in range(50)
    ]
    return make_facts_df(
        spark, [*rows, flight(origin="too small"), *[flight(origin=None)] * 50]
    )


def test_clustering_minimizes_inertia(spark):
    disruption_counts = [(2, 0), (5, 1), (20, 0), (26, 3), (45, 2), (8, 9), (30, 12)]
    result = (
        airport_types(make_airport_flights(spark, disruption_counts))
        .orderBy("origin_airport")
        .toPandas()
    )
    assert np.allclose(result[["delay_rate", "cancel_rate"]] * 50, disruption_counts)
    points = disruption_counts / np.std(disruption_counts, axis=0)

    def compute_inertia(labels):
        clusters = [points[np.equal(labels, label)] for label in set(labels)]
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    min_inertia = min(
        compute_inertia((0, *labels))
        for labels in product(range(4), repeat=len(points) - 1)
    )
    assert compute_inertia(list(result.cluster)) == pytest.approx(min_inertia)


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_few_distinct_airport_profiles_get_one_cluster_each(spark, kinds):
    disruption_counts = [(0, 0), (50, 50), (1, 0), (0, 1)][:kinds] * 3
    clusters_df = airport_types(make_airport_flights(spark, disruption_counts))
    assert (
        len(set(collect_rows(clusters_df, "delay_rate", "cancel_rate", "cluster")))
        == kinds
    )
    assert len(set(collect_rows(clusters_df, "cluster"))) == kinds


@pytest.mark.parametrize(
    "query", [delay_effects, forecast_airport_delays, cluster_airports]
)
def test_empty_archive_returns_no_rows(spark, empty_archive, query):
    assert query(spark, empty_archive).collect() == []
