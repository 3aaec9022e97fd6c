"""Tests that additive models converge to the minimum loss for every feature level."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.learning import additive
from tarmac.learning.additive import (
    BASELINE,
    LOGISTIC_LOSS,
    AdditiveModel,
    fit_effects,
    huber_loss,
)
from tarmac.operators.linear_system import solve
from tarmac.operators.lookup import BROADCAST_LIMIT_SETTING
from tarmac.storage.scratch import ScratchSpace
from tarmac.workspace import create_local_df
from tests.support.compare import final_plan
from tests.support.rows import make_df


def test_solves_linear_system_across_multiple_tasks(spark):
    rng = np.random.default_rng(1)
    design = rng.normal(size=(4, 7))
    target = rng.normal(size=7)
    matrix = design.T @ design
    entries = [
        (row, column, matrix[row, column])
        for row in range(7)
        for column in range(row + 1)
    ]
    rhs_rows = [(i, value, 0.5) for i, value in enumerate(target)]
    equations = make_df(spark, rhs_rows, "id long, target double, ridge double")
    with ScratchSpace(spark) as scratch:
        stored_matrix = scratch.store(
            "matrix", make_df(spark, entries, "id long, other long, value double")
        )
        actual = sorted(
            solve(
                stored_matrix, equations, 1e-7, scratch, entries_per_task=10
            ).collect()
        )
    expected = np.linalg.solve(matrix + 0.5 * np.eye(7), target)
    assert [solution for _, solution in actual] == pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"a": rng.choice(list("xyz"), 3000), "b": rng.choice(["p", "q", None], 3000)}
    )
    pdf["late"] = (rng.random(3000) < np.where(pdf.a == "x", 0.6, 0.01)).astype(float)
    pdf["lost"] = 20 * (pdf.b == "p") + rng.standard_cauchy(3000) * 5
    pdf.loc[0] = ["once", "p", 1.0, 900.0]
    return pdf


@pytest.mark.parametrize(
    ("label", "loss", "slope"),
    [
        ("late", LOGISTIC_LOSS, lambda score, label: 1 / (1 + np.exp(-score)) - label),
        ("lost", huber_loss(45), lambda score, label: np.clip(score - label, -45, 45)),
    ],
)
def test_fit_converges_and_learns_effect_for_rarest_level(
    spark, examples, label, loss, slope
):
    train_df = make_df(
        spark, examples.to_dict("records"), f"a string, b string, {label} double"
    )
    effects_df = fit_effects(
        train_df, {name: F.col(name) for name in "ab"}, [F.col(label)], loss
    )
    effects = pd.Series({name: effect for name, (effect,) in effects_df.collect()})
    design = pd.get_dummies(examples[["a", "b"]], prefix_sep="=", dtype=float)
    design[BASELINE] = 1.0
    ridge = np.where(effects.index == BASELINE, 0.1, 10)
    gradient = design.T @ slope(design @ effects, examples[label]) + ridge * effects
    assert gradient.abs().max() < 0.01 and effects["a=once"] > 0.05


def test_fit_raises_if_not_converged_within_max_steps(spark, examples, monkeypatch):
    monkeypatch.setattr(additive, "_MAX_STEPS", 1)
    train_df = make_df(spark, examples.to_dict("records"), "a string, late double")
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_effects(train_df, {"a": F.col("a")}, [F.col("late")], LOGISTIC_LOSS)


@pytest.mark.parametrize(
    ("label", "loss", "slope"),
    [
        ("late", LOGISTIC_LOSS, lambda score, label: 1 / (1 + np.exp(-score)) - label),
        ("lost", huber_loss(45), lambda score, label: np.clip(score - label, -45, 45)),
    ],
)
def test_high_cardinality_feature_converges_without_growing_linear_system(
    spark, examples, monkeypatch, label, loss, slope
):
    matrix_sizes = []

    def solve_spy(matrix, *args):
        matrix_sizes.append(matrix.count)
        return solve(matrix, *args)

    monkeypatch.setattr(additive, "solve", solve_spy)
    monkeypatch.setattr(additive, "_EXAMPLES_PER_BLOCK", 1000, raising=False)
    pdf = examples.assign(
        c=[f"n{i % 1200}" for i in range(2600)] + ["busy", None] * 200
    )
    train_df = make_df(
        spark, pdf.to_dict("records"), f"a string, b string, c string, {label} double"
    )
    effects_df = fit_effects(
        train_df, {name: F.col(name) for name in "abc"}, [F.col(label)], loss
    )
    effects = pd.Series({name: effect for name, (effect,) in effects_df.collect()})
    design = pd.get_dummies(pdf[["a", "b", "c"]], prefix_sep="=", dtype=float)
    design[BASELINE] = 1.0
    ridge = np.where(effects.index == BASELINE, 0.1, 10)
    gradient = design.T @ slope(design @ effects, pdf[label]) + ridge * effects
    assert gradient.abs().max() < 0.01 and max(matrix_sizes) <= 36


def test_scoring_shuffles_only_for_high_cardinality_feature(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    effects = [
        (BASELINE, [1.0]),
        ("a=x", [2.0]),
        *((f"b={i}", [i / 2]) for i in range(100)),
    ]
    effects_df = create_local_df(
        session, effects, "circumstance string, effects array<double>"
    )
    effects_df.write.parquet(str(tmp_path / "model"))
    model = AdditiveModel(session, str(tmp_path / "model"))
    features_df = make_df(
        session, [("a=x", "b=8"), ("a=y", None)], "a string, b string"
    )
    scores_df = model.with_effects(features_df, "ab").select(model.scores("ab"))
    assert final_plan(scores_df).count("SortMergeJoin") == 1
    assert sorted(scores_df.collect()) == [(1.0,), (7.0,)]
