"""Tests that fitting deduplicates training examples and weights them by count."""

import pytest
from pyspark.sql import functions as F

from tarmac.learning import additive
from tarmac.learning.additive import SQUARED_LOSS, fit_effects
from tests.support.rows import make_df


def test_examples_are_deduplicated_and_weighted(spark, monkeypatch):
    original_blocks = additive._blocks
    example_counts = []

    def blocks_spy(examples, *args):
        example_counts.append(examples.count)
        return original_blocks(examples, *args)

    monkeypatch.setattr(additive, "_blocks", blocks_spy)
    rows = [("x", 4.0)] * 30 + [("x", 0.0)] * 10 + [("y", 2.0)] * 10 + [(None, 9.0)] * 5
    train_df = make_df(spark, rows, "a string, lost double")
    effects_df = fit_effects(
        train_df, {"a": F.col("a")}, [F.col("lost")], SQUARED_LOSS, penalty=10
    )
    effects = {name: effect for name, (effect,) in effects_df.collect()}
    assert effects == pytest.approx({"a=x": 120 / 50, "a=y": 20 / 20})
    assert example_counts == [4]
