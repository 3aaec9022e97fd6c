import math
from collections import Counter

import pytest

from tarmac.operators import sampling
from tarmac.operators.sampling import stratified_sample
from tests.support.compare import collect_rows
from tests.support.rows import make_df

SIZES = {None: 1, "few": 10, "eleven": 11, "many": 3000}
SCHEMA = "stratum string, item int"

# A third of the rows in each stratum are duplicates with a null item.
ROWS = [
    (name, item if item % 3 else None)
    for name, size in SIZES.items()
    for item in range(size)
]


@pytest.fixture(scope="module")
def sample(spark):
    return collect_rows(
        stratified_sample(make_df(spark, ROWS, SCHEMA), ["stratum"], one_in=10)
    )


def test_sample_is_proportional_and_weights_sum_to_stratum_size(sample):
    for name, size in SIZES.items():
        weights = [weight for stratum, _, weight in sample if stratum == name]
        assert len(weights) == math.ceil(size / 10)
        assert sum(weights) == pytest.approx(size)


def test_samples_without_replacement_and_treats_duplicates_as_separate_rows(sample):
    sample_counts = Counter(row[:2] for row in sample)
    assert sample_counts <= Counter(ROWS)
    assert 70 < sample_counts["many", None] < 130


def test_sample_depends_on_seed_but_not_row_order(spark, sample):
    reordered_df = make_df(spark, ROWS[::-1], SCHEMA).repartition(5)
    assert (
        collect_rows(stratified_sample(reordered_df, ["stratum"], one_in=10)) == sample
    )
    assert (
        collect_rows(stratified_sample(reordered_df, ["stratum"], one_in=10, seed=1))
        != sample
    )


def test_large_input_optimisations_do_not_change_sample(spark, sample, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES_PER_CHUNK", 7)
    monkeypatch.setattr(sampling, "_TICKETS_PER_BUCKET", 20)
    df = make_df(spark, ROWS, SCHEMA)
    assert (
        collect_rows(stratified_sample(df, ["stratum"], one_in=10, margin=0.0))
        == sample
    )
