"""Tests for the cost of a single fitting iteration."""

import pytest

from tarmac.operators.linear_system import solve
from tarmac.storage.scratch import ScratchSpace
from tests.support.rows import make_df
from tests.support.writes import capture_write_plans


def test_single_task_linear_system_is_solved_in_one_pass(spark):
    entries = [(0, 0, 3.0), (0, 1, 1.0), (1, 1, 2.0)]
    equations = make_df(
        spark, [(0, 6.0, 1.0), (1, 7.0, 1.0)], "id long, target double, ridge double"
    )
    solution = {}
    with ScratchSpace(spark) as scratch:
        matrix = scratch.store(
            "matrix", make_df(spark, entries, "id long, other long, value double")
        )

        def run_solver():
            solution.update(solve(matrix, equations, 1e-9, scratch).collect())

        assert len(capture_write_plans(spark, run_solver, "")) == 1
    assert solution == pytest.approx({0: 1.0, 1: 2.0})
