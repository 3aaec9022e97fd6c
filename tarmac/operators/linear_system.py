"""Distributed solver for sparse symmetric linear systems."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.storage.scratch import ScratchSpace, MaterializedTable

ENTRIES_PER_TASK = 2_000_000

_MAX_ITERATIONS = 10_000
_STATE_SCHEMA = "id long, ridge double, residual double, solution double, direction double, guess double"


def solve(
    matrix: MaterializedTable,
    equations: DataFrame,
    tolerance: float,
    scratch: ScratchSpace,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return the ``solution`` for each ``id``, with a residual norm of at most ``tolerance``.

    ``matrix`` is positive semi-definite and stores one triangle, including the diagonal, as
    ``(id, other, value)`` entries. ``equations`` has each ``id`` with its right-hand side
    ``target`` and a positive ``ridge`` term that is added to the diagonal.

    Uses the conjugate gradient method with a block Jacobi preconditioner. Unknowns are hashed into
    blocks of at most about ``entries_per_task`` entries, and each block is solved independently in
    a task. With a single block, the block solve is already the full solution.
    """
    block_count = matrix.count // entries_per_task + 1
    block, other_block = (
        F.pmod(F.xxhash64(name), F.lit(block_count)) for name in ("id", "other")
    )
    triangle = matrix.rows.select("id", "other", "value")
    entries = triangle.union(
        triangle.filter("id != other").select("other", "id", "value")
    )
    block_diagonal = entries.filter(block == other_block).withColumn("block", block)
    entries_by_block = block_diagonal.toDF("row", "column", "value", "block").groupBy(
        "block"
    )
    residual = F.col("residual")
    direction = F.col("direction")

    def solve_block(unknowns: pa.Table, block_entries: pa.Table) -> pa.Table:
        unknowns = unknowns.drop_columns("block").sort_by("id")
        ids, ridge, block_residual = (
            unknowns[name].to_numpy() for name in ("id", "ridge", "residual")
        )
        row_idx, col_idx = (
            np.searchsorted(ids, block_entries[name].to_numpy())
            for name in ("row", "column")
        )
        values = block_entries["value"].to_numpy()
        diagonal = ridge + np.bincount(row_idx, values * (row_idx == col_idx), len(ids))
        # Append the ridge entries so no row is empty, and sort by row so reduceat can sum each one.
        diag_idx = np.arange(len(ids))
        sort_order = np.argsort(np.append(row_idx, diag_idx))
        row_offsets = np.append(
            0, np.cumsum(np.bincount(row_idx, minlength=len(ids)) + 1)[:-1]
        )
        col_idx = np.append(col_idx, diag_idx)[sort_order]
        values = np.append(values, ridge)[sort_order]
        products = np.empty_like(values)
        block_solution = np.zeros(len(ids))
        block_direction = block_residual / diagonal
        rho = initial_rho = block_residual @ block_direction
        while (
            rho > 1e-18 * initial_rho or block_residual @ block_residual > tolerance**2
        ):
            block_direction.take(col_idx, out=products, mode="clip")
            matvec = np.add.reduceat(
                np.multiply(products, values, out=products), row_offsets
            )
            step_size = rho / (block_direction @ matvec)
            block_solution = block_solution + step_size * block_direction
            block_residual = block_residual - step_size * matvec
            rho, prev_rho = block_residual @ (block_residual / diagonal), rho
            block_direction = (
                block_residual / diagonal + rho / prev_rho * block_direction
            )
        return unknowns.append_column("guess", pa.array(block_solution))

    state = equations.select("id", "ridge", F.col("target").alias("residual"))
    state, prev_rho = (
        state.withColumns({"solution": F.lit(0.0), "direction": F.lit(0.0)}),
        1.0,
    )
    for _ in range(_MAX_ITERATIONS):
        cogrouped = (
            state.withColumn("block", block).groupBy("block").cogroup(entries_by_block)
        )
        preconditioned = cogrouped.applyInArrow(solve_block, _STATE_SCHEMA)
        preconditioned = scratch.store(
            "guess", preconditioned, left=F.sum(residual * F.col("guess"))
        )
        if not (rho := preconditioned.measured["left"]):
            return preconditioned.rows.select("id", "solution")
        if block_count == 1:
            return preconditioned.rows.select("id", F.col("guess").alias("solution"))

        with_direction = preconditioned.rows.withColumn(
            "direction", F.col("guess") + rho / prev_rho * direction
        )
        direction_lookup = MaterializedTable(
            with_direction, preconditioned.count
        ).lookup(F.col("id").alias("other"), "direction")
        products = entries.join(direction_lookup, "other").groupBy("id")
        products = products.agg(F.sum(F.col("value") * direction).alias("image"))
        matvec = F.zeroifnull("image") + F.col("ridge") * direction
        with_matvec = with_direction.join(products, "id", "left").withColumn(
            "image", matvec
        )
        with_matvec = scratch.store(
            "image", with_matvec, curvature=F.sum(direction * F.col("image"))
        )

        step_size, prev_rho = rho / with_matvec.measured["curvature"], rho
        updated_columns = {
            "solution": F.col("solution") + step_size * direction,
            "residual": residual - step_size * F.col("image"),
        }
        state = with_matvec.rows.withColumns(updated_columns).drop("guess", "image")
        if state.agg(F.sum(residual * residual)).first()[0] <= tolerance**2:
            return state.select("id", "solution")
    raise RuntimeError(f"the equations were not solved in {_MAX_ITERATIONS} passes")
