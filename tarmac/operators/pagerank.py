"""Distributed weighted PageRank."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.lookup import Lookup
from tarmac.workspace import checkpoint_with_metrics

_STEPS_PER_PASS = 8
_MAX_PASSES = 200
_EDGE_BYTES_PER_TASK = 4 * 1024 * 1024


def pagerank(
    weighted_edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute a ``score`` per ``node`` from edges ``(node, target, share)``.

    Each node's outgoing ``share`` weights must sum to 1. Dangling nodes distribute their score
    uniformly, like teleportation. The scores are therefore proportional to the solution of
    ``x = 1 + damping * inflow(x)``, which needs no global sum between steps. Iteration stops when
    no score's relative change in a step exceeds ``tolerance``.

    Plain iteration converges slowly on graphs with two-node cycles or disconnected components.
    Each pass therefore runs several steps and restarts from their best linear combination (reduced
    rank extrapolation), which roughly halves the step count. Only the few inner products that
    determine the combination are collected to the driver.
    """
    nodes = weighted_edges.select(
        F.explode(F.array("node", "target")).alias("node")
    ).distinct()
    # Zero-weight self-loops preserve each node's score history through the aggregation.
    self_loops = nodes.select(
        "node", F.col("node").alias("target"), F.lit(0.0).alias("share")
    )
    edge_lookup = Lookup(
        weighted_edges.select("node", "target", "share").unionByName(self_loops),
        ["node"],
    )

    # Scores have one row per node, so this join needs no hot key detection.
    edges = (
        F.broadcast(edge_lookup.table) if edge_lookup.is_small else edge_lookup.table
    )

    # Each step is cheap, so scale the partition count with the graph size to avoid tiny tasks.
    partition_count = max(1, math.ceil(edge_lookup.size / _EDGE_BYTES_PER_TASK))

    # The columns x0, x1, ... hold a node's latest scores; each step shifts them by one.
    history = [F.col(f"x{step}") for step in range(_STEPS_PER_PASS + 1)]
    latest_score = history[-1]
    is_self_loop = F.col("node") == F.col("target")
    shifted_history = [F.max(F.when(is_self_loop, score)) for score in history[1:]]
    step_aggregates = _to_history_columns(
        [*shifted_history, 1 + damping * F.sum(F.col("share") * latest_score)]
    )

    deltas = [f"(x{step + 1} - x{step})" for step in range(_STEPS_PER_PASS)]
    scale = f"greatest(x{_STEPS_PER_PASS}, 1)"
    inner_products = ", ".join(
        f"sum({delta_a} * {delta_b} / {scale})"
        for delta_a in deltas
        for delta_b in deltas
    )
    metric_exprs = {
        "total": F.sum(latest_score),
        "move": F.expr(f"max(abs({deltas[-1]}) / {scale})"),
        "products": F.expr(f"array({inner_products})"),
    }

    scores = nodes.withColumn("start", F.lit(1.0))
    initial_history = [F.col("start")] * len(history)
    for _ in range(_MAX_PASSES):
        scores = scores.repartition(partition_count, "node").select(
            "node", *_to_history_columns(initial_history)
        )
        for _ in range(_STEPS_PER_PASS):
            contributions = scores.join(edges, "node")
            scores = contributions.groupBy(F.col("target").alias("node")).agg(
                *step_aggregates
            )
        scores, metrics = checkpoint_with_metrics(scores, **metric_exprs)
        if (metrics["move"] or 0.0) <= tolerance:
            return scores.select(
                "node", (latest_score / (metrics["total"] or 1.0)).alias("score")
            )
        scores = scores.select(
            "node", _extrapolate_scores(metrics["products"]).alias("start")
        )
    raise ArithmeticError(f"PageRank did not settle within a tolerance of {tolerance}")


def _to_history_columns(scores: list[Column]) -> list[Column]:
    return [score.alias(f"x{step}") for step, score in enumerate(scores)]


def _extrapolate_scores(inner_products: list[float]) -> Column:
    """Return the weighted mean of a pass's scores that minimizes the combined delta's norm."""
    gram = np.reshape(inner_products, (_STEPS_PER_PASS, _STEPS_PER_PASS))
    norms = np.sqrt(np.diag(gram))
    regularized_gram = gram / np.outer(norms, norms) + 1e-13 * np.eye(_STEPS_PER_PASS)
    weights = np.linalg.solve(regularized_gram, 1 / norms) / norms
    weights /= weights.sum()
    return sum(
        F.col(f"x{step + 1}") * float(weight) for step, weight in enumerate(weights)
    )
