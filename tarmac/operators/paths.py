"""Distributed best-path search over a graph."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.dedup import keep_first
from tarmac.operators.lookup import Lookup, estimate_row_bytes
from tarmac.session import maximize_parallelism
from tarmac.workspace import checkpoint_with_metrics


def propagate_min_labels(
    seeds: DataFrame,
    keys: Sequence[str],
    label_cols: Sequence[str],
    edges: Lookup,
    relax_edges: Callable[[DataFrame], DataFrame],
    join_edges: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the minimum label per key reachable from ``seeds`` over any number of ``edges``.

    ``relax_edges`` takes rows with the seed schema, each joined to an edge, and returns candidate
    labels for the destination nodes. Each iteration expands only the frontier (the labels improved
    by the previous iteration) and ends with a checkpoint. The smaller of the frontier and the edges
    is the lookup side of the join. For nodes with many labels and many edges, ``join_edges``
    replaces that join: it receives all labels, with the frontier flagged as ``_fresh``, and returns
    only the (label, edge) pairs worth relaxing.

    There is no iteration limit. The search runs until convergence, so the graph must not have a
    cycle that lowers a label indefinitely.
    """
    frontier_bytes = F.sum(F.when(F.col("_fresh"), estimate_row_bytes(seeds)))
    candidates = seeds.withColumn("_fresh", F.lit(True))
    while True:
        best = keep_first(candidates, keys, [*label_cols, "_fresh"])
        # Keep parallelism high: a few labels at a hub can fan out into many candidates.
        with maximize_parallelism(seeds.sparkSession):
            best, metrics = checkpoint_with_metrics(best, size=frontier_bytes)
        if not metrics["size"]:
            return best.drop("_fresh")
        if join_edges:
            joined = join_edges(best)
        else:
            frontier = Lookup(
                best.filter("_fresh").drop("_fresh"), edges.on, metrics["size"]
            )
            smaller, larger = sorted([edges, frontier], key=lambda side: side.size)
            joined = smaller.join(larger.table, "inner")
        new_candidates = relax_edges(joined).withColumn("_fresh", F.lit(True))
        candidates = best.withColumn("_fresh", F.lit(False)).unionByName(new_candidates)
