"""Connected components of many graphs at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.workspace import checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``graph``, ``node`` and ``component`` for undirected edges ``(graph, node, target)``.

    Each edge connects two distinct nodes, and a component is identified by its minimum node. Edges
    are reattached to smaller nodes until each component is a star centred on its minimum. The
    number of iterations grows with the logarithm of a component's size rather than its diameter
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    node = F.col("node")
    target = F.col("target")
    min_node = F.col("least")
    node_window = Window.partitionBy("graph", "node")
    neighbourhood_min = F.least(node, F.min(target).over(node_window))
    non_star_edge_count = F.count_if((min_node != node) & (min_node != target))
    while True:
        neighbours = _build_edges(edges, (node, target), (target, node)).distinct()
        neighbours, metrics = checkpoint_with_metrics(
            neighbours.withColumn("least", neighbourhood_min),
            off_star=non_star_edge_count,
        )
        if not metrics["off_star"]:
            return neighbours.select(
                "graph", node, min_node.alias("component")
            ).distinct()

        # Large-star, then small-star: attach larger, then smaller, neighbours to the local minimum.
        large_star_edges = _build_edges(
            neighbours.filter(target > node), (target, min_node)
        )
        edges = _build_edges(
            large_star_edges.withColumn("least", neighbourhood_min),
            (node, min_node),
            (target, min_node),
        )


def _build_edges(df: DataFrame, *endpoints: tuple[Column, Column]) -> DataFrame:
    """Emit one edge per row and pair of ``endpoints``, dropping self-loops."""
    edges = [F.struct(src.alias("node"), dst.alias("target")) for src, dst in endpoints]
    return df.select("graph", F.inline(F.array(*edges))).filter(
        F.col("node") != F.col("target")
    )
