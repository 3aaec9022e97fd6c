"""Build an approximate k-nearest-neighbour graph with NN-descent.

A neighbour's neighbour is likely to be a neighbour. Each iteration joins the edges with the
vectors, groups each node's neighbours and compares them pairwise (Dong, Charikar and Li,
"Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures", 2011).

Every iteration shuffles each vector to all of its neighbours, and with random initialization the
iteration count grows with the table size. The graph is therefore initialized with the nearest
neighbours among nodes that share a pivot.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tarmac.llm import ragged
from tarmac.llm.samples import sample_by_hash
from tarmac.llm.tasks import ship_library
from tarmac.storage.scratch import ScratchSpace, MaterializedTable

_VALUES_PER_TASK = 4_000_000
_DISTANCES_PER_BATCH = 2**18
# Initialization: the number of nearest-pivot buckets per node, and the approximate max bucket size.
_FIRST_CIRCLES, _CIRCLE_NODES = 12, 3072
# Pivots are sampled from the nodes; this caps their total number of vector components.
_PIVOT_VALUES = 2**20
_ADJACENCY_SCHEMA = "neighbours array<long>, distances array<double>"


def build_knn_graph(
    points: MaterializedTable, scratch: ScratchSpace, degree: int, tolerance: float
) -> MaterializedTable:
    """Build a k-NN graph with columns ``node``, ``vector`` and ``neighbours``.

    All vectors must have the dimension given by the ``width`` metric of ``points``. A node's
    neighbours are the ``degree`` nearest nodes found, plus up to ``degree`` reverse neighbours.
    Iteration stops once the fraction of updated edges is at most ``tolerance``. For nodes with a
    high in-degree, a different sample of reverse neighbours is compared in each iteration.
    """
    ship_library(scratch.spark)
    n_blocks = (
        points.count * 2 * degree * points.measured["width"] // _VALUES_PER_TASK + 1
    )
    vector_type = points.rows.schema["vector"].dataType.simpleString()

    def group_by_block(df: DataFrame, key: str) -> GroupedData:
        return df.withColumn("block", F.pmod(F.xxhash64(key), F.lit(n_blocks))).groupBy(
            "block"
        )

    def generate_proposals(graph: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
        kth_distance = F.coalesce(F.get("distances", degree - 1), F.lit(float("inf")))
        members = neighbourhoods.join(
            graph.select("node", "vector", kth_distance.alias("reach")), "node"
        )
        return group_by_block(members, "host").applyInArrow(
            lambda block: _propose_neighbours(block, degree),
            f"node long, {_ADJACENCY_SCHEMA}",
        )

    def update_graph(graph: DataFrame, proposals: DataFrame) -> MaterializedTable:
        cogrouped = group_by_block(graph, "node").cogroup(
            group_by_block(proposals, "node")
        )
        merged = cogrouped.applyInArrow(
            lambda block, block_proposals: _merge_proposals(
                block, block_proposals, degree
            ),
            f"node long, vector {vector_type}, {_ADJACENCY_SCHEMA}, is_new array<boolean>",
        )
        n_new_edges = F.sum(F.size(F.array_remove("is_new", False)))
        return scratch.store("graph", merged, renewed=n_new_edges)

    empty_graph = points.rows.select(
        "node",
        "vector",
        F.array().cast("array<long>").alias("neighbours"),
        F.array().cast("array<double>").alias("distances"),
    )
    initial_proposals = _group_by_nearest_pivots(points, scratch).applyInArrow(
        lambda bucket: _find_bucket_neighbours(bucket, degree),
        f"node long, {_ADJACENCY_SCHEMA}",
    )
    graph, iteration = update_graph(empty_graph, initial_proposals), 0
    while graph.measured["renewed"] > tolerance * degree * graph.count:
        iteration += 1
        sample_order = [F.desc("is_new"), F.xxhash64("node", "host", F.lit(iteration))]
        neighbourhoods = _outgoing_edges(graph.rows).unionByName(
            _incoming_edges(graph.rows, sample_order, degree)
        )
        graph = update_graph(
            graph.rows, generate_proposals(graph.rows, neighbourhoods.drop("distance"))
        )

    incoming = _incoming_edges(graph.rows, [F.col("distance"), F.col("node")], degree)
    incoming = incoming.groupBy("host").agg(F.collect_list("node").alias("sources"))
    all_neighbours = F.array_union(
        "neighbours", F.coalesce("sources", "neighbours")
    ).alias("neighbours")
    with_incoming = graph.rows.join(incoming, F.col("node") == F.col("host"), "left")
    return scratch.store(
        "graph", with_incoming.select("node", "vector", all_neighbours)
    )


def _group_by_nearest_pivots(
    points: MaterializedTable, scratch: ScratchSpace
) -> GroupedData:
    """Bucket nodes by each of their nearest pivots, salting oversized buckets to split them."""
    target_pivots = 2 * _FIRST_CIRCLES * points.count // _CIRCLE_NODES
    target_pivots = min(target_pivots, _PIVOT_VALUES // points.measured["width"] + 1)
    n_pivots = target_pivots if points.count > _CIRCLE_NODES else 1
    sample = (
        sample_by_hash(points.rows, points.count, n_pivots, "node")
        .select("vector")
        .toArrow()
    )
    pivots = ragged.to_matrix(sample["vector"])

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot_ids, _ = _find_k_nearest(
                ragged.to_matrix(batch["vector"]), pivots, _FIRST_CIRCLES
            )
            offsets = np.arange(len(pivot_ids) + 1) * pivot_ids.shape[1]
            yield batch.append_column(
                "hosts", ragged.to_lists(pivot_ids.ravel(), offsets)
            )

    nodes = points.rows.select("node", "vector")
    assignments = nodes.mapInArrow(
        assign_pivots, f"{nodes.schema.toDDL()}, hosts array<long>"
    )
    assignments = scratch.store("circles", assignments).rows
    members = assignments.select("node", "vector", F.explode("hosts").alias("host"))
    with_split_counts = scratch.splitter(members, "host", F.lit(1), _CIRCLE_NODES)
    salt = F.pmod(F.xxhash64("node", "host"), "pieces")
    return with_split_counts(members).withColumn("piece", salt).groupBy("host", "piece")


def _find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each query's ``k`` nearest ``candidates``."""
    k = min(k, len(candidates))
    queries, candidates = (
        np.subtract(matrix, candidates[0], dtype=float)
        for matrix in (queries, candidates)
    )
    sq_norms = np.einsum("ij,ij->i", candidates, candidates)
    scaled_candidates = -2 * candidates.T
    results = []
    batch_size = _DISTANCES_PER_BATCH // len(candidates) + 1
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        distances = batch @ scaled_candidates
        distances += sq_norms
        indices = np.argpartition(distances, k - 1)[:, :k].copy()
        query_sq_norms = np.einsum("ij,ij->i", batch, batch)[:, None]
        results.append(
            (indices, np.take_along_axis(distances, indices, axis=1) + query_sq_norms)
        )
    return tuple(map(np.concatenate, zip(*results)))


def _find_bucket_neighbours(bucket: pa.Table, degree: int) -> pa.Table:
    """Find each node's nearest neighbours within a bucket, excluding the node itself."""
    bucket = bucket.sort_by("node")
    node = bucket["node"].to_numpy()
    vectors = ragged.to_matrix(bucket["vector"])
    indices, distances = _find_k_nearest(vectors, vectors, degree + 1)
    not_self = node[indices] != node[:, None]
    offsets = ragged.lengths_to_offsets(not_self.sum(axis=1))
    return pa.table(
        {
            "node": node,
            "neighbours": ragged.to_lists(node[indices[not_self]], offsets),
            "distances": ragged.to_lists(distances[not_self], offsets),
        }
    )


def _outgoing_edges(graph: DataFrame) -> DataFrame:
    """Explode the adjacency lists into one row per edge from ``host`` to ``node``."""
    edges = F.inline(F.arrays_zip("neighbours", "distances", "is_new"))
    return graph.select("node", edges).toDF("host", "node", "distance", "is_new")


def _incoming_edges(graph: DataFrame, order_by: list[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` incoming edges per ``host``. The limit is also applied map-side."""
    edges = _outgoing_edges(graph).toDF("node", "host", "distance", "is_new")
    rank = F.row_number().over(Window.partitionBy("host").orderBy(*order_by))
    return edges.withColumn("place", rank).filter(F.col("place") <= limit).drop("place")


class _Edges(NamedTuple):
    node: np.ndarray
    neighbour: np.ndarray
    distance: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Edges:
        neighbour, offsets = ragged.from_lists(table["neighbours"])
        distance, _ = ragged.from_lists(table["distances"])
        return cls(
            table["node"].to_numpy()[ragged.parent_indices(offsets)],
            neighbour,
            distance,
        )

    def nearest(self, degree: int) -> np.ndarray:
        """Return the indices of each node's ``degree`` shortest edges, ordered by distance.

        Edges are deduplicated, keeping the first occurrence.
        """
        indices = np.lexsort((self.neighbour, self.node))
        indices = indices[
            ragged.run_offsets(self.node[indices], self.neighbour[indices])[:-1]
        ]
        indices = indices[np.lexsort((self.distance[indices], self.node[indices]))]
        return indices[
            ragged.concat_ranges(0, np.diff(ragged.run_offsets(self.node[indices])))
            < degree
        ]

    def lists(self, indices: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        return {
            "neighbours": ragged.to_lists(self.neighbour[indices], offsets),
            "distances": ragged.to_lists(self.distance[indices], offsets),
        }


def _propose_neighbours(members: pa.Table, degree: int) -> pa.Table:
    """Run the local join: find each node's nearest candidates among nodes sharing a ``host``.

    A candidate's squared distance must be below the node's ``reach``. A pair is considered only if
    at least one of the two is a new neighbour of the host.
    """
    host, node, is_new, kth_distance = (
        members[name].to_numpy() for name in ("host", "node", "is_new", "reach")
    )
    vectors = ragged.to_matrix(members["vector"])
    rows = np.lexsort((~is_new, node, host))
    rows = rows[ragged.run_offsets(host[rows], node[rows])[:-1]]
    offsets = ragged.run_offsets(host[rows])
    padded_groups = np.full((len(offsets) - 1, np.diff(offsets).max()), -1)
    padded_groups[
        ragged.parent_indices(offsets), ragged.concat_ranges(0, np.diff(offsets))
    ] = rows

    proposals = []
    for groups in np.array_split(
        padded_groups,
        padded_groups.size * padded_groups.shape[1] // _DISTANCES_PER_BATCH + 1,
    ):
        # Centre each group on its first vector to avoid precision loss within tight clusters.
        centred = np.subtract(vectors[groups], vectors[groups[:, :1]], dtype=float)
        dot_products = centred @ centred.transpose(0, 2, 1)
        sq_norms = dot_products.diagonal(axis1=1, axis2=2)
        distances = sq_norms[:, :, None] + sq_norms[:, None, :] - 2 * dot_products
        group, left, right = np.nonzero(distances < kth_distance[groups][:, :, None])
        src = groups[group, left]
        dst = groups[group, right]
        is_candidate = (
            (src >= 0) & (dst >= 0) & (src != dst) & (is_new[src] | is_new[dst])
        )
        proposals.append(
            (
                node[src[is_candidate]],
                node[dst[is_candidate]],
                distances[group, left, right][is_candidate],
            )
        )

    edges = _Edges(*map(np.concatenate, zip(*proposals)))
    indices = edges.nearest(degree)
    offsets = ragged.run_offsets(edges.node[indices])
    return pa.table(
        {"node": edges.node[indices[offsets[:-1]]], **edges.lists(indices, offsets)}
    )


def _merge_proposals(graph: pa.Table, proposals: pa.Table, degree: int) -> pa.Table:
    """Merge existing and proposed neighbours, keeping the ``degree`` nearest for each node."""
    graph = graph.sort_by("node")
    existing = _Edges.of(graph)
    edges = _Edges(*map(np.concatenate, zip(existing, _Edges.of(proposals))))
    indices = edges.nearest(degree)
    offsets = np.append(
        np.searchsorted(edges.node[indices], graph["node"]), len(indices)
    )
    is_new = ragged.to_lists(indices >= len(existing.node), offsets)
    columns = {
        "node": graph["node"],
        "vector": graph["vector"],
        **edges.lists(indices, offsets),
    }
    return pa.table({**columns, "is_new": is_new})
