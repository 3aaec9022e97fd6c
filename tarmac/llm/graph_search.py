"""Greedy beam search over a distributed k-NN graph, run for all queries in synchronous rounds.

Nodes are hash-partitioned into cells. Each query keeps a beam of the nearest nodes found so far. In
each round it is routed to the cells holding the unvisited neighbours of the nodes just added to its
beam, and it terminates when none of those neighbours enters the beam.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import ragged
from tarmac.llm.expressions import record
from tarmac.storage.scratch import ScratchSpace, MaterializedTable

# A query vector is shuffled to every cell it visits, so prefer larger cells over more cells.
NODES_PER_CELL = 4096
MAX_NODES_PER_CELL = 65_536
PREFERRED_CELLS = 32
VISITS_PER_TASK = 20_000
# In addition to its start node, a query gets one arbitrary entry point per this many beam slots.
BEAM_PER_ENTRY = 16

_CANDIDATE_SCHEMA = "query_id long, node long, distance double, neighbours array<long>"
_STATE_SCHEMA = (
    "nodes array<long>, distances array<double>, seen binary, "
    "visits array<struct<cell long, nodes binary>>"
)


def search_graph(
    graph: MaterializedTable,
    queries: DataFrame,
    beam_width: int,
    scratch: ScratchSpace,
    nodes_per_cell: int | None = None,
    visits_per_task: int = VISITS_PER_TASK,
) -> DataFrame:
    """Return the final beam of each ``query_id`` as ``nodes`` and ``distances``, nearest first.

    ``queries`` must have a ``vector`` and a nullable ``start`` node. To mitigate skew, such as from
    a hub node, a cell visited by more than ``visits_per_task`` queries in one round is replicated
    across several tasks.
    """
    if nodes_per_cell is None:
        target_cell_size = graph.count // PREFERRED_CELLS + 1
        nodes_per_cell = min(max(NODES_PER_CELL, target_cell_size), MAX_NODES_PER_CELL)
    num_cells = -(-graph.count // nodes_per_cell)
    num_entries = -(-beam_width // BEAM_PER_ENTRY)

    @F.arrow_udf("long")
    def assign_cell(nodes: pa.Array) -> pa.Array:
        return pa.array(_hash_partition_ids(nodes.to_numpy(), num_cells))

    @F.arrow_udf("array<struct<cell long, nodes binary>>")
    def build_start_visits(start_nodes: pa.Array) -> pa.Array:
        node_ids = start_nodes.drop_null().to_numpy()
        visits = ragged.to_struct_array(
            cell=_hash_partition_ids(node_ids, num_cells),
            nodes=ragged.to_blobs(node_ids, np.arange(len(node_ids) + 1)),
        )
        return ragged.to_lists(
            visits, ragged.lengths_to_offsets(np.asarray(start_nodes.is_valid()))
        )

    def build_entry_visit(offset: Column) -> Column:
        cell = (F.pmod(F.xxhash64("query_id"), F.lit(num_cells)) + offset) % num_cells
        return record(cell=cell, nodes=F.lit(b""))

    entry_visits = F.transform(
        F.sequence(F.lit(0), F.lit(2 * num_entries // nodes_per_cell)),
        build_entry_visit,
    )
    initial_state = queries.select(
        "query_id",
        F.col("vector").cast("array<double>"),
        F.array().cast("array<long>").alias("nodes"),
        F.array().cast("array<double>").alias("distances"),
        F.lit(b"").alias("seen"),
        F.concat(build_start_visits("start"), entry_visits).alias("visits"),
    )
    nodes = scratch.store(
        "cells", graph.rows.withColumn("cell", assign_cell("node"))
    ).rows
    is_active = F.size("visits") > 0
    state = scratch.store("search", initial_state, live=F.count_if(is_active))
    while state.measured["live"]:
        active_queries = state.rows.filter(is_active)
        max_distance = F.coalesce(
            F.get("distances", beam_width - 1), F.lit(float("inf"))
        ).alias("reach")
        visits, cell_nodes = (
            active_queries.select(
                "query_id", "vector", max_distance, F.inline("visits")
            ),
            nodes,
        )
        group_keys = ["cell"]
        if state.measured["live"] > visits_per_task:
            with_split_count = scratch.splitter(
                visits, "cell", F.lit(1), visits_per_task
            )
            all_salts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
            visits = with_split_count(visits).withColumn(
                "piece", F.pmod(F.hash("query_id"), "pieces")
            )
            cell_nodes = with_split_count(nodes).withColumn("piece", all_salts)
            group_keys = ["cell", "piece"]
        candidates = (
            cell_nodes.groupBy(*group_keys)
            .cogroup(visits.groupBy(*group_keys))
            .applyInArrow(
                lambda cell, cell_visits: _score_visited_nodes(
                    cell, cell_visits, num_entries
                ),
                _CANDIDATE_SCHEMA,
            )
        )
        updated_queries = (
            active_queries.groupBy("query_id")
            .cogroup(candidates.groupBy("query_id"))
            .applyInArrow(
                lambda query, query_candidates: _advance_beam(
                    query, query_candidates, beam_width, num_cells
                ),
                f"query_id long, vector array<double>, {_STATE_SCHEMA}",
            )
        )
        next_state = updated_queries.unionByName(state.rows.filter(~is_active))
        state = scratch.store("search", next_state, live=F.count_if(is_active))
    return state.rows.select("query_id", "nodes", "distances")


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each row to ``query``, in double precision."""
    differences = np.subtract(vectors, query, dtype=float)
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _hash_partition_ids(nodes: np.ndarray, num_cells: int) -> np.ndarray:
    return (ragged.mix64(nodes) % np.uint64(num_cells)).view(np.int64)


def _sorted_unique(nodes: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is much faster than the hash table used by ``np.unique``."""
    nodes = np.sort(nodes)
    return nodes[ragged.run_offsets(nodes)[:-1]]


def _score_visited_nodes(
    cell: pa.Table, visits: pa.Table, num_entries: int
) -> pa.Table:
    """Score the requested nodes and return those within each query's distance bound, ``reach``.

    A visit with no node ids uses the cell's first ``num_entries`` nodes as entry points.
    """
    cell = cell.sort_by("node")
    nodes = cell["node"].to_numpy()
    vectors = ragged.to_matrix(cell["vector"])
    requested_nodes, offsets = ragged.from_blobs(visits["nodes"], np.int64)
    rows_by_visit = (
        np.split(np.searchsorted(nodes, requested_nodes), offsets[1:-1])
        if len(nodes)
        else []
    )
    queries = ragged.to_matrix(visits["vector"])
    max_distances = visits["reach"].to_numpy()
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for visit_index, (rows, query, max_distance) in enumerate(
        zip(rows_by_visit, queries, max_distances)
    ):
        rows = rows if len(rows) else np.arange(min(num_entries, len(nodes)))
        distances = euclidean_distances(vectors[rows], query)
        in_range = distances <= max_distance
        matches.append(
            (np.full(in_range.sum(), visit_index), rows[in_range], distances[in_range])
        )
    visit_indices, rows, distances = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "query_id": visits["query_id"].take(visit_indices),
            "node": nodes[rows],
            "distance": distances,
            "neighbours": cell["neighbours"].take(rows),
        }
    )


def _advance_beam(
    query: pa.Table, candidates: pa.Table, beam_width: int, num_cells: int
) -> pa.Table:
    """Merge candidates into a query's beam and schedule visits to their unvisited neighbours."""
    (beam_nodes, _), (beam_distances, _) = map(
        ragged.from_lists, (query["nodes"], query["distances"])
    )
    nodes, first_indices = np.unique(
        np.append(beam_nodes, candidates["node"]), return_index=True
    )
    distances = np.append(beam_distances, candidates["distance"])[first_indices]
    top_k = np.argsort(distances, kind="stable")[:beam_width]
    added_indices = first_indices[top_k][first_indices[top_k] >= len(beam_nodes)] - len(
        beam_nodes
    )

    seen = _sorted_unique(
        np.append(ragged.from_blobs(query["seen"], np.int64)[0], nodes)
    )
    frontier = _sorted_unique(
        pc.list_flatten(candidates["neighbours"].take(added_indices)).to_numpy()
    )
    frontier = frontier[
        seen.take(np.searchsorted(seen, frontier), mode="clip") != frontier
    ]
    frontier = frontier[np.argsort(_hash_partition_ids(frontier, num_cells))]
    offsets = ragged.run_offsets(_hash_partition_ids(frontier, num_cells))
    visits = ragged.to_struct_array(
        cell=_hash_partition_ids(frontier[offsets[:-1]], num_cells),
        nodes=ragged.to_blobs(frontier, offsets),
    )
    return pa.table(
        {
            "query_id": query["query_id"],
            "vector": query["vector"],
            "nodes": [nodes[top_k]],
            "distances": [distances[top_k]],
            "seen": [np.append(seen, frontier).tobytes() if len(frontier) else b""],
            "visits": ragged.to_lists(visits, np.array([0, len(visits)])),
        }
    )
