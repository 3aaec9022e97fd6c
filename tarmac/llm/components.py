"""Connected components for skewed graphs, where one component may hold a large share of nodes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tasks import ship_library
from tarmac.storage.scratch import ScratchSpace, MaterializedTable

EDGES_PER_TASK = 500_000

_CONTRACTED_SCHEMA = "node long, target long, least long, own boolean, moved boolean"


def find_connected_components(
    edge_tables: Sequence[MaterializedTable],
    scratch: ScratchSpace,
    name: str,
    links_per_task: int = EDGES_PER_TASK,
) -> MaterializedTable:
    """Label each ``node`` with ``least``, the minimum node id in its connected component.

    ``edge_tables`` hold ``(node, target)`` edges. Nodes are hash-partitioned into blocks. In each
    iteration a block contracts its nodes' edges: each node is linked to the minimum reachable node
    in its own block, which is linked to the overall minimum. A giant component therefore has a
    small hub in each block instead of one large hub (Park et al., "Partition Aware Connected
    Component Computation in Distributed Systems", 2016). The iteration count is logarithmic in the
    length of the longest path. The input may be skewed on ``target`` only.
    """
    ship_library(scratch.spark)
    edges = reduce(
        DataFrame.union, (table.rows.select("node", "target") for table in edge_tables)
    )
    n_blocks = max(1, -(-sum(table.count for table in edge_tables) // links_per_task))
    block_columns = {
        f"{endpoint}_block": F.pmod(F.xxhash64(endpoint), F.lit(n_blocks))
        for endpoint in ("node", "target")
    }
    dest_blocks = F.array("node_block")
    sent_to_both_blocks = n_blocks == 1
    while True:
        with_blocks = edges.select("node", "target").withColumns(block_columns)
        by_block = with_blocks.withColumn("block", F.explode(dest_blocks)).groupBy(
            "block"
        )
        contracted = by_block.applyInArrow(_contract_edges, _CONTRACTED_SCHEMA)
        stored = scratch.store(name, contracted, moved=F.count_if("moved"))
        if n_blocks == 1 or sent_to_both_blocks and not stored.measured["moved"]:
            return MaterializedTable(
                stored.rows.filter("own").select("node", "least"), stored.count
            )
        edges = stored.rows.filter(F.col("node") != F.col("target"))
        dest_blocks = F.array_distinct(F.array(*block_columns))
        sent_to_both_blocks = True


def _contract_edges(links: pa.Table) -> pa.Table:
    """Contract a block's edges to one per node, with a self-loop for each component's minimum."""

    def concat_endpoints(suffix: str) -> np.ndarray:
        return np.concatenate(
            [links[endpoint + suffix].to_numpy() for endpoint in ("node", "target")]
        )

    nodes, first_indices, endpoints = np.unique(
        concat_endpoints(""), return_index=True, return_inverse=True
    )
    node_blocks, (src, dst) = concat_endpoints("_block")[
        first_indices
    ], endpoints.reshape(2, -1)
    labels = _label_components(len(nodes), src, dst)
    _, hubs, hub_indices = np.unique(
        node_blocks * len(nodes) + labels, return_index=True, return_inverse=True
    )
    target = np.where(
        hubs[hub_indices] == np.arange(len(nodes)), labels, hubs[hub_indices]
    )
    return pa.table(
        {
            "node": nodes,
            "target": nodes[target],
            "least": nodes[labels],
            "own": node_blocks == links["block"][0].as_py(),
            "moved": np.bincount(src, target[src] != dst, len(nodes)) > 0,
        }
    )


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``n_nodes`` - 1 with the minimum node in their component."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        roots = np.sort([labels[src], labels[dst]], axis=0)
        np.minimum.at(labels, roots[1], roots[0])
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
