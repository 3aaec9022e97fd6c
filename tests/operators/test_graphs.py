import random

import numpy as np
import pytest

from tarmac.operators.components import connected_components
from tarmac.operators.lookup import Lookup
from tarmac.operators.pagerank import pagerank
from tarmac.operators.paths import propagate_min_labels
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_df


def test_connected_components_on_long_chain_and_sparse_graph(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(300), 300)
    graphs = {
        "chain": list(zip(nodes, nodes[1:])),
        "sparse": [tuple(rng.sample(range(200), 2)) for _ in range(120)],
    }

    expected = []
    for name, edges in graphs.items():
        component_by_node = {node: {node} for edge in edges for node in edge}
        for source, target in edges:
            merged = component_by_node[source] | component_by_node[target]
            component_by_node.update(dict.fromkeys(merged, merged))
        expected += [
            (name, node, min(component))
            for node, component in component_by_node.items()
        ]

    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    result_df = connected_components(
        make_df(spark, rows, "graph string, node int, target int")
    )
    assert collect_rows(result_df) == sorted(expected)


@pytest.mark.parametrize("as_if_large", [False, True])
def test_pagerank_converges_to_fixed_point(spark, request, monkeypatch, as_if_large):
    if as_if_large:
        request.getfixturevalue("without_broadcasts")
        monkeypatch.setattr("tarmac.operators.pagerank._EDGE_BYTES_PER_TASK", 300)
    # Cover a disconnected two-node cycle, a longer cycle, a source node and a dangling node.
    edges = [
        (0, 1, 1.0),
        (1, 0, 1.0),
        (2, 3, 1.0),
        (3, 4, 0.9),
        (3, 6, 0.1),
        (4, 2, 1.0),
    ]
    edges += [(5, 2, 1.0)]

    transitions = np.zeros((7, 7))
    transitions[:, 6] = 1 / 7
    for node, target, weight in edges:
        transitions[target, node] = weight
    expected = np.linalg.solve(np.eye(7) - 0.85 * transitions, np.full(7, 0.15 / 7))

    scores_df = pagerank(make_df(spark, edges, "node int, target int, share double"))
    assert_same_rows(scores_df.collect(), enumerate(expected))


@pytest.mark.usefixtures("without_broadcasts")
def test_label_propagation_handles_many_iterations_without_broadcast(spark):
    edges = Lookup(
        spark.range(18).selectExpr("id AS node", "id + 1 AS target"), ["node"]
    )
    seeds_df = make_df(spark, [(0, 0)], "node long, steps int")

    def extend_paths(paths_df):
        return paths_df.selectExpr("target AS node", "steps + 1 AS steps")

    result_df = propagate_min_labels(seeds_df, ["node"], ["steps"], edges, extend_paths)
    assert collect_rows(result_df) == [(node, node) for node in range(19)]
