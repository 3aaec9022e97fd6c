"""Tests for k-NN graph construction and search, using a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import neighbours
from tarmac.llm.corpus import read_table
from tarmac.llm.descent import build_knn_graph
from tarmac.llm.graph_search import search_graph
from tarmac.llm.neighbours import (
    SearchConfig,
    embedding_neighbours,
    find_nearest_neighbours,
)
from tarmac.storage.scratch import ScratchSpace
from tests.llm.support import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_id, k=10):
    query = np.array(vectors[query_id])
    candidates = [
        (np.linalg.norm(query - vector), id_)
        for id_, vector in vectors.items()
        if id_ != query_id
    ]
    return [(id_, distance) for distance, id_ in sorted(candidates)[:k]]


def test_nn_descent_and_cross_cell_search_have_high_recall(spark):
    vectors = np.random.default_rng(7).normal(size=(2000, 5))
    queries = np.random.default_rng(8).normal(size=(20, 5))

    def rank_by_distance(vector):
        return np.argsort(np.linalg.norm(vectors - vector, axis=1))

    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "node long, vector array<double>"
    )
    queries_df = spark.createDataFrame(
        enumerate(queries.tolist()), "query_id long, vector array<double>"
    )
    queries_df = queries_df.withColumn("start", F.lit(None).cast("long"))
    with ScratchSpace(spark) as scratch:
        points = scratch.store("points", vectors_df, width=F.max(F.size("vector")))
        graph = build_knn_graph(points, scratch, degree=10, tolerance=0.05)
        adjacency = dict(graph.rows.select("node", "neighbours").collect())
        beams = search_graph(
            graph, queries_df, 32, scratch, nodes_per_cell=300, visits_per_task=8
        ).collect()
    assert max(map(len, adjacency.values())) <= 20
    hits = [
        np.isin(rank_by_distance(vector)[1:11], adjacency[node])
        for node, vector in enumerate(vectors)
    ]
    assert np.mean(hits) > 0.95
    assert len(beams) == len(queries)
    assert (
        np.mean(
            [
                np.isin(rank_by_distance(queries[id_])[:10], nodes)
                for id_, nodes, _ in beams
            ]
        )
        > 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = {id_: [1.0, 2.0] for id_ in range(40, 10, -1)} | {
        1: [3.0, 2.0],
        2: [2.0, 2.0],
    }
    valid |= {3: [2.0, 3.0], 50: [2.0, 1.0], -4: [-0.0, 2.0**100]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
        [1.0],
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, 100),
        (None, [1.0, 2.0]),
        (2, [2.0, 2.0]),
    ]
    embeddings = with_conflicting_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    assert sorted(find_nearest_neighbours(embeddings, embeddings).collect()) == [
        (query_id, rank, *neighbour)
        for query_id in sorted(valid)
        for rank, neighbour in enumerate(brute_force_neighbours(valid, query_id), 1)
    ]


@pytest.mark.parametrize(
    ("size", "expected"), [(0, []), (1, []), (2, [(0, 1, 1, 1), (1, 1, 0, 1)])]
)
def test_small_tables_return_all_candidates(spark, size, expected):
    embeddings = spark.createDataFrame(
        [(id_, [id_ + 1.0]) for id_ in range(size)], EMBEDDING_SCHEMA
    )
    assert sorted(find_nearest_neighbours(embeddings, embeddings).collect()) == expected


def test_raises_when_min_recall_is_not_reached(spark):
    embeddings = spark.createDataFrame([(0, [1.0])], EMBEDDING_SCHEMA)
    with pytest.raises(RuntimeError, match="recall"):
        find_nearest_neighbours(
            embeddings, embeddings, effort=SearchConfig(min_recall=1.1, max_beam=500)
        )


def test_recall_on_sample_corpus(spark, data_dir):
    corpus = str(data_dir / "sf0.1")
    vectors = dict(
        read_table(spark, corpus, "embeddings").select("vec_id", "embedding").collect()
    )
    expected = {
        (query_id, id_): distance
        for query_id in vectors
        if query_id % 100 == 0
        for id_, distance in brute_force_neighbours(vectors, query_id)
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in embedding_neighbours(spark, corpus).collect()
    }
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-14) for pair in hits
    )


def test_nn_descent_converges_in_one_round_on_unclustered_vectors(spark, monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(6000, 48))
    metric_names = []
    original_store = ScratchSpace.store

    def store_spy(scratch, name, rows, **metrics):
        metric_names.extend(metrics)
        return original_store(scratch, name, rows, **metrics)

    monkeypatch.setattr(ScratchSpace, "store", store_spy)
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "node long, vector array<double>"
    )
    with ScratchSpace(spark) as scratch:
        points = scratch.store("points", vectors_df, width=F.max(F.size("vector")))
        graph = build_knn_graph(points, scratch, degree=10, tolerance=0.1)
        adjacency = dict(graph.rows.select("node", "neighbours").collect())
    expected = [
        np.argsort(np.linalg.norm(vectors - vector, axis=1))[1:11]
        for vector in vectors[:100]
    ]
    assert len(adjacency) == len(vectors) and metric_names.count("renewed") == 2
    assert (
        np.mean(
            [np.isin(nearest, adjacency[node]) for node, nearest in enumerate(expected)]
        )
        > 0.95
    )


def test_beam_width_is_validated_on_a_sample_before_full_search(spark, monkeypatch):
    query_counts = []

    def search_spy(graph, queries, *args):
        query_counts.append(queries.count())
        return search_graph(graph, queries, *args)

    monkeypatch.setattr(neighbours, "search_graph", search_spy)
    embeddings = spark.createDataFrame(
        [(id_, [id_ + 1.0]) for id_ in range(12)], EMBEDDING_SCHEMA
    )
    assert (
        find_nearest_neighbours(
            embeddings, embeddings, effort=SearchConfig(audited=2)
        ).count()
        == 120
    )
    assert query_counts == [2, 12]
