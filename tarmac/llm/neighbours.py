"""Approximate nearest neighbour search by Euclidean distance, with recall validated at runtime."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table
from tarmac.llm.descent import build_knn_graph
from tarmac.llm.graph_search import BEAM_PER_ENTRY, euclidean_distances, search_graph
from tarmac.llm.ragged import to_matrix
from tarmac.llm.samples import sample_by_hash
from tarmac.storage.scratch import ScratchSpace, MaterializedTable
from tarmac.workspace import checkpoint

log = logging.getLogger(__name__)

_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Tune the beam on the audit sample first if the full query set is over this many times its size.
_TRIAL_RATIO = 5


@dataclass(frozen=True)
class SearchConfig:
    """Accuracy settings for graph construction and search.

    Each node gets ``degree`` edges, refined until the fraction updated in a round is below
    ``tolerance``. Results for a sample of ``audited`` queries are checked against brute force, and
    the search is retried with a wider ``beam`` while recall is below ``min_recall``. It fails once
    the beam exceeds ``max_beam``. For large query sets, the beam width is tuned on the audit sample
    before the remaining queries run.
    """

    degree: int = 20
    tolerance: float = 0.1
    beam: int = 384
    audited: int = 200
    min_recall: float = 0.93
    max_beam: int = 2**16


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = 10,
    effort: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find ``count`` neighbours per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding``. A query never matches its own id. ``score``
    is the exact distance, and ties go to the smaller id. Every vector is indexed, and identical
    vectors share one node, so duplicates add no indexing or search cost.

    Rows are dropped if the id is null, or if the vector is null, is zero, differs from the most
    common dimension, or has a null or non-finite component. Rows are deduplicated by id, keeping
    the minimum vector. Other columns are ignored. The result is empty if either input is empty.
    """
    spark = embeddings.sparkSession
    modal_dimension = _filter_valid_vectors(embeddings).select(
        F.mode(F.size("vector"), deterministic=True)
    )
    has_modal_dimension = F.size("vector") == F.lit(modal_dimension.first()[0])
    with ScratchSpace(spark) as scratch:
        index_vectors, query_vectors = (
            _filter_valid_vectors(df)
            .filter(has_modal_dimension)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
            for df in (embeddings, queries)
        )
        distinct_vectors = _deduplicate_vectors(index_vectors, count + 1)
        points = scratch.store(
            "points", distinct_vectors, width=F.max(F.size("vector"))
        )
        queries_with_start = query_vectors.join(
            points.rows.select("vector", "node"), "vector", "left"
        )
        query_vectors = scratch.store(
            "queries", queries_with_start.toDF("vector", "query_id", "start")
        )
        if not points.count or not query_vectors.count:
            return spark.createDataFrame([], _NEIGHBOURS_SCHEMA)

        graph = build_knn_graph(points, scratch, effort.degree, effort.tolerance)
        audit_sample = sample_by_hash(
            query_vectors.rows, query_vectors.count, effort.audited, "query_id"
        ).toArrow()
        exact_candidates = _brute_force_search(points, audit_sample, count + 1)
        ground_truth = scratch.store(
            "truth", _rank_neighbours(exact_candidates, points, count)
        )
        beam_width = max(effort.beam, BEAM_PER_ENTRY * (count + 1))
        is_tuning = 0 < _TRIAL_RATIO * len(audit_sample) < query_vectors.count
        audit_queries = query_vectors.rows.filter(
            F.col("query_id").isin(audit_sample["query_id"].to_pylist())
        )
        while beam_width <= effort.max_beam:
            beams = search_graph(
                graph,
                audit_queries if is_tuning else query_vectors.rows,
                beam_width,
                scratch,
            )
            neighbours = checkpoint(_rank_neighbours(beams, points, count))
            recall = _compute_recall(neighbours, ground_truth)
            log.info("recall %.3f with a beam of %d", recall, beam_width)
            if recall < effort.min_recall:
                beam_width = _widen_beam(beam_width, recall, effort)
            elif is_tuning:
                is_tuning = False
            else:
                return neighbours
    raise RuntimeError(
        f"no beam up to {effort.max_beam} reaches a recall of {effort.min_recall}"
    )


def _widen_beam(beam_width: int, recall: float, effort: SearchConfig) -> int:
    """Widen the beam 2 to 8 times. The log miss rate scales slightly sublinearly with the width."""
    target_log_miss, actual_log_miss = (
        math.log(1 - min(max(r, 0.01), 0.999)) for r in (effort.min_recall, recall)
    )
    new_width = math.ceil(
        beam_width * min(max(1.1 * (target_log_miss / actual_log_miss) ** 1.5, 2), 8)
    )
    return (
        min(new_width, effort.max_beam) if beam_width < effort.max_beam else new_width
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    vectors = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    is_valid = F.forall("vector", is_finite) & F.exists(
        "vector", lambda value: value != 0
    )
    return vectors.filter(F.col("vec_id").isNotNull() & is_valid)


def _deduplicate_vectors(rows: DataFrame, max_ids: int) -> DataFrame:
    """Return each ``vector`` with its ``max_ids`` smallest ``ids``, and the minimum as ``node``."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    ids_by_vector = (
        rows.withColumn("place", row_number)
        .filter(F.col("place") <= max_ids)
        .groupBy("vector")
    )
    return ids_by_vector.agg(
        F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")
    )


def _brute_force_search(
    points: MaterializedTable, queries: pa.Table, k: int
) -> DataFrame:
    """Return the ``k`` nearest ``nodes`` and their ``distances`` per batch, for a small query set."""
    query_ids = queries["query_id"].to_pylist()
    query_vectors = to_matrix(queries["vector"])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, matrix = batch["node"].to_numpy(), to_matrix(batch["vector"])
            distances = np.array(
                [euclidean_distances(matrix, vector) for vector in query_vectors]
            )
            top_k = np.argsort(distances)[:, :k]
            top_k_distances = list(np.take_along_axis(distances, top_k, axis=1))
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "nodes": list(nodes[top_k]),
                    "distances": top_k_distances,
                }
            )

    return points.rows.mapInArrow(
        scan_partition, "query_id long, nodes array<long>, distances array<double>"
    )


def _rank_neighbours(
    candidates: DataFrame, points: MaterializedTable, count: int
) -> DataFrame:
    """Expand nodes to vector ids and return the top ``count`` per query, excluding self-matches."""
    nearest = F.inline(F.slice(F.arrays_zip("nodes", "distances"), 1, count + 1))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        candidates.select("query_id", nearest.alias("node", "score"))
        .join(points.rows.select("node", "ids"), "node")
        .select("query_id", "score", F.explode("ids").alias("vec_id"))
        .filter(F.col("vec_id") != F.col("query_id"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= count)
    )


def _compute_recall(neighbours: DataFrame, ground_truth: MaterializedTable) -> float:
    """Compute recall, counting any result at least as near as the farthest true neighbour as a hit."""
    max_distances = ground_truth.rows.groupBy("query_id").agg(
        F.max("score").alias("farthest")
    )
    audit_results = neighbours.join(
        MaterializedTable(max_distances, ground_truth.count).lookup(), "query_id"
    )
    hits = audit_results.filter(
        F.col("score") <= F.col("farthest") * (1 + 1e-12)
    ).count()
    return hits / ground_truth.count if ground_truth.count else 1.0


def embedding_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, corpus, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0)
    )
