"""Tests for the Jaccard similarity join and its components, using a brute-force reference."""

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from tarmac.llm.components import find_connected_components
from tarmac.llm.corpus import read_table
from tarmac.llm.jaccard import (
    drop_near_duplicates,
    find_duplicate_groups,
    near_duplicate_groups,
)
from tarmac.llm.partenum import PartEnum
from tarmac.storage.scratch import ScratchSpace, MaterializedTable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    random_words,
    with_conflicting_columns,
)


def get_shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(documents, shingle_size, threshold_pct):
    sets = [
        (doc_id, set(map(hash, get_shingles(text, shingle_size))))
        for doc_id, text in documents
    ]

    def are_similar(left, right):
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    pairs = itertools.combinations(sets, 2)
    cluster_ids = reference_connected_components(
        dict(sets), [(a, b) for (a, x), (b, y) in pairs if are_similar(x, y)]
    )
    return sorted(
        (doc_id, len(shingles), cluster_ids[doc_id]) for doc_id, shingles in sets
    )


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "17/20", "1"])
@pytest.mark.parametrize(("parts", "omitted"), [(3, 1), (5, 2), (1, 0)])
def test_sets_at_the_threshold_share_enough_signatures(threshold, parts, omitted):
    scheme = PartEnum(Fraction(threshold), parts, omitted, surplus=1)
    rng = np.random.default_rng(6)

    def signatures_by_band(elements):
        bands, _ = scheme.entries(np.array([len(elements)]))
        signatures, offsets = scheme.signatures(elements, np.array([0, len(elements)]))
        max_unshared = scheme.max_unshared(np.full(len(bands), len(elements)), bands)
        return dict(
            zip(bands, zip(map(set, np.split(signatures, offsets[1:-1])), max_unshared))
        )

    for overlap in [*range(1, 130), 1000]:
        num_unshared = int(overlap / scheme.threshold) - overlap
        for num_left_only in {0, num_unshared // 2}:
            union = rng.integers(2**64, size=overlap + num_unshared, dtype=np.uint64)
            smaller = signatures_by_band(union[: num_left_only + overlap])
            larger = signatures_by_band(union[num_left_only:])
            (left, left_max_unshared), (right, right_max_unshared) = (
                smaller[max(smaller)],
                larger[max(smaller)],
            )
            assert len(left - right) <= left_max_unshared < len(left)
            assert len(right - left) <= right_max_unshared < len(right)


def test_connected_components_of_chains_and_stars_across_tasks(spark):
    chain = random.Random(2).sample(range(-200, 200), 400)
    edges = [
        *itertools.pairwise(chain),
        *((leaf, 1000) for leaf in range(1001, 1300)),
        (500, 501),
    ]
    table = MaterializedTable(
        spark.createDataFrame(edges * 2, "node long, target long"), len(edges)
    )
    with ScratchSpace(spark) as scratch:
        actual = find_connected_components(
            [table], scratch, "groups", links_per_task=100
        ).rows.collect()
    assert sorted(actual) == sorted(
        reference_connected_components(itertools.chain(*edges), edges).items()
    )


@pytest.mark.parametrize("block_shingles", [2000, 50_000])
def test_dense_clusters_and_edge_cases_match_brute_force(spark, block_shingles):
    rng = random.Random(4)

    def perturb(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        return words

    # Many near-duplicates around the threshold, a chain of edits, and texts that share boilerplate.
    base, boilerplate, revision = (
        random_words(seed, size) for seed, size in enumerate((120, 60, 90))
    )
    texts = [perturb(base, rng.randrange(5)) for _ in range(150)]
    texts += [revision := perturb(revision, rng.randrange(1, 3)) for _ in range(60)]
    texts += [
        boilerplate + random_words(100 + n, rng.randrange(2, 30)) for n in range(80)
    ]
    texts += [rng.choices("ab", k=rng.randrange(1, 30)) for _ in range(80)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "a  B\nc",
        "A b c",
    ]
    long_doc = random_words(9, 40_000)
    texts += [
        " ".join(long_doc),
        " ".join(perturb(long_doc, 700)),
        " ".join(perturb(long_doc, 1000)),
    ]
    documents = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    documents += [documents[0], (documents[200][0], " ".join(perturb(base, 1)))]

    ids, texts = zip(*documents)
    groups = find_duplicate_groups(
        make_documents(spark, texts, ids), 4, 0.85, block_shingles
    )
    assert sorted(groups.collect()) == brute_force_clusters(documents, 4, 85)


def test_deduplication_keeps_one_document_per_group(spark):
    words = random_words(1, 104)
    # The first text has 100 shingles and shares 80 with the second. The third is slightly less similar.
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        None,
        None,
        "a",
        "a",
        "a",
    ]
    documents = with_conflicting_columns(
        make_documents(spark, texts, [5, 3, 9, 1, 2, 7, 7, None])
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        1,
        2,
        3,
        7,
        9,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_sample_corpus_groups_match_brute_force(spark, sample_archive):
    documents = (
        read_table(spark, sample_archive, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = brute_force_clusters(documents, 4, 85)
    assert len({cluster_id for _, _, cluster_id in expected}) < len(
        {text for _, text in documents}
    )
    assert sorted(near_duplicate_groups(spark, sample_archive).collect()) == expected
