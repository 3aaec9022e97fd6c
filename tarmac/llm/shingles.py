"""Build word shingle sets from texts and compare them by exact Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tarmac.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)
from tarmac.llm.words import (
    LOWER_CASE,
    hash_words,
    dictionary_encode_words,
    split_words,
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``size``-word shingles as sorted 64-bit hashes, with offsets.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``size`` words
    yields one shingle, and a text without words yields none.
    """
    words, word_offsets = split_words(texts, LOWER_CASE)
    word_ids, vocabulary = dictionary_encode_words(words)
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that short texts still produce a full shingle.
    padded = np.insert(
        hash_words(vocabulary)[word_ids], np.repeat(word_offsets[1:], size), 0
    )
    rolling_hashes = np.zeros(max(0, len(padded) - size), np.uint64)
    for shift in range(size):
        rolling_hashes = (
            rolling_hashes * _MULTIPLIER + padded[shift : shift + len(rolling_hashes)]
        )

    counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    shingles = mix64(
        rolling_hashes[
            concat_ranges(word_offsets[:-1] + size * np.arange(len(texts)), counts)
        ]
    )
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_offsets = run_offsets(parent_indices(offsets), shingles)
    return shingles[distinct_offsets[:-1]], np.searchsorted(distinct_offsets, offsets)


def cluster_similar_sets(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest set index in its connected component.

    Two sets are linked if their Jaccard similarity is at least ``threshold``. Sets are compared by
    their differences from the majority set, which preserves pairwise distances and leaves little to
    compare among near-duplicates.
    """
    sizes = np.diff(offsets)
    labels = np.arange(len(offsets) - 1)
    set_ids, diffs = _diff_from_majority(shingles, offsets)
    diff_offsets = np.searchsorted(set_ids, np.arange(len(offsets)))
    n_diffs = np.diff(diff_offsets)
    n_postings = np.bincount(diffs)
    postings = set_ids[np.argsort(diffs)]
    posting_offsets = lengths_to_offsets(n_postings)

    for set_id, set_diff in enumerate(np.split(diffs, diff_offsets[1:-1])):
        if not labels.any():
            break
        matches = postings[
            concat_ranges(posting_offsets[set_diff], n_postings[set_diff])
        ]
        distance = (
            len(set_diff) + n_diffs - 2 * np.bincount(matches, minlength=len(sizes))
        )
        overlap = (sizes[set_id] + sizes - distance) // 2
        is_similar = threshold.denominator * overlap >= threshold.numerator * (
            overlap + distance
        )
        should_merge = np.zeros(len(labels), bool)
        should_merge[labels[is_similar]] = True
        labels[should_merge[labels]] = labels[is_similar].min()
    return labels


def _diff_from_majority(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each set's symmetric difference from the shingles found in more than half the sets.

    Returns parallel arrays of set ids and shingle ids, sorted by set id.
    """
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    set_ids = parent_indices(offsets)
    is_common = 2 * counts > len(offsets) - 1
    common_mask = is_common[shingle_ids]
    is_missing = np.ones((len(offsets) - 1, is_common.sum()), bool)
    is_missing[
        set_ids[common_mask], lengths_to_offsets(is_common)[shingle_ids[common_mask]]
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    set_ids = np.append(set_ids[~common_mask], missing_rows)
    order = np.argsort(set_ids, kind="stable")
    return (
        set_ids[order],
        np.append(shingle_ids[~common_mask], np.flatnonzero(is_common)[missing_cols])[
            order
        ],
    )


def compute_fingerprints(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two 64-bit hashes that together identify each set."""
    return segment_sums(shingles, offsets).view(np.int64), segment_sums(
        mix64(shingles), offsets
    ).view(np.int64)
