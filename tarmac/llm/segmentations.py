"""Compute likelihoods and expected counts over all subword segmentations of words."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tarmac.llm.ragged import balanced_slices, from_blobs, concat_ranges, run_offsets

_CELLS_PER_BATCH = 2**17


class SubwordVocabulary:
    """A fixed vocabulary of byte strings, with single-byte fallback so any word can be segmented.

    Log probability tables have one row per piece and one column per model. Words are prefixed with
    a space, as they appear in running text.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        unique_pieces = dict.fromkeys(
            [*(bytes([code]) for code in range(256)), *filter(None, pieces)]
        )
        piece_ids = {piece: i for i, piece in enumerate(unique_pieces)}
        # Build a trie of reversed pieces, with each edge keyed by a suffix and its preceding byte.
        suffixes = dict.fromkeys(
            piece[i:] for piece in unique_pieces for i in range(len(piece))
        )
        node_ids = {suffix: i for i, suffix in enumerate([b"", *suffixes], start=-1)}
        self._edges = pd.Index(
            [256 * node_ids[suffix[1:]] + suffix[0] for suffix in suffixes]
        )
        self._piece_at = np.array(
            [piece_ids.get(suffix, -1) for suffix in suffixes], np.int32
        )
        self.size = len(unique_pieces)

    @classmethod
    def read(cls, rank_file: Path | str) -> SubwordVocabulary:
        """Load a ``.tiktoken`` file, where each line holds a Base64-encoded piece and its rank."""
        lines = Path(rank_file).read_bytes().splitlines()
        return cls(base64.b64decode(line.partition(b" ")[0]) for line in lines)

    def log_likelihoods(self, words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood under each model, marginalized over segmentations."""
        result = np.zeros((len(words), log_probs.shape[1]))
        log_probs = _append_sentinel_row(log_probs)
        for word_indices, lengths, lattice in self._lattices(words, log_probs.shape[1]):
            result[word_indices] = _forward_log_probs(lattice, log_probs)[
                lengths, np.arange(len(word_indices))
            ]
        return result

    def expected_uses(
        self, words: pa.Array, word_counts: np.ndarray, log_probs: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return one model's expected piece counts and log likelihood, weighted by ``word_counts``."""
        log_probs = _append_sentinel_row(log_probs)
        expected_counts = np.zeros(len(log_probs))
        log_likelihood = 0.0
        for word_indices, lengths, lattice in self._lattices(words, 1):
            forward = _forward_log_probs(lattice, log_probs)
            node_counts = np.zeros_like(forward)
            word_ends = (lengths, np.arange(len(word_indices)))
            node_counts[word_ends] = word_counts[word_indices]
            log_likelihood += word_counts[word_indices] @ forward[word_ends]
            # Backward pass: distribute each position's expected count over the pieces ending there.
            for end in range(len(lattice), 0, -1):
                pieces = lattice[end - 1, -end:]
                starts = slice(end - len(pieces), end)
                edge_counts = node_counts[end] * np.exp(
                    forward[starts] + log_probs[pieces] - forward[end]
                )
                node_counts[starts] += edge_counts
                np.add.at(expected_counts, pieces.ravel(), edge_counts.ravel())
        return expected_counts[:-1], log_likelihood

    def _lattices(
        self, words: pa.Array, n_models: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Batch words of similar length and yield each batch's indices, lengths and `_lattice`."""
        data, offsets = from_blobs(words, np.uint8)
        lengths = np.diff(offsets) + 1
        length_order = np.argsort(lengths, kind="stable")
        for start, end in pairwise(
            run_offsets(np.ceil(4 * np.log2(lengths[length_order])))
        ):
            bucket = length_order[start:end]
            for batch_slice in balanced_slices(
                lengths[bucket] * n_models, _CELLS_PER_BATCH
            ):
                word_indices = bucket[batch_slice]
                sizes = lengths[word_indices] - 1
                byte_matrix = np.full((sizes[-1] + 1, len(word_indices)), ord(" "))
                columns = np.repeat(np.arange(len(word_indices)), sizes)
                byte_matrix[concat_ranges(1, sizes), columns] = data[
                    concat_ranges(offsets[word_indices], sizes)
                ]
                yield word_indices, lengths[word_indices], self._lattice(byte_matrix)

    def _lattice(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Return the IDs of pieces ending at each position of each word, longest first (-1 if none)."""
        flat_bytes = byte_matrix.ravel()
        n_words = byte_matrix.shape[1]
        ends = np.arange(len(flat_bytes))
        nodes = np.full(len(flat_bytes), -1)
        layers = []
        while len(ends):
            nodes = self._edges.get_indexer(
                256 * nodes + flat_bytes[ends - len(layers) * n_words]
            )
            ends, nodes = ends[nodes >= 0], nodes[nodes >= 0]
            layers.insert(0, np.full(byte_matrix.shape, -1, np.int32))
            layers[0].flat[ends] = self._piece_at[nodes]
            has_previous_byte = ends >= len(layers) * n_words
            ends = ends[has_previous_byte]
            nodes = nodes[has_previous_byte]
        return np.stack(layers, axis=1)


def _forward_log_probs(lattice: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
    """Compute the log probability of every word prefix, marginalized over its segmentations."""
    forward = np.zeros((len(lattice) + 1, lattice.shape[2], *log_probs.shape[1:]))
    for end in range(1, len(forward)):
        pieces = lattice[end - 1, -end:]
        scores = forward[end - len(pieces) : end] + log_probs.take(pieces, axis=0)
        max_score = scores.max(axis=0)
        forward[end] = max_score + np.log(np.exp(scores - max_score).sum(axis=0))
    return forward


def _append_sentinel_row(log_probs: np.ndarray) -> np.ndarray:
    return np.concatenate([log_probs, np.full_like(log_probs[:1], -np.inf)])
