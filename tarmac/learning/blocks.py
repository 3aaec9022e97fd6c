"""Per-task computations for fitting an additive model on a bounded-size block of examples.

A feature level can be *local* to a block that contains all of its examples; each example has at
most one local level. A block fits its local effects itself and eliminates them, via the Schur
complement, from the derivatives it reports for the *shared* effects. The global linear system
therefore does not grow with the number of local levels.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

LossTermsFn = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]
ArrayPair = tuple[np.ndarray, np.ndarray]

_LOCAL_TOLERANCE = 1e-8
_MAX_LOCAL_STEPS = 200
_MAX_BUFFERED_ENTRIES = 2**21


class ExampleBlock(NamedTuple):
    """Examples in columnar form. A missing level is encoded as one past the last valid index."""

    shared: np.ndarray
    """Index into the shared effects, for each feature and example."""

    own: np.ndarray
    """Index of each example's local level in ``own_ids``."""

    own_ids: np.ndarray
    labels: np.ndarray
    weight: np.ndarray

    def packed(self) -> bytes:
        """Serialize the block to bytes."""
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def unpacked(cls, content: bytes) -> ExampleBlock:
        """Deserialize a block from the output of `packed`."""
        return cls(**np.load(io.BytesIO(content)))

    def fit_own(
        self,
        shared_effects: np.ndarray,
        label_idx: int,
        loss_fn: LossTermsFn,
        ridge: float,
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the optimal local effects and each example's weighted loss terms.

        Holds ``shared_effects`` fixed and uses Newton's method, falling back to bisection wherever
        a step would leave the current bracket.
        """
        padded_effects = np.append(shared_effects, 0.0)
        size = len(self.own_ids) + 1
        shared_scores = sum(padded_effects[indices] for indices in self.shared)
        local_effects = np.zeros(size)
        low = np.full(size, -np.inf)
        high = np.full(size, np.inf)
        for _ in range(_MAX_LOCAL_STEPS):
            loss_terms = loss_fn(
                shared_scores + local_effects[self.own], self.labels[label_idx]
            )
            weighted_terms = [self.weight * term for term in loss_terms]
            gradient = (
                np.bincount(self.own, weighted_terms[1], size) + ridge * local_effects
            )
            gradient[-1] = 0.0
            step = -gradient / (np.bincount(self.own, weighted_terms[2], size) + ridge)
            is_converged = np.abs(step) <= _LOCAL_TOLERANCE
            if is_converged.all():
                return local_effects[:-1], weighted_terms
            bound = local_effects - 2 * gradient / ridge
            low = np.maximum(low, np.minimum(local_effects, bound))
            high = np.minimum(high, np.maximum(local_effects, bound))
            accept_step = is_converged | (np.abs(step) < 0.9 * (high - low))
            local_effects = np.where(
                accept_step, local_effects + step, (low + high) / 2
            )
        raise RuntimeError(f"the effects did not converge in {_MAX_LOCAL_STEPS} steps")

    def curvature(
        self, hessians: np.ndarray, num_shared: int, ridge: float
    ) -> ArrayPair:
        """Compute the sparse Hessian of the shared effects from per-example second derivatives.

        Returns keys and values, where entry ``(i, j)`` with ``i <= j`` has key ``i * num_shared + j``.
        """

        def encode_entries(
            left: np.ndarray, right: np.ndarray, sums: np.ndarray
        ) -> ArrayPair:
            row_idx = np.minimum(left, right)
            col_idx = np.maximum(left, right)
            return (row_idx * num_shared + col_idx)[col_idx < num_shared], sums[
                col_idx < num_shared
            ]

        def iter_partial_sums() -> Iterator[ArrayPair]:
            features = [_factorize(indices) for indices in self.shared]
            for left, right in combinations_with_replacement(features, 2):
                yield encode_entries(*_sum_by_index_pair(left, right, hessians))

            size = len(self.own_ids) + 1
            local_feature = (np.arange(size), self.own)
            local_hessians = hessians * (self.own < size - 1)
            cross_entries = [
                _sum_by_index_pair(local_feature, feature, local_hessians)
                for feature in features
            ]
            local_idx, shared_idx, cross_terms = map(
                np.concatenate, zip(*cross_entries)
            )
            order = np.argsort(local_idx, kind="stable")
            local_idx = local_idx[order]
            shared_idx = shared_idx[order]
            cross_terms = cross_terms[order]
            multipliers = (
                cross_terms / (np.bincount(self.own, hessians, size) + ridge)[local_idx]
            )
            remaining = np.searchsorted(local_idx, local_idx, "right") - np.arange(
                len(local_idx)
            )
            for offset in range(remaining.max(initial=0)):
                idx = np.flatnonzero(remaining > offset)
                yield encode_entries(
                    shared_idx[idx],
                    shared_idx[idx + offset],
                    -multipliers[idx] * cross_terms[idx + offset],
                )

        return _merge_partial_sums(iter_partial_sums(), num_shared * num_shared)


def _factorize(indices: np.ndarray) -> ArrayPair:
    """Return the unique ``indices`` and each example's position among them."""
    is_present = np.bincount(indices) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[indices]


def _sum_by_index_pair(
    left: ArrayPair, right: ArrayPair, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the co-occurring index pairs of two `_factorize` results and their summed ``values``."""
    width = len(right[0])
    keys, sums = _sum_by_key(left[1] * width + right[1], values, len(left[0]) * width)
    return left[0][keys // width], right[0][keys % width], sums


def _sum_by_key(keys: np.ndarray, values: np.ndarray, key_space_size: int) -> ArrayPair:
    if key_space_size > 4 * len(keys):
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return unique_keys, np.bincount(inverse, values, len(unique_keys))
    sums = np.bincount(keys, values)
    return np.flatnonzero(sums), sums[sums != 0]


def _merge_partial_sums(
    partial_sums: Iterable[ArrayPair], key_space_size: int
) -> ArrayPair:
    buffer, num_pending = [], 0
    for partial_sum in partial_sums:
        buffer.append(partial_sum)
        num_pending += len(partial_sum[0])
        if num_pending > _MAX_BUFFERED_ENTRIES:
            buffer = [_sum_by_key(*map(np.concatenate, zip(*buffer)), key_space_size)]
            num_pending = 0
    return _sum_by_key(*map(np.concatenate, zip(*buffer)), key_space_size)
