"""PartEnum signatures: any two sufficiently similar sets share at least one signature.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006.

Similar sets have similar sizes, and their size band bounds their Hamming distance. For each band,
the element domain is hashed into partitions, and each partition into ``parts``. A signature hashes
a set's elements in one partition, excluding ``omitted`` of its parts, and all such subsets of parts
are enumerated. There are enough partitions that two similar sets differ by at most ``omitted``
elements in at least one, so a subset that excludes those elements yields the same signature.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np

from tarmac.llm.ragged import lengths_to_offsets, parent_indices, concat_ranges, mix64

# The low bits of a signature encode its size band.
BAND_MASK = 63

_BAND_RATIO = 1.6
_BAND_UPPER_BOUNDS = np.unique(np.floor(_BAND_RATIO ** np.arange(48))).astype(np.int64)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity of at least ``threshold``.

    Using ``surplus`` times the required number of partitions makes similar sets share many
    signatures, so a join can drop the most frequent ones, such as those of empty partitions.
    """

    threshold: Fraction
    parts: int = 3
    omitted: int = 1
    surplus: float = 1.25

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 <= self.omitted < self.parts
            and self.surplus >= 1
        ):
            raise ValueError(
                "needs 0 < threshold <= 1, 0 <= omitted < parts and surplus >= 1"
            )

    def entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the size bands assigned to each set, as flat values and per-set offsets.

        Two sets are compared in the band of the smaller one. Empty sets have no bands.
        """
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        first_band, last_band = (
            np.searchsorted(_BAND_UPPER_BOUNDS, size)
            for size in (min_match_sizes, sizes)
        )
        band_counts = np.where(sizes > 0, last_band - first_band + 1, 0)
        return concat_ranges(first_band, band_counts), lengths_to_offsets(band_counts)

    def max_unshared(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return how many of a set's signatures in a band a similar set compared there can lack.

        The worst case occurs when the differences are spread evenly across the partitions.
        """
        n_partitions = self._partitions(bands)
        diffs_per_partition, remainder = np.divmod(
            self._max_distance(sizes, _BAND_UPPER_BOUNDS[bands]), n_partitions
        )
        n_shared = [
            comb(self.parts - n_diffs, self.omitted - n_diffs)
            for n_diffs in range(self.omitted + 1)
        ]
        n_unshared = n_shared[0] - np.array([*n_shared, 0])
        return (
            remainder * n_unshared[diffs_per_partition + 1]
            + (n_partitions - remainder) * n_unshared[diffs_per_partition]
        )

    def signatures(
        self, elements: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute signatures for sets of 64-bit hashes, with offsets for each of the `entries`."""
        bands, entry_offsets = self.entries(np.diff(offsets))
        set_indices = parent_indices(entry_offsets)
        n_partitions = self._partitions(bands)
        sizes = np.diff(offsets)[set_indices]
        partition_offsets = lengths_to_offsets(n_partitions)

        elements = elements[concat_ranges(offsets[set_indices], sizes)]
        # Treat an element's top 31 bits as a fraction to map it to one of its band's parts.
        fractions = (elements >> np.uint64(33)).view(np.int64)
        part_indices = fractions * np.repeat(n_partitions * self.parts, sizes) >> 31
        part_indices += np.repeat(partition_offsets[:-1] * self.parts, sizes)
        part_sums = np.zeros(partition_offsets[-1] * self.parts, np.uint64)
        np.add.at(part_sums, part_indices, elements)

        signature_counts = n_partitions * len(self._subsets)
        signature_bands = np.repeat(bands, signature_counts)
        subset_sums = (part_sums.reshape(-1, self.parts) @ self._subsets.T).ravel()
        hashes = mix64(
            subset_sums
            + mix64(
                concat_ranges(0, signature_counts) * (BAND_MASK + 1) + signature_bands
            )
        )
        return hashes.view(np.int64) & ~BAND_MASK | signature_bands, lengths_to_offsets(
            signature_counts
        )

    @cached_property
    def _subsets(self) -> np.ndarray:
        """Indicator matrix with one row per subset of parts, where 1 marks an included part."""
        omissions = combinations(range(self.parts), self.omitted)
        return np.array(
            [
                [part not in omitted_parts for part in range(self.parts)]
                for omitted_parts in omissions
            ],
            np.uint64,
        )

    def _partitions(self, bands: np.ndarray) -> np.ndarray:
        min_partitions = (
            self._max_distance(_BAND_UPPER_BOUNDS[bands], _BAND_UPPER_BOUNDS[bands]) + 1
        ) / (self.omitted + 1)
        return np.ceil(self.surplus * min_partitions).astype(np.int64) + 1

    def _max_distance(self, sizes: np.ndarray, upper_bounds: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between a set and a similar set compared in a band."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        max_match_sizes = np.where(
            sizes <= upper_bounds, sizes * denominator // numerator, upper_bounds
        )
        return (
            (sizes + max_match_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )


@dataclass(frozen=True)
class SingletonScheme:
    """Signature scheme that uses each element as its own signature, with a single band.

    These signatures are more numerous and less selective than `PartEnum`'s, but they distinguish
    sets even when most of each set comes from one shared passage.
    """

    threshold: Fraction

    def entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return band 0 for every set, with per-set offsets."""
        return np.zeros_like(sizes), np.arange(len(sizes) + 1)

    def max_unshared(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return how many of a set's elements can be missing from a similar set."""
        unshared_fraction = 1 - self.threshold
        return sizes * unshared_fraction.numerator // unshared_fraction.denominator

    def signatures(
        self, elements: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the elements as signatures, with their offsets unchanged."""
        return elements.view(np.int64), offsets
