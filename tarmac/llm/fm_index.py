"""An FM-index over the words of one shard, with vectorized phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000.
"""

from __future__ import annotations

import numpy as np

from tarmac.llm.ragged import lengths_to_offsets, run_offsets


class FMIndex:
    """A phrase index over a sequence of non-negative integers that ends in a unique sentinel.

    Stores only the Burrows-Wheeler transform and every ``sample_interval``-th suffix position.
    """

    def __init__(self, symbols: np.ndarray, sample_interval: int = 8) -> None:
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % sample_interval == 0
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._first_row = lengths_to_offsets(np.bincount(symbols))
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count for each phrase ``symbols[start:start + length]``.

        Uses backward search, stopping early for a phrase once its row range is empty. A negative
        symbol represents one that is not in the indexed sequence.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._first_row[-1])
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((low < high) & (lengths >= step))
            symbol = symbols[starts[active] + lengths[active] - step]
            high[active[symbol < 0]] = low[active[symbol < 0]]
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            for bound in (low, high):
                bound[active] = self._first_row[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's sequence position by following the LF mapping to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        while len(rows):
            is_sampled = self._sampled.get(rows)
            positions[active[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            symbol, rank = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbol] + rank
            active = active[~is_sampled]
            positions[active] += 1
        return positions


class WaveletTree:
    """Answers symbol rank queries in one step per bit of the symbol.

    The nodes of a level share one bit vector (Claude and Navarro, "The Wavelet Matrix", 2012).
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[int, BitVector]] = []
        for level in reversed(range(int(symbols.max()).bit_length())):
            is_right = symbols & (1 << level) != 0
            self._levels.append((1 << level, BitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_starts = run_offsets(symbols)[:-1]
        self._leaf_start = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, vector in self._levels:
            positions = vector.descend(positions, symbols & bit != 0)
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, vector in self._levels:
            is_right = vector.get(positions)
            symbols += bit * is_right
            positions = vector.descend(positions, is_right)
        return symbols, positions - self._leaf_start[symbols]


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._words[positions >> 6] & _bit_mask(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        lower_bits = self._words[positions >> 6] & (_bit_mask(positions) - np.uint64(1))
        return self._ones_before[positions >> 6] + np.bitwise_count(lower_bits)

    def descend(self, positions: np.ndarray, is_right: np.ndarray) -> np.ndarray:
        """Map each position to the next wavelet level, where zeros are ordered before ones."""
        ones = self.rank(positions)
        return np.where(is_right, self._zeros + ones, positions - ones)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling; each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    rows = np.arange(size)
    rank = np.zeros(size, np.int64)
    keys, prefix_length = symbols.astype(np.int64), 1
    while len(rows):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[rows] = suffix_array[rows][sort_order]
        group_offsets = run_offsets(keys[sort_order])
        group_sizes = np.diff(group_offsets)
        rank[suffixes] = np.repeat(rows[group_offsets[:-1]], group_sizes)
        tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions & 63).astype(np.uint64)
