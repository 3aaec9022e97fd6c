"""Split batches of texts into words without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tarmac.llm.ragged import lengths_to_offsets, from_blobs


def _build_case_fold_table(is_allowed: Callable[[bytes], bool]) -> bytes:
    """Build a translation table that lower-cases A-Z and maps disallowed ASCII bytes to spaces."""
    ascii_chars = (bytes([code]).lower() for code in range(128))
    return b"".join(char if is_allowed(char) else b" " for char in ascii_chars) + bytes(
        range(128, 256)
    )


# Translation tables that define word characters. Non-ASCII always qualifies; whitespace never does.
VERBATIM = bytes(range(256))
LOWER_CASE = _build_case_fold_table(lambda char: True)
LETTERS_AND_DIGITS = _build_case_fold_table(bytes.isalnum)
LETTERS = _build_case_fold_table(bytes.isalpha)


def split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order and the per-text offsets. Null texts have no words."""
    data, offsets = from_blobs(texts, np.uint8)
    translated = pa.LargeStringArray.from_buffers(
        len(texts),
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(translation_table)),
    )
    word_lists = pc.ascii_split_whitespace(translated)
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def dictionary_encode_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each word's vocabulary index, and the vocabulary in order of first occurrence."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


class WordCache:
    """Cache for the results of an expensive per-word function, shared across batches.

    Only the first ``capacity`` distinct words are cached, which in practice covers the frequent ones.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 800_000
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.large_string())
        self._results = compute(self._words)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return ``(indices, results)``, where ``indices`` maps each word to its result."""
        n_cached = len(self._words)
        indices, vocabulary = dictionary_encode_words(
            pa.concat_arrays([self._words, words])
        )
        results = pa.concat_arrays(
            [self._results, self._compute(vocabulary[n_cached:])]
        )
        self._words, self._results = (
            vocabulary[: self._capacity],
            results[: self._capacity],
        )
        return indices[n_cached:], results
