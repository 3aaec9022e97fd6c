"""Encode batches of texts as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tarmac.llm.ragged import lengths_to_offsets, from_lists, to_lists
from tarmac.llm.words import VERBATIM, WordCache, split_words

_ID_LIST_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 1000
_SPACING_PROBE = " It's a\ttest ,  of\r\n\n1 2\x0bspaces\x0c. "


class TextEncoder:
    """Batch encoder that returns the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that discards whitespace encodes words independently, so each distinct word is
    encoded once and cached. Other tokenizers are called on whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]
        self._memo = (
            WordCache(self._encode_words)
            if per_word_ids == self._ids(_SPACING_PROBE)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._memo is None:
            return from_lists(
                pa.array(map(self._ids, texts.to_pylist()), _ID_LIST_TYPE)
            )
        words, word_offsets = split_words(texts, VERBATIM)
        indices, id_lists = self._memo.look_up(words)
        ids, id_offsets = from_lists(id_lists.take(indices))
        return ids, id_offsets[word_offsets]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            chunks.append(
                to_lists(np.array(encoded.ids, np.uint32), lengths_to_offsets(lengths))
            )
        return pa.concat_arrays(chunks)
