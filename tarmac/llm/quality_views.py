"""Two disjoint feature views of a document: word content, and page metadata and layout."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.expressions import let
from tarmac.llm.ragged import parent_indices, run_offsets, segment_sums, to_lists
from tarmac.llm.tasks import map_text_batches
from tarmac.llm.words import VERBATIM, hash_words, dictionary_encode_words, split_words

_WORD_BUCKETS = 64
_SOURCE_BUCKETS = 32
_LANGUAGE_BUCKETS = 16
_SENTENCE_MARKS = ".,;:!?\"'()"

VIEW_WIDTHS = {
    "content": 11 + _WORD_BUCKETS,
    "page": 8 + _SOURCE_BUCKETS + _LANGUAGE_BUCKETS,
}


def extract_view_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the feature arrays for the ``content`` and ``page`` views."""
    content = map_text_batches(
        documents.sparkSession, _content_features, "array<float>"
    )
    return documents.select(
        "doc_id", content.alias("content"), _page_features().alias("page")
    )


def _content_features(texts: pa.Array) -> pa.Array:
    """Compute word shape, repetition and hashed bag-of-words features for each text."""
    words, offsets = split_words(texts, VERBATIM)
    word_ids, vocabulary = dictionary_encode_words(words)
    doc_indices = parent_indices(offsets)
    n_words = np.maximum(np.diff(offsets), 1)

    trimmed = pc.ascii_trim(vocabulary, _SENTENCE_MARKS)
    word_lengths = pc.utf8_length(trimmed)
    shape_flags = [
        pc.utf8_is_alpha(trimmed),
        pc.utf8_is_upper(trimmed),
        pc.utf8_is_title(trimmed),
        pc.not_equal(pc.ascii_trim(trimmed, string.digits), trimmed),
        pc.not_equal(pc.ascii_trim(trimmed, string.punctuation), trimmed),
        pc.less_equal(word_lengths, 3),
        pc.greater_equal(word_lengths, 15),
    ]
    counts = [
        segment_sums(flag.to_numpy(zero_copy_only=False)[word_ids], offsets)
        for flag in shape_flags
    ]

    doc_word_keys = doc_indices * len(vocabulary) + word_ids
    n_runs = np.bincount(
        doc_indices[run_offsets(doc_word_keys)[:-1]], minlength=len(texts)
    )
    group_offsets = run_offsets(np.sort(doc_word_keys))
    n_repeats = np.diff(offsets) - np.bincount(
        doc_indices[group_offsets[:-1]], minlength=len(texts)
    )
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_repeats, doc_indices[group_offsets[:-1]], np.diff(group_offsets) - 1
    )
    # Long texts naturally repeat many words, so also include repeats normalized by log length.
    counts += [
        np.diff(offsets) - n_runs,
        n_repeats,
        5 * n_repeats / np.log1p(n_words),
        max_repeats,
    ]

    buckets = (hash_words(vocabulary) % _WORD_BUCKETS).astype(np.int64)[word_ids]
    bag_of_words = np.bincount(
        doc_indices * _WORD_BUCKETS + buckets, minlength=len(texts) * _WORD_BUCKETS
    )
    features = (
        np.column_stack([*counts, bag_of_words.reshape(len(texts), -1)])
        / n_words[:, None]
    )
    return to_lists(
        features.ravel().astype(np.float32), np.arange(len(offsets)) * features.shape[1]
    )


def _page_features() -> Column:
    """Build features from a page's source, declared language and length, and line layout."""

    def layout_features(lines: Column) -> Column:
        n_lines = F.greatest(F.size(lines), F.lit(1))
        n_chars = F.greatest(F.col("n_chars"), F.lit(0))
        terminated_lines = F.filter(
            lines, lambda line: F.right(F.rtrim(line), F.lit(1)).isin(*".!?\"'\r")
        )
        return F.array(
            F.col("n_chars").isNull().cast("double"),
            F.log1p(n_chars) / 4,
            F.log1p(n_lines) / 4,
            F.log1p(
                F.coalesce(F.array_max(F.transform(lines, F.octet_length)), F.lit(0))
            )
            / 4,
            F.size(F.array_distinct(lines)) / n_lines,
            F.size(F.filter(lines, lambda line: F.octet_length(line) < 30)) / n_lines,
            F.size(
                F.filter(lines, lambda line: line.contains("|") | line.contains("\t"))
            )
            / n_lines,
            F.size(terminated_lines) / n_lines,
        )

    def one_hot(column: str, n_buckets: int) -> Column:
        bucket = F.pmod(F.xxhash64(column), F.lit(n_buckets)).cast("int")
        return F.array_insert(
            F.array_repeat(F.lit(0.0), n_buckets - 1), bucket + 1, F.lit(1.0)
        )

    lines = F.array_remove(F.split(F.coalesce("text", F.lit("")), "\n"), "")
    metadata_features = one_hot("source", _SOURCE_BUCKETS), one_hot(
        "lang", _LANGUAGE_BUCKETS
    )
    return F.concat(let(lines, layout_features), *metadata_features).cast(
        "array<float>"
    )
