"""Detect benchmark contamination in training documents using one FM-index per shard."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table, with_text
from tarmac.llm.expressions import replace_spans
from tarmac.llm.fm_index import FMIndex
from tarmac.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    to_lists,
    to_struct_array,
)
from tarmac.llm.tasks import BATCH_BYTES, map_text_batches, sanitize_utf8
from tarmac.llm.words import LETTERS_AND_DIGITS, dictionary_encode_words, split_words
from tarmac.workspace import checkpoint

BENCHMARK_BYTES = 16 * 2**20

_CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<first_word long, n_words long, start int, end int>>"
)
# Matches the same words as `LETTERS_AND_DIGITS`, but in text that has not been lowercased.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_ITEM_BYTES = 32


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = BATCH_BYTES,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Return each document as a ``document`` struct, with its benchmark matches in ``leaks``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A phrase is any
    ``window`` consecutive words of an item's ``text``, or the whole text if it is shorter. A word
    in a document is a hit if it is part of a phrase match. ``leaks`` has ``n_words``, ``n_hit``,
    the sorted ``item_ids`` as strings, and ``spans``: the runs of matched words, each with a
    ``start`` and an exclusive ``end`` in code points.

    Each task indexes its documents in shards of about ``shard_bytes`` and searches them for all
    phrases, so the corpus is not shuffled. A benchmark larger than ``benchmark_bytes`` is broadcast
    in blocks, at the cost of one checkpointed pass over the corpus per block.

    Null and empty texts have no words. Duplicate documents are kept and item ids are deduplicated.
    An item with a null id still matches but is not listed. An empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = documents.sparkSession

    def build_search_column(items: pa.Table) -> Column:
        phrases = spark.sparkContext.broadcast(_Phrases.of(items, window))

        def search(texts: pa.Array, previous_leaks: pa.Array) -> pa.Array:
            return _search_shard(texts, phrases.value, previous_leaks)

        return map_text_batches(
            spark,
            search,
            _CONTAMINATION_SCHEMA,
            F.col("leaks"),
            batch_bytes=shard_bytes,
        )

    null_leaks = F.lit(None).cast(f"struct<{_CONTAMINATION_SCHEMA}>")
    results = documents.select(
        F.struct("*").alias("document"), null_leaks.alias("leaks")
    )
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_utf8("text").alias("text")
    )
    for block_index, block in enumerate(_blocks(items.distinct(), benchmark_bytes)):
        previous = (checkpoint(results) if block_index else results).select(
            "*", "document.text"
        )
        results = previous.select("document", build_search_column(block).alias("leaks"))
    return results


def drop_contaminated(results: DataFrame) -> DataFrame:
    """Return the documents with no `find_contamination` matches, with all their columns."""
    return results.filter(F.col("leaks.n_hit") == 0).select("document.*")


def remove_contaminated_spans(results: DataFrame) -> DataFrame:
    """Return all documents, replacing each span found by `find_contamination` with a newline."""
    return with_text(
        results, replace_spans(F.col("document.text"), F.col("leaks.spans"), "\n")
    )


def _blocks(items: DataFrame, max_bytes: int, depth: int = 0) -> Iterator[pa.Table]:
    """Recursively hash-partition items until each block fits ``max_bytes`` or has a single item."""
    n_items, total_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("text") + _ITEM_BYTES)
    ).first()
    if n_items <= 1 or total_bytes <= max_bytes:
        if n_items or not depth:
            yield items.toArrow()
        return
    n_buckets = min(n_items, total_bytes // max_bytes + 1)
    bucket = F.pmod(F.xxhash64(F.lit(depth), "item_id", "text"), F.lit(n_buckets))
    for bucket_id in range(n_buckets):
        yield from _blocks(items.filter(bucket == bucket_id), max_bytes, depth + 1)


@dataclass(frozen=True)
class _Phrases:
    """Dictionary-encoded benchmark phrases.

    Phrase i is ``words[starts[i]:][:lengths[i]]`` and comes from ``item_ids[items[i]]``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Phrases:
        words, offsets = split_words(items["text"], LETTERS_AND_DIGITS)
        word_ids, vocabulary = dictionary_encode_words(words)
        lengths = np.minimum(np.diff(offsets), window)
        counts = np.where(lengths > 0, np.diff(offsets) - lengths + 1, 0)
        item_indices = parent_indices(lengths_to_offsets(counts))
        starts = concat_ranges(offsets[:-1], counts)
        return cls(
            vocabulary,
            word_ids,
            starts,
            lengths[item_indices],
            item_indices,
            items["item_id"].to_pylist(),
        )


def _search_shard(
    texts: pa.Array, phrases: _Phrases, previous_leaks: pa.StructArray
) -> pa.StructArray:
    """Find phrase matches in each text and merge them with those of previous benchmark blocks."""
    words, word_offsets = split_words(texts, LETTERS_AND_DIGITS)
    word_ids, vocabulary = dictionary_encode_words(words)
    # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
    index = FMIndex(
        np.insert(word_ids, word_offsets[1:], len(vocabulary) + np.arange(len(texts)))
    )
    offsets = word_offsets + np.arange(len(word_offsets))

    symbols = (
        pc.index_in(phrases.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[phrases.words]
    )
    first_rows, counts = index.search(symbols, phrases.starts, phrases.lengths)
    has_match = counts > 0
    matches = np.stack([first_rows, counts, phrases.lengths])[:, has_match]
    (first_rows, counts, lengths), phrase_match_ids = np.unique(
        matches, axis=1, return_inverse=True
    )
    positions = index.locate(concat_ranges(first_rows, counts))
    match_ids = parent_indices(lengths_to_offsets(counts))

    _, _, previous_item_ids, previous_spans = previous_leaks.flatten()
    first_words, run_lengths, *_ = (
        field.to_numpy() for field in previous_spans.flatten().flatten()
    )
    is_hit = np.zeros(offsets[-1], bool)
    is_hit[concat_ranges(positions, lengths[match_ids])] = True
    is_hit[
        concat_ranges(
            offsets[previous_spans.value_parent_indices()] + first_words, run_lengths
        )
    ] = True

    match_texts = pa.table(
        {"match": match_ids, "text": np.searchsorted(offsets, positions, "right") - 1}
    )
    match_items = pa.table(
        {"match": phrase_match_ids, "item": phrases.items[has_match]}
    )
    text_item_pairs = _drop_duplicates(match_texts).join(
        _drop_duplicates(match_items), "match", use_threads=False
    )
    item_ids = [set(ids or ()) for ids in previous_item_ids.to_pylist()]
    for pair in _drop_duplicates(text_item_pairs.select(["text", "item"])).to_pylist():
        item_ids[pair["text"]].add(phrases.item_ids[pair["item"]])
    return to_struct_array(
        n_words=np.diff(word_offsets),
        n_hit=segment_sums(is_hit, offsets),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        spans=_merge_hit_spans(texts, is_hit, offsets),
    )


def _merge_hit_spans(
    texts: pa.Array, is_hit: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Merge consecutive matched words in each text into spans with word and code point offsets."""
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    )
    span_offsets = np.searchsorted(run_starts, offsets)
    first_word = run_starts - offsets[parent_indices(span_offsets)]
    n_words = run_ends - run_starts
    start, end = np.zeros((2, len(run_starts)), np.int32)
    for text_index in np.flatnonzero(np.diff(span_offsets)):
        word_spans = np.fromiter(
            map(re.Match.span, _WORD_PATTERN.finditer(texts[text_index].as_py())),
            (np.int32, 2),
        )
        span_slice = slice(span_offsets[text_index], span_offsets[text_index + 1])
        start[span_slice] = word_spans[first_word[span_slice], 0]
        end[span_slice] = word_spans[
            first_word[span_slice] + n_words[span_slice] - 1, 1
        ]
    spans = to_struct_array(
        first_word=first_word, n_words=n_words, start=start, end=end
    )
    return to_lists(spans, span_offsets)


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Count the matched words and benchmark items per document, using 10-word phrases."""
    results = find_contamination(
        *(read_table(spark, corpus, table) for table in ("documents", "benchmark"))
    )
    return results.select(
        "document.doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.item_ids", ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )
