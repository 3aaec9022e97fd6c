"""Tests for the FM-index and benchmark contamination search, checked against brute-force scans."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm.corpus import read_table
from tarmac.llm.decontamination import (
    benchmark_overlap,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tarmac.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    sha256,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination_scan(texts, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=200),
    st.lists(st.integers(0, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(symbols, phrase):
    symbols = [0, 1, 2, 3, *symbols, 4]
    positions = range(len(symbols))
    assert list(build_suffix_array(np.array(symbols))) == sorted(
        positions, key=lambda i: symbols[i:]
    )
    index = FMIndex(np.array(symbols))
    (first,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    actual = sorted(index.locate(np.arange(first, first + count)))
    assert actual == [i for i in positions if symbols[i : i + len(phrase)] == phrase]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 1000, "benchmark_bytes": 700}])
def test_contamination_matches_reference_scan(spark, sizes):
    rng = random.Random(8)

    def generate_text(length):
        words = rng.choices(["a", "B", "b", "c7", "É", "é", "😀"], k=length)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(item_id, generate_text(rng.randint(3, 9))) for item_id in range(20)]
    items += [
        (3, generate_text(5)),
        (30, items[0][1]),
        (None, "x"),
        (31, None),
        (32, "?"),
        items[1],
    ]
    texts = [
        *(generate_text(rng.randint(0, 40)) for _ in range(150)),
        *EDGE_CASE_TEXTS,
        generate_text(50_000),
    ] * 2
    documents = make_documents(spark, texts, [None, 1] * (len(texts) // 2))
    actual = find_contamination(
        documents, spark.createDataFrame(items, ITEM_SCHEMA), window=4, **sizes
    ).collect()
    assert [row.leaks[:3] for row in actual] == list(
        reference_contamination_scan(texts, items, window=4)
    )
    for document, leaks in actual:
        words = words_of(document.text)
        for span in leaks.spans:
            span_words = words[span.first_word : span.first_word + span.n_words]
            assert words_of(document.text[span.start : span.end]) == span_words


def test_removes_contaminated_spans_or_drops_documents(spark):
    texts = [
        "😀 One, two THREE four! Not one two",
        "three stays",
        None,
        "two three four",
    ]
    documents = with_conflicting_columns(make_documents(spark, texts)).coalesce(1)
    contamination_df = find_contamination(
        documents,
        spark.createDataFrame([(1, "one two three four")], ITEM_SCHEMA),
        window=3,
    )
    assert drop_contaminated(contamination_df).collect() == documents.collect()[1:3]
    cleaned_df = remove_contaminated_spans(contamination_df)
    assert cleaned_df.dtypes == documents.dtypes
    assert [row.text for row in cleaned_df.collect()] == [
        "😀 \n! Not one two",
        "three stays",
        None,
        "\n",
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    empty_items = spark.createDataFrame([], ITEM_SCHEMA)
    items = spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
    assert find_contamination(
        make_documents(spark, ["a b"]), empty_items
    ).first().leaks == (2, 0, [], [])
    assert find_contamination(make_documents(spark, []), items).isEmpty()


def test_benchmark_overlap_matches_reference_on_sample_corpus(spark, sample_archive):
    documents = (
        read_table(spark, sample_archive, "documents").orderBy("doc_id").collect()
    )
    items = read_table(spark, sample_archive, "benchmark").collect()
    scan_results = reference_contamination_scan(
        [row.text for row in documents], items, window=10
    )
    expected = [
        (
            row.doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(item_ids)),
            n_matched > 0,
        )
        for row, (n_words, n_matched, item_ids) in zip(documents, scan_results)
    ]
    assert any(row[-1] for row in expected)
    assert sorted(benchmark_overlap(spark, sample_archive).collect()) == expected
