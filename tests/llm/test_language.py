"""Tests for language identification, using exhaustive segmentation and held-out documents."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm.corpus import read_table
from tarmac.llm.language import document_languages, train_language_model
from tarmac.llm.segmentations import SubwordVocabulary
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents,
    random_words,
    with_conflicting_columns,
)

LONG_PIECES = [b" a", b"ab", b"ba", b"aba", b" abab", b"bbbb", "é".encode()]
ALL_PIECES = [*(bytes([code]) for code in range(256)), *LONG_PIECES]
WORDS = ["a", "abab", "babaébbbbb", "c", "ababababab", "abababababa"]


def segmentations(remaining):
    if not remaining:
        yield []
    for piece_id, piece in enumerate(ALL_PIECES):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *tail] for tail in segmentations(remaining[len(piece) :])
            )


def test_forward_and_backward_passes_sum_over_all_segmentations():
    probs = np.random.default_rng(5).dirichlet(np.ones(len(ALL_PIECES)), size=2).T
    counts = np.arange(1, len(WORDS) + 1)
    likelihoods = []
    reference_counts = np.zeros(len(ALL_PIECES))
    for word, count in zip(WORDS, counts):
        paths = list(segmentations(f" {word}".encode()))
        likelihoods.append(sum(probs[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(
                reference_counts,
                path,
                count * probs[path, 0].prod() / likelihoods[-1][0],
            )

    vocabulary = SubwordVocabulary(LONG_PIECES)
    log_probs = np.log(probs)
    assert vocabulary.log_likelihoods(pa.array(WORDS), log_probs) == pytest.approx(
        np.log(likelihoods)
    )
    piece_counts, log_likelihood = vocabulary.expected_uses(
        pa.array(WORDS), counts, log_probs[:, 0]
    )
    assert piece_counts == pytest.approx(reference_counts)
    assert log_likelihood == pytest.approx(counts @ np.log(likelihoods)[:, 0])


def identify(spark, training_rows, texts):
    labelled = with_conflicting_columns(
        spark.createDataFrame(training_rows, DOCUMENT_SCHEMA)
    )
    model = train_language_model(labelled, SubwordVocabulary(LONG_PIECES))
    return [
        tuple(row[0])
        for row in make_documents(spark, texts).select(model.identify(spark)).collect()
    ]


def test_identifies_language_of_edge_case_texts(spark):
    # Two synthetic languages, plus rows whose null label or text makes them unusable for training.
    ab, xy = (" ".join(random_words(1, 300, alphabet)) for alphabet in ("abé", "xyz"))
    training_rows = [
        (1, ab, "ab", None, 0),
        (2, xy, "xy", None, 0),
        (3, xy, None, None, 0),
    ]
    training_rows += [(None, None, "ab", None, None), (2, xy, "xy", None, 0)]
    texts = [
        None,
        "",
        "12 ?! 😀",
        "ABBA É",
        "zyx",
        "é" * 150 + "xy" * 500_000,
        "abab " * 20 + "xyz " * 100_000,
    ]
    predictions = identify(spark, training_rows, texts)
    assert [lang for lang, _ in predictions] == ["und"] * 3 + ["ab", "xy", "xy", "xy"]
    assert all(score == 0 for _, score in predictions[:3])
    assert all(
        math.isclose(score, 1, abs_tol=1e-3) and score <= 1
        for _, score in predictions[3:]
    )


def test_breaks_ties_by_language_name(spark):
    training_rows = [
        (1, "same words", "second", None, 0),
        (2, "same words", "first", None, 0),
    ]
    assert identify(spark, training_rows, ["words"]) == [("first", 0.5)]


def test_language_is_undetermined_without_training_data(spark):
    assert identify(spark, [], ["words"]) == [("und", 0.0)]
    assert identify(spark, [], []) == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_archive):
    labels = read_table(spark, sample_archive, "documents").select("doc_id", "lang")
    rows = document_languages(spark, sample_archive).join(labels, "doc_id").collect()
    assert len(rows) == labels.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
