"""Tests for ordinal regression and the toxicity filter. The texts and toxic words are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table
from tarmac.llm.ordinal import fit_ordinal
from tarmac.llm.ragged import lengths_to_offsets
from tarmac.llm.toxicity import document_toxicity, drop_toxic, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)

TOXIC_WORDS = ["zurx", "wyzzy", "quux", "vrsty", "xyzzt", "tzwqu"]
BENIGN_WORDS = random_words(0, 200)


def test_ordinal_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(9)
    weights = np.array([2.0, 1.0, 0.0, 3.0])
    thresholds = np.array([1.0, 2.5, 4.0])
    features = rng.random((20_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        np.nonzero(features)[1],
        lengths_to_offsets(features.sum(axis=1)),
        grades,
        4,
        0.1,
    )
    assert fitted[0] == pytest.approx(weights, abs=0.1)
    assert fitted[1] == pytest.approx(thresholds, abs=0.1)


@pytest.mark.parametrize("top_label", [1, 3])
def test_severity_increases_with_toxic_word_count_regardless_of_position(
    spark, top_label
):
    rng = random.Random(1)
    grades = [rng.choice([0] * 9 + [1, 2, 3]) for _ in range(600)]
    texts = [
        " ".join(rng.sample(BENIGN_WORDS, 20) + rng.sample(TOXIC_WORDS, 2 * grade))
        for grade in grades
    ]
    labels = [(id_, min(grade, top_label)) for id_, grade in enumerate(grades)]
    labels = spark.createDataFrame(
        [*labels, (0, None), (None, 1), (600, 0)], "doc_id long, toxic int"
    )
    model = train_toxicity_model(
        with_conflicting_columns(make_documents(spark, [*texts, None])), labels
    )
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()

    padding = " ".join(BENIGN_WORDS * 1000)
    test_texts = [
        padding,
        f"{padding} ZURX, wyzzy!",
        " ".join(TOXIC_WORDS[:4]),
        " ".join(TOXIC_WORDS),
        *EDGE_CASE_TEXTS,
    ]
    documents = with_conflicting_columns(make_documents(spark, test_texts))
    severities = [
        row[0].severity for row in documents.select(model.assess(spark)).collect()
    ]
    assert severities[0] < 0.1 < severities[1] < severities[2] < severities[3] < 3
    assert set(severities[4:]) == {min(severities)}
    rows = documents.collect()
    assert drop_toxic(documents, model).collect() == [rows[0], *rows[4:]]


def test_learns_stem_that_is_toxic_only_when_repeated(spark):
    rng = random.Random(2)
    stem_counts = [rng.choice([0] * 6 + [1] * 3 + [2, 3]) for _ in range(600)]
    texts = [
        " ".join(
            rng.sample(BENIGN_WORDS, 20)
            + [f"zurx{suffix}" for suffix in rng.sample(BENIGN_WORDS, count)]
        )
        for count in stem_counts
    ]
    labels = [(id_, int(count > 1)) for id_, count in enumerate(stem_counts)]
    model = train_toxicity_model(
        make_documents(spark, texts),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    test_texts = ["zurx", "zurx9", "zurx9 zurx8", "zurx9 " * 1000]
    non_toxic_rows = drop_toxic(make_documents(spark, test_texts), model).collect()
    assert [row.text for row in non_toxic_rows] == test_texts[:2]


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    documents = make_documents(spark, ["zurx", "zurx", None], [0, 0, None])
    model = train_toxicity_model(
        documents, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert drop_toxic(documents, model).count() == 3
    assert drop_toxic(make_documents(spark, []), model).isEmpty()


def test_held_out_rejection_rates_on_sample_corpus(spark, data_dir):
    documents, labels = (
        read_table(spark, str(data_dir / "sf0.1"), t) for t in ("documents", "labels")
    )
    held_out = F.col("doc_id") % 5 == 0
    model = train_toxicity_model(documents, labels.filter(~held_out))
    test_df = documents.join(labels.filter(held_out), "doc_id")
    by_label = test_df.withColumn("found", model.assess(spark)).groupBy("toxic")
    rejection_rates = dict(by_label.agg(F.avg(F.sign("found.grade"))).collect())
    assert rejection_rates[0] < 0.01 and rejection_rates[1] > 0.8


def test_scores_every_document_in_sample_corpus(spark, sample_archive):
    rows = document_toxicity(spark, sample_archive).collect()
    assert len(rows) == read_table(spark, sample_archive, "documents").count()
    assert all(0 < row.probability <= row.severity < 3 for row in rows)
    assert 0.05 < np.mean([row.toxic for row in rows]) < 0.15
