"""Tests for the co-trained quality classifier, using held-out labels and synthetic pages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table
from tarmac.llm.logistic import LogisticModel
from tarmac.llm.quality import CoTrainingConfig, co_train, document_quality
from tarmac.llm.quality_views import VIEW_WIDTHS, extract_view_features
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_logistic_fit_and_calibration_recover_true_coefficients():
    rng = np.random.default_rng(10)
    features = rng.normal(3, 1, size=(20_000, 2))
    labels = (features @ [2, -1] - 4 + rng.logistic(size=len(features)) > 0).astype(int)
    overconfident = LogisticModel(np.array([10.0, -5.0]), 7.0)
    for model in (
        LogisticModel.fit(features, labels),
        overconfident.calibrated(features, labels),
    ):
        assert [*model.weights, model.intercept] == pytest.approx([2, -1, -4], abs=0.2)


def test_content_and_page_views_are_independent(spark):
    rows = [
        (1, "aa bb cc", "en", "web", 8),
        (2, "aa\nbb cc", "de", None, None),
        (3, "aa aa 77", "en", "web", 8),
    ]
    baseline, page_changed, content_changed = extract_view_features(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).collect()
    assert {view: len(baseline[view]) for view in VIEW_WIDTHS} == VIEW_WIDTHS
    assert baseline.content == page_changed.content != content_changed.content
    assert baseline.page == content_changed.page != page_changed.page


def test_scores_all_edge_case_rows(spark):
    prose = [" ".join(random_words(seed, 50)) + "." for seed in range(60)]
    menus = [" | ".join(random_words(seed, 30)) for seed in range(60)]
    texts = [*prose, *menus, "menu | " * 100_000, *EDGE_CASE_TEXTS, prose[0], prose[1]]
    documents = with_conflicting_columns(
        make_documents(spark, texts, [*range(len(texts) - 2), 0, None])
    )
    labels = [(id_, int(id_ < 60)) for id_ in range(0, 120, 2)] + [
        (0, 1),
        (1, None),
        (None, 0),
    ]
    _, scores = co_train(
        documents,
        spark.createDataFrame(labels, LABEL_SCHEMA),
        CoTrainingConfig(rounds=1),
    )
    rows = scores.collect()
    assert len(rows) == len(texts) and all(0 <= row.quality <= 1 for row in rows)
    assert all(
        row.keep == ((row.doc_id or 0) < 60) for row in rows if (row.doc_id or 0) <= 120
    )


def test_handles_empty_labels_and_documents(spark):
    empty_labels = spark.createDataFrame([], LABEL_SCHEMA)
    _, scores = co_train(make_documents(spark, ["a"]), empty_labels)
    assert scores.collect() == [(0, 0.5, True, 0.5, 0.5)]
    assert co_train(make_documents(spark, []), empty_labels)[1].isEmpty()


def test_co_training_is_accurate_with_few_labels(spark, data_dir):
    documents, labels = (
        read_table(spark, str(data_dir / "sf0.1"), t) for t in ("documents", "labels")
    )
    held_out = F.col("doc_id") % 2 == 0
    model, scores = co_train(
        documents, labels.filter(~held_out), CoTrainingConfig(200, per_round=300)
    )
    assert all(600 < count < 1200 for count in model.pseudo_labels.values())
    test_df = scores.join(
        labels.filter(held_out).selectExpr("doc_id", "quality AS truth"), "doc_id"
    )
    y_prob, y_true = np.array(test_df.select("quality", "truth").collect()).T
    assert np.mean((y_prob >= 0.5) == y_true) > 0.96
    assert np.mean((y_prob - y_true) ** 2) < 0.03


def test_scores_every_document_in_sample_corpus(spark, sample_archive):
    rows = document_quality(spark, sample_archive).collect()
    assert len(rows) == read_table(spark, sample_archive, "documents").count()
    assert 0.8 < np.mean([row.keep for row in rows]) < 0.9
