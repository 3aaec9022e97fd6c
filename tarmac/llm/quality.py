"""Score document quality by co-training two classifiers.

See Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training", 1998.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table
from tarmac.llm.expressions import record
from tarmac.llm.logistic import LogisticModel, probability
from tarmac.llm.quality_views import VIEW_WIDTHS, extract_view_features
from tarmac.llm.ragged import from_lists
from tarmac.llm.samples import sample_by_hash, deduplicate_labels, hash_fraction
from tarmac.storage.scratch import ScratchSpace
from tarmac.workspace import checkpoint

_CALIBRATION_FRACTION = 0.25
_RIDGE = 0.1


@dataclass(frozen=True)
class CoTrainingConfig:
    """Sampling and pseudo-labelling settings for co-training.

    Training uses at most ``max_labelled`` labelled documents. In each of the ``rounds``, each view
    scores all unlabelled documents and pseudo-labels about ``per_round`` of them for the other view,
    sampled from those whose predicted label has a probability of at least ``confidence``.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    per_round: int = 2000
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, their combiner, and the pseudo-label count each received."""

    views: dict[str, LogisticModel]
    combination: LogisticModel
    pseudo_labels: dict[str, int]

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id``, the ``quality`` probability, a ``keep`` flag and per-view probabilities."""
        log_odds = features.withColumns(
            {view: model.expression(F.col(view)) for view, model in self.views.items()}
        )
        quality = probability(self.combination.expression(F.array(*self.views)))
        return log_odds.select(
            "doc_id",
            quality.alias("quality"),
            (quality >= 0.5).alias("keep"),
            *(probability(F.col(view)).alias(f"{view}_quality") for view in self.views),
        )


def co_train(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> tuple[QualityModel, DataFrame]:
    """Train on the binary ``quality`` column of ``labels``; return the model and all rows' scores.

    One classifier uses only the words in ``text``; the other uses only ``source``, ``lang``,
    ``n_chars`` and line layout. A quarter of the labelled sample is held out to calibrate the
    classifiers and fit their combination weights. The text is read only once.

    Null text is treated as empty, and null metadata as a distinct value. Documents with a null label
    or ID are unlabelled, and duplicate rows are each scored. Without labels, every score is 0.5.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        unique_labels = scratch.store("labels", deduplicate_labels(labels, "quality"))
        features = extract_view_features(documents).join(
            unique_labels.lookup(), "doc_id", "left"
        )
        features = scratch.store("views", features, labelled=F.count("label"))
        labelled, unlabelled = map(
            features.rows.where, ("label IS NOT NULL", "label IS NULL")
        )
        n_labelled = features.measured["labelled"]
        sample = sample_by_hash(
            labelled, n_labelled, config.max_labelled, "doc_id"
        ).toArrow()
        n_calibration = int(len(sample) * _CALIBRATION_FRACTION)
        calibration_set = sample[:n_calibration]
        training_sets = dict.fromkeys(VIEW_WIDTHS, sample[n_calibration:])

        view_models = _fit_views(training_sets, calibration_set)
        positive_rate = pc.mean(sample["label"]).as_py() or 0.0
        for round_index in range(config.rounds if 0 < positive_rate < 1 else 0):
            predictions = _select_pseudo_labels(
                unlabelled, view_models, positive_rate, config, round_index
            )
            for view in view_models:
                pseudo_labels = predictions.filter(pc.field("teacher") != view).select(
                    sample.column_names
                )
                training_sets[view] = pa.concat_tables(
                    [training_sets[view], pseudo_labels.cast(sample.schema)]
                )
            view_models = _fit_views(training_sets, calibration_set)

        pseudo_labels = {
            view: len(rows) - len(sample) + n_calibration
            for view, rows in training_sets.items()
        }
        model = QualityModel(
            view_models, _fit_view_combiner(view_models, calibration_set), pseudo_labels
        )
        return model, checkpoint(model.score(features.rows))


def _fit_views(
    training_sets: dict[str, pa.Table], calibration_set: pa.Table
) -> dict[str, LogisticModel]:
    return {
        view: LogisticModel.fit(
            *_to_features_and_labels(rows, view), _RIDGE
        ).calibrated(*_to_features_and_labels(calibration_set, view))
        for view, rows in training_sets.items()
    }


def _fit_view_combiner(
    view_models: dict[str, LogisticModel], calibration_set: pa.Table
) -> LogisticModel:
    """Fit weights for the views' log odds, or use equal weights if the held-out set lacks a class."""
    labels = calibration_set["label"].to_numpy()
    if len(np.unique(labels)) < 2:
        return LogisticModel(np.full(len(view_models), 1 / len(view_models)), 0.0)
    log_odds = [
        model.log_odds(_to_features_and_labels(calibration_set, view)[0])
        for view, model in view_models.items()
    ]
    return LogisticModel.fit(np.column_stack(log_odds), labels)


def _select_pseudo_labels(
    unlabelled: DataFrame,
    view_models: dict[str, LogisticModel],
    positive_rate: float,
    config: CoTrainingConfig,
    seed: int,
) -> pa.Table:
    """Sample confident predictions from each ``teacher`` view, matching the labelled class ratio."""
    predictions = [
        record(teacher=F.lit(view), odds=model.expression(F.col(view)))
        for view, model in view_models.items()
    ]
    confident = (
        unlabelled.select("doc_id", *view_models, F.inline(F.array(*predictions)))
        .filter(F.abs("odds") >= math.log(config.confidence / (1 - config.confidence)))
        .withColumn("label", (F.col("odds") > 0).cast("int"))
    )
    sampling_rate = F.lit(0.0)
    for teacher, label, count in (
        confident.groupBy("teacher", "label").count().collect()
    ):
        quota = config.per_round * (positive_rate if label else 1 - positive_rate)
        in_stratum = (F.col("teacher") == teacher) & (F.col("label") == label)
        sampling_rate = F.when(in_stratum, quota / count).otherwise(sampling_rate)
    sampled = confident.filter(
        hash_fraction("doc_id", "content", F.lit(seed)) < sampling_rate
    ).distinct()
    return sampled.toArrow().sort_by([("doc_id", "ascending"), ("odds", "ascending")])


def _to_features_and_labels(
    table: pa.Table, view: str
) -> tuple[np.ndarray, np.ndarray]:
    return (
        from_lists(table[view])[0].reshape(-1, VIEW_WIDTHS[view]),
        table["label"].to_numpy(),
    )


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the combined and per-view quality probabilities for each document."""
    _, scores = co_train(
        *(read_table(spark, corpus, table) for table in ("documents", "labels"))
    )
    return scores
