"""Grade text toxicity with ordinal regression on word features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table
from tarmac.llm.ordinal import exceedance_probabilities, fit_ordinal
from tarmac.llm.ragged import (
    from_lists,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_lists,
    to_struct_array,
)
from tarmac.llm.samples import sample_labelled_rows
from tarmac.llm.tasks import map_text_batches
from tarmac.llm.words import (
    LETTERS_AND_DIGITS,
    hash_words,
    dictionary_encode_words,
    split_words,
)
from tarmac.storage.scratch import ScratchSpace, MaterializedTable

# Word prefixes approximate stems, so learned weights generalise to other forms of a word.
STEM_LENGTHS = (4, 5, 6, 7)
# A term is a word or a stem. Each occurrence in a text, up to this limit, is a separate feature,
# since a single occurrence may be chance but a second or third rarely is.
MAX_OCCURRENCES = 3

# A term is selected if one of its features is at least this many times as frequent in toxic texts
# as in clean ones, and the likelihood-ratio test (G-test) is significant at about the 0.001 level.
_MIN_RISK_RATIO = 4
_MIN_EVIDENCE = 10.8
# Extracting every feature of every word takes about 40 times the memory of the text.
_BATCH_BYTES = 2**20
_TERM_HASHES = 2**63 // MAX_OCCURRENCES
_NO_TERM = -1


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed ``terms``, their ``weights`` by occurrence, and the ``thresholds`` between grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def assess(self, spark: SparkSession) -> Column:
        """Score the toxicity of the ``text`` column.

        ``severity`` is the expected grade, ``grade`` the median grade, and ``probability`` the
        probability of a grade above 0. A term counts up to `MAX_OCCURRENCES` times and never lowers
        the score, so harmless words cannot dilute an abusive passage. Null and empty texts get the
        minimum score.
        """
        broadcast_model = spark.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            feature_ids, offsets = _extract_features(texts, model.terms)
            scores = np.bincount(
                parent_indices(offsets), model.weights.take(feature_ids), len(texts)
            )
            exceedance = exceedance_probabilities(scores, model.thresholds)
            grade = (exceedance > 0.5).sum(axis=1, dtype=np.int32)
            return to_struct_array(
                severity=exceedance.sum(axis=1),
                grade=grade,
                probability=exceedance[:, 0],
            )

        return map_text_batches(
            spark, score_batch, "severity double, grade int, probability double"
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_grade: int = 3,
    max_examples: int = 30_000,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Fit a model on the full text of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and a grade from 0 (clean) upwards. Binary labels are expanded to
    grades up to ``max_grade``: an initial fit identifies the abusive terms, toxic texts are graded
    by score quantile, and the model is refitted.

    Null labels are ignored, and texts are deduplicated, keeping the highest grade. Unless there are
    both toxic and clean examples, the model classifies every text as clean.
    """
    spark = documents.sparkSession
    examples_df = sample_labelled_rows(
        documents.select("doc_id", "text"), labels, label_col, max_examples
    )
    with ScratchSpace(spark) as scratch:
        deduplicated_df = examples_df.groupBy("text").agg(
            F.greatest(F.max("label"), F.lit(0)).alias("grade")
        )
        sample = scratch.store(
            "sample", deduplicated_df, toxic=F.count_if(F.col("grade") > 0)
        )
        if not 0 < sample.measured["toxic"] < sample.count:
            empty_weights = np.zeros((0, MAX_OCCURRENCES))
            return ToxicityModel(
                np.zeros(0, np.int64), empty_weights, np.array([np.inf])
            )
        terms = _select_discriminative_terms(sample)
        features = map_text_batches(
            spark,
            lambda texts: to_lists(*_extract_features(texts, terms)),
            "array<long>",
        )
        features_df = sample.rows.withColumns(
            {"order": F.xxhash64("text"), "present": features}
        )
        table = features_df.drop("text").toArrow().sort_by("order")

    (feature_ids, offsets), grades = (
        from_lists(table["present"]),
        table["grade"].to_numpy(),
    )
    n_features = len(terms) * MAX_OCCURRENCES
    weights, thresholds = fit_ordinal(feature_ids, offsets, grades, n_features, penalty)
    if grades.max(initial=0) == 1 < max_grade:
        scores = np.bincount(parent_indices(offsets), weights[feature_ids], len(grades))
        cutoffs = np.unique(
            np.quantile(scores[grades > 0], np.arange(1, max_grade) / max_grade)
        )
        grades = grades * (1 + np.searchsorted(cutoffs, scores))
        weights, thresholds = fit_ordinal(
            feature_ids, offsets, grades, n_features, penalty
        )
    weights = weights.reshape(len(terms), MAX_OCCURRENCES)
    is_used = weights.any(axis=1)
    return ToxicityModel(terms[is_used], weights[is_used], thresholds)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, max_grade: int = 0
) -> DataFrame:
    """Return the ``documents`` whose grade is at most ``max_grade``, preserving all columns."""
    toxicity = model.assess(documents.sparkSession)
    scored_df = documents.select(
        F.struct("*").alias("document"), toxicity.alias("toxicity")
    )
    return scored_df.where(F.col("toxicity.grade") <= max_grade).select("document.*")


def _select_discriminative_terms(sample: MaterializedTable) -> np.ndarray:
    """Select terms with a feature that is significantly more frequent in the sample's toxic texts."""

    def extract_all_features(texts: pa.Array) -> pa.Array:
        _, vocabulary = dictionary_encode_words(
            split_words(texts, LETTERS_AND_DIGITS)[0]
        )
        hashes = _hash_terms(vocabulary)
        terms = pd.unique(hashes[hashes != _NO_TERM])
        feature_ids, offsets = _extract_features(texts, terms)
        term_ids, occurrence = np.divmod(feature_ids, MAX_OCCURRENCES)
        return to_lists(terms[term_ids] * MAX_OCCURRENCES + occurrence, offsets)

    toxic_rate = sample.measured["toxic"] / sample.count
    n_toxic = F.col("toxic")
    n_clean = F.col("texts") - F.col("toxic")
    g_statistic = 2 * sum(
        observed
        * F.log(F.greatest(observed, F.lit(1)) / (expected_rate * F.col("texts")))
        for observed, expected_rate in (
            (n_toxic, toxic_rate),
            (n_clean, 1 - toxic_rate),
        )
    )
    features = map_text_batches(
        sample.rows.sparkSession,
        extract_all_features,
        "array<long>",
        batch_bytes=_BATCH_BYTES,
    )
    selected_df = (
        sample.rows.select("grade", features.alias("features"))
        .select("grade", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("texts"), F.count_if(F.col("grade") > 0).alias("toxic"))
        .where(n_toxic / toxic_rate >= _MIN_RISK_RATIO * n_clean / (1 - toxic_rate))
        .where((n_toxic > 1) & (g_statistic >= _MIN_EVIDENCE))
    )
    return np.unique(
        selected_df.select("feature").toArrow()["feature"].to_numpy() // MAX_OCCURRENCES
    )


def _hash_terms(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word and its stems into a matrix with one column per word.

    Row 0 holds whole words, followed by one row per stem length. An entry is `_NO_TERM` if the word
    is shorter than the stem.
    """
    words = pc.utf8_lower(vocabulary)
    hashes = [hash_words(words)]
    for length in STEM_LENGTHS:
        stem_ids, stems = dictionary_encode_words(
            pc.utf8_slice_codeunits(words, 0, length)
        )
        hashes.append(~hash_words(stems)[stem_ids])
    is_long_enough = np.less_equal.outer(
        (0, *STEM_LENGTHS), pc.utf8_length(words).to_numpy()
    )
    return np.where(
        is_long_enough, (np.array(hashes) % _TERM_HASHES).view(np.int64), _NO_TERM
    )


def _extract_features(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature ids, numbered by index in ``terms`` then occurrence, and per-text offsets."""
    words, offsets = split_words(texts, LETTERS_AND_DIGITS)
    word_ids, vocabulary = dictionary_encode_words(words)
    hashes = _hash_terms(vocabulary)
    term_lookup = pd.Index(terms).get_indexer(hashes.ravel()).reshape(hashes.shape)
    match_positions = np.flatnonzero((term_lookup >= 0).any(axis=0)[word_ids])
    matches = term_lookup[:, word_ids[match_positions]]
    pair_keys = np.sort(
        (parent_indices(offsets)[match_positions] * len(terms) + matches)[matches >= 0]
    )
    occurrence = concat_ranges(0, np.diff(run_offsets(pair_keys)))
    within_limit = occurrence < MAX_OCCURRENCES
    text_ids, term_ids = np.divmod(pair_keys[within_limit], max(1, len(terms)))
    return term_ids * MAX_OCCURRENCES + occurrence[within_limit], np.searchsorted(
        text_ids, np.arange(len(offsets))
    )


def corpus_toxicity_model(spark: SparkSession, corpus: str) -> ToxicityModel:
    """Train a toxicity model on the corpus's documents and labels."""
    return train_toxicity_model(
        *(read_table(spark, corpus, table) for table in ("documents", "labels"))
    )


def document_toxicity(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's expected severity from 0 to 3 and whether it is flagged ``toxic``."""
    toxicity = corpus_toxicity_model(spark, corpus).assess(spark)
    scored_df = read_table(spark, corpus, "documents").select(
        "doc_id", toxicity.alias("toxicity")
    )
    return scored_df.select(
        "doc_id", "toxicity.*", (F.col("toxicity.grade") > 0).alias("toxic")
    )
