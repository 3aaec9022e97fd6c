"""Language identification using unigram models over a fixed subword vocabulary.

Each language assigns a probability to every subword. A text's likelihood is marginalised over all
possible segmentations, so no language is scored on a segmentation that favours another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table, resolve_vocabulary_path
from tarmac.llm.expressions import record
from tarmac.llm.ragged import parent_indices, to_struct_array
from tarmac.llm.samples import hash_fraction
from tarmac.llm.segmentations import SubwordVocabulary
from tarmac.llm.tasks import map_text_batches, sanitize_utf8, ship_library, text_slices
from tarmac.llm.words import LETTERS, WordCache, dictionary_encode_words, split_words
from tarmac.storage.scratch import ScratchSpace

UNDETERMINED = "und"
# Keeps the broadcast model within 100 MB for a vocabulary of 50,000 subwords.
MAX_LANGUAGES = 250

_SMOOTHING = 0.01
_MAX_WORD_LENGTH = 100
_SCORE_CACHE_SIZE = 3_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and subword log probabilities (one ``table`` column per language)."""

    languages: list[str]
    log_priors: np.ndarray
    pieces: SubwordVocabulary
    table: np.ndarray

    def identify(self, spark: SparkSession) -> Column:
        """Predict the language ``lang`` of the ``text`` column, with its probability ``score``.

        Returns `UNDETERMINED` with score 0 if the text is null or has no letters, or if the model
        has no languages. Ties are broken by language name, in ascending order.
        """
        if not self.languages:
            return record(lang=F.lit(UNDETERMINED), score=F.lit(0.0))
        broadcast_model = spark.sparkContext.broadcast(self)
        return map_text_batches(
            spark,
            lambda texts: broadcast_model.value._identify(texts),
            "lang string, score double",
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._score_words, _SCORE_CACHE_SIZE // len(self.languages))

    def _score_words(self, words: pa.Array) -> pa.Array:
        scores = self.pieces.log_likelihoods(pc.utf8_lower(words), self.table)
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(self.languages))

    def _identify(self, texts: pa.Array) -> pa.Array:
        words, offsets = _words(texts)
        score_indices, scores = self._memo.look_up(words)
        text_indices = parent_indices(offsets)
        scores_by_language = (
            scores.flatten().to_numpy().reshape(-1, len(self.languages)).T
        )
        log_joint = np.array(
            [
                np.bincount(text_indices, row[score_indices], len(texts))
                for row in scores_by_language
            ]
        ).T
        log_joint = log_joint + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        predictions = pc.take(self.languages, log_joint.argmax(axis=1))
        return to_struct_array(
            lang=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=pc.if_else(has_letter, posterior, 0.0),
        )


def train_language_model(
    documents: DataFrame,
    vocabulary: SubwordVocabulary,
    samples_per_language: int = 5000,
    tolerance: float = 1e-3,
) -> LanguageModel:
    """Train on the ``text`` of about ``samples_per_language`` documents per non-null ``lang``.

    Documents are sampled by ``doc_id`` hash, while priors are computed from all documents. Subword
    probabilities are fitted by expectation maximisation over the distinct words, until the relative
    improvement in log likelihood is at most ``tolerance``. Null texts are treated as empty, and
    rows are not deduplicated. Empty input gives a model with no languages.
    """
    spark = documents.sparkSession
    labelled = documents.filter(F.col("lang").isNotNull())
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = list(doc_counts)
    log_probs = np.full((vocabulary.size, len(languages)), -np.log(vocabulary.size))
    if not languages:
        return LanguageModel([], np.zeros(0), vocabulary, log_probs)

    language_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    sample_rates = F.lit(
        [samples_per_language / count for count in doc_counts.values()]
    )
    sample = labelled.filter(
        hash_fraction("doc_id") < F.get(sample_rates, language_index)
    )
    ship_library(spark)
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
    with ScratchSpace(spark) as scratch:
        texts = sample.select(
            language_index.alias("language"), sanitize_utf8("text").alias("text")
        )
        word_counts = scratch.store("words", _count_words(texts)).rows
        previous_log_likelihood = -np.inf
        while True:
            expected_counts, log_likelihood = _compute_expected_counts(
                word_counts, broadcast_vocabulary, log_probs
            )
            log_probs = np.log(
                (expected_counts + _SMOOTHING)
                / (expected_counts + _SMOOTHING).sum(axis=0)
            )
            if log_likelihood - previous_log_likelihood <= tolerance * abs(
                log_likelihood
            ):
                return LanguageModel(
                    languages, np.log(list(doc_counts.values())), vocabulary, log_probs
                )
            previous_log_likelihood = log_likelihood


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into runs of letters, chunking any run longer than `_MAX_WORD_LENGTH`.

    Length is capped because the forward algorithm is vectorised across words but takes one step per
    byte of a word.
    """
    words, offsets = split_words(texts, LETTERS)
    long_word_indices = np.flatnonzero(
        pc.binary_length(words).to_numpy() > _MAX_WORD_LENGTH
    )
    if not len(long_word_indices):
        return words, offsets
    chunked_words = pc.replace_substring_regex(
        words.take(long_word_indices), f".{{{_MAX_WORD_LENGTH}}}", r"\0 "
    )
    take_indices = np.arange(len(words))
    take_indices[long_word_indices] = len(words) + np.arange(len(long_word_indices))
    chunks, chunk_offsets = split_words(
        pa.concat_arrays([words, chunked_words]).take(take_indices), LETTERS
    )
    return chunks, chunk_offsets[offsets]


def _count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each ``word`` per ``language``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language_index, rows in _split_by_language(batches):
            for text_slice in text_slices(rows["text"]):
                word_ids, vocabulary = dictionary_encode_words(
                    _words(rows["text"][text_slice])[0]
                )
                yield pa.record_batch(
                    {
                        "language": np.full(len(vocabulary), language_index, np.int32),
                        "word": pc.utf8_lower(vocabulary).cast(pa.string()),
                        "count": np.bincount(word_ids),
                    }
                )

    partial_counts = texts.mapInArrow(
        count_partition, "language int, word string, count long"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))


def _compute_expected_counts(
    word_counts: DataFrame, broadcast_vocabulary: Broadcast, log_probs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run the E-step: return expected subword counts per language and the total log likelihood."""
    broadcast_log_probs = word_counts.sparkSession.sparkContext.broadcast(log_probs)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Accumulate the log likelihood in an extra row after the subword counts.
        totals = np.zeros(
            (len(broadcast_log_probs.value) + 1, broadcast_log_probs.value.shape[1])
        )
        for language_index, rows in _split_by_language(batches):
            model = broadcast_log_probs.value[:, language_index]
            counts = rows["count"].to_numpy()
            totals[:, language_index] += np.append(
                *broadcast_vocabulary.value.expected_uses(rows["word"], counts, model)
            )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "total": totals.flat[flat_indices]}
        )

    aggregated = (
        word_counts.mapInArrow(aggregate_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    flat_indices, values = aggregated.toArrow().columns
    broadcast_log_probs.destroy()
    totals = np.zeros((len(log_probs) + 1, log_probs.shape[1]))
    totals.flat[flat_indices.to_numpy()] = values.to_numpy()
    return totals[:-1], totals[-1].sum()


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict every document's language, excluding a ``held_out`` quarter from training."""
    documents = read_table(spark, corpus, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    vocabulary = SubwordVocabulary.read(
        resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )
    model = train_language_model(documents.filter(~is_held_out), vocabulary)
    predictions = documents.select("doc_id", model.identify(spark).alias("language"))
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )
