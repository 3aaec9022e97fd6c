"""Tests for the corpus pipeline, using a synthetic corpus with one case for each stage."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm.corpus import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)

VOCABULARY = random_words(0, 300)
QUESTION = " ".join(random_words(1, 15))


def prose(seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=80))


CLEAN = [*map(prose, range(60)), *EDGE_CASE_TEXTS]
TOXIC = [f"{prose(seed)} zurx wyzzy" for seed in range(100, 120)]
# This is a fake password, used only for testing.
WITH_SECRET = f"{prose(200)} password=made0up0for0tests then more"
TEXTS = [
    *CLEAN,
    WITH_SECRET,
    CLEAN[0],
    f"{CLEAN[1]} more",
    f"{prose(201)} {QUESTION}",
    *TOXIC,
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(id_, int(text in TOXIC)) for id_, text in enumerate(TEXTS) if id_ % 2]
    tables = {
        "documents": with_conflicting_columns(make_documents(spark, TEXTS)),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_packs_exactly_the_clean_and_redacted_text(spark, corpus):
    packed = {}
    for sequence in corpus_pipeline.run(spark, corpus).collect():
        input_ids = np.frombuffer(sequence.input_ids, "<u4").tolist()
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            tokens = packed.setdefault(doc_id, [None] * doc_tokens)
            tokens[start : start + length] = input_ids[offset : offset + length]
    encode = Tokenizer.from_file(
        str(resolve_vocabulary_path("word_bpe_49k.json"))
    ).encode
    expected = [*CLEAN, f"{prose(200)} [SECRET] then more"]
    assert packed == {
        id_: [*encode(text or "").ids, 1] for id_, text in enumerate(expected)
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, corpus, name, stage):
    documents = make_documents(spark, [])
    result = stage(spark, documents, corpus)
    assert result.isEmpty() and (name == "packing" or result.dtypes == documents.dtypes)
