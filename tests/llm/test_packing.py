"""Tests for sequence packing against the tokenizer and textbook Karmarkar-Karp differencing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarmac.llm.corpus import read_table, resolve_vocabulary_path
from tarmac.llm.packing import (
    Piece,
    balance_windows,
    pack_documents,
    packed_pieces,
    plan_windows,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)


def reference_partition_loads(lengths, num_windows):
    partitions = [[0] * (num_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        first, second = partitions.pop(), partitions.pop()
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    return [load for load in partitions[0] if load]


@pytest.mark.parametrize("count", [1, 2, 7, 30, 90])
def test_balance_windows_matches_karmarkar_karp(count):
    lengths = random.Random(count).sample(range(1, 10**12), 80)
    windows = balance_windows(
        [Piece(i, 0, length) for i, length in enumerate(lengths)], count
    )
    assert sorted(load for load, _ in windows) == reference_partition_loads(
        lengths, count
    )
    assert all(
        load == sum(piece.length for piece in pieces) for load, pieces in windows
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.integers(1, 90), max_size=60),
    st.integers(1, 40),
    st.sampled_from([0, 0.02, 0.3]),
)
def test_each_token_is_packed_once_and_padding_is_bounded(
    lengths, capacity, max_padding
):
    windows = plan_windows(lengths, capacity, max_padding)
    assert all(
        0 < sum(piece.length for piece in window) <= capacity for window in windows
    )
    pieces = [piece for window in windows for piece in window]
    assert all(piece.length > 0 for piece in pieces)
    positions = sorted(
        (doc, start + i) for doc, start, length in pieces for i in range(length)
    )
    assert positions == [
        (doc, i) for doc, length in enumerate(lengths) for i in range(length)
    ]
    min_windows = -(-sum(lengths) // capacity)
    assert (
        len(windows)
        <= max(min_windows, sum(lengths) / capacity / (1 - max_padding)) + 1
    )


def test_prefers_adding_windows_to_splitting_documents():
    assert len(plan_windows([6] * 10, capacity=10, max_padding=0.5)) == 10
    assert len(plan_windows([6] * 10, capacity=10, max_padding=0.0)) == 6


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_for_edge_case_documents(spark, name):
    long_text = " ".join(random_words(1, 30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>İ e\u0301 \u0301ΟΔΟΣ",
        long_text,
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 2), len(texts) - 3, None]
    documents = with_conflicting_columns(make_documents(spark, texts, doc_ids))
    sequences = pack_documents(
        documents, resolve_vocabulary_path(name), capacity=100
    ).collect()

    packed = Counter()
    for sequence in sequences:
        tokens = np.frombuffer(sequence.input_ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            piece_tokens = tokens[offset : (offset := offset + piece.length)]
            packed.update(
                (piece.doc_id, pos, token)
                for pos, token in enumerate(piece_tokens, piece.start)
            )
        assert offset == sequence.n_tokens and not any(tokens[offset:])
        assert len(tokens) == (offset if offset.bit_count() == 1 else 100)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)

    encode = Tokenizer.from_file(str(resolve_vocabulary_path(name))).encode
    assert packed == Counter(
        (doc_id, pos, token)
        for doc_id, text in zip(doc_ids, texts)
        for pos, token in enumerate(
            [*encode(text or "", add_special_tokens=False).ids, 1]
        )
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(
        make_documents(spark, []), resolve_vocabulary_path("word_bpe_49k.json")
    ).isEmpty()


def test_sample_corpus_is_fully_packed_with_low_padding(spark, sample_archive):
    encode = Tokenizer.from_file(
        str(resolve_vocabulary_path("word_bpe_49k.json"))
    ).encode
    tokens_by_doc = {
        row.doc_id: np.array(
            [*encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for row in read_table(spark, sample_archive, "documents").collect()
    }
    packed_counts = Counter()
    sequence_lengths = defaultdict(int)
    for piece in packed_pieces(spark, sample_archive).orderBy("start").collect():
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(tokens[piece.start :][: piece.length])
        packed_counts[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.975 * 2048 * len(sequence_lengths)
