"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table, resolve_vocabulary_path
from tarmac.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    to_blobs,
    to_lists,
    to_struct_array,
)
from tarmac.llm.tasks import (
    get_or_build_cached,
    sanitize_utf8,
    ship_library,
    text_slices,
)
from tarmac.llm.tokenizing import TextEncoder

_SEQUENCE_SCHEMA = (
    "n_tokens long, input_ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
# If more than this fraction of windows stays pending, retrying with the same count is not worth it.
_STALL_RATIO = 0.95


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in one document of a block."""

    document: int
    start: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: Path | str,
    capacity: int = 2048,
    eos_id: int = 1,
    pad_id: int = 0,
    max_padding: float = 0.02,
    block_bytes: int = 6 * 2**20,
) -> DataFrame:
    """Tokenize and pack documents (``doc_id``, ``text``) into sequences of up to ``capacity`` tokens.

    Each document is terminated with ``eos_id``, and every token belongs to exactly one piece. The
    output has one row per sequence, with ``sequence_id``, ``n_tokens``, ``input_ids`` (little-endian
    uint32) and ``pieces``. A sequence is padded to ``capacity`` unless its length is a power of two.

    Each task packs its own partition with `plan_windows`, in blocks of about ``block_bytes``, so
    there is no shuffle and task retries are deterministic. Null or empty text is encoded as just
    ``eos_id``. Every row is packed, including duplicates and rows with a null ID. Other columns are
    ignored, and empty input produces empty output.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError("capacity must be positive, and max_padding from 0 to below 1")
    spark = documents.sparkSession
    ship_library(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_or_build_cached(TextEncoder, tokenizer_broadcast.value)
        for batch in batches:
            for block in text_slices(batch["text"], block_bytes):
                token_ids, offsets = encoder.encode(batch["text"][block])
                token_ids = np.insert(token_ids, offsets[1:], eos_id)
                lengths = np.diff(offsets) + 1
                windows = plan_windows(lengths.tolist(), capacity, max_padding)
                yield _build_sequences(
                    windows,
                    batch["doc_id"][block],
                    token_ids,
                    lengths,
                    capacity,
                    pad_id,
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    sequences = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def plan_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Assign documents of the given lengths to windows and return each window's pieces.

    Long documents first fill whole windows. The remainders are balanced across the fewest windows
    that could hold them. While any window exceeds ``capacity``, those that are full to within
    ``max_padding`` are finalized and the rest are rebalanced, adding a window when progress stalls.
    Overflow is split off and redistributed only if another window would exceed the padding limit.
    """
    finalized, pieces = [], []
    for doc_index, length in enumerate(lengths):
        remainder_start = length - length % capacity
        finalized += [
            [Piece(doc_index, start, capacity)]
            for start in range(0, remainder_start, capacity)
        ]
        if remainder_start < length:
            pieces.append(Piece(doc_index, remainder_start, length - remainder_start))

    min_load = capacity * (1 - max_padding)
    n_windows = 0
    while True:
        min_windows = -(-sum(piece.length for piece in pieces) // capacity)
        n_windows = max(n_windows, len(finalized) + min_windows)
        windows = balance_windows(pieces, n_windows - len(finalized))
        if all(load <= capacity for load, _ in windows):
            return [
                sorted(window)
                for window in finalized + [window for _, window in windows]
            ]

        finalized += [
            window for load, window in windows if min_load <= load <= capacity
        ]
        pending = [
            (load, window)
            for load, window in windows
            if not min_load <= load <= capacity
        ]
        is_stalled = len(pending) > _STALL_RATIO * len(windows)
        if is_stalled and (n_windows + 1) * min_load > sum(lengths):
            pieces = [
                piece
                for load, window in pending
                for piece in _split_overflow(window, load - capacity)
            ]
        else:
            pieces, n_windows = [
                piece for _, window in pending for piece in window
            ], n_windows + is_stalled


def _split_overflow(window: list[Piece], overflow: int) -> list[Piece]:
    """Return the window's pieces, splitting any ``overflow`` off the longest into a new piece."""
    if overflow <= 0:
        return window
    *other_pieces, (doc_index, start, length) = sorted(
        window, key=lambda piece: piece.length
    )
    head_length = max(1, length - overflow)
    return [
        *other_pieces,
        Piece(doc_index, start, head_length),
        Piece(doc_index, start + head_length, length - head_length),
    ]


def balance_windows(
    pieces: Sequence[Piece], n_windows: int
) -> list[tuple[int, list[Piece]]]:
    """Balance pieces across at most ``n_windows`` windows and return ``(load, pieces)`` for each.

    Each piece starts as its own partial partition. The two partitions with the largest load spread
    are merged, pairing the heaviest window of one with the lightest of the other, until only one
    remains (Karmarkar and Karp, "The Differencing Method of Set Partitioning", 1982).
    A partition is stored as a heap of its non-empty windows, so most merges touch only one window.
    """
    heap = [
        (-piece.length, tiebreaker, piece.length, [(piece.length, [piece])])
        for tiebreaker, piece in enumerate(pieces)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, max_load, windows = heapq.heappop(heap)
        _, _, other_max_load, other_windows = heapq.heappop(heap)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        other_windows.sort(reverse=True)
        for i in range(n_windows - len(windows), len(other_windows)):
            load, window_pieces = heapq.heappop(windows)
            window_pieces += other_windows[i][1]
            other_windows[i] = (load + other_windows[i][0], window_pieces)
        for window in other_windows:
            heapq.heappush(windows, window)
        max_load = max(max_load, other_max_load, max(other_windows)[0])
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(heap, (min_load - max_load, tiebreaker, max_load, windows))
    return heap[0][3] if heap else []


def _build_sequences(
    windows: list[list[Piece]],
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    capacity: int,
    pad_id: int,
) -> pa.RecordBatch:
    """Build a batch of sequences by copying each piece's token IDs into its window."""
    doc_indices, starts, lengths = np.array(
        [piece for window in windows for piece in window]
    ).T
    piece_offsets = lengths_to_offsets([len(window) for window in windows])
    window_indices = parent_indices(piece_offsets)
    n_tokens = segment_sums(lengths, piece_offsets)
    offsets_in_window = (
        lengths_to_offsets(lengths)[:-1] - lengths_to_offsets(n_tokens)[window_indices]
    )

    sequence_offsets = lengths_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
    )
    packed_ids = np.full(sequence_offsets[-1], pad_id, _TOKEN_ID_DTYPE)
    ordered_ids = token_ids[
        concat_ranges(lengths_to_offsets(doc_lengths)[doc_indices] + starts, lengths)
    ]
    packed_ids[
        concat_ranges(sequence_offsets[window_indices] + offsets_in_window, lengths)
    ] = ordered_ids
    pieces = to_struct_array(
        doc_id=doc_ids.take(doc_indices),
        start=starts,
        length=lengths,
        doc_tokens=doc_lengths[doc_indices],
        offset=offsets_in_window,
    )
    return pa.record_batch(
        {
            "n_tokens": n_tokens,
            "input_ids": to_blobs(packed_ids, sequence_offsets),
            "pieces": to_lists(pieces, piece_offsets),
        }
    )


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Pack a corpus into 2048-token sequences and return each piece's position and token checksum."""
    sequences = pack_documents(
        read_table(spark, corpus, "documents"),
        resolve_vocabulary_path("word_bpe_49k.json"),
    )
    first_byte = F.col("offset") * _TOKEN_ID_DTYPE.itemsize + 1
    n_bytes = F.col("length") * _TOKEN_ID_DTYPE.itemsize
    token_bytes = F.substring("input_ids", first_byte.cast("int"), n_bytes.cast("int"))
    return sequences.select("sequence_id", "input_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(token_bytes).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
