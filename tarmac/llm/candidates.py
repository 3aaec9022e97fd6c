"""Candidate generation for a Jaccard self-join: prune sets and signatures that cannot match."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.partenum import BAND_MASK, PartEnum, SingletonScheme
from tarmac.llm.ragged import (
    from_blobs,
    parent_indices,
    to_blobs,
    to_lists,
    to_struct_array,
)
from tarmac.llm.shingles import compute_fingerprints, build_shingle_sets
from tarmac.llm.tasks import map_text_batches, text_slices
from tarmac.storage.scratch import ScratchSpace

FINGERPRINT_COLUMNS = ["high", "low"]

# Computing shingles and signatures takes about 30 times as much memory as the input text.
_BATCH_BYTES = 2**20


def profile_shingle_sets(
    texts: DataFrame, shingle_size: int, scheme: PartEnum
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, `FINGERPRINT_COLUMNS` and ``bands`` for each shingle set.

    A band's ``slack`` is the maximum number of its signatures that a similar set can be missing.
    """

    def profile_batch(batch: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(batch, shingle_size)
        (high, low), sizes = compute_fingerprints(shingles, offsets), np.diff(offsets)
        bands, entry_offsets = scheme.entries(sizes)
        slack = scheme.max_unshared(sizes[parent_indices(entry_offsets)], bands)
        entries = to_lists(to_struct_array(band=bands, slack=slack), entry_offsets)
        return to_struct_array(n_shingles=sizes, high=high, low=low, bands=entries)

    schema = "n_shingles long, high long, low long, bands array<struct<band long, slack long>>"
    profiles = map_text_batches(
        texts.sparkSession, profile_batch, schema, batch_bytes=_BATCH_BYTES
    )
    return texts.select("doc_id", profiles.alias("profile")).select(
        "doc_id", "profile.*"
    )


def find_candidate_ids(
    texts: DataFrame, profiles: DataFrame, shingle_size: int, scheme: PartEnum
) -> DataFrame:
    """Return the ids of ``profiles`` that have a band with at most ``slack`` unshared signatures.

    This is the only shuffle of all signatures; map-side aggregation combines duplicates per task.
    """

    def compute_signatures(batch: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(batch, shingle_size)
        signatures, signature_offsets = scheme.signatures(shingles, offsets)
        return to_lists(
            signatures, signature_offsets[scheme.entries(np.diff(offsets))[1]]
        )

    signatures = map_text_batches(
        texts.sparkSession, compute_signatures, "array<long>", batch_bytes=_BATCH_BYTES
    )
    unshared = (
        texts.select("doc_id", signatures.alias("all"))
        .select("doc_id", F.explode("all").alias("signature"))
        .groupBy("signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
    )
    band = F.col("signature").bitwiseAND(BAND_MASK)
    slack = F.col("slack")
    slack_decrements = unshared.select(
        "doc_id", band.alias("band"), F.lit(-1).alias("slack")
    )
    remaining_slack = (
        profiles.select("doc_id", F.inline("bands"))
        .unionByName(slack_decrements)
        .groupBy("doc_id", "band")
        .agg(F.sum(slack).alias("slack"), F.count_if(slack >= 0).alias("sets"))
    )
    # Signatures of different sets with the same id are indistinguishable here, so keep those ids.
    return remaining_slack.filter((slack >= 0) | (F.col("sets") > 1)).select("doc_id")


def serialize_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``doc_id`` and ``shingles``, with each set's hashes serialized as one binary value."""

    def serialize_batch(batch: pa.Array) -> pa.Array:
        return to_blobs(*build_shingle_sets(batch, shingle_size))

    shingles = map_text_batches(
        texts.sparkSession, serialize_batch, "binary", batch_bytes=_BATCH_BYTES
    )
    return texts.select("doc_id", shingles.alias("shingles"))


def select_rarest_signatures(
    shingle_sets: DataFrame, scheme: PartEnum | SingletonScheme, scratch: ScratchSpace
) -> DataFrame:
    """Select each set's ``slack`` + 1 rarest signatures per band, keeping only the shared ones.

    This is a prefix filter: all sets use the same ordering, so two similar sets both keep their
    rarest common signature, while boilerplate signatures are dropped. Returns ``doc_id``,
    ``n_shingles``, ``signature`` and ``first``, the minimum id with that signature.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["shingles"], _BATCH_BYTES):
                shingles, offsets = from_blobs(batch["shingles"][row_slice], np.uint64)
                bands, entry_offsets = scheme.entries(np.diff(offsets))
                set_indices = parent_indices(entry_offsets)
                sizes = np.diff(offsets)[set_indices]
                signatures, signature_offsets = scheme.signatures(shingles, offsets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(set_indices),
                        "entry": compute_fingerprints(shingles, offsets)[0][set_indices]
                        + bands,
                        "n_shingles": sizes,
                        "spare": np.diff(signature_offsets)
                        - scheme.max_unshared(sizes, bands)
                        - 1,
                        "signature": to_lists(signatures, signature_offsets),
                    }
                )

    schema = (
        "doc_id long, entry long, n_shingles long, spare long, signature array<long>"
    )
    postings = shingle_sets.mapInArrow(compute_signatures, schema).withColumn(
        "signature", F.explode("signature")
    )
    signature_counts = postings.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first")
    )
    shared = scratch.store(
        "shared signatures", signature_counts.filter(F.col("holders") > 1)
    )
    frequency_window = Window.partitionBy("doc_id", "entry").orderBy(
        F.desc("holders"), "signature"
    )
    return (
        postings.join(shared.lookup(), "signature")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") > F.col("spare"))
        .select("doc_id", "n_shingles", "signature", "first")
    )
