"""Deterministic, size-limited sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_fraction(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def sample_by_hash(df: DataFrame, n_rows: int, limit: int, key: str) -> DataFrame:
    """Return the ``limit`` rows with the lowest key hashes, out of ``n_rows`` input rows.

    Rows far above the expected cutoff are filtered first, so tasks don't each send ``limit`` rows.
    """
    candidates = df.filter(hash_fraction(key) * n_rows < 1.1 * limit + 100)
    return candidates.orderBy(hash_fraction(key), key).limit(limit)


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the maximum ``label`` for each ``doc_id``, dropping null IDs and labels."""
    non_null_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return rows for up to ``limit`` labelled documents, with ``label`` from `deduplicate_labels`."""
    unique_labels = deduplicate_labels(labels, label_col)
    return df.join(
        F.broadcast(
            sample_by_hash(unique_labels, unique_labels.count(), limit, "doc_id")
        ),
        "doc_id",
    )
