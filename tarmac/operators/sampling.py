"""Exact, deterministic stratified sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.lookup import Lookup
from tarmac.workspace import checkpoint, checkpoint_with_metrics

_COPIES_PER_CHUNK = 10_000
_TICKETS_PER_BUCKET = 100_000


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    one_in: int,
    seed: int = 0,
    margin: float = 8.0,
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of each stratum's n rows without replacement, adding ``weight``.

    Each row's values and duplicate index are hashed to a sample key (``_ticket``) between 0 and n,
    and the rows with the lowest keys are selected. The sample therefore depends on ``seed`` but
    not on input order.

    Only keys up to ``margin`` standard deviations above the expected cutoff are ranked. If any
    stratum has too few candidates, sampling is retried with all rows.
    """
    stratum = F.struct(*strata).alias("_stratum")
    size = F.col("_size")
    target = F.col("_drawn")
    counts = rows.groupBy(stratum).agg(F.count("*").alias("_size"))
    sizes = Lookup(counts.withColumn("_drawn", F.ceil(size / one_in)), ["_stratum"])

    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_columns = [*rows.columns, *[F.isnull(name) for name in rows.columns], "_copy"]
    uniform = F.xxhash64(F.lit(seed), *hash_columns) / 2.0**64 + 0.5
    keyed = sizes.join(_add_duplicate_index(rows).select("*", stratum)).withColumn(
        "_ticket", uniform * size
    )
    candidates = keyed.filter(
        F.col("_ticket") <= target + margin * (F.sqrt(target) + margin)
    )
    selected = _select_lowest_sample_keys(checkpoint(candidates), rows.columns)

    sample, metrics = checkpoint_with_metrics(
        selected.select(*rows.columns, (size / target).alias("weight")),
        size=F.count("*"),
    )
    if metrics["size"] < (sizes.table.agg(F.sum(target)).first()[0] or 0):
        return stratified_sample(rows, strata, one_in, seed, margin=math.inf)
    return sample


def _select_lowest_sample_keys(df: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Select the ``_drawn`` lowest-keyed rows per stratum, ranking by bucket to limit sort size."""
    bucket_key = ["_stratum", "_bucket"]
    df = df.withColumn("_bucket", F.floor(F.col("_ticket") / _TICKETS_PER_BUCKET))
    running_count = F.sum("count").over(
        Window.partitionBy("_stratum").orderBy("_bucket")
    )
    offsets = (
        df.groupBy(*bucket_key)
        .count()
        .withColumn("_below", running_count - F.col("count"))
    )
    bucket_window = Window.partitionBy(*bucket_key).orderBy("_ticket", *tie_breakers)
    return (
        df.join(offsets, bucket_key)
        .withColumn("_place", F.col("_below") + F.row_number().over(bucket_window))
        .filter(F.col("_place") <= F.col("_drawn"))
    )


def _add_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add ``_copy``, a zero-based index among duplicates. Large groups are split to avoid skew."""
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    last_index = F.col("_copies") - 1
    first_chunks = counts.withColumn("_start", F.lit(0).cast("long"))
    chunk_size = F.lit(_COPIES_PER_CHUNK)
    remaining_chunks = (
        counts.filter(last_index >= chunk_size)
        .withColumn("_start", F.explode(F.sequence(chunk_size, last_index, chunk_size)))
        .repartition("_start", *rows.columns)
    )
    indices = F.sequence(
        "_start", F.least(F.col("_start") + chunk_size - 1, last_index)
    )
    chunks = first_chunks.unionByName(remaining_chunks)
    return chunks.select(*rows.columns, F.explode(indices).alias("_copy"))
