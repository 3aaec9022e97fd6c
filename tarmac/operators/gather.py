"""Repartitioning that lets per-key aggregation and date-partitioned writes share one shuffle."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.workspace import create_local_df

_ROWS_PER_BUCKET = 250_000


def count_rows_by_day(
    df: DataFrame, key: str, rows_per_piece: int = _ROWS_PER_BUCKET
) -> DataFrame:
    """Count rows per ``dt``; keys that exceed a bucket are counted separately by hash ``mark``."""
    key_counts = df.groupBy("dt", F.xxhash64(key).alias("mark")).count()
    hot_key_hash = F.when(F.col("count") > rows_per_piece, F.col("mark")).alias("mark")
    return key_counts.groupBy("dt", hot_key_hash).agg(F.sum("count").alias("count"))


def repartition_by_day(
    df: DataFrame,
    key: str,
    pre_aggregate: Callable[[DataFrame], DataFrame],
    rows_per_piece: int = _ROWS_PER_BUCKET,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Repartition ``df`` by ``dt`` and a new column ``piece``, the hash bucket of ``key``.

    Small days get one bucket and large days several, and the partition count scales with the row
    count. A grouping that includes both columns needs no further shuffle. Hot keys that would
    exceed a bucket first pass through ``pre_aggregate``, which should reduce each to a few rows.

    Sizing the buckets requires an extra scan of ``df`` unless the caller provides ``counts``: the
    output of `count_rows_by_day`, which may contain partial counts to be summed.
    """
    spark, key_hash = df.sparkSession, F.xxhash64(key)
    daily_counts = (
        count_rows_by_day(df, key, rows_per_piece) if counts is None else counts
    ).collect()
    if hot_hashes := {
        hot_hash for _, hot_hash, _ in daily_counts if hot_hash is not None
    }:
        df = df.filter(~key_hash.isin(hot_hashes)).unionByName(
            pre_aggregate(df.filter(key_hash.isin(hot_hashes)))
        )

    buckets_by_day = defaultdict(float)
    for day, hot_hash, count in daily_counts:
        if hot_hash is None:
            buckets_by_day[day] += count / rows_per_piece
    large_days = [
        (day, math.ceil(buckets))
        for day, buckets in buckets_by_day.items()
        if buckets > 1
    ]
    bucket_counts = F.broadcast(
        create_local_df(spark, large_days, "_day date, _pieces long")
    )
    bucket = F.pmod(key_hash, F.coalesce("_pieces", F.lit(1))).alias("piece")
    joined = df.join(bucket_counts, F.col("dt").eqNullSafe(F.col("_day")), "left")
    partition_count = max(
        spark.sparkContext.defaultParallelism, math.ceil(sum(buckets_by_day.values()))
    )
    return joined.select(*df.columns, bucket).repartition(
        partition_count, "dt", "piece"
    )
