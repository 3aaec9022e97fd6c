"""Shard a table along a Hilbert curve so that filters can skip most files."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table
from tarmac.llm.ragged import to_matrix
from tarmac.llm.tasks import ship_library
from tarmac.workspace import checkpoint

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    key: str = "doc_id",
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the consecutive position within the shard).

    Each of the ``dimensions``, numeric or string, is quantised into ``2 ** bits`` buckets of
    roughly equal row count. Rows are sorted along the Hilbert curve through the resulting grid and
    split into shards whose sizes differ by at most one, so each shard covers a narrow range of
    every dimension.

    Nulls sort first. Rows in the same grid cell are ordered by ``key``, so a skewed cell spreads
    across tasks and shards; duplicate rows each get their own slot. Existing columns with the three
    output names are replaced. With fewer rows than shards, some shards stay empty.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "shards must be positive, and the dimensions need 1 to 63 bits in all"
        )
    ship_library(df.sparkSession)

    @F.arrow_udf("long")
    def curve_index(buckets: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(to_matrix(buckets), bits))

    buckets = F.array(
        *(_quantile_bucket(df, dimension, 2**bits) for dimension in dimensions)
    )
    indexed_df = df.select(
        F.struct("*").alias("row"),
        curve_index(buckets).alias("index"),
        F.col(key).alias("key"),
        F.spark_partition_id().alias("input"),
    )
    sorted_df, total = _sort_into_partitions(
        indexed_df, ["index", "key", "input"], weight=F.lit(1)
    )
    rank = F.col("before_run") + F.col("place")
    shard = _integer_divide(rank * shards, max(total, 1))
    output_row = (
        F.col("row")
        .withField("curve_index", F.col("index"))
        .withField("shard", shard.cast("int"))
        .withField("slot", rank - _integer_divide(shard * total + shards - 1, shards))
    )
    return sorted_df.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new Parquet table partitioned by shard.

    Each file holds a contiguous range of the curve, so its statistics enable data skipping.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``coordinates``, all below ``2 ** bits``.

    Starting at the most significant bit, the axes are reflected or swapped as the curve turns.
    Their bits then give the index in Gray code (Skilling, "Programming the Hilbert Curve", 2004).
    """
    axes = list(coordinates.T.astype(np.int64))
    index = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            bit = axis >> level & 1
            index = index << 1 | (index & 1) ^ bit
            swap_mask = np.where(bit, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(bit, low_mask, swap_mask)
            axis ^= swap_mask
    return index


def _quantile_bucket(df: DataFrame, dimension: str, n_buckets: int) -> Column:
    """Map each value of ``dimension`` to a quantile bucket, using the mid-rank for ties."""
    counts_df = df.groupBy(F.col(dimension).alias("value")).count()
    sorted_df, total = _sort_into_partitions(
        counts_df, ["value"], weight=F.col("count")
    )
    if not total:
        return F.lit(0)
    cumulative = F.col("before_run") + F.sum("count").over(
        Window.partitionBy("run").orderBy("place")
    )
    bucket = _integer_divide((2 * cumulative - F.col("count")) * n_buckets, 2 * total)
    splits = sorted(
        sorted_df.withColumn("cell", bucket)
        .groupBy("cell")
        .agg(F.min("value"))
        .collect()
    )
    lower_bounds = F.array(
        *(F.lit(value).cast(counts_df.schema["value"].dataType) for _, value in splits)
    )

    def bisect(pos: Column, stride: Column) -> Column:
        return F.when(
            F.get(lower_bounds, pos + stride) <= F.col(dimension), pos + stride
        ).otherwise(pos)

    strides = F.lit([1 << level for level in reversed(range(len(splits).bit_length()))])
    return F.lit([bucket for bucket, _ in splits])[
        F.aggregate(strides, F.lit(0), bisect)
    ]


def _sort_into_partitions(
    df: DataFrame, sort_cols: list[str], weight: Column
) -> tuple[DataFrame, int]:
    """Sort ``df`` globally and return it with its total weight.

    Adds ``run`` (the partition id), ``place`` (the row number within the partition) and
    ``before_run`` (the total weight of earlier partitions). Collects one sum per partition.
    """
    sorted_df = checkpoint(
        df.orderBy(*sort_cols).select(
            "*",
            F.spark_partition_id().alias("run"),
            (F.monotonically_increasing_id() % 2**_ROW_BITS).alias("place"),
        )
    )
    weights = dict(sorted_df.groupBy("run").agg(F.sum(weight)).collect())
    ordered_weights = (
        weights.get(partition, 0) for partition in range(max(weights, default=0) + 1)
    )
    offsets = np.array(list(accumulate(ordered_weights, initial=0)), np.int64)
    return sorted_df.withColumn("before_run", F.lit(offsets)[F.col("run")]), int(
        offsets[-1]
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def document_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, clustered by language, source and length."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    dimensions = ["lang", "source", "n_chars"]
    metadata_df = read_table(spark, corpus, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        *dimensions,
    )
    return assign_shards(checkpoint(metadata_df), dimensions, shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )
