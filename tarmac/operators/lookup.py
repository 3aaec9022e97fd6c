"""Skew-tolerant joins of a large DataFrame to a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from tarmac.workspace import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.tarmac.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Target fraction of the rows per salt bucket; larger keys are split across several buckets.
_BUCKET_FRACTION = 1 / 10_000
_FIELD_BYTES = 16


class Lookup:
    """A lookup table that is materialized and sized once, then reused across joins.

    It is broadcast only if its measured size is within ``spark.tarmac.broadcastBytes``. Larger
    tables use a shuffle join, with hot keys salted in proportion to their frequency. If the table
    is already materialized and its `estimate_row_bytes` summed, pass that sum as ``size``.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], size: int | None = None
    ) -> None:
        if size is None:
            table, metrics = checkpoint_with_metrics(
                table, size=F.sum(estimate_row_bytes(table))
            )
            size = metrics["size"] or 0
        self.table = table
        self.on = list(on)
        self.size = size

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= get_broadcast_limit(self.table.sparkSession)

    def join(
        self, rows: DataFrame, how: str = "left", counts: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` to the table using ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        Salting requires an extra scan of the join keys in ``rows`` unless the caller provides
        ``counts``, which must contain at least the hot keys, each with its ``count``.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.on, how)

        # Struct equality matches null fields, so null keys are salted like any other hot key.
        join_key = F.struct(*self.on)
        bucket_count = F.coalesce("_pieces", F.lit(1))
        counts = rows.groupBy(*self.on).count() if counts is None else counts
        hot_keys = F.broadcast(
            _frequent_keys(counts.select(join_key.alias("_key"), "count"))
        )

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            keyed = df.withColumns({"_key": join_key, "_input": F.spark_partition_id()})
            return keyed.join(hot_keys, "_key", "left").select(
                *df.columns, salt.alias("_salt")
            )

        # Include the input partition ID in the salt so that duplicate rows are spread too. The
        # salt does not depend on row order, so a retried task produces the same values.
        salted_rows = with_salt(
            rows, F.pmod(F.xxhash64("_input", *rows.columns), bucket_count)
        )
        replicated_table = with_salt(
            self.table, F.explode(F.sequence(F.lit(0), bucket_count - 1))
        )
        return salted_rows.join(replicated_table, [*self.on, "_salt"], how).drop(
            "_salt"
        )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _frequent_keys(counts: DataFrame) -> DataFrame:
    """Return the hot keys and the number of salt buckets for each.

    A key is hot if it holds more than `_BUCKET_FRACTION` of the rows with repeated keys, so there
    are at most ``1 / _BUCKET_FRACTION`` of them.

    The result is a local DataFrame, whose size Spark knows. A size estimate derived from the input
    would be multiplied by the input's estimate in each join, and in a loop would grow until
    big-integer arithmetic stalls query planning.
    """
    repeated_keys, metrics = checkpoint_with_metrics(
        counts.filter("count > 1"), total=F.sum("count")
    )
    rows_per_bucket = max(1.0, (metrics["total"] or 0) * _BUCKET_FRACTION)
    bucket_count = F.ceil(F.col("count") / rows_per_bucket)
    hot_keys = repeated_keys.select("_key", bucket_count.alias("_pieces")).filter(
        F.col("_pieces") > 1
    )
    return counts.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``table``, including full string lengths."""
    size = F.lit(_FIELD_BYTES * len(table.columns)).cast("long")
    for field in table.schema:
        if not isinstance(field.dataType, (NumericType, DateType, BooleanType)):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size
