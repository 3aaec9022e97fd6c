"""Temporary storage for the intermediate tables of multi-step jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.lookup import get_broadcast_limit
from tarmac.session import preferring, maximize_read_parallelism
from tarmac.storage.folders import ManagedFolder
from tarmac.workspace import get_checkpoint_dir

_STEP_SETTINGS = {
    # Shuffle files are never reused once a step is materialized, so free the disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Optimize skewed joins with materialized tables, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_FIELD_BYTES = 32


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with the row count and other metrics observed during the write."""

    rows: DataFrame
    count: int
    measured: dict[str, Any] = field(default_factory=dict)

    def lookup(self, *columns: Column | str) -> DataFrame:
        """Select fixed-width columns for a join, adding a broadcast hint if they fit the limit."""
        df = self.rows.select(*columns) if columns else self.rows
        estimated_bytes = self.count * len(df.columns) * _FIELD_BYTES
        return (
            F.broadcast(df)
            if estimated_bytes <= get_broadcast_limit(df.sparkSession)
            else df
        )


class ScratchSpace:
    """Stores tables in the shared directory to survive executor loss, and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folders: dict[str, ManagedFolder] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._folders.values():
            folder.remove()

    def store(self, name: str, rows: DataFrame, **metrics: Column) -> MaterializedTable:
        """Materialize ``rows`` and collect ``metrics``, replacing any table of the same name."""
        folder = ManagedFolder(self.spark, get_checkpoint_dir(self.spark))
        observation = Observation()
        agg_exprs = [
            expr.alias(key) for key, expr in {"count": F.count("*"), **metrics}.items()
        ]
        with preferring(self.spark, _STEP_SETTINGS), maximize_read_parallelism(
            self.spark
        ):
            rows.observe(observation, *agg_exprs).write.parquet(folder.uri)
        if name in self._folders:
            self._folders[name].remove()
        self._folders[name] = folder
        metric_values = observation.get
        materialized_df = self.spark.read.schema(rows.schema).parquet(folder.uri)
        return MaterializedTable(materialized_df, metric_values["count"], metric_values)

    def splitter(
        self, rows: DataFrame, key: str, weight: Column, max_weight: int
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that adds ``pieces``, the number of buckets needed for each ``key``.

        Skewed keys in ``rows`` get enough buckets to cap each bucket's total ``weight`` at roughly
        ``max_weight``.
        """
        bucket_counts = rows.groupBy(key).agg(
            F.ceil(F.sum(weight) / max_weight).alias("pieces")
        )
        hot_keys = self.store(
            f"crowded {key}", bucket_counts.filter(F.col("pieces") > 1)
        ).lookup()
        return lambda df: df.join(hot_keys, key, "left").fillna({"pieces": 1})
