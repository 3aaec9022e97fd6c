"""An auxiliary table with idempotent writes, so reruns add no duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.storage.warehouse import Warehouse
from tarmac.workspace import checkpoint_with_metrics


class Journal:
    """Stores each run's rows in a partition keyed by their content hash."""

    def __init__(self, warehouse: Warehouse, name: str, schema: str) -> None:
        self.table = warehouse.table(name, f"{schema}, entry string", "entry")

    def read(self) -> DataFrame:
        """Read the rows of all runs."""
        return self.table.read().drop("entry")

    def record(self, df: DataFrame) -> DataFrame:
        """Write ``df``, overwriting any identical entry, and return the checkpointed rows."""
        df = df.select(*self.table.columns[:-1])
        content_hash = F.sum(
            F.xxhash64(F.to_json(F.struct(*df.columns))).cast("decimal(38, 0)")
        )
        df, metrics = checkpoint_with_metrics(df, entry=content_hash.cast("string"))
        if metrics["entry"]:
            self.table.replace_partitions(
                df.withColumn("entry", F.lit(metrics["entry"]))
            )
        return df
