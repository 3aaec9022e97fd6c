"""Runner and shared sinks for streaming jobs that write to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarmac.session import limit_partition_size, maximize_parallelism
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse
from tarmac.workspace import checkpoint

_POLL_SECONDS = 5


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries that write to warehouse tables.

    If ``every`` is set to a trigger interval, such as ``"1 minute"``, a job runs until stopped.
    Otherwise, it processes the available files and terminates.
    """

    warehouse: Warehouse
    every: str | None = None
    queries: list[StreamingQuery] = field(default_factory=list)

    def wait(self) -> None:
        """Wait for all started queries to terminate. If one fails, stop the others and raise."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all started queries; they resume from their checkpoints on restart."""
        while self.queries:
            self.queries.pop().stop()

    def append(self, df: DataFrame, table: Table) -> None:
        """Append rows exactly once. Spark's file sink then owns the table, ruling out batch loads."""
        if table.exists() and not table.belongs_to_stream():
            raise RuntimeError(
                f"{table.path} holds rows of batch loads, which a stream would hide"
            )
        writer = (
            table.cluster(df).writeStream.format("parquet").option("path", table.path)
        )
        with (
            maximize_parallelism(df.sparkSession)
            if table.partition_by
            else nullcontext()
        ):
            self._start(writer.partitionBy(*table.partition_columns), table)

    def upsert(
        self, aggregated_df: DataFrame, table: Table, keys: Sequence[str]
    ) -> None:
        """Upsert the results of a streaming aggregation into ``table`` by ``keys``."""
        self.each_batch(
            aggregated_df, table, lambda batch: upsert_by_key(table, batch, keys)
        )

    def each_batch(
        self, df: DataFrame, table: Table, write_fn: Callable[[DataFrame], None]
    ) -> None:
        """Call ``write_fn`` on each micro-batch. The last batch may be replayed after a restart."""
        writer = df.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: write_fn(batch)
        )
        with limit_partition_size(df.sparkSession):
            self._start(writer, table)

    def _start(self, writer: DataStreamWriter, table: Table) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_dir = self.warehouse.folder(f"_streams/{table.name}")
        self.queries.append(
            writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
        )


def upsert_by_key(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``df`` into ``table`` by ``keys``, rewriting only the affected partitions.

    The rows hold totals rather than increments, so the write is idempotent.
    """
    updates_df = checkpoint(df.select(*table.columns))
    join_key = F.struct(*keys).alias("key")

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.select("*", join_key).join(
            updates_df.select(join_key), "key", "left_anti"
        )
        return unchanged_df.drop("key").unionByName(updates_df)

    if partitions := table.partitions_of(updates_df):
        table.rewrite(merge_updates, partitions)
