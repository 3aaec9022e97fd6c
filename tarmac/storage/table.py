"""Read and write operations for fixed-schema Parquet tables."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Callable, Iterable
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.session import limit_listing_parallelism, maximize_parallelism
from tarmac.storage.folders import Location, ManagedFolder

log = logging.getLogger(__name__)

PartitionValue = date | int | None
Transform = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files, optionally partitioned by the ``partition_by`` column.

    A table that does not exist yet reads as empty. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    layout: Transform | None = None

    @property
    def name(self) -> str:
        """The directory name without the ``.parquet`` suffix."""
        return self.path.rpartition("/")[2].removesuffix(".parquet")

    @cached_property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).fieldNames()

    @property
    def partition_columns(self) -> list[str]:
        """``partition_by`` as a list, which is empty for an unpartitioned table."""
        return [self.partition_by] if self.partition_by else []

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return Location(self.spark, self.path).exists()

    def belongs_to_stream(self) -> bool:
        """Return whether this is a streaming file sink, where Spark reads only logged files."""
        return Location(self.spark, f"{self.path}/_spark_metadata").exists()

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        if partitions is not None and self.belongs_to_stream():
            # Only the sink's metadata log at the table root records which files are committed.
            name = F.ifnull(
                F.col(self.partition_by).cast("string"), F.lit(_NULL_PARTITION)
            )
            return self.read().filter(name.isin(_folder_names(partitions)))
        return self._read_folders(self._stored_folders(partitions))

    def stored_days(self) -> list[date | None]:
        """Return the partition values of a date-partitioned table, parsed from directory names."""
        names = self._partition_names()
        return [
            None if name == _NULL_PARTITION else date.fromisoformat(name)
            for name in names
        ]

    def partitions_of(self, rows: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values in ``rows``."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def file_sizes(
        self, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Return the ``file_count`` and total ``bytes`` of each partition."""
        files_df = self.read(partitions).select(
            self.partition_by, "_metadata.file_path", "_metadata.file_size"
        )
        return (
            files_df.distinct()
            .groupBy(self.partition_by)
            .agg(
                F.count("*").cast("int").alias("file_count"),
                F.sum("file_size").alias("bytes"),
            )
        )

    def through(self, layout: Transform | None) -> Table:
        """Return a copy whose `cluster` uses ``layout`` to transform and repartition rows."""
        return Table(self.spark, self.path, self.schema, self.partition_by, layout)

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` so small partitions get one file and large ones span many tasks."""
        if self.layout:
            return self.layout(rows).select(*self.columns)
        return rows.select(*self.columns).hint("rebalance", *self.partition_columns)

    def replace(self, rows: DataFrame, shuffle: bool = True) -> None:
        """Overwrite the table with ``rows``. A few large partitions need no ``shuffle``."""
        self.finish_interrupted_rewrite()
        self._write(self.cluster(rows) if shuffle else rows, "overwrite", "static")

    def append(self, rows: DataFrame, shuffle: bool = True) -> None:
        """Append ``rows`` as new files. Input clustered by partition needs no ``shuffle``."""
        self.finish_interrupted_rewrite()
        self._write(self.cluster(rows) if shuffle else rows, "append", "static")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self.finish_interrupted_rewrite()
        self._write(self.cluster(rows), "overwrite", "dynamic")

    def rewrite(
        self,
        transform: Transform,
        partitions: Iterable[PartitionValue] | None = None,
        layout: Transform | None = None,
    ) -> None:
        """Apply ``transform`` to the existing rows and write them back, with crash recovery.

        A directory overwrite is not atomic, and here the source is also the target, so the result
        is written to a staging directory first. If publishing is interrupted, the next write to
        the table retries it. Partitions for which ``transform`` returns no rows are left
        unchanged. ``layout`` overrides the default distribution of rows across files.
        """
        self.finish_interrupted_rewrite()
        layout = layout or self.cluster
        paths = self._stored_folders(partitions)
        transformed_df = transform(self._read_folders(paths))
        if not paths:
            # There is no existing data to lose, so skip staging.
            self._write(layout(transformed_df), "overwrite", "dynamic")
            return

        staging_dir = ManagedFolder(self.spark, self._staging)
        transformed_df.select(*self.columns).write.parquet(staging_dir.uri)
        staging_dir.mark(_READY)
        self._publish(staging_dir, layout)
        staging_dir.unmark(_READY)
        staging_dir.remove()

    def finish_interrupted_rewrite(self) -> None:
        """Publish any fully staged data left by an interrupted `rewrite`."""
        for name in Location(self.spark, self._staging).child_names():
            staging_dir = Location(self.spark, f"{self._staging}/{name}")
            markers = staging_dir.child_names()
            if _READY in markers and _PUBLISHED not in markers:
                log.warning("finishing an interrupted rewrite of %s", self.path)
                # Use the staged schema, as the interrupted job may have written extra columns.
                schema = self.spark.read.parquet(staging_dir.uri).schema.toDDL()
                table = Table(self.spark, self.path, schema, self.partition_by)
                table._publish(staging_dir, table.cluster)
                staging_dir.mark(_PUBLISHED)

    @property
    def _staging(self) -> str:
        parent, slash, name = self.path.rpartition("/")
        return f"{parent}{slash}_staging/{name}"

    def _partition_names(self) -> list[str]:
        prefix = f"{self.partition_by}="
        names = Location(self.spark, self.path).child_names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _stored_folders(self, partitions: Iterable[PartitionValue] | None) -> list[str]:
        if partitions is None:
            return [self.path] if self.exists() else []
        existing_names = sorted(
            _folder_names(partitions).intersection(self._partition_names())
        )
        return [f"{self.path}/{self.partition_by}={name}" for name in existing_names]

    def _read_folders(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if paths and paths != [self.path]:
            reader = reader.option("basePath", self.path)
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*paths).select(*self.columns)

    def _publish(self, staging_dir: Location, layout: Transform) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(staging_dir.uri)
        self._write(layout(staged_df), "overwrite", "dynamic")

    def _write(self, rows: DataFrame, mode: str, partition_overwrite_mode: str) -> None:
        if self.belongs_to_stream():
            raise RuntimeError(
                f"{self.path} is written by a stream, which would hide other rows"
            )
        log.info("writing %s", self.path)
        options = {
            "partitionOverwriteMode": partition_overwrite_mode,
            # Reusing an attempt ID would also commit files left behind by a killed job.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        writer = rows.select(*self.columns).write.options(**options)
        with maximize_parallelism(self.spark) if self.partition_by else nullcontext():
            writer.parquet(self.path, mode=mode, partitionBy=self.partition_by)


def _folder_names(partitions: Iterable[PartitionValue]) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in partitions}
