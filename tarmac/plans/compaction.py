"""Compact the small files that late-arriving data leaves in the fact table's date partitions."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.model.flights import is_late_arriving_row
from tarmac.operators.lookup import Lookup
from tarmac.storage.table import Table

DEFAULT_FILE_BYTES = 256 * 1024 * 1024
# Cap for packing small partitions into one task, as rows are several times larger in memory.
_TASK_BYTES = 16 * 1024 * 1024


def find_days_with_late_rows(table: Table) -> list[date]:
    """Return the date partitions of a fact table that contain late-arriving rows."""
    return table.partitions_of(table.read().filter(is_late_arriving_row()))


def compact_days(
    table: Table, days: Collection[date | None], file_bytes: int = DEFAULT_FILE_BYTES
) -> None:
    """Compact each partition in ``days`` into as few files of about ``file_bytes`` as possible.

    Partitions that are already compact or not in ``days`` are left untouched. A large partition
    is written with one task per output file.
    """
    table.finish_interrupted_rewrite()
    target_files = F.ceil(F.col("bytes") / file_bytes)
    fragmented = table.file_sizes(days).filter(F.col("file_count") > target_files)
    # Wrap dt in a struct to make the join null-safe for flights without a date.
    join_key = F.struct("dt").alias("day")
    plan = Lookup(
        fragmented.select(join_key, "bytes", target_files.alias("files")), ["day"]
    )
    bytes_by_day = {row.day.dt: row.bytes for row in plan.table.collect()}
    if not bytes_by_day:
        return
    min_tasks = math.ceil(sum(bytes_by_day.values()) / min(file_bytes, _TASK_BYTES))
    num_tasks = max(min_tasks, table.spark.sparkContext.defaultParallelism)

    def repartition_by_output_file(df: DataFrame) -> DataFrame:
        row_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        joined = plan.join(df.select("*", join_key, row_hash.alias("place")))
        return joined.repartition(num_tasks, "dt", F.pmod("place", "files"))

    table.rewrite(lambda df: df, bytes_by_day, layout=repartition_by_output_file)


def compact_late_days(table: Table, file_bytes: int = DEFAULT_FILE_BYTES) -> DataFrame:
    """Compact partitions with late rows and return control totals and file counts for all days."""
    compact_days(table, find_days_with_late_rows(table), file_bytes)
    return (
        table.read()
        .groupBy("dt")
        .agg(
            F.count("*").alias("flights"),
            F.count_distinct("pk").alias("distinct_keys"),
            F.zeroifnull(F.sum("delay_time")).alias("delay_minutes"),
            F.bool_or(is_late_arriving_row()).alias("rewritten"),
            F.count_distinct("_metadata.file_name").cast("int").alias("file_count"),
        )
    )
