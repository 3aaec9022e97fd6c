"""SCD Type 2 tables that preserve airline and airport code history across dimension overwrites."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.model.editions import (
    AIRLINES,
    AIRPORTS,
    SnapshotSource,
    merge_snapshot,
    build_scd2_history,
    list_snapshot_dates,
)
from tarmac.sources.archive import read_raw
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse


def dimension_history_table(
    warehouse: Warehouse, source: SnapshotSource = AIRLINES
) -> Table:
    """One row per code and period; see `tarmac.model.editions.code_periods`."""
    return warehouse.table(f"{source.subject}_history", source.period_schema)


def merge_edition(
    warehouse: Warehouse,
    snapshot: DataFrame,
    snapshot_date: date,
    source: SnapshotSource = AIRLINES,
) -> None:
    """Merge a snapshot of ``source`` into its history table. Snapshots must arrive in order."""

    def apply_snapshot(history: DataFrame) -> DataFrame:
        last_change = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[
            0
        ]
        if last_change and snapshot_date < last_change:
            raise ValueError(
                f"edition {snapshot_date} is older than the history ({last_change})"
            )
        return merge_snapshot(history, snapshot, snapshot_date, source)

    dimension_history_table(warehouse, source).rewrite(apply_snapshot)


def _build_history_from_archive(
    spark: SparkSession, archive: str, source: SnapshotSource
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    table = dimension_history_table(warehouse, source)
    snapshots = read_raw(spark, archive, f"{source.subject}_editions")
    if dates := list_snapshot_dates(snapshots):
        is_latest = F.col("edition_date") == dates[-1]
        table.replace(build_scd2_history(snapshots.filter(~is_latest), source))
        merge_edition(warehouse, snapshots.filter(is_latest), dates[-1], source)
    return table.read()


def airline_history(spark: SparkSession, archive: str) -> DataFrame:
    """Build the archive's airline history: bulk-load earlier snapshots, then merge the latest."""
    return _build_history_from_archive(spark, archive, AIRLINES)


def airport_history(spark: SparkSession, archive: str) -> DataFrame:
    """Build the archive's airport history: bulk-load earlier snapshots, then merge the latest."""
    return _build_history_from_archive(spark, archive, AIRPORTS)
