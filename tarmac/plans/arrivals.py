"""Track ingested flight files so that none is missed or loaded twice."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.periods import is_in_dates
from tarmac.operators.lookup import Lookup, estimate_row_bytes
from tarmac.sources.delivery import Delivery
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse
from tarmac.workspace import checkpoint

log = logging.getLogger(__name__)


def batch_files_table(warehouse: Warehouse) -> Table:
    """Return the manifest of each batch's files, as recorded when its load started."""
    return warehouse.table(
        "batch_files", "path string, size long, modified long, batch_date date"
    )


class IncomingFiles:
    """A delivery's flight files, compared with `batch_files_table` using only file metadata.

    A recorded file never changes batch. A new file is assigned to the batch for its folder date,
    or to ``run_date`` if it has no folder date or ``one_batch`` is set.
    """

    def __init__(
        self, delivery: Delivery, warehouse: Warehouse, run_date: date, one_batch: bool
    ) -> None:
        self._delivery = delivery
        self._table = batch_files_table(warehouse)
        manifest = self._table.read().select("path", F.struct("*").alias("recorded"))
        folder_batch_date = F.lit(None) if one_batch else F.col("folder_date")
        files = delivery.flight_listing().join(manifest, "path", "left")
        status_cols = {
            "batch_date": F.coalesce(
                "recorded.batch_date", folder_batch_date, F.lit(run_date)
            ),
            "is_new": F.col("recorded").isNull(),
            "has_changed": F.expr(
                "recorded.size != size OR recorded.modified != modified"
            ),
        }
        self._files = checkpoint(
            files.withColumns(status_cols).drop("recorded").fillna(False)
        )
        by_batch = self._files.groupBy("batch_date", "folder_date").agg(
            F.max("is_new").alias("has_grown"),
            F.min(F.when(F.col("has_changed"), F.col("path"))).alias("changed_file"),
            F.min("modified").alias("oldest"),
            F.sum(estimate_row_bytes(self._files)).alias("bytes"),
        )
        self._batches = by_batch.collect()

        self.grown = {row.batch_date for row in self._batches if row.has_grown}
        """Batches with at least one new file."""
        self.refused = {
            row.batch_date: f"{row.changed_file} has changed since it was loaded"
            for row in self._batches
            if row.changed_file
        }
        """Batches rejected because a file changed. Reloading it would duplicate its flights."""
        for batch, reason in self.refused.items():
            log.warning("refused batch %s: %s", batch, reason)

    def flights(self, finished: set[date]) -> DataFrame:
        """Read the delivered rows for batches that are neither rejected nor ``finished``.

        Skips other batches' folders and any file older than the oldest file in a pending batch.
        """
        excluded = finished | self.refused.keys()
        pending = [row for row in self._batches if row.batch_date not in excluded]
        df = self._delivery.flights_by_file(
            min((row.oldest for row in pending), default=None)
        )
        if folder_dates := {row.folder_date for row in pending if row.folder_date}:
            df = df.filter(is_in_dates("folder_date", folder_dates))
        files = self._files.filter(~is_in_dates("batch_date", excluded)).select(
            "path", "batch_date"
        )
        joined = Lookup(files, ["path"], sum(row.bytes for row in pending)).join(
            df, "inner"
        )
        return joined.drop("path", "folder_date")

    def record(self, batches: set[date]) -> None:
        """Add the new files of ``batches`` to the manifest. Call before writing their rows."""
        self._table.append(
            self._files.filter(F.col("is_new") & is_in_dates("batch_date", batches))
        )
