"""Append nightly batches to the fact table with exactly-once semantics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.periods import is_in_dates
from tarmac.model.views import read_archive_flights, read_incoming_flights
from tarmac.plans.gate import check_batches
from tarmac.storage.table import Table, Transform
from tarmac.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def batch_log_table(warehouse: Warehouse) -> Table:
    """Return the persistent batch status log: ``refused``, or ``started`` and then ``loaded``."""
    schema = "batch_date date, status string, row_count long, reason string, logged_at timestamp"
    return warehouse.table("batch_log", schema)


def get_batch_progress(warehouse: Warehouse) -> tuple[set[date], set[date]]:
    """Return the batches that have ever started loading, and those whose latest load completed."""
    if not batch_log_table(warehouse).exists():
        return set(), set()
    status = F.col("status")
    by_batch = batch_log_table(warehouse).read().groupBy("batch_date")
    entries = by_batch.agg(
        F.max(status == "started"), F.max_by(status, "logged_at")
    ).collect()
    started = {batch for batch, has_started, _ in entries if has_started}
    return started, {
        batch for batch, _, latest_status in entries if latest_status == "loaded"
    }


class PendingBatches:
    """The batches of ``flights`` not yet loaded, with their key validation result in ``check``.

    Rejected batches stay pending and load once corrected data is delivered. Batches in ``grown``
    have received more data since loading; they are revalidated in full and their new rows appended.
    If a ``layout`` transform builds the fact rows, ``flights`` only needs its key fields typed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        flights: DataFrame,
        grown: Collection[date] = (),
        layout: Transform | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._flights = flights
        self._layout = layout
        self._started, loaded = get_batch_progress(warehouse)
        self._loaded = loaded.difference(grown)
        is_loaded = is_in_dates("batch_date", self._loaded).eqNullSafe(True)
        self.check = check_batches(flights.filter(~is_loaded))

    def append(
        self,
        max_batches: int | None = None,
        on_start: Callable[[set[date]], None] | None = None,
    ) -> None:
        """Append the accepted batches in one write, limited to the oldest ``max_batches`` if set.

        Each batch is logged before and after its rows are written. If a load is interrupted in
        between, the next one appends only the missing rows. Existing files are never modified.
        ``on_start`` is called with the batches once they are logged, before any row is written.
        """
        to_load = set(sorted(self.check.accepted - self._loaded)[:max_batches])
        new_rows = self._flights.filter(is_in_dates("batch_date", to_load))
        if resumed := to_load & self._started:
            new_rows = new_rows.join(
                self._stored_rows(resumed), ["batch_date", "pk"], "left_anti"
            )

        log.info(
            "appending %d batch(es); %d were loaded before",
            len(to_load),
            len(self._loaded),
        )
        self._log(refused=self.check.refused, started=to_load)
        self._started |= to_load
        if to_load:
            if on_start:
                on_start(to_load)
            self._warehouse.flights.through(self._layout).append(new_rows)
            self._log(loaded=to_load)
            self._loaded |= to_load

    def _stored_rows(self, batches: set[date]) -> DataFrame:
        """Read the existing rows for ``batches``, scanning only their date partitions."""
        table = self._warehouse.flights
        in_batches = is_in_dates("batch_date", batches)
        return table.read(
            table.partitions_of(self.check.days.filter(in_batches))
        ).filter(in_batches)

    def _log(self, **batches: Collection[date]) -> None:
        """Write batch log entries for each ``status=batches`` argument."""
        if not any(batches.values()):
            return
        statuses = [
            F.when(is_in_dates("batch_date", dates), status)
            for status, dates in batches.items()
        ]
        entries = self.check.verdicts.withColumns(
            {"status": F.coalesce(*statuses), "logged_at": F.current_timestamp()}
        )
        batch_log_table(self._warehouse).append(
            entries.filter(F.col("status").isNotNull())
        )


def append_flight_batches(spark: SparkSession, archive: str) -> DataFrame:
    """Append the archive's incoming batches to its history and return row counts per day.

    Historical rows are loaded without validation and belong to no batch. The first week of the
    backlog is loaded separately; a second load uses the batch log to pick up the rest.
    """
    warehouse = Warehouse.scratch(spark)
    history = read_archive_flights(spark, archive).withColumn(
        "batch_date", F.lit(None).cast("date")
    )
    warehouse.flights.append(history)
    incoming = read_incoming_flights(spark, archive)
    PendingBatches(warehouse, incoming).append(max_batches=7)
    PendingBatches(warehouse, incoming).append()
    return (
        warehouse.flights.read()
        .groupBy("dt")
        .agg(
            F.count("*").alias("flights"),
            F.count_distinct("pk").alias("distinct_keys"),
            F.count("batch_date").alias("appended"),
        )
    )
