"""Post-load reconciliation of fact table row counts against the batch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.model.views import read_incoming_flights
from tarmac.operators.dedup import keep_last
from tarmac.plans.append import PendingBatches, batch_log_table
from tarmac.storage.warehouse import Warehouse


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Compare each batch's latest logged ``status`` and row count with the fact table.

    ``is_consistent`` is true for a ``loaded`` batch with all of its rows stored, or a ``refused``
    batch with none. A ``started`` batch needs the load to be rerun; an ``unlogged`` batch was
    written by something other than the append load.
    """
    batch_log = (
        batch_log_table(warehouse)
        .read()
        .withColumnRenamed("row_count", "delivered_rows")
    )
    stored_counts = warehouse.flights.read().groupBy("batch_date").count()
    status = F.col("status")
    stored_rows = F.zeroifnull("count")
    expected_rows = F.when(status == "loaded", F.col("delivered_rows")).when(
        status == "refused", 0
    )
    return (
        keep_last(batch_log, ["batch_date"], ["logged_at"])
        .join(stored_counts, "batch_date", "full")
        .select(
            "batch_date",
            F.coalesce(status, F.lit("unlogged")).alias("status"),
            "delivered_rows",
            stored_rows.alias("stored_rows"),
            stored_rows.eqNullSafe(expected_rows).alias("is_consistent"),
        )
    )


def reconcile_flight_batches(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile the fact table's row counts against the batch log.

    Load the archive's incoming batches into an empty warehouse, and `reconcile` it.
    """
    warehouse = Warehouse.scratch(spark)
    PendingBatches(warehouse, read_incoming_flights(spark, archive)).append()
    return reconcile(warehouse)
