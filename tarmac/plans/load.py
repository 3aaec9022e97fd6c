"""The load from delivered files to the four tables of the star schema.

The airline, airport and flight tasks share nothing, so each can run alone or beside the others.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.concurrency import run_concurrently
from tarmac.model.airlines import airline_dimension
from tarmac.model.airports import airport_dimension
from tarmac.model.dates import build_date_dimension
from tarmac.model.flights import facts_by_day, to_facts, with_key
from tarmac.plans.append import PendingBatches, get_batch_progress
from tarmac.plans.arrivals import IncomingFiles
from tarmac.plans.gate import BatchCheck
from tarmac.session import session_for_row_count
from tarmac.sources.delivery import Delivery
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse


def load_airlines(delivery: Delivery, warehouse: Warehouse) -> None:
    """Overwrite dim_airlines from the delivered airline list."""
    warehouse.airlines.replace(airline_dimension(delivery.airlines()))


def load_airports(delivery: Delivery, warehouse: Warehouse) -> None:
    """Overwrite dim_airports from the delivery; raise if an empty source would erase its rows."""
    raw_airports = delivery.airports()
    table = warehouse.airports
    if table.exists() and raw_airports.isEmpty() and not table.read().isEmpty():
        raise ValueError(f"the airport register in {delivery.root} is empty")
    table.replace(airport_dimension(raw_airports))


def load_dates(delivery: Delivery, warehouse: Warehouse) -> None:
    """Rebuild dim_date from the delivered flights, without loading the flights themselves."""
    _replace_dates(warehouse, to_facts(delivery.flights()))


def load_flights(
    delivery: Delivery, warehouse: Warehouse, run_date: date, one_batch: bool = False
) -> BatchCheck:
    """Rebuild dim_date, then append flights from new files whose batches pass key validation.

    Without ``batch_date=`` directories, or with ``one_batch``, all new files form a single batch
    dated ``run_date``. A late-arriving file is appended to its already loaded batch, and a file
    modified since it was loaded is rejected. Files are scanned twice: once for keys and dates, and
    once for the accepted rows.
    """
    incoming = IncomingFiles(delivery, warehouse, run_date, one_batch)
    _, loaded_batches = get_batch_progress(warehouse)
    raw_flights = incoming.flights(finished=loaded_batches - incoming.grown)
    pending = PendingBatches(
        warehouse, with_key(raw_flights), incoming.grown, facts_by_day
    )
    _replace_dates(warehouse, pending.check.days)
    pending.append(on_start=incoming.record)
    return replace(pending.check, refused=pending.check.refused | incoming.refused)


def load_warehouse(
    delivery: Delivery, warehouse: Warehouse, run_date: date
) -> BatchCheck:
    """Run all load tasks and return the key validation result for the flight batches."""
    tasks = [partial(load_flights, run_date=run_date), load_airlines, load_airports]
    return run_concurrently(
        warehouse.spark, [partial(task, delivery, warehouse) for task in tasks]
    )[0]


def collect_table_stats(warehouse: Warehouse) -> DataFrame:
    """Return row, distinct key and partition counts for the four tables; null counts as a value."""
    # This count reads no data columns, and also sets the parallelism for the distinct key count.
    daily_counts = [
        count for _, count in warehouse.flights.read().groupBy("dt").count().collect()
    ]
    warehouse = replace(
        warehouse, spark=session_for_row_count(warehouse.spark, sum(daily_counts))
    )
    distinct_keys = warehouse.flights.read().select("pk").distinct()
    fact_stats = distinct_keys.agg(
        F.lit(warehouse.flights.name).alias("table_name"),
        F.lit(sum(daily_counts)).cast("long").alias("row_count"),
        F.count("*").alias("key_count"),
        F.lit(len(daily_counts)).cast("long").alias("partition_count"),
    )

    def compute_stats(table: Table, key: str) -> DataFrame:
        partition = F.struct(table.partition_by) if table.partition_by else F.lit(None)
        return table.read().agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(key)).alias("key_count"),
            # At most one value per partition. A second count_distinct would triple the rows.
            F.size(F.collect_set(partition)).cast("long").alias("partition_count"),
        )

    dimension_stats = [
        compute_stats(warehouse.airlines, "iata_code"),
        compute_stats(warehouse.airports, "iata_code"),
        compute_stats(warehouse.dates, "dt"),
    ]
    return reduce(DataFrame.unionByName, [*dimension_stats, fact_stats])


def _replace_dates(warehouse: Warehouse, incoming_df: DataFrame) -> None:
    """Rebuild dim_date from incoming and stored dates, since facts outlive their source files."""
    days = incoming_df.select("dt").unionByName(warehouse.flight_days())
    warehouse.dates.replace(build_date_dimension(days))
