"""Upsert redelivered and corrected flights into the fact table by primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.model.flights import (
    ROUTE_COLUMNS,
    has_complete_key,
    has_parsable_key,
    to_facts,
)
from tarmac.model.views import get_session_for_flights
from tarmac.operators.dedup import keep_last
from tarmac.operators.gather import repartition_by_day
from tarmac.operators.projection import select_without_inlining
from tarmac.sources.archive import BATCHED_FLIGHT_SCHEMA, read_raw
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse

# For each key, keep the version that sorts last; the columns after batch_date are tie-breakers.
VERSION_ORDER = ("batch_date", "delay_time", "is_cancelled", *ROUTE_COLUMNS)


def null_key_flights_table(warehouse: Warehouse) -> Table:
    """Return the table of raw rows with a null key field, which cannot be matched reliably."""
    return warehouse.table(
        "unkeyed_flights", f"{BATCHED_FLIGHT_SCHEMA}, load string", "load"
    )


def merge_flights(warehouse: Warehouse, raw_flights: DataFrame, load: str) -> None:
    """Upsert the latest version of each pk, rewriting only the date partitions in ``raw_flights``.

    Versions have a total order, so merges are idempotent and may run in any order. ``load``
    identifies this input's partition in the null-key table, which a repeated merge overwrites.
    """
    null_key_df = raw_flights.filter(~has_parsable_key()).withColumn(
        "load", F.lit(load)
    )
    null_key_flights_table(warehouse).replace_partitions(null_key_df)

    table = warehouse.extended_flights
    affected_days = table.partitions_of(
        to_facts(raw_flights.filter(has_parsable_key()))
    )
    updates = select_without_inlining(to_facts(raw_flights), *warehouse.flights.columns)

    def deduplicate(df: DataFrame, *extra_keys: str) -> DataFrame:
        first_seen = F.min(F.coalesce("first_batch_date", "batch_date"))
        return keep_last(
            df, ["dt", *extra_keys, "pk"], VERSION_ORDER, first_batch_date=first_seen
        )

    def merge_updates(existing: DataFrame) -> DataFrame:
        combined = existing.unionByName(
            updates.filter(has_complete_key()), allowMissingColumns=True
        )
        return deduplicate(repartition_by_day(combined, "pk", deduplicate), "piece")

    table.rewrite(
        merge_updates, affected_days, layout=lambda partitioned_df: partitioned_df
    )


def upsert_flights(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the archive's history and incoming batches, and return each flight's latest version."""
    spark = get_session_for_flights(spark, archive)
    warehouse = Warehouse.scratch(spark)
    for name in ("raw_flights", "incoming_flights"):
        merge_flights(warehouse, read_raw(spark, archive, name), load=name)
    output_columns = (
        "pk",
        "dt",
        *ROUTE_COLUMNS,
        "delay_time",
        "is_cancelled",
        "batch_date",
        "first_batch_date",
    )
    return warehouse.extended_flights.read().select(*output_columns)
