"""Streaming ingestion of flight-level fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.model.flights import (
    FACT_SCHEMA,
    raw_row_text,
    facts_by_day,
    to_facts,
    with_key,
)
from tarmac.operators.gather import count_rows_by_day, repartition_by_day
from tarmac.sources.schemas import FLIGHT_COLUMNS
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse
from tarmac.streaming.runner import StreamRunner
from tarmac.workspace import create_local_df


def start_fact_load(runner: StreamRunner, delivered: DataFrame) -> None:
    """Parse and append each row to the fact table exactly once. No row or batch is rejected."""
    runner.append(delivered, runner.warehouse.flights.through(facts_by_day))


def deduplicated_flights_table(warehouse: Warehouse) -> Table:
    """Return the deduplicated fact table, where ``digest`` is the SHA-256 of each raw row."""
    return warehouse.table("distinct_flights", f"{FACT_SCHEMA}, digest binary", "dt")


def start_distinct_load(runner: StreamRunner, delivered: DataFrame) -> None:
    """Load flights, deduplicating on raw row content no matter how late a duplicate arrives."""
    table = deduplicated_flights_table(runner.warehouse)
    runner.each_batch(
        delivered, table, lambda batch_df: append_new_rows(table, batch_df)
    )


def append_new_rows(table: Table, delivered: DataFrame) -> None:
    """Deduplicate ``delivered`` and append the rows that are not already in ``table``.

    The target table serves as the deduplication state. Duplicates share a date, so digests are
    read only from the affected partitions, and retrying a micro-batch is idempotent. Rows are
    shuffled once, as raw strings, which are smaller than a fact row with its digest.
    """
    key = F.hash("pk").alias("key")
    raw_df = with_key(delivered.select(*FLIGHT_COLUMNS)).select(
        *FLIGHT_COLUMNS, "dt", key
    )
    # A single count over the batch determines both the affected dates and how to split them.
    count_rows = count_rows_by_day(raw_df, "key").collect()
    batch_counts = create_local_df(
        raw_df.sparkSession, count_rows, "dt date, mark long, count long"
    ).coalesce(1)
    existing_df = table.read(table.partitions_of(batch_counts)).select(
        "dt", key, F.col("digest").alias("seen")
    )
    # Existing rows are already deduplicated, so a plain row count suffices and scans no columns.
    counts = batch_counts.unionByName(
        existing_df.groupBy("dt").count(), allowMissingColumns=True
    )
    combined_df = raw_df.unionByName(existing_df, allowMissingColumns=True)
    digest = F.coalesce("seen", F.unhex(F.sha2(F.to_json(raw_row_text()), 256)))
    dedup_window = Window.partitionBy("dt", "piece", "digest").orderBy(
        F.col("seen").isNull()
    )
    new_df = (
        repartition_by_day(combined_df, "key", lambda df: df.distinct(), counts=counts)
        .withColumn("digest", digest)
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter((F.col("copy") == 1) & F.col("seen").isNull())
    )
    table.append(to_facts(new_df.select(*FLIGHT_COLUMNS, "digest")), shuffle=False)
