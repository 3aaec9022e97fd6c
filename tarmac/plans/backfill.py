"""Backfill stored flights with aircraft and diversion details from the second feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.model.details import DETAIL_FIELDS, deduplicate_details, parse_details
from tarmac.model.flights import KEY_FIELDS, ROUTE_COLUMNS, has_complete_key
from tarmac.model.views import read_archive_flights, get_session_for_flights
from tarmac.operators.lookup import Lookup, estimate_row_bytes
from tarmac.session import enable_shuffle_cleanup
from tarmac.sources.archive import RAW_SCHEMAS, read_raw
from tarmac.storage.journal import Journal
from tarmac.storage.warehouse import Warehouse
from tarmac.workspace import checkpoint, checkpoint_with_metrics


def unmatched_details_journal(warehouse: Warehouse) -> Journal:
    """Return the journal of raw feed rows that matched no stored flight."""
    return Journal(warehouse, "unmatched_details", RAW_SCHEMAS["flight_details"])


def apply_details(warehouse: Warehouse, feed: DataFrame) -> None:
    """Merge ``feed`` into the stored flights, keeping the latest detail record for each flight.

    Only the date partitions in the feed are rewritten; details never backfilled read as null.
    Loads are idempotent and order-independent, so an interrupted call can simply be retried.
    """
    with enable_shuffle_cleanup(warehouse.spark):
        _apply_details(warehouse, feed)


def _apply_details(warehouse: Warehouse, feed: DataFrame) -> None:
    # Read and parse the feed once, keeping the raw columns so unmatched rows can be journaled.
    parsed = parse_details(feed, *feed.columns)
    row_bytes = F.when(
        has_complete_key(), estimate_row_bytes(parsed.select(*KEY_FIELDS, "detail"))
    )
    parsed, metrics = checkpoint_with_metrics(parsed, size=F.sum(row_bytes))
    table = warehouse.extended_flights
    details = deduplicate_details(parsed, metrics["size"] or 0)
    table.finish_interrupted_rewrite()
    valid_details = parsed.filter(has_complete_key())
    partitions = table.partitions_of(valid_details)
    # A single count of the stored keys finds both the unmatched details and the keys to salt.
    stored_keys = table.read(partitions).select(*KEY_FIELDS, F.lit(1).alias("count"))
    all_keys = stored_keys.union(valid_details.select(*KEY_FIELDS, F.lit(0)))
    counts = all_keys.groupBy(*KEY_FIELDS).agg(F.sum("count").alias("count"))
    missing_or_duplicate_keys = checkpoint(counts.filter("count != 1"))
    flagged = Lookup(missing_or_duplicate_keys.filter("count = 0"), KEY_FIELDS).join(
        parsed
    )
    unmatched_details_journal(warehouse).record(
        flagged.filter((F.col("count") == 0) | ~has_complete_key())
    )

    def merge_details(flights: DataFrame) -> DataFrame:
        latest_detail = F.greatest(F.struct(*DETAIL_FIELDS), F.col("detail"))
        joined = details.join(flights, counts=missing_or_duplicate_keys)
        merged = joined.withColumn("detail", latest_detail).drop(*DETAIL_FIELDS)
        return merged.select("*", "detail.*").withColumn(
            "is_diverted", F.expr("diverted_number = 1")
        )

    table.rewrite(merge_details, partitions)


def backfill_fact_details(spark: SparkSession, archive: str) -> DataFrame:
    """Return the archive's flights after applying its feed in two loads, the later half first."""
    spark = get_session_for_flights(spark, archive)
    warehouse = Warehouse.scratch(spark)
    with enable_shuffle_cleanup(spark):
        warehouse.flights.append(read_archive_flights(spark, archive))
    feed = read_raw(spark, archive, "flight_details")
    batch_day = F.unix_date("batch_date")
    is_later = batch_day > F.lit(feed.agg(F.avg(batch_day)).first()[0])
    for predicate in (is_later, ~is_later):
        apply_details(warehouse, feed.filter(predicate))
    output_cols = (
        "delay_time",
        "is_cancelled",
        "tail_number",
        "is_diverted",
        "detail_batch_date",
    )
    return warehouse.extended_flights.read().select(
        "pk", "dt", *ROUTE_COLUMNS, *output_cols
    )
