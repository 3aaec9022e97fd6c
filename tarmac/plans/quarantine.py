"""Full load that quarantines individual rows where key validation would reject the whole batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clock import parse_minute_of_day
from tarmac.model.flights import KEY_FIELDS, raw_row_text, to_facts, with_key
from tarmac.operators.keys import repeated_keys, require_key
from tarmac.operators.lookup import Lookup
from tarmac.sources.archive import BATCHED_FLIGHT_SCHEMA, read_raw
from tarmac.storage.scratch import ScratchSpace
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse


def quarantined_flights_table(warehouse: Warehouse) -> Table:
    """Return the table of rejected raw rows, with the rejection reason in ``outcome``."""
    return warehouse.table(
        "quarantined_flights", f"{BATCHED_FLIGHT_SCHEMA}, outcome string"
    )


def load_sound_flights(warehouse: Warehouse, delivered: DataFrame) -> None:
    """Overwrite the fact table with the valid rows, and the quarantine table with the rest.

    A row with an invalid key field is labelled ``bad_date``, ``bad_departure_time``,
    ``bad_airline`` or ``bad_flight_number``. Rows that share a pk but differ in their raw text are
    all labelled ``key_conflict``. For exact duplicates, one row from the earliest batch is loaded
    and the rest are labelled ``repeat``. The input is scanned twice: once for its keys, and once to
    stage its rows with invalid or duplicate keys flagged. Only flagged rows are compared in full.
    """
    keyed_df = with_key(delivered).withColumn("defect", _invalid_key_reason())
    duplicate_keys = Lookup(repeated_keys(keyed_df, "pk"), ["pk"])
    flagged_df = duplicate_keys.join(keyed_df, counts=duplicate_keys.table).select(
        *delivered.columns,
        "pk",
        "defect",
        (F.col("defect").isNotNull() | F.col("count").isNotNull()).alias("is_suspect"),
        # The ids distinguish exact duplicates; materializing the rows keeps them stable.
        F.monotonically_increasing_id().alias("id"),
    )
    with ScratchSpace(warehouse.spark) as scratch:
        flagged_df = scratch.store("marked", flagged_df).rows
        classified_df = scratch.store(
            "judged",
            _classify_suspect_rows(
                flagged_df.filter("is_suspect"), duplicate_keys.table
            ),
        ).rows
        is_loaded = F.col("outcome") == "loaded"
        valid_df = flagged_df.filter("NOT is_suspect").union(
            classified_df.filter(is_loaded).select(flagged_df.columns)
        )

        require_key(valid_df, "pk")
        quarantined_flights_table(warehouse).replace(classified_df.filter(~is_loaded))
        warehouse.flights.replace(to_facts(valid_df.select(*delivered.columns)))


def _invalid_key_reason() -> Column:
    day, departure_time, airline, flight_number = (F.col(name) for name in KEY_FIELDS)
    return (
        F.when(day.isNull(), "bad_date")
        .when(parse_minute_of_day(departure_time).isNull(), "bad_departure_time")
        .when(airline.isNull(), "bad_airline")
        .when(flight_number.isNull(), "bad_flight_number")
    )


def _classify_suspect_rows(suspect_df: DataFrame, key_counts: DataFrame) -> DataFrame:
    key_summary = (
        suspect_df.filter(F.col("defect").isNull())
        .withColumn("text", raw_row_text())
        .groupBy("pk")
        .agg(
            (F.min("text") != F.max("text")).alias("in_conflict"),
            F.min_by("id", F.struct("batch_date", "id")).alias("first_id"),
        )
    )
    dedup_outcome = (
        F.when(F.col("in_conflict"), "key_conflict")
        .when(F.col("id") == F.col("first_id"), "loaded")
        .otherwise("repeat")
    )
    joined_df = Lookup(key_summary, ["pk"]).join(suspect_df, counts=key_counts)
    return joined_df.withColumn("outcome", F.coalesce("defect", dedup_outcome))


def quarantine_flights(spark: SparkSession, archive: str) -> DataFrame:
    """Load the archive's valid flights, and count the written rows per batch and outcome."""
    warehouse = Warehouse.scratch(spark)
    load_sound_flights(warehouse, read_raw(spark, archive, "raw_flights"))
    loaded = warehouse.flights.read().select(
        "batch_date", F.lit("loaded").alias("outcome")
    )
    written = loaded.unionByName(
        quarantined_flights_table(warehouse).read().select(*loaded.columns)
    )
    return written.groupBy(*loaded.columns).agg(F.count("*").alias("row_count"))
