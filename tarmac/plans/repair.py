"""Normalize padded and lower-case codes in stored flights so that they join to their dimensions."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.labels import composite_key
from tarmac.model.flights import DESTINATION, KEY_FIELDS, ORIGIN
from tarmac.model.views import (
    read_archive_airlines,
    read_archive_airports,
    read_archive_flights,
)
from tarmac.operators.lookup import Lookup
from tarmac.sources.schemas import text_schema
from tarmac.storage.journal import Journal
from tarmac.storage.warehouse import Warehouse

# The columns a repair can change, keyed by the journal column that holds their previous value.
_AUDIT_COLUMNS = {
    "old_pk": "pk",
    "old_airline": "airline_iata_code",
    "old_origin": ORIGIN,
    "old_destination": DESTINATION,
}


def code_repairs(warehouse: Warehouse) -> Journal:
    """Return the audit journal: one row per repaired flight, with its old and new key and codes."""
    schema = f"{text_schema([*_AUDIT_COLUMNS, *_AUDIT_COLUMNS.values()])}, dt date, batch_date date"
    return Journal(warehouse, "code_repairs", schema)


def repair_codes(
    warehouse: Warehouse, airlines: DataFrame, airports: DataFrame
) -> None:
    """Trim and upper-case each code, provided the normalized code exists in its dimension.

    Only date partitions with changes are rewritten. Changes are journaled first; a rerun after an
    interruption finds either the same changes, which are not duplicated in the journal, or none.
    """
    table = warehouse.extended_flights
    airline_lookup, airport_lookup = (
        Lookup(dimension.selectExpr("iata_code", "iata_code AS listed"), ["iata_code"])
        for dimension in (airlines, airports)
    )
    lookups = {
        "airline_iata_code": airline_lookup,
        ORIGIN: airport_lookup,
        DESTINATION: airport_lookup,
    }

    def normalize_codes(flights: DataFrame) -> DataFrame:
        flights = flights.withColumns(
            {old: F.col(name) for old, name in _AUDIT_COLUMNS.items()}
        )
        for name, lookup in lookups.items():
            normalized = F.translate(
                F.trim(name), string.ascii_lowercase, string.ascii_uppercase
            )
            matched = lookup.join(flights.withColumn("iata_code", normalized))
            flights = matched.withColumn(name, F.coalesce("listed", name)).drop(
                "listed"
            )
        return flights.withColumn(
            "pk", composite_key([F.col(name) for name in KEY_FIELDS])
        )

    table.finish_interrupted_rewrite()
    is_changed = F.array(*_AUDIT_COLUMNS) != F.array(*_AUDIT_COLUMNS.values())
    changes = code_repairs(warehouse).record(
        normalize_codes(table.read()).filter(is_changed)
    )
    if affected_days := table.partitions_of(changes):
        table.rewrite(normalize_codes, affected_days)


def repair_flight_codes(spark: SparkSession, archive: str) -> DataFrame:
    """Repair the archive's flight codes, and list each change with the row count of its new key."""
    warehouse = Warehouse.scratch(spark)
    warehouse.flights.append(read_archive_flights(spark, archive))
    repair_codes(
        warehouse,
        read_archive_airlines(spark, archive),
        read_archive_airports(spark, archive),
    )
    changes = code_repairs(warehouse).read()
    matched = Lookup(changes.select("pk").distinct(), ["pk"]).join(
        warehouse.flights.read(), "semi"
    )
    key_counts = Lookup(
        matched.groupBy("pk").agg(F.count("*").alias("key_rows")), ["pk"]
    )
    return key_counts.join(changes).select(
        *_AUDIT_COLUMNS, *_AUDIT_COLUMNS.values(), "key_rows"
    )
