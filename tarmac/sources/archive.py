"""Readers for raw source data archived as Parquet tables of unparsed strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.schemas import (
    AIRLINE_COLUMNS,
    AIRPORT_COLUMNS,
    DETAIL_COLUMNS,
    FLIGHT_COLUMNS,
    text_schema,
)

BATCHED_FLIGHT_SCHEMA = f"{text_schema(FLIGHT_COLUMNS)}, batch_date date"

RAW_SCHEMAS = {
    "raw_flights": BATCHED_FLIGHT_SCHEMA,
    "incoming_flights": BATCHED_FLIGHT_SCHEMA,
    "raw_airlines": text_schema(AIRLINE_COLUMNS),
    "airline_editions": f"edition_date date, {text_schema(AIRLINE_COLUMNS)}",
    "raw_airports": text_schema(AIRPORT_COLUMNS),
    "airport_editions": f"edition_date date, {text_schema(AIRPORT_COLUMNS)}",
    "flight_details": f"{text_schema(DETAIL_COLUMNS)}, batch_date date",
    "flight_files": "file_name string, content string",
    "airport_files": "file_name string, content string",
}


def read_raw(spark: SparkSession, archive_dir: str, table: str) -> DataFrame:
    """Read ``<archive_dir>/<table>.parquet`` with its schema from `RAW_SCHEMAS`."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(
        f"{archive_dir.rstrip('/')}/{table}.parquet"
    )
