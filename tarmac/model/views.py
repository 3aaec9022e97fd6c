"""The star schema as lazy views over an archive of raw tables, usable without running a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.model.airlines import airline_dimension
from tarmac.model.airports import airport_dimension
from tarmac.model.flights import to_facts
from tarmac.session import session_for_row_count
from tarmac.sources.archive import read_raw


def get_session_for_flights(spark: SparkSession, archive: str) -> SparkSession:
    """Return a session sized to group or sort the archive's flights; see `session_for_row_count`."""
    return session_for_row_count(spark, read_raw(spark, archive, "raw_flights").count())


def read_archive_flights(spark: SparkSession, archive: str) -> DataFrame:
    """Read the flights received so far as unvalidated fact rows with their ``batch_date``."""
    return to_facts(read_raw(spark, archive, "raw_flights"))


def read_incoming_flights(spark: SparkSession, archive: str) -> DataFrame:
    """Read the batches pending load as unvalidated fact rows with their ``batch_date``."""
    return to_facts(read_raw(spark, archive, "incoming_flights"))


def read_archive_airlines(spark: SparkSession, archive: str) -> DataFrame:
    """Build the airline dimension from the archive."""
    return airline_dimension(read_raw(spark, archive, "raw_airlines"))


def read_archive_airports(spark: SparkSession, archive: str) -> DataFrame:
    """Build the airport dimension from the archive."""
    return airport_dimension(read_raw(spark, archive, "raw_airports"))
