"""Storage layout of the star schema in a directory or bucket."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarmac.model.airlines import AIRLINE_SCHEMA
from tarmac.model.airports import AIRPORT_SCHEMA
from tarmac.model.dates import DATE_SCHEMA
from tarmac.model.flights import FACT_SCHEMA
from tarmac.storage.table import Table
from tarmac.workspace import new_run_dir


@dataclass(frozen=True)
class Warehouse:
    """A set of tables, each stored in a ``<name>.parquet`` directory under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared directory."""
        return cls(spark, new_run_dir(spark, "warehouse"))

    def folder(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, schema: str, partition_by: str | None = None) -> Table:
        """Return a table in this warehouse. Jobs use this to declare their auxiliary tables."""
        return Table(self.spark, self.folder(f"{name}.parquet"), schema, partition_by)

    def flight_days(self) -> DataFrame:
        """Return the fact table's ``dt`` values from its partition names, without scanning data."""
        days = pa.array(self.flights.stored_days(), pa.date32())
        return self.spark.createDataFrame(pa.table({"dt": days}))

    def create_views(self) -> None:
        """Register the four star schema tables as temporary views under their table names."""
        for table in (self.flights, self.airlines, self.airports, self.dates):
            table.read().createOrReplaceTempView(table.name)

    @property
    def airlines(self) -> Table:
        """The airline dimension, with one row per airline code."""
        return self.table("dim_airlines", AIRLINE_SCHEMA, "country")

    @property
    def airports(self) -> Table:
        """The airport dimension, with one row per airport code."""
        return self.table("dim_airports", AIRPORT_SCHEMA, "iso_country")

    @property
    def dates(self) -> Table:
        """The date dimension, with one row per day that has flights."""
        return self.table("dim_date", DATE_SCHEMA)

    @property
    def flights(self) -> Table:
        """The fact table, with one row per flight, including the date of its source batch."""
        return self.table("fct_flights", f"{FACT_SCHEMA}, batch_date date", "dt")

    @property
    def extended_flights(self) -> Table:
        """`flights` plus the columns only some loads populate. Use it to keep them in a rewrite."""
        optional_columns = (
            "first_batch_date date, file_name string, tail_number string, is_diverted boolean, "
            "diverted_number int, detail_batch_date date"
        )
        return self.table(
            "fct_flights", f"{self.flights.schema}, {optional_columns}", "dt"
        )
