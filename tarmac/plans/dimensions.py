"""Keep the date and airline dimension tables up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.model.airlines import AIRLINE_ATTRIBUTES, airline_dimension
from tarmac.model.dates import build_date_dimension
from tarmac.model.editions import list_snapshot_dates
from tarmac.model.views import (
    read_archive_airlines,
    read_archive_flights,
    read_incoming_flights,
)
from tarmac.sources.archive import read_raw
from tarmac.storage.warehouse import Warehouse
from tarmac.workspace import checkpoint


def extend_date_dimension(warehouse: Warehouse, flights: DataFrame) -> DataFrame:
    """Append the dates in ``flights`` that are missing from dim_date and return the new rows."""
    required = build_date_dimension(flights)
    existing = warehouse.dates.read()
    added = checkpoint(
        required.join(existing, required["dt"].eqNullSafe(existing["dt"]), "left_anti")
    )
    if not added.isEmpty():
        warehouse.dates.append(added)
    return added


def extend_dim_date(spark: SparkSession, archive: str) -> DataFrame:
    """Return dim_date extended with the archive's incoming dates, with ``is_new`` on added rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.dates.replace(build_date_dimension(read_archive_flights(spark, archive)))
    added = extend_date_dimension(warehouse, read_incoming_flights(spark, archive))
    new_dates = added.select(F.col("dt").alias("new_dt"), F.lit(True).alias("is_new"))
    dates = warehouse.dates.read()
    return dates.join(
        new_dates, F.col("dt").eqNullSafe(F.col("new_dt")), "left"
    ).select(*dates.columns, F.col("is_new").isNotNull().alias("is_new"))


def diff_airlines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each airline code as ``added``, ``removed``, ``changed`` or ``same``.

    Attributes come from the ``new`` dimension, or from ``old`` for removed codes.
    """

    def pack_attributes(airlines: DataFrame, alias: str) -> DataFrame:
        return airlines.select("iata_code", F.struct(*AIRLINE_ATTRIBUTES).alias(alias))

    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") != F.col("new"), "changed")
        .otherwise("same")
    )
    return (
        pack_attributes(old, "old")
        .join(pack_attributes(new, "new"), "iata_code", "full")
        .select(
            "iata_code",
            change_type.alias("change"),
            F.coalesce("new", "old").alias("shown"),
        )
        .select("iata_code", "change", "shown.*")
    )


def refresh_airlines(warehouse: Warehouse, snapshot: DataFrame) -> DataFrame:
    """Overwrite dim_airlines from a new snapshot and return the `diff_airlines` result."""
    changes = checkpoint(
        diff_airlines(warehouse.airlines.read(), airline_dimension(snapshot))
    )
    warehouse.airlines.replace(changes.filter(F.col("change") != "removed"))
    return changes


def refresh_dim_airlines(spark: SparkSession, archive: str) -> DataFrame:
    """Replace the archive's original airline list with its latest snapshot and return the diff."""
    warehouse = Warehouse.scratch(spark)
    warehouse.airlines.replace(read_archive_airlines(spark, archive))
    snapshots = read_raw(spark, archive, "airline_editions")
    latest = snapshots.filter(
        F.col("edition_date").isin(list_snapshot_dates(snapshots)[-1:])
    )
    changes = refresh_airlines(warehouse, latest)
    return changes.select("iata_code", "change", "name", "country", "active")
