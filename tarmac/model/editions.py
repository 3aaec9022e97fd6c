"""Slowly changing dimension (SCD Type 2) history, built from dated source snapshots."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.model.airlines import AIRLINE_SCHEMA, airline_dimension
from tarmac.model.airports import AIRPORT_SCHEMA, airport_dimension
from tarmac.operators.timeline import assign_run_ids
from tarmac.sources.schemas import column_names


@dataclass(frozen=True)
class SnapshotSource:
    """A source delivered as snapshots, with the builder function and schema of its ``dimension``."""

    subject: str
    dimension: Callable[..., DataFrame]
    schema: str

    @property
    def attributes(self) -> tuple[str, ...]:
        """The dimension's columns, excluding the leading key column."""
        return column_names(self.schema)[1:]

    @property
    def period_schema(self) -> str:
        """The output schema of `build_scd2_history`."""
        return self.schema.replace(",", ", valid_from date, valid_to date,", 1)


AIRLINES = SnapshotSource("airline", airline_dimension, AIRLINE_SCHEMA)
AIRPORTS = SnapshotSource("airport", airport_dimension, AIRPORT_SCHEMA)


def list_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the distinct effective dates of the snapshots in ascending order."""
    return sorted(
        row[0] for row in snapshots.select("edition_date").distinct().collect()
    )


def build_scd2_history(
    snapshots: DataFrame, source: SnapshotSource = AIRLINES
) -> DataFrame:
    """Return one row per code and run of consecutive snapshots with unchanged attributes.

    Each version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null
    for the current version. A code that is removed and later reappears starts a new version.
    """
    dates = list_snapshot_dates(snapshots)
    date_ranges = pa.table(
        {
            "edition_date": pa.array(dates, pa.date32()),
            "superseded": pa.array([*dates, None][1:], pa.date32()),
        }
    )
    versions = (
        source.dimension(snapshots, per=["edition_date"])
        .join(snapshots.sparkSession.createDataFrame(date_ranges), "edition_date")
        .withColumn("holder", F.struct(*source.attributes))
    )
    window = Window.partitionBy("iata_code").orderBy("edition_date")
    is_consecutive = F.lag("superseded").over(window) == F.col("edition_date")
    is_unchanged = F.lag("holder").over(window) == F.col("holder")
    return (
        assign_run_ids(versions, window, is_consecutive & is_unchanged)
        .groupBy("iata_code", "run", *source.attributes)
        .agg(
            F.min("edition_date").alias("valid_from"),
            F.max_by("superseded", "edition_date").alias("valid_to"),
        )
        .select("iata_code", "valid_from", "valid_to", *source.attributes)
    )


def merge_snapshot(
    history_df: DataFrame,
    snapshot_df: DataFrame,
    snapshot_date: date,
    source: SnapshotSource,
) -> DataFrame:
    """Merge a snapshot into the SCD2 history. ``snapshot_date`` must be the latest so far.

    Changes from any previous snapshot of the same date are rolled back first, so the merge is
    idempotent and a corrected snapshot replaces the faulty one.
    """
    effective_date = F.lit(snapshot_date)
    prior_df = history_df.filter(F.col("valid_from") < effective_date).withColumn(
        "valid_to", F.nullif(F.col("valid_to"), effective_date)
    )
    join_key = F.struct("iata_code", *source.attributes).alias("holder")
    current_df = prior_df.filter(F.col("valid_to").isNull()).select(
        join_key, "valid_from"
    )
    incoming_df = source.dimension(snapshot_df).select(
        join_key, effective_date.alias("listed_from")
    )
    updated_df = current_df.join(incoming_df, "holder", "full").select(
        "holder.*",
        F.coalesce("valid_from", "listed_from").alias("valid_from"),
        F.when(F.col("listed_from").isNull(), effective_date).alias("valid_to"),
    )
    return prior_df.filter(F.col("valid_to").isNotNull()).unionByName(updated_df)
