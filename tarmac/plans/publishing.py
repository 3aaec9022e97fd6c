"""Publish each nightly load as a consistent, versioned release."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.model.airlines import airline_dimension
from tarmac.model.airports import airport_dimension
from tarmac.model.dates import build_date_dimension
from tarmac.model.editions import list_snapshot_dates
from tarmac.model.flights import DESTINATION, ORIGIN, ROUTE_COLUMNS
from tarmac.model.views import read_archive_flights, read_incoming_flights
from tarmac.operators.lookup import Lookup
from tarmac.plans.gate import check_batches
from tarmac.sources.archive import read_raw
from tarmac.storage.releases import DIMENSIONS, Release, ReleaseStore
from tarmac.storage.warehouse import Warehouse
from tarmac.workspace import checkpoint, create_local_df

log = logging.getLogger(__name__)


def publish_nightly_release(
    store: ReleaseStore,
    release_date: date,
    flights: DataFrame,
    airline_snapshots: Iterable[DataFrame] = (),
    airport_snapshots: Iterable[DataFrame] = (),
) -> Release:
    """Publish and return the release for ``release_date``, or return it if it already exists.

    The first release loads ``flights`` as history. Later releases validate them as one batch and,
    if it passes, replace the matching date partitions of the current release. Each dimension is
    rebuilt from the first snapshot that has a valid code. Unchanged data is not rewritten.
    """
    if published := store.by_night().get(release_date):
        return published
    current = store.current()
    version = store.new_version()
    is_accepted = True
    days, dimensions = (
        (dict(current.days), dict(current.dimensions)) if current else ({}, {})
    )
    tables = store.tables(version)
    if current:
        is_accepted = not check_batches(
            flights.withColumn("batch_date", F.lit(release_date))
        ).refused
        flights = flights.filter(F.col("dt").isNotNull())
    if is_accepted:
        tables.flights.append(flights)
        days |= dict.fromkeys(tables.flights.stored_days(), version)
    if not current or days.keys() != current.days.keys():
        tables.dates.replace(
            build_date_dimension(create_local_df(tables.spark, zip(days), "dt date"))
        )
        dimensions["dates"] = version

    candidates_by_dimension = {
        "airlines": map(airline_dimension, airline_snapshots),
        "airports": map(airport_dimension, airport_snapshots),
    }
    for name, candidates in candidates_by_dimension.items():
        dimensions.setdefault(name, version)
        for dimension in candidates:
            if not dimension.isEmpty():
                getattr(tables, name).replace(dimension)
                dimensions[name] = version
                break
            log.warning("an edition of the %s has no code, and replaces nothing", name)

    release = Release(release_date, version, days, dimensions, is_accepted)
    store.publish(release)
    return release


def build_release_report(store: ReleaseStore, releases: Sequence[Release]) -> DataFrame:
    """Report each release's table row counts and how many of its flights match their dimensions.

    Table versions shared by several releases are read only once.
    """
    spark = store.spark

    def read_versions(table: str, versions: Iterable[str]) -> DataFrame:
        version_dfs = [
            getattr(store.tables(version), table)
            .read()
            .withColumn("version", F.lit(version))
            for version in set(versions) or {releases[0].version}
        ]
        return reduce(DataFrame.unionByName, version_dfs)

    def read_dimension(name: str) -> DataFrame:
        manifest = {release.night: release.dimensions[name] for release in releases}
        manifest_df = create_local_df(
            spark, manifest.items(), "release_date date, version string"
        )
        return read_versions(name, manifest.values()).join(manifest_df, "version")

    def count_flights_if(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("count"))).alias(name)

    manifest = [
        (release.night, *entry)
        for release in releases
        for entry in release.days.items()
    ]
    manifest_df = create_local_df(
        spark, manifest, "release_date date, dt date, version string"
    )
    partition_key = F.struct("dt", "version").alias("folder")
    counts = read_versions("flights", (version for _, _, version in manifest))
    counts = counts.groupBy(
        partition_key, "airline_iata_code", *ROUTE_COLUMNS, "is_delayed"
    ).count()
    counts = Lookup(manifest_df.select("release_date", partition_key), ["folder"]).join(
        counts, "inner"
    )
    dims = {name: checkpoint(read_dimension(name)) for name in DIMENSIONS}
    roles = {"airline_iata_code": dims["airlines"].filter("active")}
    for join_key, dim in (
        roles | dict.fromkeys(ROUTE_COLUMNS, dims["airports"])
    ).items():
        codes = dim.selectExpr(
            "release_date", f"iata_code AS {join_key}", f"true AS has_{join_key}"
        )
        counts = Lookup(codes, ["release_date", join_key]).join(counts)
    fact_stats = counts.groupBy("release_date").agg(
        F.sum("count").alias("flights"),
        count_flights_if(F.col("is_delayed"), "delayed"),
        count_flights_if(F.col("has_airline_iata_code"), "active_airline_flights"),
        count_flights_if(
            F.col(f"has_{ORIGIN}") & F.col(f"has_{DESTINATION}"), "listed_route_flights"
        ),
    )

    batch_statuses = [(release.night, release.batch_accepted) for release in releases]
    report = create_local_df(
        spark, batch_statuses, "release_date date, batch_accepted boolean"
    )
    dim_stats = [
        dims[name].groupBy("release_date").agg(F.count("*").alias(name))
        for name in dims
    ]
    for stats in (fact_stats, *dim_stats):
        report = report.join(stats, "release_date", "left")
    count_columns = (
        "flights",
        "dates",
        "airlines",
        "airports",
        *fact_stats.columns[2:],
    )
    return report.select("release_date", "batch_accepted", *count_columns).fillna(0)


def publish_warehouse_releases(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the archive's history, then publish and report on one release per incoming batch."""
    store = ReleaseStore(Warehouse.scratch(spark))
    incoming = read_incoming_flights(spark, archive)
    batch_dates = sorted(
        row[0] for row in incoming.select("batch_date").distinct().collect()
    )
    initial_date = min(batch_dates, default=date.max) - timedelta(1)
    airlines, airports = (
        _editions(spark, archive, kind, [initial_date, *batch_dates])
        for kind in ("airline", "airport")
    )
    publish_nightly_release(
        store,
        initial_date,
        read_archive_flights(spark, archive),
        airlines[initial_date],
        airports[initial_date],
    )
    for batch_date in batch_dates:
        batch = incoming.filter(F.col("batch_date") == batch_date)
        publish_nightly_release(
            store, batch_date, batch, airlines[batch_date], airports[batch_date]
        )
    report = build_release_report(store, list(store.by_night().values()))
    return report.filter(F.col("release_date") > initial_date)


def _editions(
    spark: SparkSession, archive: str, kind: str, release_dates: list[date]
) -> dict[date, list[DataFrame]]:
    """Map each release date to the snapshots that first take effect in it, newest first."""
    snapshots = read_raw(spark, archive, f"{kind}_editions")
    new_snapshots: dict[date, list[DataFrame]] = {day: [] for day in release_dates}
    new_snapshots[release_dates[0]].append(read_raw(spark, archive, f"raw_{kind}s"))
    for snapshot_date in list_snapshot_dates(snapshots):
        if release_date := next(
            (day for day in release_dates if day >= snapshot_date), None
        ):
            new_snapshots[release_date].insert(
                0, snapshots.filter(F.col("edition_date") == snapshot_date)
            )
    return new_snapshots
