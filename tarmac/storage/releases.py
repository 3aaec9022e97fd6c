"""Atomically published snapshots (releases) of the star schema.

Each nightly run writes its changes to a new *version* directory, along with a manifest that maps
every date partition and dimension to a version. A single empty marker file then commits the
release. Files are immutable, so earlier releases stay readable, and a run that fails before
creating its marker is invisible to readers.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from tarmac.storage.folders import Location
from tarmac.storage.warehouse import Warehouse

DIMENSIONS = ("airlines", "airports", "dates")


@dataclass(frozen=True)
class Release:
    """A manifest mapping each flight date and each of the `DIMENSIONS` to its stored version."""

    night: date
    version: str
    days: dict[date | None, str]
    dimensions: dict[str, str]
    batch_accepted: bool = True


class ReleaseStore:
    """Publishes and reads a warehouse's releases. Concurrent publishers are not supported."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self._root = warehouse.folder("releases")
        self._markers = Location(self.spark, f"{self._root}/published")

    def new_version(self) -> str:
        """Generate a unique version ID, which names the directory for a nightly run's tables."""
        return uuid.uuid4().hex

    def tables(self, version: str) -> Warehouse:
        """Return the warehouse that holds the tables of ``version``."""
        return Warehouse(self.spark, f"{self._root}/{version}")

    def publish(self, release: Release) -> None:
        """Write the manifest and make ``release`` current. Its tables must already be written."""
        manifest = {**asdict(release), "days": list(release.days.items())}
        self._manifest(release.version).write(
            json.dumps(manifest, default=str).encode()
        )
        self.make_current(release)

    def make_current(self, release: Release) -> None:
        """Point readers and the next nightly run at ``release``. Pass an older one to roll back."""
        self._markers.mark(f"{len(self._published()):09}-{release.version}")

    def current(self) -> Release | None:
        """Return the current release, or None if nothing has been published."""
        versions = self._published()
        return self._load(versions[-1]) if versions else None

    def by_night(self) -> dict[date, Release]:
        """Return the published releases, keyed by run date."""
        return {
            release.night: release for release in map(self._load, self._published())
        }

    def flights(self, release: Release) -> DataFrame:
        """Read the fact table as of ``release``."""
        days_by_version: dict[str, list[date | None]] = {release.version: []}
        for day, version in release.days.items():
            days_by_version.setdefault(version, []).append(day)
        dfs = [
            self.tables(version).flights.read(days)
            for version, days in days_by_version.items()
        ]
        return reduce(DataFrame.unionByName, dfs)

    def dimension(self, release: Release, name: str) -> DataFrame:
        """Read one of the `DIMENSIONS` as of ``release``."""
        return getattr(self.tables(release.dimensions[name]), name).read()

    def _published(self) -> list[str]:
        return [name.partition("-")[2] for name in sorted(self._markers.child_names())]

    def _manifest(self, version: str) -> Location:
        return Location(self.spark, self.tables(version).folder("manifest.json"))

    def _load(self, version: str) -> Release:
        manifest = json.loads(self._manifest(version).read())
        days = {
            day and date.fromisoformat(day): version_id
            for day, version_id in manifest["days"]
        }
        return Release(
            **manifest | {"night": date.fromisoformat(manifest["night"]), "days": days}
        )
