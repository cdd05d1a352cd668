"""Lake-wide versioning and retention for the silver and gold tables.

Each table has its own commit history. A *release* is a snapshot that pins one commit per table,
written once a job has updated them all. Its number is the lake version, and the job's writes are
invisible to readers until then. Unchanged tables are shared between releases, and commits may share
directories with earlier commits, so expiration is based on what the retained releases still reference.
"""

import logging
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stonetrade.storage.releases import Release, ReleaseLog
from stonetrade.storage.tables import TableStore, validate_retention

log = logging.getLogger(__name__)


class Lake:
    """The published tables and the `state` used to update them incrementally. Supports one writer at a time."""

    def __init__(self, silver: TableStore, gold: TableStore):
        self.spark = gold.spark
        self.silver = silver
        self.gold = gold
        self.state = TableStore(silver.spark, (silver.root / "update_state").path)
        self._layers = {"silver": silver, "gold": gold, "state": self.state}
        self._releases = ReleaseLog(gold)

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Lake":
        return cls(
            TableStore(spark, f"{root}/silver"), TableStore(spark, f"{root}/gold")
        )

    def versions(self) -> list[int]:
        """Return the unexpired versions, oldest first."""
        return self._releases.versions()

    def latest(self) -> Release | None:
        version = self._releases.newest_version()
        return self._releases.read(version) if version else None

    def find(self, name: str, version: int) -> DataFrame | None:
        """Read a silver or gold table as of a lake version. Return None if it did not exist in that version."""
        commits = self._releases.read(version).commits
        layer = next(
            (layer for layer in ("silver", "gold") if name in commits[layer]), None
        )
        return self._layers[layer].find(name, commits[layer][name]) if layer else None

    def unshared_rows(
        self, name: str, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame] | None:
        """Run `TableStore.unshared_rows` on a silver or gold table across two lake versions. Version 0 is empty."""
        snapshots = [
            self._releases.read(version).commits if version else {}
            for version in (from_version, to_version)
        ]
        for layer in ("silver", "gold"):
            if any(
                table_versions := [
                    commits.get(layer, {}).get(name, 0) for commits in snapshots
                ]
            ):
                return self._layers[layer].unshared_rows(name, *table_versions)
        return None

    def changed_since(self, release: Release) -> set[str]:
        """Return the tables written since `release`, by an interrupted job or one that publishes only a subset."""
        latest = self._newest_commits()
        return {
            name
            for layer in latest
            for name, _ in latest[layer].items() ^ release.commits[layer].items()
        }

    def next_version(self) -> "Lake":
        """Return a lake for staging the next version. Writes are invisible to readers until `publish` is called."""
        version = self._releases.newest_version() + 1
        return Lake(self.silver.at_release(version), self.gold.at_release(version))

    def publish(self, inputs: Mapping[str, Any] | None = None) -> Release:
        """Publish a release with the latest commit of every table."""
        release = Release(
            self._releases.newest_version() + 1, self._newest_commits(), inputs
        )
        self._releases.append(release)
        log.info("released version %d of the lake", release.version)
        return release

    def restore(self, version: int, retiring: Collection[str] = ()) -> Release:
        """Republish the tables and state of a retained version, unless the lake already matches it.

        Tables that are absent from that version or listed in `retiring` are retired.
        """
        target = self._releases.read(version)
        latest = self.latest()
        staging = self.next_version()
        for layer, names in self._newest_commits().items():
            for name in names:
                staging._layers[layer].restore(
                    name, 0 if name in retiring else target.commits[layer].get(name, 0)
                )
        return (
            self.publish(target.inputs)
            if self.changed_since(latest) or latest.inputs != target.inputs
            else latest
        )

    def expire(self, keep_versions: int | None) -> list[str]:
        """Expire all but the latest `keep_versions` versions. None retains every version.

        Versions are made unreadable first, so an interrupted run is safe and a retry resumes it.
        Data that no retained version references is then deleted, but only if this process wrote it.
        The remaining orphaned paths are returned for the storage system's retention tools to clean up.
        Bronze data, third-party files and anything newer than the latest release are never touched.
        """
        validate_retention(keep_versions)
        if keep_versions is None or not (versions := self.versions()):
            return []
        oldest_retained = self._releases.read(versions[-keep_versions:][0])
        paths = self._releases.expire_before(oldest_retained.version)
        for layer, commits in oldest_retained.commits.items():
            for name, version in commits.items():
                paths += self._layers[layer].expire_before(name, version)
        if paths:
            log.warning(
                "%d expired paths are not this run's own and stay in storage, such as %s",
                len(paths),
                paths[-1],
            )
        return paths

    def _newest_commits(self) -> dict[str, dict[str, int]]:
        return {layer: store.newest_versions() for layer, store in self._layers.items()}
