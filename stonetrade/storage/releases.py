"""The lake's version log, stored as small metadata files under `<gold>/_releases`."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from stonetrade.errors import ExpiredVersionError, MissingDataError
from stonetrade.storage.ownership import register_owned_path, remove_owned_path
from stonetrade.storage.tables import TableStore

_RELEASE, _KEPT_FROM = "version=", "kept_from="


@dataclass(frozen=True)
class Release:
    """A lake snapshot: table commits keyed by layer and table name, plus the `inputs` that produced them, if known."""

    version: int
    commits: Mapping[str, Mapping[str, int]]
    inputs: Mapping[str, Any] | None


class ReleaseLog:
    """Stores one file per release, plus a marker file whose name encodes the oldest retained version."""

    def __init__(self, gold: TableStore):
        self._folder = gold.root / "_releases"

    def newest_version(self) -> int:
        """Return the latest version, or 0 if there are no releases."""
        return max(self._folder.numbers_after(_RELEASE), default=0)

    def versions(self) -> list[int]:
        """Return the unexpired versions, oldest first."""
        min_version = self._kept_from()
        return [
            version
            for version in self._folder.numbers_after(_RELEASE)
            if version >= min_version
        ]

    def read(self, version: int) -> Release:
        if 0 < version < (min_version := self._kept_from()):
            raise ExpiredVersionError(
                f"version {version} has expired; the oldest one kept is {min_version}"
            )
        file = self._folder / f"{_RELEASE}{version}"
        if not file.exists():
            raise MissingDataError(
                f"version {version} is not among the releases in {self._folder.path}"
            )
        return Release(**json.loads(file.read_text()))

    def append(self, release: Release) -> None:
        """Append a release to the log. Fails if a concurrent writer has already published that version."""
        self._create(f"{_RELEASE}{release.version}", json.dumps(asdict(release)))

    def expire_before(self, version: int) -> list[str]:
        """Atomically expire older versions. Return the paths of expired log files that this process cannot delete."""
        if version > self._kept_from():
            self._create(f"{_KEPT_FROM}{version}", "")
        entries = [
            (prefix, v)
            for prefix in (_RELEASE, _KEPT_FROM)
            for v in self._folder.numbers_after(prefix)
        ]
        expired_files = (
            self._folder / f"{prefix}{v}" for prefix, v in entries if v < version
        )
        return [file.path for file in expired_files if not remove_owned_path(file)]

    def _kept_from(self) -> int:
        return max(self._folder.numbers_after(_KEPT_FROM), default=1)

    def _create(self, name: str, text: str) -> None:
        file = self._folder / name
        file.create_text(text)
        register_owned_path(file)
