"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory, `<root>/<table>/table_version=<n>`, and becomes visible only once
its `_commit.json` exists. Readers use the latest commit, so a job that fails mid-write leaves the
previous version intact, and a table can be overwritten from a query on itself. Old versions are
retained until `expire_before` is called. Concurrent writers to the same table are not supported.
"""

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stonetrade.errors import MissingDataError
from stonetrade.storage.files import Location
from stonetrade.storage.ownership import register_owned_path, remove_owned_path
from stonetrade.storage.partitioned import write_partitioned, create_write_session

log = logging.getLogger(__name__)

_COMMIT_FILE = "_commit.json"
_EXPIRY_MARKER = "_has_expired_versions"
_VERSION_COLUMN = "table_version"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Commit:
    """Metadata for a table version: schema (None if retired), data directories, notes and hidden columns."""

    version: int
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    notes: Mapping[str, Any] = field(default_factory=dict)
    hidden: Sequence[str] = ()
    release: int | None = None


def validate_retention(keep_versions: int | None) -> None:
    """Raise ValueError unless `keep_versions` is None (retain all versions) or at least 1."""
    if keep_versions is not None and keep_versions < 1:
        raise ValueError("keep_versions must be at least 1")


class TableStore:
    """Manages the versioned tables under a root directory, such as the silver or gold layer."""

    def __init__(self, spark: SparkSession, root: str, release: int | None = None):
        self.spark = spark
        self.root = Location(spark, root)
        self._release = release
        self._last_seen: dict[str, int] = {}

    def at_release(self, release: int) -> "TableStore":
        """Return a store that tags new commits with this lake release and ignores commits from later releases."""
        return TableStore(self.spark, self.root.path, release)

    def in_small_splits(self) -> "TableStore":
        """Return a store that reads via `create_write_session`, limiting the rows each task aggregates or copies."""
        return TableStore(
            create_write_session(self.spark), self.root.path, self._release
        )

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Create or replace a table, register it as a temp view, and return the stored data.

        `notes` are committed atomically with the data, so they can be used to track progress.
        """
        commit = self._write(name, df, partition_by, notes, kept_folders=[])
        published_df = self._scan(name, commit.schema, commit.folders)
        published_df.createOrReplaceTempView(name)
        return published_df

    def merge(
        self,
        name: str,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partition_by: str,
        notes: Mapping[str, Any] | None = None,
        partitions_df: DataFrame | None = None,
    ) -> None:
        """Overwrite only the partitions present in `updates_df` with `merge_fn(existing_df, updates_df)`.

        A missing table is treated as empty, with the schema of `updates_df`. `partition_by` is a
        low-cardinality integer column, such as a month. `updates_df` is evaluated twice and must be
        deterministic. If `merge_fn` deletes rows from other partitions, pass `partitions_df` with the
        values of all existing partitions to rewrite. Unaffected partitions are pruned before file listing.
        """
        current = self.commit(name) or Commit(0, updates_df.schema.jsonValue())
        scope_df = updates_df if partitions_df is None else partitions_df
        suffixes = (
            _partition_suffixes(scope_df, partition_by) if current.folders else ()
        )
        existing_df = self._scan(
            name,
            current.schema,
            [path for path in current.folders if path.endswith(suffixes)],
        )
        kept_folders = [path for path in current.folders if not path.endswith(suffixes)]
        self._write(
            name, merge_fn(existing_df, updates_df), partition_by, notes, kept_folders
        )

    def read_partitions(
        self, name: str, reference_df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Read the partitions present in `reference_df`. If the table is missing, return no rows with that schema."""
        current = self.commit(name) or Commit(0, reference_df.schema.jsonValue())
        suffixes = (
            _partition_suffixes(reference_df, partition_by) if current.folders else ()
        )
        return self._scan(
            name,
            current.schema,
            [path for path in current.folders if path.endswith(suffixes)],
        )

    def splice(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        base_version: int | None,
        dropping: Collection[str],
        hidden_columns: Sequence[str] = (),
    ) -> None:
        """Publish `df` as new partitions on top of `base_version`, if any, excluding base partitions in `dropping`.

        `hidden_columns` are stored for the writer's internal use and exposed only by `partitions`.
        Without `partition_by`, the rows are appended to those of `base_version`.
        """
        folders = self._existing(name, base_version).folders if base_version else []
        kept_folders = [
            path for path in folders if _parse_partition_value(path) not in dropping
        ]
        self._write(name, df, partition_by, None, kept_folders, hidden_columns)
        self.read(name).createOrReplaceTempView(name)

    def partitions(
        self, name: str, values: Collection[str], version: int | None = None
    ) -> DataFrame:
        """Read the given partitions, including hidden columns. Other partitions are pruned before file listing."""
        commit = self._existing(name, version)
        return self._scan(
            name,
            commit.schema,
            [path for path in commit.folders if _parse_partition_value(path) in values],
        )

    def retire(self, name: str) -> None:
        """Soft-delete a table, if it exists, to prevent stale reads."""
        if self.exists(name):
            self._record(name, Commit(self._next_version(name), release=self._release))
            self.spark.catalog.dropTempView(name)

    def restore(self, name: str, version: int) -> None:
        """Roll back to `version` with a new commit, unless its data is already current. Version 0 retires the table."""
        target = self._recorded(name, version)
        current = self._newest_commit(name)
        if not target.schema:
            self.retire(name)
        elif (target.schema, target.folders) != (current.schema, current.folders):
            self._record(
                name,
                replace(
                    target, version=self._next_version(name), release=self._release
                ),
            )
            self.read(name).createOrReplaceTempView(name)

    def unshared_rows(
        self, name: str, left_version: int, right_version: int
    ) -> tuple[DataFrame, DataFrame] | None:
        """Read two versions, skipping the directories they share. Return None if the table exists in neither."""
        left = self._recorded(name, left_version)
        right = self._recorded(name, right_version)

        def read_difference(commit: Commit, other: Commit) -> DataFrame:
            folders = sorted({*commit.folders} - {*other.folders})
            return self._visible(
                name, replace(commit if commit.schema else other, folders=folders)
            )

        return (
            (read_difference(left, right), read_difference(right, left))
            if left.schema or right.schema
            else None
        )

    def find(self, name: str, version: int | None = None) -> DataFrame | None:
        """Read a table at `version` (default: latest), or return None if it does not exist."""
        commit = self.commit(name, version)
        return None if commit is None else self._visible(name, commit)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table at `version` (default: latest), raising `MissingDataError` if it does not exist."""
        return self._visible(name, self._existing(name, version))

    def commit(self, name: str, version: int | None = None) -> Commit | None:
        """Return the commit for `version` (default: latest), or None if the table does not exist."""
        commit = (
            self._newest_commit(name)
            if version is None
            else self._read_commit(name, version)
        )
        return commit if commit and commit.schema else None

    def newest_versions(self) -> dict[str, int]:
        """Return the latest version of each table, including retired tables."""
        return {
            name: version
            for name in self.root.names()
            if (version := self._newest_commit(name).version)
        }

    def exists(self, name: str) -> bool:
        return self.commit(name) is not None

    def names(self) -> list[str]:
        """List the published tables in this store."""
        return [name for name in self.root.names() if self.exists(name)]

    def register_views(self) -> None:
        """Register every table as a temp view in this session."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def superseded(self, name: str, min_version: int | None = None) -> list[str]:
        """List old version and partition directories unreferenced from `min_version` (default: latest) onwards."""
        unreachable = self._unreachable(name, min_version)
        return [
            (folder / entry if entry else folder).path
            for folder, entry in unreachable
            if entry != _COMMIT_FILE
        ]

    def expire_before(self, name: str, min_version: int) -> list[str]:
        """Delete the `superseded` paths written by this process and return those that remain.

        Commit files are deleted before data, so a version is never partially readable. The latest never expires.
        """
        unreachable = self._unreachable(name, min_version)
        marker = self.root / f"{name}/{_EXPIRY_MARKER}"
        if unreachable and not marker.exists():
            marker.create_text("")
        for folder, _ in unreachable:
            remove_owned_path(folder, _COMMIT_FILE)
        removed = [remove_owned_path(folder, entry) for folder, entry in unreachable]
        return [] if all(removed) else self.superseded(name, min_version)

    def _unreachable(
        self, name: str, min_version: int | None
    ) -> list[tuple[Location, str | None]]:
        versions = self._versions(name)
        latest_version = self._newest_commit(name).version
        min_version = (
            latest_version if min_version is None else min(min_version, latest_version)
        )
        retained_commits = (
            self.commit(name, version) for version in versions if version >= min_version
        )
        referenced_paths = {
            path for commit in retained_commits if commit for path in commit.folders
        }
        referenced_dirs = {path.split("/")[0] for path in referenced_paths}
        unreachable = []
        for version in (version for version in versions if version < min_version):
            dir_name, folder = f"{_VERSION_COLUMN}={version}", self._folder(
                name, version
            )
            entries = (
                [entry for entry in folder.names() if "=" in entry]
                if dir_name in referenced_dirs
                else [None]
            )
            unreachable += [
                (folder, entry)
                for entry in entries
                if f"{dir_name}/{entry}" not in referenced_paths
            ]
            if dir_name in referenced_dirs and (folder / _COMMIT_FILE).exists():
                unreachable.append((folder, _COMMIT_FILE))
        return unreachable

    def _existing(self, name: str, version: int | None) -> Commit:
        commit = self.commit(name, version)
        if commit is None:
            prefix = (
                f"table {name}"
                if version is None
                else f"version {version} of table {name} has expired or"
            )
            raise MissingDataError(
                f"{prefix} has not been published under {self.root.path}"
            )
        return commit

    def _recorded(self, name: str, version: int) -> Commit:
        commit = self._read_commit(name, version) if version else Commit(0)
        if commit is None:
            raise MissingDataError(
                f"version {version} of table {name} has no commit under {self.root.path}"
            )
        return commit

    def _visible(self, name: str, commit: Commit) -> DataFrame:
        df = self._scan(name, commit.schema, commit.folders)
        return df.drop(*commit.hidden) if commit.hidden else df

    def _versions(self, name: str) -> list[int]:
        return (self.root / name).numbers_after(f"{_VERSION_COLUMN}=")

    def _newest_commit(self, name: str) -> Commit:
        """Return the latest visible commit. A table with no commits is treated as retired at version 0."""
        for version in range(self._next_version(name) - 1, 0, -1):
            commit = self._read_commit(name, version)
            if commit and (
                None in (commit.release, self._release)
                or commit.release <= self._release
            ):
                return commit
        return Commit(0)

    def _read_commit(self, name: str, version: int) -> Commit | None:
        file = self._folder(name, version) / _COMMIT_FILE
        return Commit(**json.loads(file.read_text())) if file.exists() else None

    def _next_version(self, name: str) -> int:
        """Return the next version, listing once and then probing forward to keep the cost per commit constant.

        Expiry leaves gaps that force a new listing each time, but it also keeps that listing short.
        """
        last_version = self._last_seen.get(name)
        if (
            last_version is None
            or not self._folder(name, last_version).exists()
            or (self.root / f"{name}/{_EXPIRY_MARKER}").exists()
        ):
            last_version = max(self._versions(name), default=0)
        while self._folder(name, last_version + 1).exists():
            last_version += 1
        self._last_seen[name] = last_version
        return last_version + 1

    def _folder(self, name: str, version: int) -> Location:
        return self.root / f"{name}/{_VERSION_COLUMN}={version}"

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        notes: Mapping[str, Any] | None,
        kept_folders: list[str],
        hidden_columns: Sequence[str] = (),
    ) -> Commit:
        version = self._next_version(name)
        folder = f"{_VERSION_COLUMN}={version}"
        target = self.root / f"{name}/{folder}"
        if partition_by:
            write_partitioned(df, target.path, partition_by)
        else:
            df.write.parquet(target.path)
        new_folders = (
            [f"{folder}/{part}" for part in target.names(f"{partition_by}=")]
            if partition_by
            else [folder]
        )
        folders = kept_folders + new_folders
        commit = Commit(
            version,
            df.schema.jsonValue(),
            folders,
            dict(notes or {}),
            hidden_columns,
            self._release,
        )
        self._record(name, commit)
        log.info("published version %d of %s", version, name)
        return commit

    def _record(self, name: str, commit: Commit) -> None:
        folder = self._folder(name, commit.version)
        file = folder / _COMMIT_FILE
        file.create_text(json.dumps(asdict(commit)))
        register_owned_path(folder, file)

    def _scan(
        self, name: str, schema_json: dict[str, Any], folders: list[str]
    ) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        return (
            (self.root / name).read_parquet(schema, folders).selectExpr(*schema.names)
        )


def partition_values(df: DataFrame, column: str) -> set[str]:
    """Return the distinct partition values in `df`, in the format `TableStore.partitions` and `splice` expect."""
    values_df = df.select(
        F.coalesce(F.col(column).cast("string"), F.lit(_NULL_PARTITION))
    ).distinct()
    return {value for (value,) in values_df.collect()}


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _partition_suffixes(df: DataFrame, column: str) -> tuple[str, ...]:
    """Return the `/<column>=<value>` path suffix of each partition present in `df`."""
    return tuple(f"/{column}={value}" for value in partition_values(df, column))
