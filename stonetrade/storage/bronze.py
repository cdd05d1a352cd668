"""The bronze layer: one append-only directory per source, partitioned by batch."""

import json
import logging
import uuid
from collections.abc import Collection, Iterable
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonetrade.functions.shaping import union_all
from stonetrade.schemas import BRONZE_SCHEMAS
from stonetrade.storage.files import Location, TemporaryFolder
from stonetrade.storage.partitioned import write_partitioned
from stonetrade.storage.tables import TableStore

log = logging.getLogger(__name__)

BatchSelection = Literal["all", "latest"]

STREAMED_PREFIX = "live_bronze_"

_PARTITION_PREFIX = "batch_id="
_MARKS = "_complete"
_WITHDRAWALS = "_withdrawn"
_DRAFTS = "_drafts"
_UNFINISHED = "_unfinished"


class BronzeStore:
    """Stores batches under `<root>/<source>/batch_id=<id>`. A commit marker makes a batch visible and immutable.

    Withdrawing a batch is a soft delete: scans exclude it, but `read_batch` can still read it.
    Streaming data lives in the `streamed` store, one table per source, because a stream may overwrite rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.streamed = TableStore(spark, f"{root}/streamed")
        self._read_marks: dict[str, list[str]] = {}

    def batch_ids(self, source: str, tag: str = "") -> list[str]:
        """Return committed batch IDs, including withdrawn ones, oldest first. Optionally filter by `tag`."""
        return sorted(map(_parse_batch_id, self._marked(source, _MARKS, tag)))

    def withdrawn_ids(self, source: str) -> list[str]:
        return sorted(self._marked(source, _WITHDRAWALS))

    def current_ids(self, source: str) -> list[str]:
        """Return the IDs of committed batches that have not been withdrawn, oldest first."""
        return sorted({*self.batch_ids(source)} - {*self.withdrawn_ids(source)})

    def append(self, source: str, df: DataFrame, tag: str = "") -> None:
        """Append the batches in `df` that are not yet committed, so retries are idempotent.

        A commit marker listing the new partitions is written last. An interrupted write has no
        marker, so readers skip it and a retry reloads the batch. This also holds on object stores.
        The partial output is moved to `<source>/_unfinished` rather than deleted.
        To attach an `Observation` to `df`, pass it through `bind_to_write_session` first.
        """
        table_dir = self.root / source
        run_id = uuid.uuid4().hex
        new_df = df.where(~F.col("batch_id").isin(self.batch_ids(source)))
        temp_dir = TemporaryFolder(self.spark, (table_dir / _DRAFTS).path)
        try:
            staging_dir = temp_dir / "batches"
            write_partitioned(new_df, staging_dir.path, "batch_id")
            new_partitions = staging_dir.names(_PARTITION_PREFIX)
            for partition in new_partitions:
                if (table_dir / partition).exists():
                    log.warning(
                        "%s: keeping the remains of %s under %s/%s",
                        source,
                        partition,
                        _UNFINISHED,
                        run_id,
                    )
                    (table_dir / partition).move_to(
                        table_dir / f"{_UNFINISHED}/{run_id}/{partition}"
                    )
                (staging_dir / partition).move_to(table_dir / partition)
        finally:
            temp_dir.remove()
        if new_partitions:
            self._mark(source, _MARKS, new_partitions, tag)

    def declare(self, source: str) -> None:
        """Register a source so that it reads as empty rather than missing until it has a batch."""
        if not self._mark_files(source, _MARKS):
            self._mark(source, _MARKS, [])

    def withdraw(self, source: str, batch_ids: Iterable[str]) -> None:
        """Exclude batches from all future scans. Unknown or already withdrawn IDs are ignored."""
        if ids_to_withdraw := sorted({*batch_ids} & {*self.current_ids(source)}):
            log.warning("%s: withdrawing %s", source, ", ".join(ids_to_withdraw))
            self._mark(source, _WITHDRAWALS, ids_to_withdraw)

    def scan(self, source: str, batches: BatchSelection = "all") -> DataFrame | None:
        """Read all batch and streaming rows of a source, or only its latest batch. Return None for a missing source.

        Rows are not deduplicated, because identical records can be separate shipments. Use `latest`
        for sources that send a full snapshot in every batch.
        """
        if batches not in ("all", "latest"):
            raise ValueError(f"batches must be 'all' or 'latest', not {batches!r}")
        batch_ids, dfs = self.current_ids(source), []
        if batch_ids and batches == "latest":
            return self.read_batch(source, batch_ids[-1])
        if batch_ids or self._mark_files(source, _MARKS):
            batch_df = self.spark.read.schema(BRONZE_SCHEMAS[source]).parquet(
                (self.root / source).path
            )
            dfs.append(batch_df.where(F.col("batch_id").isin(batch_ids)))
        if batches == "all" and self.streamed.exists(STREAMED_PREFIX + source):
            dfs.append(self.streamed.read(STREAMED_PREFIX + source).drop("delivery"))
        if not dfs:
            log.info("source %s has no bronze batches", source)
        return union_all(dfs) if dfs else None

    def pieces(self, source: str) -> dict[str, str] | None:
        """Map piece IDs to the partition directories that `scan` reads. Return None for a missing source.

        A piece is a batch or the latest version of a streamed delivery. Its ID always refers to the same rows.
        """
        withdrawn_ids = set(self.withdrawn_ids(source))
        stream_commit = self.streamed.commit(STREAMED_PREFIX + source)
        batch_dirs = {
            _parse_batch_id(path): path for path in self._marked(source, _MARKS)
        }
        dirs = {
            f"batch-{batch_id}": path
            for batch_id, path in batch_dirs.items()
            if batch_id not in withdrawn_ids
        }
        for path in stream_commit.folders if stream_commit else ():
            version, delivery = (
                segment.partition("=")[2] for segment in path.split("/")
            )
            dirs[f"delivery-{delivery}-{version}"] = path
        return (
            dirs
            if batch_dirs or stream_commit or self._mark_files(source, _MARKS)
            else None
        )

    def read_pieces(self, source: str, partition_dirs: Collection[str]) -> DataFrame:
        """Read a subset of the directories returned by `pieces`, adding the piece ID as a `piece` column."""
        batch_dirs = {
            path for path in partition_dirs if path.startswith(_PARTITION_PREFIX)
        }
        batch_df = (self.root / source).read_parquet(
            BRONZE_SCHEMAS[source], sorted(batch_dirs)
        )
        dfs = [batch_df.withColumn("piece", F.concat(F.lit("batch-"), "batch_id"))]
        if delivery_dirs := sorted({*partition_dirs} - batch_dirs):
            schema = f"{BRONZE_SCHEMAS[source]}, table_version string, delivery string"
            stream_df = (self.streamed.root / (STREAMED_PREFIX + source)).read_parquet(
                schema, delivery_dirs
            )
            labeled_df = stream_df.withColumn(
                "piece",
                F.concat_ws("-", F.lit("delivery"), "delivery", "table_version"),
            )
            dfs.append(labeled_df.drop("table_version", "delivery"))
        return union_all(dfs)

    def scan_sources(self, batches: BatchSelection = "all") -> dict[str, DataFrame]:
        """Run `scan` on every source, omitting those that are missing."""
        scans = {source: self.scan(source, batches) for source in BRONZE_SCHEMAS}
        return {source: df for source, df in scans.items() if df is not None}

    def lineage(self, batches: BatchSelection = "all") -> DataFrame:
        """Return the `source` directory name, `batch_id` and `ingested_at` of every row that `scan_sources` reads."""
        scans = self.scan_sources(batches) or {
            "trade": self.root.read_parquet(BRONZE_SCHEMAS["trade"], [])
        }
        return union_all(
            [
                df.select(F.lit(source).alias("source"), "batch_id", "ingested_at")
                for source, df in scans.items()
            ]
        )

    def read_batch(self, source: str, batch_id: str) -> DataFrame:
        """Read a single batch. Return an empty DataFrame if it was never committed."""
        partitions = [
            partition
            for partition in self._marked(source, _MARKS)
            if _parse_batch_id(partition) == batch_id
        ]
        return (self.root / source).read_parquet(BRONZE_SCHEMAS[source], partitions)

    def _mark(
        self, source: str, marker_dir: str, entries: list[str], tag: str = ""
    ) -> None:
        (
            self.root / f"{source}/{marker_dir}/{uuid.uuid4().hex}{_marker_suffix(tag)}"
        ).create_text(json.dumps(entries))

    def _mark_files(self, source: str, marker_dir: str, tag: str = "") -> list[str]:
        names = (self.root / f"{source}/{marker_dir}").names()
        return [
            f"{source}/{marker_dir}/{name}"
            for name in names
            if name.endswith(_marker_suffix(tag))
        ]

    def _marked(self, source: str, marker_dir: str, tag: str = "") -> set[str]:
        """Return the entries of the matching marker files. Markers are immutable, so each is read once and cached."""
        files = self._mark_files(source, marker_dir, tag)
        for file in files:
            if file not in self._read_marks:
                self._read_marks[file] = json.loads((self.root / file).read_text())
        return {entry for file in files for entry in self._read_marks[file]}


def _parse_batch_id(folder: str) -> str:
    return unquote(folder.removeprefix(_PARTITION_PREFIX))


def _marker_suffix(tag: str) -> str:
    return f".{tag}.json" if tag else ".json"
