"""Streaming sinks that write to published tables with exactly-once semantics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stonetrade.session import bind_to_session, create_isolated_session
from stonetrade.storage.scratch import materialized
from stonetrade.storage.tables import TableStore, validate_retention

CommitMetadata = Mapping[str, Any]

# Sufficient for totals per month and country, since records are pre-aggregated before reaching the state store.
SMALL_STATE_PARTITIONS = 4

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamTarget:
    """A stream's table and checkpoint storage, trigger interval and retention policy.

    Without an `interval`, such as "5 minutes", the stream processes all available data and stops.
    Restarting it on the same store resumes from the checkpoint. If `keep_versions` is set, older
    table versions expire after each micro-batch.
    """

    store: TableStore
    interval: str | None = None
    keep_versions: int | None = None

    def __post_init__(self) -> None:
        validate_retention(self.keep_versions)

    def expire(self, name: str) -> None:
        """Apply the retention policy to one of the stream's tables."""
        if self.keep_versions:
            self.store.expire_before(
                name, self.store.commit(name).version - self.keep_versions + 1
            )

    def republish(
        self,
        name: str,
        totals_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Overwrite the table with `transform` of the full aggregate on each micro-batch. For low-cardinality keys."""

        def write_batch(batch_df: DataFrame, notes: CommitMetadata) -> None:
            self.store.publish(name, transform(batch_df), notes=notes)

        return self.each_delivery(
            name,
            _with_state_settings(totals_df, SMALL_STATE_PARTITIONS, {}),
            write_batch,
            "complete",
        )

    def merge(
        self, name: str, totals_df: DataFrame, keys: list[str], partition_by: str
    ) -> StreamingQuery:
        """Upsert the aggregates updated by each micro-batch, rewriting only the affected partitions.

        Intended for `keys` whose cardinality grows with the data, so state is kept in RocksDB, one partition per core.
        """

        def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            join_condition = [
                existing_df[key].eqNullSafe(updates_df[key]) for key in keys
            ]
            return (
                existing_df.join(updates_df, join_condition, "left_anti")
                .unionByName(updates_df)
                .hint("rebalance", partition_by)
            )

        def write_batch(batch_df: DataFrame, notes: CommitMetadata) -> None:
            with materialized(batch_df) as updates_df:
                self.store.merge(name, updates_df, upsert, partition_by, notes)

        num_cores = self.store.spark.sparkContext.defaultParallelism
        return self.each_delivery(
            name,
            _with_state_settings(totals_df, num_cores, _ROCKSDB_STATE_SETTINGS),
            write_batch,
            "update",
        )

    def append(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        """Append the stream to a directory using Spark's file sink. Read the output with `read_appended`."""
        return self._start(
            name,
            stream_df.writeStream.format("parquet").option(
                "path", self._path(name, "rows")
            ),
        )

    def read_appended(self, name: str) -> DataFrame:
        """Read the rows of all micro-batches committed by `append`."""
        return self.store.spark.read.parquet(self._path(name, "rows"))

    def each_delivery(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, CommitMetadata], None],
        output_mode: str = "append",
        after_each: Callable[[], object] | None = None,
    ) -> StreamingQuery:
        """Call `write_batch(batch_df, notes)` once per micro-batch. It must end by committing `name` with `notes`.

        Spark replays a micro-batch that was written but not yet committed to the checkpoint. The
        micro-batch ID stored in `notes` is used to detect the replay and skip the write. `after_each`
        also runs on replays, since the previous call may have been interrupted.
        """

        def write_idempotently(batch_df: DataFrame, micro_batch_id: int) -> None:
            commit = self.store.commit(name)
            if commit and commit.notes.get("delivery") == micro_batch_id:
                # The micro-batch must still be evaluated for Spark to commit the streaming state.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, {"delivery": micro_batch_id})
            self.expire(name)
            if after_each:
                after_each()

        return self._start(
            name,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(
                write_idempotently
            ),
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self._path(name, "_checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def _path(self, name: str, subdir: str) -> str:
        return f"{self.store.root.path}/{name}/{subdir}"


def _with_state_settings(
    stream_df: DataFrame, num_partitions: int, settings: Mapping[str, str]
) -> DataFrame:
    """Bind the stream to an isolated session so its state store settings do not affect the caller's session.

    Every state partition writes files on every micro-batch. Spark takes the partition count from
    `spark.sql.shuffle.partitions`, which is otherwise tuned for the largest batch table.
    """
    session = create_isolated_session(
        stream_df.sparkSession,
        {"spark.sql.shuffle.partitions": str(num_partitions), **settings},
    )
    return bind_to_session(stream_df, session)
