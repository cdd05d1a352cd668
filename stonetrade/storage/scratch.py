"""Intermediate results in the shared folder that `spark.checkpoint.dir` names.

Whatever is kept there outlives the loss of any executor.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stonetrade.session import bind_to_session
from stonetrade.storage.files import TemporaryFolder

_SETUP_LOCK = threading.Lock()


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stonetrade-"))
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted on application exit."""
    return TemporaryFolder(spark, scratch_root(spark)).path


def materialize(rows: DataFrame, writer: SparkSession | None = None) -> DataFrame:
    """Compute `rows` once, write the result to a scratch table and return a scan of that table.

    This truncates the lineage like `checkpoint()`, but also preserves column pruning and gives the
    optimizer accurate size statistics. If `writer` is given, the write runs with that session's configuration.
    """
    return _write_and_scan(rows, scratch_folder(rows.sparkSession), writer)


@contextmanager
def materialized(
    rows: DataFrame, writer: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on context exit so long-running streams do not accumulate tables."""
    temp_dir = TemporaryFolder(rows.sparkSession, scratch_root(rows.sparkSession))
    try:
        yield _write_and_scan(rows, temp_dir.path, writer)
    finally:
        temp_dir.remove()


class IterationMaterializer:
    """Materializes each iteration's result, then deletes the previous one. The final result is retained."""

    _folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous_dir, self._folder = self._folder, TemporaryFolder(
            rows.sparkSession, scratch_root(rows.sparkSession)
        )
        materialized_df = _write_and_scan(rows, self._folder.path, None)
        if previous_dir:
            previous_dir.remove()
        return materialized_df


def _write_and_scan(
    rows: DataFrame, output_dir: str, writer: SparkSession | None
) -> DataFrame:
    path = f"{output_dir}/rows"
    (bind_to_session(rows, writer) if writer else rows).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
