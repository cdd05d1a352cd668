"""The tables between the steps of an operator, in the shared folder that `spark.checkpoint.dir` names."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from stonetrade.session import create_isolated_session
from stonetrade.storage.scratch import materialize, materialized

_SESSION_CONFIG = {
    # Shuffle files are not needed once a step is materialized, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Kernels process small slices, so larger batches only waste memory, in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


class Workspace(ExitStack):
    """A block whose steps are each computed once and written, so that a lost executor costs one step at most.

    The steps run in a session of the block's own, which leaves the caller's settings alone.
    """

    _writer: SparkSession | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a temporary table that is deleted when the context exits."""
        return self.enter_context(materialized(df, self._writer_for(df)))

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a table that outlives the context and lasts until the application ends."""
        return materialize(df, self._writer_for(df))

    def _writer_for(self, df: DataFrame) -> SparkSession:
        self._writer = self._writer or create_isolated_session(
            df.sparkSession, _SESSION_CONFIG
        )
        return self._writer
