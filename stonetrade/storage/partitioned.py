"""Partitioned writes that avoid buffering a task's rows in memory.

By default, each task sorts its rows by the partition column, which takes about 20 times their Parquet
size. This module uses concurrent output writers instead, streaming rows to one open file per partition.
"""

from pyspark.sql import DataFrame, SparkSession

from stonetrade.session import bind_to_session, create_isolated_session

# A task that reaches this many partition values falls back to sorting its remaining rows.
MAX_OPEN_FILES = 128

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers a row group and one dictionary per column in memory.
_SMALL_BUFFERS = {
    "parquet.block.size": 8 << 20,
    "parquet.dictionary.page.size": 128 << 10,
}


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write `df` as Parquet to a new `path`, partitioned by `partition_col`."""
    bind_to_write_session(df).write.options(**_SMALL_BUFFERS).parquet(
        path, partitionBy=partition_col
    )


def bind_to_write_session(df: DataFrame) -> DataFrame:
    """Bind `df` to the session that `write_partitioned` will use. No-op if concurrent writers are already enabled.

    An `Observation` only receives metrics from jobs in its own session, so call this before attaching one.
    """
    if int(df.sparkSession.conf.get(_OPEN_FILES_SETTING)) > 0:
        return df
    return bind_to_session(df, create_write_session(df.sparkSession))


def create_write_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session with concurrent output writers enabled.

    The session reads small input splits, which bounds the fallback sort when a task has too many partition values.
    """
    settings = {
        _OPEN_FILES_SETTING: str(MAX_OPEN_FILES),
        "spark.sql.files.maxPartitionBytes": "16m",
    }
    return create_isolated_session(spark, settings)
