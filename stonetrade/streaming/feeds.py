"""Streaming file sources for input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from stonetrade.errors import ChangedInputError
from stonetrade.schemas import TABLE_SCHEMAS
from stonetrade.sources.base import read_table, table_path
from stonetrade.storage.files import Location

MICRO_BATCH_BYTES = 1 << 30

# Split even small files into this many micro-batches, so an interruption does not lose all progress.
_MIN_CHUNKS = 3
_SOURCE_MARKER = "_source"


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    staging_dir: str,
    max_batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream a table in micro-batches of up to roughly `max_batch_bytes`, regardless of backlog size.

    A directory is read in place, in whole files, including any files added later. A single-file
    table is split into chunks under `staging_dir`. If that file is replaced, its new rows cannot
    be identified, so resuming the stream raises `ChangedInputError`.
    """
    source = Location(spark, table_path(data_dir, name))
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if not source.is_file():
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(source.path)

    staged = Location(spark, table_path(staging_dir, name))
    size, modified_at = source.size_and_time()
    fingerprint = f"{size} bytes at {modified_at}"

    def write_chunks(path: str) -> None:
        df = read_table(spark, data_dir, name)
        num_chunks = max(math.ceil(size / max_batch_bytes), _MIN_CHUNKS)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_chunks)
        ).parquet(path)
        (Location(spark, path) / _SOURCE_MARKER).create_text(fingerprint)

    if not staged.exists():
        staged.create(write_chunks)
    if (staged / _SOURCE_MARKER).read_text() != fingerprint:
        raise ChangedInputError(
            f"{source.path} has changed since the stream began; land new rows as files in a folder"
        )
    return reader.option("maxFilesPerTrigger", 1).parquet(staged.path)
