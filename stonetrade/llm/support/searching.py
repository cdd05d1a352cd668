"""Helpers for full-scan search: broadcast the queries in blocks and keep only the top-k rows per query."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stonetrade.llm.kernels.arrays import slice_by_weight
from stonetrade.llm.support.batches import ship_package_to_executors

_NUM_CELLS = 1 << 16
_NUM_SALTS = 64


def iter_query_blocks(
    queries: DataFrame, key: str, weight: Column, weight_limit: int
) -> Iterator[pa.Table]:
    """Collect materialized rows with a unique `key` to the driver, one block at a time.

    Rows are hashed into 65,536 cells, whose weights are computed before any rows are fetched. A
    block is a contiguous range of cells whose total weight is less than `weight_limit` plus one cell.
    """
    cell = F.pmod(F.xxhash64(key), F.lit(_NUM_CELLS))
    cells, weights = (
        np.array(sorted(queries.groupBy(cell).agg(F.sum(weight)).collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    for block in slice_by_weight(weights, weight_limit):
        yield queries.where(
            cell.between(int(cells[block][0]), int(cells[block][-1]))
        ).toArrow()


@contextmanager
def lent(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value and destroy it on exit. Results that depend on it must be materialized inside the context."""
    ship_package_to_executors(spark)
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty result for a search with no queries. The planner knows it is empty, so it runs no tasks."""
    return spark.createDataFrame([], schema).limit(0)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], score: str, row_id: str, k: int
) -> DataFrame:
    """Return the top `k` rows per `keys`, ordered by descending `score` and then `row_id`, with a 1-based `rank`.

    The input holds the local top rows of every scan task. They are ranked within salted groups
    first, so no single task sorts all rows for a key, however many scan tasks there were.
    """

    def rank_within(*partition_cols: Column | str) -> Column:
        return F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.desc(score), row_id)
        )

    salted_ranks = df.withColumn(
        "rank", rank_within(*keys, F.pmod(F.xxhash64(row_id), F.lit(_NUM_SALTS)))
    )
    return (
        salted_ranks.where(F.col("rank") <= k)
        .withColumn("rank", rank_within(*keys))
        .where(F.col("rank") <= k)
    )
