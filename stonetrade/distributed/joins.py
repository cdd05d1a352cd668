"""Skew-resistant joins between a large DataFrame and a lookup table of unknown size."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.storage.scratch import materialize

MAX_SALTS = 256


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: Literal["inner", "left"] = "left",
) -> DataFrame:
    """Equi-join `df` to `lookup` without sending all rows of a hot key to one task.

    A lookup within `spark.sql.autoBroadcastJoinThreshold` is broadcast, so `df` is not shuffled.
    The planner's size estimate for an aggregate grows with its input, so a lookup estimated above
    the threshold is first materialized and measured. If it is still too large, the join is salted
    and adaptive query execution handles any remaining skew.
    """
    lookup = materialize_unless_broadcastable(lookup)
    lookup_bytes = _estimate_size_in_bytes(lookup)
    if lookup_bytes <= _broadcast_threshold(df):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    # The lookup is replicated once per salt, so limit its replicated size to roughly that of `df`.
    num_salts = (
        MAX_SALTS
        if df.isStreaming
        else min(_estimate_size_in_bytes(df) // (lookup_bytes + 1) + 1, MAX_SALTS)
    )
    return salted_join(df, lookup, join_keys, how, num_salts)


def materialize_unless_broadcastable(lookup: DataFrame) -> DataFrame:
    """Materialize `lookup` to get an accurate size, unless its estimate is within the broadcast threshold."""
    return (
        lookup
        if _estimate_size_in_bytes(lookup) <= _broadcast_threshold(lookup)
        else materialize(lookup)
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str, num_salts: int
) -> DataFrame:
    """Shuffle-join on salted keys, distributing each key's rows across up to `num_salts` tasks."""
    salt_column = "salt"
    while salt_column in map(str.lower, df.columns + lookup.columns):
        salt_column += "_"
    replicated = lookup.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return (
        df.withColumn(salt_column, salt(num_salts))
        .join(replicated, [*join_keys, salt_column], how)
        .drop(salt_column)
    )


def salt(num_salts: int) -> Column:
    """Return a salt in [0, `num_salts`) derived from the row's partition id.

    Unlike a row hash, this distributes even identical rows. Unlike a random salt, it is
    deterministic across task retries.
    """
    return F.spark_partition_id() % num_salts


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the size shown by `explain("cost")`: measured for scans, overestimated after joins and aggregates."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
