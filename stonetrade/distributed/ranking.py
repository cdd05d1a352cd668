"""Ranking and row numbering with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.distributed.joins import join_lookup
from stonetrade.storage.scratch import materialize


def rank_within_group(
    group_keys: Sequence[str], order_by: Column, tiebreakers: Sequence[str]
) -> Column:
    """Return the 1-based row number within each group, ordered by `order_by`, then `tiebreakers` (nulls last)."""
    return _row_number(group_keys, order_by, tiebreakers).cast("bigint")


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Column,
    tiebreakers: Sequence[str],
    n: int,
) -> DataFrame:
    """Return the top `n` rows per group, with a `rank` column as defined by `rank_within_group`."""
    # Spark only pushes the group limit below the shuffle when filtering on the uncast row number.
    ranked = df.withColumn(
        "rank", _row_number(group_keys, order_by, tiebreakers)
    ).where(F.col("rank") <= n)
    return ranked.withColumn("rank", F.col("rank").cast("bigint"))


def label_of_largest(label: Column, size: Column) -> Column:
    """Aggregate to the label with the largest non-null size, breaking ties by ascending label, nulls last."""
    return F.min_by(
        label, F.when(size.isNotNull(), F.struct(-size, label.isNull(), label))
    )


def with_position(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based `position` within its group, without sorting a whole group in one task.

    Rows are range-partitioned, numbered within each partition, and then offset by the group's
    row count in the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    range_keys = [*group_keys, "range_no"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("range_no")
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(*range_keys, (cumulative_count - F.col("count")).alias("offset"))
    )
    numbered = partitioned.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order_by)),
    )
    with_offsets = join_lookup(numbered, offsets, range_keys, "inner")
    return with_offsets.select(
        *df.columns, (F.col("offset") + F.col("position")).alias("position")
    )


def _row_number(
    group_keys: Sequence[str], order_by: Column, tiebreakers: Sequence[str]
) -> Column:
    return F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(
            order_by, *map(F.asc_nulls_last, tiebreakers)
        )
    )
