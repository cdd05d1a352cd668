"""Exact order statistics per key, computed by selectively refining histograms.

Sorting or collecting a key's values sends them all to one task, so this module aggregates them
into bins map-side instead. Each bin records its `low` and `high` values, row count (`rows`), `mean`
and `variance`. Bins of the same key never overlap, and a bin with `low == high` is exact. Each
refinement rescans the values but shuffles only the bins.

The input `df` must have the key column and a `value` column of non-negative doubles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.distributed.joins import join_lookup
from stonetrade.functions.shaping import union_all
from stonetrade.storage.scratch import materialize

BIN_COLUMNS = ("low", "high", "rows", "mean", "variance")

# Initial bins have a relative width of about 3%, which gives a few hundred bins per key.
_BINS_PER_LOG_UNIT = 32
# Maximum number of sub-bins per refined bin.
DEFAULT_SUB_BINS = 4096


def build_histogram(df: DataFrame, key: str) -> DataFrame:
    """Build the initial coarse, log-scale histogram for each key."""
    return (
        df.groupBy(key, _log_bin_index(F.col("value")))
        .agg(*_bin_aggregates())
        .select(key, *BIN_COLUMNS)
    )


def split_bins(
    df: DataFrame, bins: DataFrame, key: str, num_sub_bins: int = DEFAULT_SUB_BINS
) -> DataFrame:
    """Split each bin into up to `num_sub_bins` sub-bins, which inherit its extra columns.

    A bin with at most `num_sub_bins` rows is split into one exact bin per distinct value.
    """
    inherited_columns = [column for column in bins.columns if column not in BIN_COLUMNS]
    parent_bins = bins.select(
        *inherited_columns,
        _log_bin_index(F.col("low")).alias("band"),
        F.struct("low", "high", "rows").alias("parent")
    )
    value = F.col("value")
    low = F.col("parent.low")
    high = F.col("parent.high")
    matched = join_lookup(
        df.withColumn("band", _log_bin_index(value)),
        parent_bins,
        [key, "band"],
        "inner",
    ).where(value.between(low, high))
    sub_bin_key = F.when(F.col("parent.rows") <= num_sub_bins, value).otherwise(
        F.floor((value - low) / (high - low) * num_sub_bins)
    )
    sub_bins = matched.groupBy(
        *inherited_columns, low.alias("parent_low"), sub_bin_key
    ).agg(*_bin_aggregates())
    return sub_bins.select(*inherited_columns, *BIN_COLUMNS)


def exact_median(
    df: DataFrame, key: str, num_sub_bins: int = DEFAULT_SUB_BINS
) -> DataFrame:
    """Compute the exact `median` per key, averaging the two middle values for even counts.

    Each scan narrows the bins containing the median by a factor of `num_sub_bins`, so a key with a
    trillion values takes about four scans.
    """
    bins = build_histogram(df, key).withColumns(
        {
            "total": F.sum("rows").over(Window.partitionBy(key)),
            "below": F.lit(0).cast("bigint"),
        }
    )
    is_exact = F.col("low") == F.col("high")
    exact_bins = []
    while True:
        median_bins = materialize(_find_median_bins(bins, key))
        exact_bins.append(median_bins.where(is_exact))
        coarse_bins = median_bins.where(~is_exact)
        if coarse_bins.isEmpty():
            return materialize(
                union_all(exact_bins).groupBy(key).agg(F.avg("low").alias("median"))
            )
        bins = split_bins(df, coarse_bins, key, num_sub_bins)


def _find_median_bins(bins: DataFrame, key: str) -> DataFrame:
    """Return the one or two bins per key that contain the median ranks.

    On input, `below` counts the values below the parent bin; on output, those below the bin itself.
    """
    row_count = F.col("rows")
    count_below = F.col("below")
    total = F.col("total")
    cumulative_count = F.sum(row_count).over(
        Window.partitionBy(key, "below").orderBy("low")
    )
    ranked_bins = bins.withColumn("below", count_below + cumulative_count - row_count)
    return ranked_bins.where(
        (2 * count_below <= total) & (total <= 2 * (count_below + row_count))
    )


def _log_bin_index(value: Column) -> Column:
    # log(0) is null, so assign zeros a bin index below all others.
    return F.coalesce(F.floor(F.log(value) * _BINS_PER_LOG_UNIT), F.lit(-(2**31)))


def _bin_aggregates() -> list[Column]:
    aggregates = (F.min, F.max, F.count, F.avg, F.var_pop)
    return [
        aggregate("value").alias(name)
        for aggregate, name in zip(aggregates, BIN_COLUMNS, strict=True)
    ]
