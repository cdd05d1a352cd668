"""Stricter outlier detection than the single-pass repair, whose statistics are inflated by the outliers themselves."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.distributed.histogram import (
    BIN_COLUMNS,
    DEFAULT_SUB_BINS,
    exact_median,
    build_histogram,
    split_bins,
)
from stonetrade.distributed.joins import join_lookup
from stonetrade.functions.shaping import union_all
from stonetrade.operators.cleaning import (
    SAME_PRICE_TOLERANCE,
    OUTLIER_SIGMAS,
    flag_price_outliers,
    price_stddev,
    unit_price,
)
from stonetrade.storage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

# Number of bins to refine on each side of an uncertain clipping threshold, in case it shifts.
_CLIP_MARGIN = 3
_CLIPPED_BINS_SCHEMA = (
    "tariff_code string, low double, high double, rows bigint, mean double, variance double, "
    "is_kept boolean, needs_split boolean, is_final boolean, rounds int"
)


def robust_price_outliers(exports: DataFrame, k: float = OUTLIER_SIGMAS) -> DataFrame:
    """Count price outliers per tariff code using the exact median and median absolute deviation (`mad`).

    `missed` counts those that the single-pass repair does not flag.
    """
    join_keys = ["tariff_code"]
    medians = exact_median(
        _select_unit_prices(exports), "tariff_code"
    ).withColumnRenamed("median", "median_price")
    abs_deviation = F.nanvl(F.abs(unit_price() - F.col("median_price")), F.lit(0.0))
    deviations = join_lookup(exports, medians, join_keys).select(
        "tariff_code", abs_deviation.alias("value")
    )
    mads = exact_median(deviations, "tariff_code").withColumnRenamed("median", "mad")

    records = join_lookup(
        join_lookup(flag_price_outliers(exports, k=k), medians, join_keys),
        mads,
        join_keys,
    )
    is_mad_outlier = (F.col("mad") > 0) & (
        abs_deviation > k * MAD_TO_SIGMA * F.col("mad")
    )
    return records.groupBy("tariff_code").agg(
        F.count("*").alias("records"),
        F.first("median_price").alias("median_price"),
        F.first("mad").alias("mad"),
        F.count_if(is_mad_outlier).alias("outliers"),
        F.count_if(is_mad_outlier & ~F.col("is_outlier")).alias("missed"),
    )


def iterative_price_clipping(
    exports: DataFrame, k: float = OUTLIER_SIGMAS, parts: int = DEFAULT_SUB_BINS
) -> DataFrame:
    """Sigma-clip each tariff code's prices until no outliers remain, and summarize the retained prices.

    Convergence can take dozens of iterations, so clipping runs on a price histogram per code instead
    of on the records. The result is exact if every threshold falls between two bins. Otherwise the
    bins near the thresholds are split, in one extra scan for all codes, and the code is clipped again.
    """
    prices = _select_unit_prices(exports)
    bins = build_histogram(prices, "tariff_code")
    histogram_columns = ["tariff_code", *BIN_COLUMNS]
    final_results = []
    while True:
        clipped = materialize(_clip_all_histograms(bins, k))
        final_results.append(clipped.where("is_final"))
        bins_to_split = clipped.where("needs_split").select(*histogram_columns)
        if bins_to_split.isEmpty():
            return _summarize_retained_bins(union_all(final_results))
        unchanged_bins = clipped.where(
            ~F.col("is_final") & ~F.col("needs_split")
        ).select(*histogram_columns)
        bins = unchanged_bins.unionByName(
            split_bins(prices, bins_to_split, "tariff_code", parts)
        )


def _select_unit_prices(exports: DataFrame) -> DataFrame:
    return exports.select("tariff_code", unit_price().alias("value"))


def _clip_all_histograms(bins: DataFrame, k: float) -> DataFrame:
    """Sigma-clip each tariff code's histogram, skipping the Python UDF for codes too rare to have outliers.

    In a sample of n prices, none can be more than (n - 1) / sqrt(n) standard deviations from the mean.
    """

    def clip(code_bins: pa.Table) -> pa.Table:
        return _clip_histogram(code_bins, k)

    count = F.sum("rows").over(Window.partitionBy("tariff_code"))
    flagged_bins = bins.withColumn("is_rare", count - 1 <= k * F.sqrt(count))
    unclipped_defaults = {
        "is_kept": F.lit(True),
        "needs_split": F.lit(False),
        "is_final": F.lit(True),
        "rounds": F.lit(0),
    }
    rare_code_bins, bins_to_clip = (
        flagged_bins.where(F.col("is_rare") == is_rare).drop("is_rare")
        for is_rare in (True, False)
    )
    return (
        bins_to_clip.groupBy("tariff_code")
        .applyInArrow(clip, _CLIPPED_BINS_SCHEMA)
        .unionByName(rare_code_bins.withColumns(unclipped_defaults))
    )


def _clip_histogram(bins: pa.Table, k: float) -> pa.Table:
    """Sigma-clip one code's histogram, flagging retained bins and bins that must be split for an exact result."""
    bins = bins.sort_by("low")
    low, high, row_counts, means, variances = (
        bins[column].to_numpy() for column in BIN_COLUMNS
    )
    means = means.clip(low, high)
    near_threshold = np.zeros(len(bins), dtype=bool)
    is_final, rounds = True, 0
    start, stop = 0, len(bins)
    while (
        start < stop
        and high[stop - 1] - low[start] > high[stop - 1] * SAME_PRICE_TOLERANCE
    ):
        retained = slice(start, stop)
        count = row_counts[retained].sum()
        mean = row_counts[retained] @ means[retained] / count
        max_deviation = k * np.sqrt(
            row_counts[retained]
            @ (variances[retained] + (means[retained] - mean) ** 2)
            / (count - 1)
        )
        lower_bound = mean - max_deviation
        upper_bound = mean + max_deviation
        straddles_threshold = ((low < lower_bound) & (lower_bound <= high)) | (
            (low <= upper_bound) & (upper_bound < high)
        )
        is_final &= not straddles_threshold[retained].any()
        # Provisionally classify a bin that straddles a threshold by its mean, to estimate later thresholds.
        next_range = start + np.count_nonzero(
            means[retained] < lower_bound
        ), stop - np.count_nonzero(means[retained] > upper_bound)
        for edge in next_range:
            near_threshold[max(edge - _CLIP_MARGIN, 0) : edge + _CLIP_MARGIN] = True
        if next_range == (start, stop):
            break
        start, stop = next_range
        rounds += 1
    bin_index = np.arange(len(bins))
    status_columns = {
        "is_kept": (start <= bin_index) & (bin_index < stop),
        "needs_split": near_threshold & (low < high) & (not is_final),
        "is_final": np.full(len(bins), is_final),
        "rounds": np.full(len(bins), rounds, dtype=np.int32),
    }
    return pa.table({name: bins[name] for name in bins.column_names} | status_columns)


def _summarize_retained_bins(bins: DataFrame) -> DataFrame:
    """Return each tariff code's record counts and the mean and sample standard deviation of its retained prices."""
    is_kept = F.col("is_kept")
    retained_count = F.when(is_kept, F.col("rows")).otherwise(0)
    code_window = Window.partitionBy("tariff_code")
    mean_price = F.try_divide(
        F.sum(retained_count * F.col("mean")).over(code_window),
        F.sum(retained_count).over(code_window),
    )
    sum_of_squares = F.sum(
        retained_count
        * (F.col("variance") + (F.col("mean") - F.col("mean_price")) ** 2)
    )
    sample_stddev = F.sqrt(F.try_divide(sum_of_squares, F.sum(retained_count) - 1))
    min_price = F.min(F.when(is_kept, F.col("low")))
    max_price = F.max(F.when(is_kept, F.col("high")))
    return (
        bins.withColumn("mean_price", mean_price)
        .groupBy("tariff_code")
        .agg(
            F.sum("rows").alias("records"),
            F.sum(retained_count).alias("kept"),
            F.first("rounds").alias("rounds"),
            F.first("mean_price").alias("mean_price"),
            price_stddev(sample_stddev, min_price, max_price).alias("std_price"),
        )
    )
