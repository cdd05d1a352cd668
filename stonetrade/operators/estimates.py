"""Approximate aggregates with known error bounds: sketches and a small weighted sample of the fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.distributed.joins import MAX_SALTS, salt
from stonetrade.distributed.ranking import rank_within_group
from stonetrade.functions.months import (
    MONTHS_PER_YEAR,
    month_label,
    explode_trailing_windows,
)
from stonetrade.operators.cleaning import unit_price
from stonetrade.operators.facts import FACT_KEYS
from stonetrade.operators.lanes import LANE_KEYS, filter_dated_lane_rows

# A theta sketch with 2^14 entries is exact up to that many lanes and has a 0.8% standard error above that.
SKETCH_BITS = 14
# The quantile rank error is at most 1/1000 of a group's row count.
QUANTILE_ACCURACY = 1000


def estimate_active_lanes(exports: DataFrame) -> DataFrame:
    """Return each month's record count and its approximate monthly and trailing 12-month distinct lane counts.

    A single scan builds one sketch per month, and the trailing count merges those sketches. A theta
    sketch retains the smallest hashes, so row order and duplicates do not affect the result.
    """
    # Salt the key to avoid skew: otherwise one task would merge every partial sketch of a high-volume month.
    salted_groups = (
        filter_dated_lane_rows(exports)
        .withColumn("salt", salt(MAX_SALTS))
        .groupBy("month_no", "salt")
    )
    partial_sketches = salted_groups.agg(
        F.count("*").alias("records"),
        F.theta_sketch_agg(F.xxhash64(*LANE_KEYS), SKETCH_BITS).alias("part"),
    )
    monthly = partial_sketches.groupBy("month_no").agg(
        F.sum("records").alias("records"),
        F.theta_union_agg("part", SKETCH_BITS).alias("sketch"),
    )

    def value_at_window_end(metric: Column) -> Column:
        return F.max(F.when(F.col("month_no") == F.col("window_end"), metric))

    windows = (
        monthly.withColumn(
            "window_end", explode_trailing_windows(F.col("month_no"), MONTHS_PER_YEAR)
        )
        .groupBy("window_end")
        .agg(
            value_at_window_end(F.col("records")).alias("records"),
            value_at_window_end(F.theta_sketch_estimate("sketch")).alias("lanes"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "lanes_12m"
            ),
        )
    )
    label = month_label(F.col("window_end")).alias("year_month")
    return windows.where(F.col("records").isNotNull()).select(
        label, "records", "lanes", "lanes_12m"
    )


def estimate_price_quantiles(exports: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the unit price per year and tariff code."""
    levels = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        unit_price(), list(levels.values()), QUANTILE_ACCURACY
    )
    return (
        exports.where(F.col("year").isNotNull())
        .groupBy("year", "tariff_code")
        .agg(
            F.count("*").alias("records"),
            *(quantiles[index].alias(name) for index, name in enumerate(levels))
        )
    )


def find_heavy_hitter_flows(bronze: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the (country, tariff code) pairs that account for at least `min_share` of all records.

    The counts are exact. Each task shuffles one partial count per pair, which is no more data than a
    frequent-items sketch, and the counts are merged in parallel rather than in a single task.
    """
    records = bronze.where(
        F.col("country_code").isNotNull() & F.col("ncm_code").isNotNull()
    )
    flows = records.groupBy("country_code", F.col("ncm_code").alias("tariff_code")).agg(
        F.count("*").alias("records")
    )
    flows_with_total = flows.withColumn(
        "total_records", flows.agg(F.sum("records")).scalar()
    )
    return flows_with_total.where(
        F.col("records") / F.col("total_records") >= min_share
    )


def preview_sample(fact: DataFrame, size: int = 2000) -> DataFrame:
    """Sample `size` fact rows per year, each with a `sample_weight` for unbiased estimates of total value.

    Uses priority sampling (Duffield, Lund and Thorup, 2007): a row's priority is its value divided
    by a uniform variate, and the highest-priority rows are kept. Any subtotal then has a standard
    error of at most 1/sqrt(size - 1) of the year's total, regardless of skew. The uniform variate
    is derived from a hash of the row's keys, so the sample is deterministic.
    """
    keys_hash = F.xxhash64(*FACT_KEYS, *map(F.isnull, FACT_KEYS))
    uniform = (F.shiftrightunsigned(keys_hash, 11) + 1) / float(2**53)
    prioritized = fact.where(F.col("year").isNotNull()).withColumn(
        "priority", F.col("fob_usd") / uniform
    )
    ranked = _filter_top_priorities(prioritized, size + 1).withColumn(
        "rank", rank_within_group(["year"], F.desc("priority"), FACT_KEYS)
    )
    priority_threshold = F.max(F.when(F.col("rank") > size, F.col("priority"))).over(
        Window.partitionBy("year")
    )
    weighted = ranked.withColumn(
        "sample_weight", F.greatest(priority_threshold / F.col("fob_usd"), F.lit(1.0))
    )
    return weighted.where(F.col("rank") <= size).select(
        *FACT_KEYS, "fob_usd", "sample_weight"
    )


def _filter_top_priorities(df: DataFrame, top_n: int) -> DataFrame:
    """Return a small superset of each year's `top_n` highest-priority rows without a full sort.

    Rows are bucketed by log2 of their priority, and whole buckets are kept in descending order until
    they cover `top_n` rows. Halving the cutoff at most doubles the expected number of rows above it.
    """
    bucket = F.floor(F.log2("priority"))
    rows_above = F.sum("count").over(
        Window.partitionBy("year").orderBy(F.desc("band"))
    ) - F.col("count")
    bucket_counts = (
        df.groupBy("year", bucket.alias("band")).count().withColumn("above", rows_above)
    )
    cutoffs = (
        bucket_counts.where(F.col("above") < top_n)
        .groupBy("year")
        .agg(F.min("band").alias("cut_off"))
    )
    # Safe to broadcast: there is only one cutoff per year.
    return df.join(F.broadcast(cutoffs), "year").where(bucket >= F.col("cut_off"))
