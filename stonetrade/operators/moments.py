"""Mergeable price statistics and the safe price ranges derived from them.

New records shift a tariff code's mean and standard deviation, which can make an existing record an
outlier. A record priced within the *safe range*, well inside the outlier bounds, does not need to be
re-evaluated until those bounds no longer contain the whole range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.operators.cleaning import is_price_outlier, price_stddev, unit_price

# The safe range extends this many standard deviations from the mean. It is only defined for
# tariff codes with enough records for stable statistics.
SAFE_SIGMAS = 2.0
MIN_RECORDS_FOR_SAFE_RANGE = 100


def price_moments() -> list[Column]:
    """Return unit price aggregate expressions whose results `pooled_moments` can merge across groups."""
    price = unit_price()
    return [
        F.count("*").alias("records"),
        F.avg(price).alias("mean_price"),
        (F.var_pop(price) * F.count("*")).alias("squared_deviations"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    ]


def pooled_moments(partial_moments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial `price_moments` into one row per tariff code and add `std_price`."""
    count = F.col("records")
    mean = F.col("mean_price")
    code_window = Window.partitionBy("tariff_code")
    with_pooled_mean = partial_moments.withColumn(
        "pooled", F.sum(count * mean).over(code_window) / F.sum(count).over(code_window)
    )
    merged = with_pooled_mean.groupBy("tariff_code").agg(
        F.sum(count).alias("records"),
        F.first("pooled").alias("mean_price"),
        F.sum(
            F.col("squared_deviations") + count * (mean - F.col("pooled")) ** 2
        ).alias("squared_deviations"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        *extra_aggs,
    )
    sample_stddev = F.sqrt(F.try_divide("squared_deviations", count - 1))
    return merged.withColumn(
        "std_price", price_stddev(sample_stddev, F.col("min_price"), F.col("max_price"))
    )


def safe_range() -> dict[str, Column]:
    """Derive `safe_low` and `safe_high` from `pooled_moments`; both are null for codes with too few records."""
    # A zero or null standard deviation gives a null margin, so the range collapses to the code's single price.
    mean = F.col("mean_price")
    margin = SAFE_SIGMAS * F.nullifzero("std_price")
    bounds = {
        "safe_low": F.greatest(mean - margin, "min_price"),
        "safe_high": F.least(mean + margin, "max_price"),
    }
    return {
        name: F.when(F.col("records") >= MIN_RECORDS_FOR_SAFE_RANGE, bound)
        for name, bound in bounds.items()
    }


def is_in_safe_range() -> Column:
    """Check whether a record's unit price is within the safe range. The result is never null."""
    return unit_price().between(F.col("safe_low"), F.col("safe_high")).eqNullSafe(True)


def is_safe_range_invalidated() -> Column:
    """Check whether the safe range extends beyond the outlier bounds given by `mean_price` and `std_price`."""
    mean = F.col("mean_price")
    stddev = F.col("std_price")
    return is_price_outlier(F.col("safe_low"), mean, stddev) | is_price_outlier(
        F.col("safe_high"), mean, stddev
    )
