"""Bronze-to-silver transformations: validation, type casting and price outlier repair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.distributed.joins import join_lookup, materialize_unless_broadcastable
from stonetrade.functions.months import year_month
from stonetrade.functions.numeric import is_positive, parse_printed_number
from stonetrade.functions.shaping import with_shuffle_reuse

# A price further than this many standard deviations from its tariff code's mean is an outlier.
OUTLIER_SIGMAS = 3.0

# Relative tolerance for treating prices as equal: 0.3/3 and 0.1/1 differ as doubles.
SAME_PRICE_TOLERANCE = 1e-14


def is_valid_export() -> Column:
    """Check whether a bronze record has a tariff code and a finite, positive value and weight."""
    return (
        F.col("ncm_code").isNotNull()
        & is_positive(F.col("metric_fob"))
        & is_positive(F.col("metric_kg"))
    )


def filter_valid_exports(bronze: DataFrame) -> DataFrame:
    """Return the bronze export records that can be priced."""
    return bronze.where(is_valid_export())


def normalize_exports(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and cast bronze export columns to the silver schema, appending the columns in `keep`."""
    year = F.col("year").try_cast("int")
    month = F.col("month").try_cast("int")
    return bronze.select(
        year.alias("year"),
        month.alias("month"),
        year_month(year, month).alias("year_month"),
        "country_code",
        "country_name",
        "continent",
        F.col("ncm_code").alias("tariff_code"),
        F.col("ncm_desc").alias("tariff_desc"),
        "state",
        F.col("metric_fob").alias("fob_usd"),
        F.col("metric_kg").alias("weight_kg"),
        *keep,
    )


def valid_exports(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid records in the silver schema, without outlier repair. Supports streaming DataFrames."""
    return normalize_exports(filter_valid_exports(bronze), keep)


def unit_price() -> Column:
    """Return the price in USD per kilogram."""
    return F.col("fob_usd") / F.col("weight_kg")


def price_stddev(sample_stddev: Column, min_price: Column, max_price: Column) -> Column:
    """Return the sample standard deviation: exactly 0 if all prices are equal, and null for a single row."""
    is_constant_price = max_price - min_price <= max_price * SAME_PRICE_TOLERANCE
    return F.when(sample_stddev.isNotNull() & is_constant_price, 0.0).otherwise(
        sample_stddev
    )


def unit_price_stats(exports: DataFrame, k: float = OUTLIER_SIGMAS) -> DataFrame:
    """Compute the unit price's unweighted mean, sample standard deviation and outlier bounds per tariff code."""
    stats = exports.groupBy("tariff_code").agg(
        F.count("*").alias("records"), *_price_mean_and_stddev()
    )
    mean = F.col("mean_price")
    margin = k * F.col("std_price")
    return stats.withColumns(
        {"lower_bound": mean - margin, "upper_bound": mean + margin}
    )


def price_stats_and_distinct_keys(
    exports: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute `mean_price` and `std_price` per tariff code and distinct combinations of other `keys` in one pass."""
    is_key_row = F.col("is_outline")
    # Grouping sets would be equivalent, but Spark does not reuse their shuffle between a join and a subquery.
    stacked_df = exports.withColumn(
        "is_outline", F.stack(F.lit(2), F.lit(False), F.lit(True))
    )
    group_keys = (
        F.when(is_key_row == (key in keys), F.col(key)).alias(key)
        for key in ("tariff_code", *keys)
    )
    aggregated_df = materialize_unless_broadcastable(
        with_shuffle_reuse(
            stacked_df.groupBy(is_key_row, *group_keys).agg(*_price_mean_and_stddev())
        )
    )
    return aggregated_df.where(~is_key_row).drop(
        "is_outline", *keys
    ), aggregated_df.where(is_key_row).select(*keys)


def is_price_outlier(
    price: Column, mean_price: Column, std_price: Column, k: float = OUTLIER_SIGMAS
) -> Column:
    """Check whether a price is strictly more than `k` standard deviations from the mean; never null."""
    return F.coalesce(
        (std_price > 0) & (F.abs(price - mean_price) > k * std_price), F.lit(False)
    )


def repaired_value(
    mean_price: Column, std_price: Column, k: float = OUTLIER_SIGMAS
) -> Column:
    """Return the reported FOB value, or weight times the mean price if the unit price is an outlier."""
    is_outlier = is_price_outlier(unit_price(), mean_price, std_price, k)
    return F.when(is_outlier, mean_price * F.col("weight_kg")).otherwise(
        F.col("fob_usd")
    )


def flag_price_outliers(
    exports: DataFrame, stats: DataFrame | None = None, k: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Add each record's `z_score`, `is_outlier` and `repaired_fob`.

    If `stats` is omitted, it is computed from `exports`. The statistics are joined as a lookup to avoid
    skew: a window partitioned by tariff code would send the most frequent code's records to one task.
    """
    stats = unit_price_stats(exports) if stats is None else stats
    joined_df = join_lookup(
        exports, stats.select("tariff_code", "mean_price", "std_price"), ["tariff_code"]
    )
    mean_price = F.col("mean_price")
    std_price = F.col("std_price")
    return joined_df.withColumns(
        {
            "z_score": F.try_divide(unit_price() - mean_price, std_price),
            "is_outlier": is_price_outlier(unit_price(), mean_price, std_price, k),
            "repaired_fob": repaired_value(mean_price, std_price, k),
        }
    )


def repair_price_outliers(
    exports: DataFrame, k: float = OUTLIER_SIGMAS, stats: DataFrame | None = None
) -> DataFrame:
    """Revalue each outlier at its tariff code's mean price. The repair runs once and preserves all rows and weights."""
    flagged_df = flag_price_outliers(exports, stats, k)
    return flagged_df.withColumn("fob_usd", F.col("repaired_fob")).select(
        *exports.columns
    )


def clean_exports(bronze: DataFrame) -> DataFrame:
    """Build silver exports by validating, casting and repairing bronze records. Does not deduplicate."""
    return repair_price_outliers(valid_exports(bronze))


def mineral_production(bronze: DataFrame) -> DataFrame:
    """Build silver production: total tonnes, total value and unweighted mean site price per year and substance."""
    return bronze.groupBy(
        F.col("ano").try_cast("int").alias("year"),
        F.col("substancia").alias("substance"),
    ).agg(
        F.sum(F.col("producao_ton").cast("double")).alias("production_tonnes"),
        F.sum(F.col("valor_brl").cast("double")).alias("value_brl"),
        F.avg("preco_medio_ton").alias("mean_price_per_tonne"),
    )


def normalize_bulletins(bronze: DataFrame) -> DataFrame:
    """Build silver bulletins, parsing formatted numbers and keeping every row. Supports streaming DataFrames."""
    return bronze.select(
        F.col("mes").alias("year_month"),
        F.col("produto").alias("product"),
        parse_printed_number(F.col("fob_usd")).alias("fob_usd"),
        parse_printed_number(F.col("volume_m2")).alias("volume_m2"),
        parse_printed_number(F.col("preco_m2_usd")).alias("printed_price"),
    )


def _price_mean_and_stddev() -> list[Column]:
    price = unit_price()
    stddev = price_stddev(F.stddev_samp(price), F.min(price), F.max(price))
    return [F.avg(price).alias("mean_price"), stddev.alias("std_price")]
