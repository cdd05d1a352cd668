"""Prices per square metre and price trends, derived from the bulletins."""

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.functions.months import MONTHS_PER_YEAR, parse_month
from stonetrade.functions.numeric import percent, round_half_up
from stonetrade.operators.cleaning import SAME_PRICE_TOLERANCE

# Product name keywords that identify unprocessed stone.
RAW_KEYWORDS = ("bruto", "raw", "bloco")

PRICE_COLUMNS = ("year_month", "product", "volume_m2", "fob_usd", "price")


def product_month_totals(bulletins: DataFrame) -> DataFrame:
    """Aggregate line count, volume, FOB value and implied unit price by month and product.

    The price reported in the bulletins is ignored. Also supports streaming DataFrames.
    """
    return bulletins.groupBy("year_month", "product").agg(
        F.count("*").alias("lines"),
        F.sum("volume_m2").alias("volume_m2"),
        F.sum("fob_usd").alias("fob_usd"),
        F.try_divide(F.sum("fob_usd"), F.sum("volume_m2")).alias("price"),
    )


def product_prices(bulletins: DataFrame) -> DataFrame:
    """Build the gold price table from silver bulletins."""
    return product_month_totals(bulletins).select(*PRICE_COLUMNS)


def product_month_means(prices: DataFrame) -> DataFrame:
    """Average duplicate rows per month and product so that ordering a product by month is deterministic."""
    keys = PRICE_COLUMNS[:2]
    measures = PRICE_COLUMNS[2:]
    return prices.groupBy(*keys).agg(
        *(F.avg(measure).alias(measure) for measure in measures)
    )


def classify_product(
    df: DataFrame, raw_keywords: Sequence[str] = RAW_KEYWORDS
) -> DataFrame:
    """Add `category`: RAW if the product name contains a keyword (case-insensitive), otherwise PROCESSED."""
    pattern = "(?iu)" + "|".join(map(re.escape, raw_keywords))
    is_raw = F.col("product").rlike(pattern) if raw_keywords else F.lit(False)
    return df.withColumn("category", F.when(is_raw, "RAW").otherwise("PROCESSED"))


def with_price_change(
    prices: DataFrame,
    periods: int = MONTHS_PER_YEAR,
    align: Literal["rows", "calendar"] = "rows",
) -> DataFrame:
    """Add each product's `prior_price`, lagged by `periods`, and the change as `yoy_usd` and `yoy_pct`.

    With `align="rows"`, the lag counts the product's observations, so a missing month shifts the
    comparison. With `align="calendar"`, it counts months, and a missing month yields null.
    """
    product_window = Window.partitionBy("product")
    if align == "rows":
        prior_price = F.lag("price", periods).over(product_window.orderBy("year_month"))
    elif align == "calendar":
        month = parse_month(F.col("year_month"))
        prior_month_window = product_window.orderBy(month).rangeBetween(
            -periods, -periods
        )
        prior_price = F.when(
            month.isNotNull(), F.first("price").over(prior_month_window)
        )
    else:
        raise ValueError(f"align must be 'rows' or 'calendar', not {align!r}")
    change = F.col("price") - F.col("prior_price")
    return prices.withColumn("prior_price", prior_price).withColumns(
        {
            "yoy_usd": change,
            "yoy_pct": round_half_up(percent(change, F.col("prior_price")), 2),
        }
    )


def price_yoy(
    prices: DataFrame,
    periods: int = MONTHS_PER_YEAR,
    align: Literal["rows", "calendar"] = "rows",
) -> DataFrame:
    """Build the price appreciation table: prices with their category and year-over-year change."""
    return with_price_change(
        classify_product(product_month_means(prices)), periods, align
    ).drop("prior_price")


def upgrading_ratio(yoy: DataFrame) -> DataFrame:
    """Compute monthly unweighted mean prices of processed and raw stone, and the processed-to-raw ratio."""
    processed, raw = (
        F.avg(F.when(F.col("category") == name, F.col("price")))
        for name in ("PROCESSED", "RAW")
    )
    return yoy.groupBy("year_month").agg(
        processed.alias("processed_price"),
        raw.alias("raw_price"),
        round_half_up(F.try_divide(processed, raw), 2).alias("ratio"),
    )


def latest_upgrading_ratio(ratios: DataFrame) -> DataFrame:
    """Return a single row with the latest month's ratio, even if it is null."""
    return ratios.agg(F.max_by("ratio", "year_month").alias("latest_ratio"))


def recent_product_prices(prices: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` most recent price rows with a positive volume, numbered by `position`."""
    sort_order = [F.desc("year_month"), F.asc_nulls_last("product")]
    recent = prices.where(F.col("volume_m2") > 0).orderBy(*sort_order).limit(n)
    # The unpartitioned window runs over at most `n` rows.
    position = F.row_number().over(Window.orderBy(*sort_order)).cast("bigint")
    return recent.select(position.alias("position"), "year_month", "product", "price")


def matched_price_index(prices: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index per category, starting at 100.

    Each monthly link compares only products that were also priced in the previous month, so products
    entering or leaving the sample do not affect the index.
    """
    prior_month_window = (
        Window.partitionBy("product").orderBy("month_no").rangeBetween(-1, -1)
    )
    log_ratio = F.col("log_price") - F.first("log_price").over(prior_month_window)
    price_changes = classify_product(_log_prices(prices)).withColumn(
        "log_ratio", log_ratio
    )
    links = price_changes.groupBy("category", "year_month").agg(
        F.count("log_ratio").alias("matched"),
        F.coalesce(F.avg("log_ratio"), F.lit(0.0)).alias("log_link"),
    )
    log_level = F.sum("log_link").over(
        Window.partitionBy("category").orderBy("year_month")
    )
    return links.withColumns(
        {"link": F.exp("log_link"), "price_index": 100 * F.exp(log_level)}
    ).drop("log_link")


def product_price_trends(
    prices: DataFrame, min_months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Fit a least-squares log price trend per product; return annual growth, R-squared and next month's forecast."""
    slope = F.regr_slope("log_price", "month_no")
    has_variation = (
        F.max("price") - F.min("price") > F.max("price") * SAME_PRICE_TOLERANCE
    )
    next_log_price = F.avg("log_price") + slope * (
        F.max("month_no") + 1 - F.avg("month_no")
    )
    trends = (
        _log_prices(prices)
        .groupBy("product")
        .agg(
            F.count("*").alias("months"),
            (100 * F.expm1(MONTHS_PER_YEAR * slope)).alias("annual_growth_pct"),
            F.when(has_variation, F.regr_r2("log_price", "month_no")).alias(
                "r_squared"
            ),
            F.max("year_month").alias("last_month"),
            F.exp(next_log_price).alias("next_price"),
        )
    )
    return trends.where(F.col("months") >= min_months)


def _log_prices(prices: DataFrame) -> DataFrame:
    """Add `month_no` and `log_price`, keeping rows with a non-null product, a valid month and a positive price."""
    enriched = prices.withColumns(
        {"month_no": parse_month(F.col("year_month")), "log_price": F.log("price")}
    )
    return enriched.where(
        F.col("product").isNotNull()
        & F.col("month_no").isNotNull()
        & (F.col("price") > 0)
    )
