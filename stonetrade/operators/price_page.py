"""Queries for the dashboard price page, filtered by each user's products and categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonetrade.functions.numeric import percent, sum_or_zero
from stonetrade.operators.prices import latest_upgrading_ratio
from stonetrade.operators.selection import Filters, apply_filters

SERIES_COLUMNS = ("filter_id", "year_month", "product", "category", "price", "yoy_pct")


def filter_price_series(yoy: DataFrame, filters: Filters) -> DataFrame:
    """Return the rows matching each filter, excluding null products. An empty list matches no rows."""
    valid_rows = yoy.where(F.col("product").isNotNull())
    return apply_filters(
        valid_rows,
        filters,
        {"product": "products", "category": "categories"},
        empty_keeps_all=False,
    )


def price_appreciation(series: DataFrame) -> DataFrame:
    """Compute each filter's unweighted mean price in its first and last month, and the percentage change.

    The product mix may differ between the two months; `matched_price_index` controls for this.
    """
    monthly = series.groupBy("filter_id", "year_month").agg(
        F.avg("price").alias("price")
    )
    endpoints = monthly.groupBy("filter_id").agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.min_by("price", "year_month").alias("first_price"),
        F.max_by("price", "year_month").alias("last_price"),
    )
    first = F.col("first_price")
    last = F.col("last_price")
    return endpoints.withColumn(
        "change_pct", F.when(first == 0, 0.0).otherwise(percent(last - first, first))
    )


def price_headline(series: DataFrame, ratios: DataFrame) -> DataFrame:
    """Return `price_appreciation` with the latest sector-wide upgrading ratio added."""
    return price_appreciation(series).withColumn(
        "latest_ratio", latest_upgrading_ratio(ratios).scalar()
    )


def volume_by_category(series: DataFrame) -> DataFrame:
    """Sum volume in square metres by filter, month and category (raw or processed)."""
    return series.groupBy("filter_id", "year_month", "category").agg(
        sum_or_zero("volume_m2").alias("volume_m2")
    )


def annual_price_change(series: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the published year-over-year changes per filter and year."""
    year = F.substring("year_month", 1, 4).alias("year")
    return series.groupBy("filter_id", year).agg(F.avg("yoy_pct").alias("mean_yoy_pct"))
