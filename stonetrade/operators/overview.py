"""Queries for the dashboard overview page, filtered by each user's years, countries and products.

Each metric pre-aggregates the fact table to the columns it needs before applying the filters, so
the per-user fan-out applies to a small aggregate rather than the full fact table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.distributed.ranking import (
    rank_within_group,
    top_n_per_group,
    with_position,
)
from stonetrade.functions.months import MONTHS_PER_YEAR, year_month
from stonetrade.functions.numeric import percent, sum_or_zero
from stonetrade.functions.shaping import union_all
from stonetrade.operators.facts import BILLION, sum_fob_by
from stonetrade.operators.selection import Filters, apply_filters, fill_missing_filters

_FILTER_LISTS = {
    "country_name": "countries",
    "tariff_desc": "descriptions",
    "year": "years",
}


def dimension_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def filter_options(*tables: DataFrame) -> DataFrame:
    """Return the filter options: each column's distinct non-null values, numbered in ascending order.

    Integer columns sort numerically and others as strings. Each table is scanned once for all its columns.
    """

    def get_table_options(df: DataFrame) -> DataFrame:
        # In each row of these grouping sets, all columns but one are null.
        values = df.groupingSets([[field] for field in df.columns], *df.columns).count()
        integer_columns = (
            field for field, dtype in df.dtypes if dtype in ("int", "bigint")
        )
        return values.select(
            F.coalesce(
                *(F.when(F.col(field).isNotNull(), field) for field in df.columns)
            ).alias("field"),
            F.coalesce(*(F.col(field).cast("string") for field in df.columns)).alias(
                "choice"
            ),
            F.coalesce(*integer_columns, F.lit(0)).alias("number"),
        )

    options = union_all([get_table_options(df) for df in tables]).where(
        F.col("choice").isNotNull()
    )
    return with_position(options, ["field"], ["number", "choice"]).drop("number")


def default_slice(
    fact: DataFrame,
    years: int = 3,
    countries: int = 5,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Filter the fact table to the page defaults: the latest years and the first countries by name."""
    latest_years = (
        dimension_values(outline or fact, "year").orderBy(F.desc("year")).limit(years)
    )
    first_countries = (
        dimension_values(outline or fact, "country_name")
        .orderBy("country_name")
        .limit(countries)
    )
    recent_exports = fact.join(F.broadcast(latest_years), "year", "left_semi")
    return recent_exports.join(
        F.broadcast(first_countries), "country_name", "left_semi"
    ).select(*fact.columns)


def slice_exports(fact: DataFrame, filters: Filters) -> DataFrame:
    """Return the rows matching each filter. On this page, an empty list matches all rows."""
    return apply_filters(fact, filters, _FILTER_LISTS, empty_keeps_all=True)


def slice_kpis(fact: DataFrame, filters: Filters) -> DataFrame:
    """Compute FOB value in billions and the country, product, state and fact row counts per filter."""
    summary = fact.groupBy(*_FILTER_LISTS, "state").agg(
        F.sum("fob_usd").alias("fob_usd"), F.count("*").alias("rows")
    )
    kpis = (
        slice_exports(summary, filters)
        .groupBy("filter_id")
        .agg(
            (F.sum("fob_usd") / BILLION).alias("fob_bn"),
            F.count_distinct("country_name").alias("countries"),
            F.count_distinct("tariff_desc").alias("products"),
            F.count_distinct("state").alias("states"),
            F.sum("rows").alias("fact_rows"),
        )
    )
    return fill_missing_filters(kpis, filters)


def monthly_trend(fact: DataFrame, filters: Filters) -> DataFrame:
    """Sum FOB value per filter for each month that has exports."""
    label = year_month(F.col("year"), F.col("month")).alias("year_month")
    return _sum_fob_per_filter(fact, filters, "year", "month").select(
        "filter_id", "year", "month", label, "fob_usd"
    )


def top_countries(fact: DataFrame, filters: Filters, n: int = 10) -> DataFrame:
    """Return the top `n` destination countries by FOB value for each filter."""
    top = keep_top_countries(_sum_fob_per_filter(fact, filters, "country_name"), n)
    return top.select("filter_id", "rank", "country_name", "fob_usd")


def keep_top_countries(totals: DataFrame, n: int) -> DataFrame:
    """Rank countries by `fob_usd` and keep the top `n` per filter. Expects one row per filter and country."""
    return top_n_per_group(
        totals, ["filter_id"], F.desc("fob_usd"), ["country_name"], n
    )


def product_mix(fact: DataFrame, filters: Filters) -> DataFrame:
    """Compute each product's FOB value and percentage share per filter, excluding null descriptions."""
    total = F.sum("fob_usd").over(Window.partitionBy("filter_id"))
    return _sum_fob_per_filter(fact, filters, "tariff_desc").withColumn(
        "pct", percent(F.col("fob_usd"), total)
    )


def state_totals(fact: DataFrame, filters: Filters) -> DataFrame:
    """Rank exporting states by total FOB value for each filter."""
    rank = rank_within_group(["filter_id"], F.desc("fob_usd"), ["state"])
    return _sum_fob_per_filter(fact, filters, "state").withColumn("rank", rank)


def country_month_pivot(fact: DataFrame, filters: Filters, n: int = 8) -> DataFrame:
    """Pivot FOB value by calendar month, summed across years, for each filter's top `n` countries."""
    summary = sum_fob_by(
        fact.where(F.col("country_name").isNotNull()), *_FILTER_LISTS, "month"
    )
    month_aggs = (
        sum_or_zero(F.when(F.col("month") == month, F.col("fob_usd"))).alias(
            f"m{month:02}"
        )
        for month in range(1, MONTHS_PER_YEAR + 1)
    )
    by_country = slice_exports(summary, filters).groupBy("filter_id", "country_name")
    return keep_top_countries(
        by_country.agg(F.sum("fob_usd").alias("fob_usd"), *month_aggs), n
    ).drop("fob_usd", "rank")


def _sum_fob_per_filter(fact: DataFrame, filters: Filters, *keys: str) -> DataFrame:
    """Sum `fob_usd` by filter and `keys`. Rows with a null key are dropped because charts cannot label them."""
    for key in keys:
        fact = fact.where(F.col(key).isNotNull())
    summary = sum_fob_by(fact, *dict.fromkeys([*_FILTER_LISTS, *keys]))
    return sum_fob_by(slice_exports(summary, filters), "filter_id", *keys)
