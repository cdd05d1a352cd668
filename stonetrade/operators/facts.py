"""The export fact table and the gold tables aggregated from it.

Some operators first look up the distinct years, months or countries. They accept an `outline`:
a smaller table with the same combinations of those keys, which saves one scan of the fact table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.distributed.ranking import rank_within_group
from stonetrade.functions.months import year_month
from stonetrade.functions.numeric import percent, round_half_up
from stonetrade.operators.currency import with_local_currency_value

FACT_KEYS = (
    "year",
    "month",
    "year_month",
    "country_code",
    "country_name",
    "continent",
    "tariff_code",
    "tariff_desc",
    "state",
)
CUBE_DIMENSIONS = ("year", "country_name", "tariff_desc", "state")

KG_PER_TONNE = 1000
BILLION = 1e9


def sum_fob_by(fact: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum `fob_usd` by `keys`, including groups with null keys."""
    return fact.groupBy(*keys).agg(F.sum("fob_usd").alias("fob_usd"))


def latest_year(rows: DataFrame) -> Column:
    """Return the maximum `year` in `rows` as a scalar subquery."""
    return rows.agg(F.max("year")).scalar()


def filter_latest_year(rows: DataFrame, outline: DataFrame | None = None) -> DataFrame:
    """Filter to the latest year, even if incomplete. On the stored fact table, this prunes the other years."""
    return rows.where(F.col("year") == latest_year(outline or rows))


def dollar_fact(exports: DataFrame) -> DataFrame:
    """Build the USD-only fact table: value and weight per month, country, product and state."""
    # `year_month` depends only on year and month, so derive it after aggregating to keep it out of the shuffle.
    grouped = exports.groupBy(*(key for key in FACT_KEYS if key != "year_month"))
    totals = grouped.agg(
        F.sum("fob_usd").alias("fob_usd"), F.sum("weight_kg").alias("weight_kg")
    )
    labelled = totals.withColumn(
        "year_month", year_month(F.col("year"), F.col("month"))
    )
    return labelled.select(*FACT_KEYS, "fob_usd", "weight_kg")


def build_export_fact(exports: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the export fact table from silver exports and monthly exchange rates."""
    return with_local_currency_value(dollar_fact(exports), rates)


def annual_totals(fact: DataFrame) -> DataFrame:
    """Return each year's value in both currencies, tonnage, and distinct country and tariff code counts."""
    return fact.groupBy("year").agg(
        F.sum("fob_usd").alias("total_fob_usd"),
        F.sum("fob_brl").alias("total_fob_brl"),
        (F.sum("weight_kg") / KG_PER_TONNE).alias("total_tonnes"),
        F.count_distinct("country_code").alias("countries"),
        F.count_distinct("tariff_code").alias("tariff_codes"),
    )


def destination_ranking(
    fact: DataFrame, destination: Sequence[str] = ("country_name", "continent")
) -> DataFrame:
    """Rank destinations by value within each year and add their share of the annual total."""
    year_total = F.sum("fob_usd").over(Window.partitionBy("year"))
    return sum_fob_by(fact, "year", *destination).withColumns(
        {
            "pct_total": round_half_up(percent(F.col("fob_usd"), year_total), 2),
            "rank": rank_within_group(["year"], F.desc("fob_usd"), destination),
        }
    )


def export_cube(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table over all 16 grouping sets of year, country, product and state.

    `rolled_up` is the grouping ID, with one bit per rolled-up dimension (8, 4, 2, 1 in that order).
    It distinguishes a subtotal from a null dimension value.
    """
    sum_exprs = [
        F.sum(measure).alias(measure) for measure in ("fob_usd", "fob_brl", "weight_kg")
    ]
    # The cube expands each input row 16 times, so pre-aggregate across months.
    pre_aggregated = fact.groupBy(*CUBE_DIMENSIONS, "tariff_code").agg(
        *sum_exprs, F.count("*").alias("fact_rows")
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *sum_exprs,
        F.sum("fact_rows").alias("fact_rows"),
        F.count_distinct("tariff_code").alias("tariff_codes"),
    )
    return cube.select(
        "rolled_up",
        *CUBE_DIMENSIONS,
        "fob_usd",
        "fob_brl",
        "weight_kg",
        "fact_rows",
        "tariff_codes",
    )
