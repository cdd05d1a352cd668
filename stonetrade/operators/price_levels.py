"""Relative price levels paid by destination countries for the same products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonetrade.storage.scratch import materialize

_COUNTRY_KEYS = ["year", "country_code"]
_PRODUCT_KEYS = ["year", "tariff_code"]


def destination_price_levels(fact: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute the Geary-Khamis price level per year and country; 1 if all countries pay the same prices.

    Each iteration computes a common price per product: its value, deflated by the country price levels,
    divided by its weight. A country's level is then its actual spend divided by its spend at common prices.

    The fact table is aggregated to trade flows by year, country and tariff code, and materialized once. Every
    iteration joins the same flows, so Spark shuffles them once per join key and reshuffles only prices and levels.
    """
    fob, weight = F.col("fob_usd"), F.col("weight_kg")
    valid_rows = fact.where(
        F.col("year").isNotNull() & F.col("country_code").isNotNull()
    )
    by_flow = valid_rows.groupBy("year", "country_code", "tariff_code")
    flows = materialize(
        by_flow.agg(F.sum(fob).alias("fob_usd"), F.sum(weight).alias("weight_kg"))
    )

    total = F.sum(fob).alias("total")
    common_price = (F.sum(fob / F.col("price_level")) / F.sum(weight)).alias(
        "common_price"
    )
    level = (F.sum(fob) / F.sum(weight * F.col("common_price"))).alias("price_level")
    levels = flows.groupBy(_COUNTRY_KEYS).agg(total, F.lit(1.0).alias("price_level"))
    for _ in range(iterations):
        prices = (
            flows.join(levels, _COUNTRY_KEYS).groupBy(_PRODUCT_KEYS).agg(common_price)
        )
        levels = (
            flows.join(prices, _PRODUCT_KEYS).groupBy(_COUNTRY_KEYS).agg(total, level)
        )
    return levels.withColumnRenamed("total", "fob_usd")
