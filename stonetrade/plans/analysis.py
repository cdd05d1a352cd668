"""Analytical queries on markets, prices and trade lanes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonetrade.operators import (
    comparison,
    currency,
    estimates,
    facts,
    history,
    identities,
    lanes,
    opportunities,
    price_levels,
    prices,
    reports,
    vulnerability,
)
from stonetrade.plans.layers import open_layers
from stonetrade.storage.scratch import materialize


def latest_year_exports(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the latest year's exports per country, the baseline for market scoring."""
    return opportunities.latest_year_exports(
        *open_layers(spark, data_dir, lake_dir).outlined_exports("year")
    )


def market_match_by_name(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Score each target market once, matching on the full country name across spelling variants."""
    layers = open_layers(spark, data_dir, lake_dir)
    latest_exports = opportunities.latest_year_exports(*layers.outlined_exports("year"))
    return opportunities.score_markets_by_name(
        layers.table("target_markets"), latest_exports
    )


def merged_destination_ranking(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rank destinations per year, merging the aliases of renamed, recoded or misspelt countries."""
    layers = open_layers(spark, data_dir, lake_dir)
    aliases = materialize(identities.country_alias_groups(layers.bronze_exports))
    totals = facts.sum_fob_by(layers.exports, "year", "country_code", "country_name")
    return facts.destination_ranking(
        identities.with_country_group(totals, aliases), ["group_code", "group_name"]
    )


def year_to_date_movers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Classify countries as new, lost, doubled, up or down against the same months of the prior year."""
    return comparison.year_to_date_movers(
        *open_layers(spark, data_dir, lake_dir).outlined_exports("year", "month")
    )


def vulnerability_components(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the destination HHI, product HHI, seasonality and top destination per year."""
    return vulnerability.index_components(
        open_layers(spark, data_dir, lake_dir).exports
    )


def replay_indicator_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recompute the annual totals and vulnerability index as of each historical batch."""
    layers = open_layers(spark, data_dir, lake_dir)
    return history.indicator_history(layers.bronze_exports, layers.table("bronze_fx"))


def restatement_bridge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Split each batch's impact on annual export value into new records and applied, reverted or changed repairs."""
    return history.restatement_bridge(
        open_layers(spark, data_dir, lake_dir).bronze_exports
    )


def state_vulnerability_index(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the vulnerability index and top destination per exporting state and year."""
    return vulnerability.state_vulnerability_index(
        open_layers(spark, data_dir, lake_dir).exports
    )


def rolling_destination_concentration(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute each product's destination concentration over a rolling 12-month window."""
    return vulnerability.rolling_destination_concentration(
        open_layers(spark, data_dir, lake_dir).exports
    )


def trade_lane_spells(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find periods of consecutive months with sales for each trade lane (state, country, product)."""
    return lanes.lane_activity_periods(open_layers(spark, data_dir, lake_dir).exports)


def fx_coverage(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report how much of each year's exports lacks a monthly FX rate and uses the all-time fallback rate."""
    layers = open_layers(spark, data_dir, lake_dir)
    return currency.rate_coverage(layers.exports, layers.rates)


def fx_carry_forward(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare export value per month and state using forward-filled FX rates versus the all-time fallback rate."""
    layers = open_layers(spark, data_dir, lake_dir)
    totals = facts.sum_fob_by(
        layers.exports.where(F.col("year_month").isNotNull()), "year_month", "state"
    )
    return currency.forward_fill_rate(
        currency.with_local_currency_value(totals, layers.rates).drop("fx_rate"),
        layers.rates,
    )


def price_volume_fx_effects(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Decompose year-over-year revenue change per country and product into volume, price and FX effects."""
    return comparison.price_volume_fx_effects(
        open_layers(spark, data_dir, lake_dir).valued_exports
    )


def destination_price_levels(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute each country's relative price level for the same products, per year."""
    return price_levels.destination_price_levels(
        open_layers(spark, data_dir, lake_dir).exports
    )


def price_yoy_calendar(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute each product's year-over-year price change, aligned by calendar month to handle gaps."""
    changes = prices.with_price_change(
        open_layers(spark, data_dir, lake_dir).prices, align="calendar"
    )
    return changes.drop("volume_m2", "fob_usd")


def matched_price_index(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute monthly price indices for raw and processed stone, controlling for product mix."""
    return prices.matched_price_index(open_layers(spark, data_dir, lake_dir).prices)


def product_price_trends(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate each bulletin product's annual price growth rate and forecast next month's price."""
    return prices.product_price_trends(open_layers(spark, data_dir, lake_dir).prices)


def sector_yearbook(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Combine exports, mining output, employment and bulletin prices into one row per year."""
    layers = open_layers(spark, data_dir, lake_dir)
    totals = facts.annual_totals(layers.valued_exports)
    return reports.sector_yearbook(
        totals, layers.production, layers.industry, layers.prices
    )


def approx_active_lanes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of active lanes (state, country, product) per month and trailing year."""
    return estimates.estimate_active_lanes(
        open_layers(spark, data_dir, lake_dir).valid_exports
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the lower, median and upper quantiles of price per kilogram by tariff code and year."""
    return estimates.estimate_price_quantiles(
        open_layers(spark, data_dir, lake_dir).valid_exports
    )


def approx_heavy_flows(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find heavy hitters: country and product pairs that account for at least 0.2% of export records."""
    return estimates.find_heavy_hitter_flows(
        open_layers(spark, data_dir, lake_dir).bronze_exports
    )


def fact_preview_sample(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Draw a weighted sample of 2,000 fact rows per year for estimating totals quickly."""
    return estimates.preview_sample(open_layers(spark, data_dir, lake_dir).dollar_fact)
