"""Dashboard queries, evaluated for all saved filters at once or for a single `selection`.

A selection is translated to plain predicates, so reads from a lake are pruned to the selected years.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonetrade.jobs import refresh, session
from stonetrade.operators import (
    comparison,
    facts,
    opportunities,
    overview,
    price_page,
    prices,
    reports,
    vulnerability,
)
from stonetrade.operators.selection import Selection
from stonetrade.plans.layers import Layers, open_layers, output_store
from stonetrade.sources.base import read_bronze_tables, read_table
from stonetrade.storage.scratch import materialize, scratch_folder
from stonetrade.storage.tables import TableStore

EXAMPLE_SELECTION = Selection(
    years=(2020, 2021, 2022),
    categories=("RAW",),
    statuses=("UNEXPLORED", "UNDEREXPLORED"),
)


def dashboard_filter_options(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the sorted options for each dashboard filter."""
    layers = open_layers(spark, data_dir, lake_dir)
    return overview.filter_options(
        layers.exports.select("year", "country_name", "tariff_desc"),
        layers.yoy.select("product", "category"),
        layers.radar.select("status"),
    )


def overview_default_slice(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the overview's default fact rows: the last three years and the first five countries by name."""
    layers = open_layers(spark, data_dir, lake_dir)
    exports, export_keys = layers.outlined_exports("year", "country_name")
    # Year and country are grouping keys of the fact table, so the filter can be applied before aggregation.
    return facts.build_export_fact(
        overview.default_slice(exports, outline=export_keys), layers.rates
    )


def overview_kpis(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    selection: Selection | None = None,
) -> DataFrame:
    """Return export value and the country, product, state and fact row counts per filter."""
    layers = open_layers(spark, data_dir, lake_dir)
    return overview.slice_kpis(layers.dollar_fact, selection or layers.filters)


def overview_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    selection: Selection | None = None,
) -> DataFrame:
    """Return monthly export value per filter."""
    layers = open_layers(spark, data_dir, lake_dir)
    return overview.monthly_trend(layers.exports, selection or layers.filters)


def overview_top_countries(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    selection: Selection | None = None,
) -> DataFrame:
    """Return the top 10 destination countries per filter."""
    layers = open_layers(spark, data_dir, lake_dir)
    return overview.top_countries(layers.exports, selection or layers.filters)


def overview_product_mix(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    selection: Selection | None = None,
) -> DataFrame:
    """Return each product's export value and share per filter."""
    layers = open_layers(spark, data_dir, lake_dir)
    return overview.product_mix(layers.exports, selection or layers.filters)


def overview_state_totals(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    selection: Selection | None = None,
) -> DataFrame:
    """Rank states by export value per filter."""
    layers = open_layers(spark, data_dir, lake_dir)
    return overview.state_totals(layers.exports, selection or layers.filters)


def overview_country_month_matrix(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    selection: Selection | None = None,
) -> DataFrame:
    """Pivot each filter's top 8 destinations by calendar month for the heat map."""
    layers = open_layers(spark, data_dir, lake_dir)
    return overview.country_month_pivot(layers.exports, selection or layers.filters)


def compare_years(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    base_year: int | None = None,
    target_year: int | None = None,
    dimension: str | None = None,
) -> DataFrame:
    """Compare exports for two years (the last two by default) by country, product, state and month."""
    return _build_year_comparison(
        open_layers(spark, data_dir, lake_dir), base_year, target_year, dimension
    )


def comparison_totals(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    base_year: int | None = None,
    target_year: int | None = None,
) -> DataFrame:
    """Return the totals for two years (the last two by default) and the change between them."""
    exports, export_keys = open_layers(spark, data_dir, lake_dir).outlined_exports(
        "year"
    )
    return comparison.comparison_totals(exports, base_year, target_year, export_keys)


def comparison_leaders(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    base_year: int | None = None,
    target_year: int | None = None,
    dimension: str | None = None,
) -> DataFrame:
    """Return the target year's top 10 countries, products, states and months with their base-year values."""
    year_comparison = _build_year_comparison(
        open_layers(spark, data_dir, lake_dir), base_year, target_year, dimension
    )
    return comparison.comparison_leaders(year_comparison)


def comparison_laggards(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    base_year: int | None = None,
    target_year: int | None = None,
    dimension: str | None = None,
) -> DataFrame:
    """Return the bottom 15 countries, products, states and months by change from the base to the target year."""
    year_comparison = _build_year_comparison(
        open_layers(spark, data_dir, lake_dir), base_year, target_year, dimension
    )
    return comparison.comparison_laggards(year_comparison)


def comparison_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    base_year: int | None = None,
    target_year: int | None = None,
    dimension: str | None = None,
) -> DataFrame:
    """Format the comparison of two years (the last two by default) as text."""
    year_comparison = _build_year_comparison(
        open_layers(spark, data_dir, lake_dir), base_year, target_year, dimension
    )
    return comparison.format_comparison(materialize(year_comparison))


def vulnerability_gauge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the latest vulnerability index, its risk level and its year-over-year change."""
    return reports.latest_index_change(open_layers(spark, data_dir, lake_dir).index)


def destination_treemap(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the latest year's top 12 destinations with subtotals by continent."""
    return reports.destination_rollup(open_layers(spark, data_dir, lake_dir).ranking)


def top_destination_shares(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the latest year's top 8 destinations with their shares of all exports and of the top-8 total."""
    return reports.top_destination_shares(
        open_layers(spark, data_dir, lake_dir).ranking
    )


def executive_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Summarise the latest year in one row: export value, country count, vulnerability and top 3 destinations."""
    latest_exports = facts.filter_latest_year(
        *open_layers(spark, data_dir, lake_dir).outlined_exports("year")
    )
    keys = [key for key in facts.FACT_KEYS if key not in ("year_month", "state")]
    # The summary does not report weight or local currency value, so use nulls instead of computing them.
    null_columns = dict.fromkeys(("weight_kg", "fob_brl"), F.lit(None).cast("double"))
    summary = materialize(facts.sum_fob_by(latest_exports, *keys)).withColumns(
        null_columns
    )
    return reports.executive_summary(
        facts.annual_totals(summary),
        vulnerability.vulnerability_index(summary),
        facts.destination_ranking(summary),
    )


def opportunity_gaps(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    selection: Selection | None = None,
) -> DataFrame:
    """Return the shortlisted markets per filter with their gap to an 8% market share."""
    layers = open_layers(spark, data_dir, lake_dir)
    return opportunities.opportunity_gaps(layers.radar, selection or layers.filters)


def opportunity_counts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    selection: Selection | None = None,
) -> DataFrame:
    """Count the total, unexplored and underexplored markets matching each filter."""
    layers = open_layers(spark, data_dir, lake_dir)
    return opportunities.opportunity_counts(layers.radar, selection or layers.filters)


def price_series(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    selection: Selection | None = None,
) -> DataFrame:
    """Return monthly prices for the products matching each filter."""
    return _filtered_price_series(
        open_layers(spark, data_dir, lake_dir), selection
    ).select(*price_page.SERIES_COLUMNS)


def price_headline(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    selection: Selection | None = None,
) -> DataFrame:
    """Return the first and latest mean price per filter, the change between them and the latest upgrading ratio."""
    layers = open_layers(spark, data_dir, lake_dir)
    monthly_prices = layers.for_rereading(
        layers.yoy.select("year_month", "product", "category", "price")
    )
    series = price_page.filter_price_series(monthly_prices, selection or layers.filters)
    return price_page.price_headline(series, prices.upgrading_ratio(monthly_prices))


def volume_by_category(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    selection: Selection | None = None,
) -> DataFrame:
    """Return monthly volumes of raw and processed stone per filter."""
    return price_page.volume_by_category(
        _filtered_price_series(open_layers(spark, data_dir, lake_dir), selection)
    )


def annual_price_change(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    selection: Selection | None = None,
) -> DataFrame:
    """Return the mean year-over-year price change per filter and year."""
    return price_page.annual_price_change(
        _filtered_price_series(open_layers(spark, data_dir, lake_dir), selection)
    )


def dashboard_session(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    selection: Selection = EXAMPLE_SELECTION,
    base_year: int | None = 2019,
    target_year: int | None = 2022,
    dimension: str | None = "state",
    panels_dir: str | None = None,
) -> DataFrame:
    """Compute the key metrics of all 16 panels for one selection from the published tables.

    If `panels_dir` is given, each panel is also published there in full. Without `lake_dir`, a lake is built first.
    """
    if not lake_dir:
        lake_dir = scratch_folder(spark)
        stores = (output_store(spark, lake_dir, layer) for layer in ("silver", "gold"))
        refresh.rebuild(
            read_bronze_tables(spark, data_dir),
            read_table(spark, data_dir, "target_markets"),
            *stores,
        )
    layers = open_layers(spark, data_dir, lake_dir)
    panel_args = selection, base_year, target_year, dimension
    panels = session.build_session_panels(
        layers.dollar_fact, layers.yoy, layers.radar, *panel_args
    )
    if panels_dir:
        panels = {
            name: TableStore(spark, panels_dir).publish(name, df)
            for name, df in panels.items()
        }
    return session.build_session_digest(panels)


def _build_year_comparison(
    layers: Layers,
    base_year: int | None,
    target_year: int | None,
    dimension: str | None,
) -> DataFrame:
    exports, export_keys = layers.outlined_exports("year")
    return comparison.compare_years(
        exports, base_year, target_year, dimension, export_keys
    )


def _filtered_price_series(layers: Layers, selection: Selection | None) -> DataFrame:
    return price_page.filter_price_series(layers.yoy, selection or layers.filters)
