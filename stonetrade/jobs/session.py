"""Build the panels of the dashboard's four interactive pages for one session's filters."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stonetrade.functions.months import MONTHS_PER_YEAR
from stonetrade.functions.shaping import union_all
from stonetrade.operators import comparison, opportunities, overview, price_page, prices
from stonetrade.operators.selection import Selection
from stonetrade.storage.scratch import materialize

# Maps each panel to its key columns and the SQL expression for its representative metric.
_PANEL_DIGEST_COLUMNS = {
    "overview_kpis": ([], "fob_bn"),
    "overview_monthly_trend": (["year", "month"], "fob_usd"),
    "overview_top_countries": (["rank"], "fob_usd"),
    "overview_product_mix": (["tariff_desc"], "fob_usd"),
    "overview_state_totals": (["state"], "fob_usd"),
    "overview_country_month_matrix": (
        ["country_name"],
        "+".join(f"m{n + 1:02}" for n in range(MONTHS_PER_YEAR)),
    ),
    "comparison_totals": (["base_year", "target_year"], "change_pct"),
    "comparison_leaders": (["dimension", "rank"], "change_pct"),
    "comparison_laggards": (["dimension", "rank"], "change_pct"),
    "comparison_report": (["dimension", "member"], "position"),
    "price_series": (["year_month", "product"], "price"),
    "price_headline": ([], "change_pct"),
    "volume_by_category": (["year_month", "category"], "volume_m2"),
    "annual_price_change": (["year"], "mean_yoy_pct"),
    "opportunity_gaps": (["market", "country_name"], "gap_bn"),
    "opportunity_counts": ([], "markets"),
}


def build_session_panels(
    fact: DataFrame,
    yoy: DataFrame,
    radar: DataFrame,
    selection: Selection,
    base_year: int | None = None,
    target_year: int | None = None,
    dimension: str | None = None,
) -> dict[str, DataFrame]:
    """Return each panel's full DataFrame, keyed by panel name. The comparison page ignores `selection`."""
    year_comparison = materialize(
        comparison.compare_years(fact, base_year, target_year, dimension)
    )
    series = price_page.filter_price_series(yoy, selection)
    return {
        "overview_kpis": overview.slice_kpis(fact, selection),
        "overview_monthly_trend": overview.monthly_trend(fact, selection),
        "overview_top_countries": overview.top_countries(fact, selection),
        "overview_product_mix": overview.product_mix(fact, selection),
        "overview_state_totals": overview.state_totals(fact, selection),
        "overview_country_month_matrix": overview.country_month_pivot(fact, selection),
        "comparison_totals": comparison.comparison_totals(fact, base_year, target_year),
        "comparison_leaders": comparison.comparison_leaders(year_comparison),
        "comparison_laggards": comparison.comparison_laggards(year_comparison),
        "comparison_report": comparison.format_comparison(year_comparison),
        "price_series": series.select(*price_page.SERIES_COLUMNS),
        "price_headline": price_page.price_headline(
            series, prices.upgrading_ratio(yoy)
        ),
        "volume_by_category": price_page.volume_by_category(series),
        "annual_price_change": price_page.annual_price_change(series),
        "opportunity_gaps": opportunities.opportunity_gaps(radar, selection),
        "opportunity_counts": opportunities.opportunity_counts(radar, selection),
    }


def build_session_digest(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union all panel rows into a common schema: `panel`, up to two string keys, and one metric (`figure`)."""

    def build_panel_digest(name: str, df: DataFrame) -> DataFrame:
        keys, metric_expr = _PANEL_DIGEST_COLUMNS[name]
        key_exprs = (
            f"CAST({key} AS STRING) AS key_{n}"
            for n, key in enumerate([*keys, "NULL", "NULL"][:2], 1)
        )
        return df.selectExpr(
            f"'{name}' AS panel", *key_exprs, f"CAST({metric_expr} AS DOUBLE) AS figure"
        )

    return union_all([build_panel_digest(name, df) for name, df in panels.items()])
