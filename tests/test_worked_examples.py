"""Tests against hand-calculated results, covering ties, null keys, empty filters and row ordering guarantees."""

import pytest

from stonetrade.jobs import refresh
from stonetrade.operators import (
    cleaning,
    comparison,
    facts,
    opportunities,
    overview,
    price_page,
    prices,
    quality,
    reports,
)
from stonetrade.operators.selection import Selection
from stonetrade.plans import analysis
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import (
    export,
    make_fact_df,
    make_df,
    make_bulletin_line,
    make_sale,
    write_tables,
)

UNFILTERED_SELECTION = Selection()


@pytest.fixture(scope="module")
def sales():
    return make_fact_df(
        make_sale(30, 2024, 1, "Bria", "Slab", "AA"),
        make_sale(20, 2024, 2, "Alba", "Tile", "BB"),
        make_sale(10, 2023, 2, "Alba", "Slab", "BB"),
        make_sale(40, 2024, None, None, None, None),
        make_sale(5, 2023, 13, "Cora", None, "CC"),
    )


def test_overview_excludes_null_labels_and_breaks_ties_by_name(sales):
    assert collect_sorted_rows(overview.dimension_values(sales, "tariff_desc")) == [
        ("Slab",),
        ("Tile",),
    ]
    assert collect_sorted_rows(
        overview.top_countries(sales, UNFILTERED_SELECTION, 2)
    ) == [(0, 1, "Alba", 30), (0, 2, "Bria", 30)]
    assert collect_sorted_rows(overview.state_totals(sales, UNFILTERED_SELECTION)) == [
        (0, "AA", 30, 1),
        (0, "BB", 30, 2),
        (0, "CC", 5, 3),
    ]
    assert_same_rows(
        overview.product_mix(sales, Selection(years=[2024])),
        [(0, "Slab", 30, 60), (0, "Tile", 20, 40)],
    )
    assert collect_sorted_rows(
        overview.country_month_pivot(sales, UNFILTERED_SELECTION, 1)
    ) == [(0, "Alba", 0, 30, *[0] * 10)]


def test_overview_empty_filter_matches_all_rows_and_unknown_value_matches_none(sales):
    def get_kpis(**filters):
        kpi_row = overview.slice_kpis(sales, Selection(**filters)).first()
        return round(kpi_row.fob_bn * 1e9), *kpi_row[2:]

    assert get_kpis(years=[], countries=[]) == (105, 3, 2, 3, 5)
    assert get_kpis(countries=["alba"]) == (0, 0, 0, 0, 0)


def test_leaders_and_laggards_include_null_and_new_dimension_values(sales):
    comparison_df = comparison.compare_years(sales, dimension="country_name")
    assert sorted(
        comparison.comparison_leaders(comparison_df, 2).drop("dimension").collect()
    ) == [
        (1, None, 0, 40, 40, 4000),
        (2, "Bria", 0, 30, 30, 3000),
    ]
    assert sorted(
        comparison.comparison_laggards(comparison_df, 2).drop("dimension").collect()
    ) == [
        (1, "Cora", 5, 0, -5, -100),
        (2, "Alba", 10, 20, 10, 100),
    ]


def test_latest_year_results_include_null_destination(sales):
    assert_same_rows(
        opportunities.latest_year_exports(sales),
        [("Alba", 20), ("Bria", 30), (None, 40)],
    )
    shares_df = reports.top_destination_shares(
        facts.destination_ranking(sales), 2
    ).drop("year", "continent")
    assert_same_rows(
        shares_df, [(1, None, 40, 44.44, 400 / 7), (2, "Bria", 30, 33.33, 300 / 7)]
    )


def test_vulnerability_index_is_sorted_by_year_and_opportunities_by_score(spark, store):
    years = [2021, 2024, 2019, 2023, 2020]
    fact_df = make_fact_df(*(make_sale(1e8, year) for year in years)).repartition(3)
    assert [
        row.year for row in refresh.publish_vulnerability(fact_df, store).collect()
    ] == sorted(years)

    markets = [
        ("Alba", 1.0, 0.0, 0.0),
        ("Bria", 0.0, 0.0, 0.0),
        ("Cora", 2.0, 1.0, 1.0),
        ("Dune", 5.0, 0.0, 0.0),
    ]
    opportunities_df = refresh.publish_opportunities(
        fact_df, opportunities.market_dimension(spark, markets), store
    )
    expected_scores = [("Dune", 2.0), ("Cora", 0.728), ("Alba", 0.36), ("Bria", None)]
    assert [
        (row.market, row.score) for row in opportunities_df.collect()
    ] == expected_scores
    developing_df = opportunities.filter_opportunities(
        opportunities_df, Selection(statuses=["DEVELOPING"])
    )
    gaps_df = opportunities.market_potential(developing_df).select(
        "market", "potential_bn", "gap_bn"
    )
    assert_same_rows(gaps_df, [("Alba", 0.08, -0.02)])
    assert collect_sorted_rows(
        opportunities.opportunity_counts(opportunities_df, UNFILTERED_SELECTION)
    ) == [(0, 4, 3, 0)]
    assert collect_sorted_rows(
        opportunities.opportunity_counts(opportunities_df, Selection(statuses=[]))
    ) == [(0, 0, 0, 0)]


def test_price_page_uses_unweighted_means_and_empty_filter_matches_no_rows():
    yoy_df = make_df(
        "year_month string, product string, category string, volume_m2 double, price double, yoy_pct double",
        [
            ("2023-12", "Block", "RAW", 100.0, 10.0, None),
            ("2023-12", "Slab", "PROCESSED", None, 30.0, None),
            ("2024-01", "Block", "RAW", 1.0, 20.0, 10.0),
            ("2024-01", "Rubble", "RAW", 2.0, 30.0, -4.0),
            ("2024-02", None, "PROCESSED", 9.0, 99.0, 99.0),
        ],
    )
    series_df = price_page.filter_price_series(yoy_df, UNFILTERED_SELECTION)
    assert collect_sorted_rows(price_page.price_appreciation(series_df)) == [
        (0, "2023-12", "2024-01", 20, 25, 25)
    ]
    assert collect_sorted_rows(price_page.annual_price_change(series_df)) == [
        (0, "2023", None),
        (0, "2024", 3),
    ]
    expected_volumes = [
        (0, "2023-12", "PROCESSED", 0),
        (0, "2023-12", "RAW", 100),
        (0, "2024-01", "RAW", 3),
    ]
    assert (
        collect_sorted_rows(price_page.volume_by_category(series_df))
        == expected_volumes
    )
    assert price_page.filter_price_series(yoy_df, Selection(products=[])).isEmpty()


def test_product_prices_are_volume_weighted_and_mineral_prices_are_unweighted():
    bulletin_lines = [
        make_bulletin_line("Slab", "100", "10"),
        make_bulletin_line("Slab", "1.100,00", "30"),
        make_bulletin_line(None, "5", "0"),
    ]
    prices_df = prices.product_prices(
        cleaning.normalize_bulletins(make_df("bronze_bulletins", bulletin_lines))
    )
    assert_same_rows(
        prices_df, [("2024-01", "Slab", 40, 1200, 30), ("2024-01", None, 0, 5, None)]
    )
    production_rows = [
        (2024, "Granite", 1, 10, 10),
        (2024, "Granite", 9, None, 20),
        (None, None, None, 7, None),
    ]
    production_df = cleaning.mineral_production(
        make_df("bronze_production", production_rows)
    )
    assert_same_rows(
        production_df, [(2024, "Granite", 10, 10, 15), (None, None, None, 7, None)]
    )
    audit_df = quality.table_row_counts(
        {"prices": prices_df, "mined": production_df, "nothing": make_fact_df()}
    )
    assert collect_sorted_rows(audit_df) == [
        ("mined", 2, None),
        ("nothing", 0, None),
        ("prices", 2, 1205),
    ]


def test_record_with_null_country_code_is_matched_by_name(spark, tmp_path):
    destinations = [
        (4, "001", "Alba"),
        (8, "002", "Alba"),
        (16, "002", "Albia"),
        (32, None, "Albia"),
        (64, "001", None),
    ]
    destinations += [(1, None, "Cora"), (1, "009", None), (2, None, None)]
    records = [
        export(fob, fob, country_code=code, country_name=name)
        for fob, code, name in destinations
    ]
    ranking_df = analysis.merged_destination_ranking(
        spark, write_tables(tmp_path, bronze_exports=records)
    )
    assert sorted(
        ranking_df.select("rank", "group_code", "group_name", "fob_usd").collect()
    ) == [
        (1, "001", "Alba", 124),
        (2, None, None, 2),
        (3, "009", None, 1),
        (4, None, "Cora", 1),
    ]
