import pytest

from stonetrade.operators import comparison, opportunities, overview, price_page
from stonetrade.operators.selection import Selection
from stonetrade.plans.layers import Layers
from stonetrade.storage.scratch import materialize
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.samples import make_fact_df, make_sale

MULTI_YEAR_SALES = [
    make_sale(5, 2019, country="X"),
    make_sale(200, 2021, country="X"),
    make_sale(100, 2021, country="Y"),
    make_sale(250, 2024, country="X"),
    make_sale(30, 2024, country=None),
]


@pytest.mark.parametrize(
    ("table", "page"),
    [
        ("dollar_fact", overview.slice_kpis),
        ("radar", opportunities.opportunity_counts),
        ("yoy", price_page.filter_price_series),
    ],
)
def test_individual_selections_match_filter_table_results(
    spark, untidy_dir, table, page
):
    layers = Layers(spark, untidy_dir)
    input_df = materialize(getattr(layers, table))
    per_selection_rows = [
        row
        for filter_row in layers.filters.collect()
        for row in collect_sorted_rows(page(input_df, Selection(**filter_row.asDict())))
    ]
    assert_same_rows(page(input_df, layers.filters), per_selection_rows)


def test_selection_uses_predicate_pushdown_and_partition_pruning(store):
    fact_df = store.publish(
        "fact",
        make_fact_df(*MULTI_YEAR_SALES, make_sale(7, country="Côte d'Or")),
        partition_by="year",
    )
    trend_df = overview.monthly_trend(
        fact_df, Selection(years=[2024], countries=["Côte d'Or"], descriptions=[])
    )
    assert "EqualTo(country_name,Côte d'Or)" in get_physical_plan(
        trend_df
    ) and "PartitionFilters: [isnotnull(year" in get_physical_plan(trend_df)
    assert collect_sorted_rows(trend_df, "year_month", "fob_usd") == [("2024-01", 7.0)]


def test_default_slice_selects_years_and_countries_independently():
    fact_df = make_fact_df(
        make_sale(1, 2019, country="Aa"),
        make_sale(2, 2024, country="B"),
        make_sale(900, 2024, country="a"),
        make_sale(4, None, country="B"),
    )
    assert collect_sorted_rows(
        overview.default_slice(fact_df, years=1, countries=2), "fob_usd"
    ) == [(2.0,)]


def test_compare_years_defaults_to_latest_two_available_years():
    comparison_df = comparison.compare_years(
        make_fact_df(*MULTI_YEAR_SALES), dimension="country_name"
    )
    expected = [
        ("X", 2021, 2024, 25.0),
        ("Y", 2021, 2024, -100.0),
        (None, 2021, 2024, 3000.0),
    ]
    assert_same_rows(
        comparison_df.select("member", "base_year", "target_year", "change_pct"),
        expected,
    )


@pytest.mark.parametrize(
    ("base", "target", "expected"),
    [
        (None, None, (2021, 2024, 300, 280, -20, -20 / 3)),
        (2019, None, (2019, 2024, 5, 280, 275, 5500)),
        (None, 2021, (2019, 2021, 5, 300, 295, 5900)),
        (None, 2019, (2019, 2019, 5, 5, 0, 0)),
        (2020, 2024, (2020, 2024, 0, 280, 280, 0)),
    ],
)
def test_comparison_totals_accepts_optional_base_and_target_years(
    base, target, expected
):
    assert_same_rows(
        comparison.comparison_totals(make_fact_df(*MULTI_YEAR_SALES), base, target),
        [expected],
    )


def test_compare_years_rejects_unknown_dimension():
    with pytest.raises(ValueError, match="dimension"):
        comparison.compare_years(make_fact_df(*MULTI_YEAR_SALES), dimension="fob_usd")


def test_format_comparison_rounds_half_even_and_preserves_negative_zero():
    fact_df = make_fact_df(
        make_sale(250_000, 2023),
        make_sale(249_999, 2024),
        make_sale(350_000, 2023, country="Big"),
        make_sale(1e13, 2024, country="Big"),
    )
    report_df = comparison.format_comparison(
        comparison.compare_years(fact_df, dimension="country_name")
    )
    assert collect_sorted_rows(report_df.drop("dimension")) == [
        ("Alba", 2, "US$ 0.2M", "US$ 0.2M", "-0.0%", "US$ -0.0M"),
        ("Big", 1, "US$ 0.4M", "US$ 10000000.0M", "+2857142757.1%", "US$ +9999999.6M"),
    ]


def test_year_to_date_movers_compare_same_months_in_both_years():
    previous_fob = {"Doubled": 10, "Down": 10, "Flat": 10, "Lost": 10}
    current_fob = {"Doubled": 20, "Down": 9, "Flat": 10, "New": 1}
    sales = [
        make_sale(fob, year, 2, country)
        for year, fob_by_country in ((2023, previous_fob), (2024, current_fob))
        for country, fob in fob_by_country.items()
    ]
    movers_df = comparison.year_to_date_movers(
        make_fact_df(*sales, make_sale(99, 2023, 4, "New"), make_sale(1, 2024, 3, None))
    )
    labels = {
        "Doubled": "DOUBLED",
        "Down": "DOWN",
        "Flat": "UP",
        "Lost": "LOST",
        "New": "NEW",
    }
    expected = [(country, 3, label) for country, label in labels.items()]
    assert (
        collect_sorted_rows(movers_df, "country_code", "through_month", "movement")
        == expected
    )
