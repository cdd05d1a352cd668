"""Worked examples for the vulnerability index, the opportunity score, prices and reports."""

from decimal import Decimal

import pytest

from stonetrade.operators import (
    facts,
    lanes,
    opportunities,
    prices,
    reports,
    vulnerability,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import make_fact_df, make_df, make_price_df, make_sale


@pytest.mark.parametrize(
    ("sales", "expected"),
    [
        (
            [(1, "X", "P", 60), (2, "Y", "P", 20), (2, "Y", "Q", 20)],
            (0.52, 0.68, 0.2828, 2, 0.5206, "MEDIUM"),
        ),
        ([(1, "X", "P", 5)], (1.0, 1.0, 0.0, 1, 0.8, "HIGH")),
        (
            [
                (1, "A", "A", 1),
                (2, "B", "B", 1),
                (3, "C", "C", 1),
                (None, None, None, 1),
            ],
            (0.25, 0.25, 0.0, 4, 0.2, "LOW"),
        ),
        (
            [(1, "X", "P", 1000), (2, "X", "P", 1), (3, "X", "P", 1)],
            (1.0, 1.0, 1.7269, 1, 1.0, "HIGH"),
        ),
        ([(1, "X", "P", 1), (1, "X", "Q", 1)], (1.0, 0.5, 0.0, 1, 0.65, "HIGH")),
    ],
)
def test_vulnerability_index(sales, expected):
    fact_df = make_fact_df(
        make_sale(9, year=None),
        *(
            make_sale(fob, 2024, month, country, product)
            for month, country, product, fob in sales
        ),
    )
    assert collect_sorted_rows(vulnerability.vulnerability_index(fact_df)) == [
        (2024, *expected)
    ]


def test_vulnerability_index_accepts_custom_rules():
    rules = vulnerability.IndexRules(
        product_weight=Decimal(0), high_risk=Decimal("0.9")
    )
    index_df = vulnerability.vulnerability_index(make_fact_df(make_sale(1)), rules)
    assert collect_sorted_rows(index_df, "index_value", "risk_level") == [
        (0.5, "MEDIUM")
    ]


def test_latest_index_change_compares_with_previous_available_year_or_zero():
    index_df = make_df(
        "year int, index_value double, risk_level string",
        [(2018, 0.9, "HIGH"), (2019, 0.1, "LOW"), (2024, 0.3, "LOW")],
    )
    assert collect_sorted_rows(reports.latest_index_change(index_df)) == [
        (2024, 0.3, "LOW", 0.1, 0.2)
    ]
    assert collect_sorted_rows(
        reports.latest_index_change(index_df.where("year = 2018"))
    ) == [(2018, 0.9, "HIGH", 0.0, 0.9)]


def test_executive_summary_rounds_already_rounded_shares():
    fact_df = make_fact_df(
        make_sale(7.5e8, country="Alba"),
        make_sale(1.2549e8, country=None),
        make_sale(1.2451e8, country="Côte d'Or"),
        make_sale(1, 2020),
    )
    input_dfs = (
        facts.annual_totals(fact_df),
        vulnerability.vulnerability_index(fact_df),
        facts.destination_ranking(fact_df),
    )
    summary_df = reports.executive_summary(*input_dfs).select(
        "year", "fob_bn", "countries", "top_destinations"
    )
    assert collect_sorted_rows(summary_df) == [
        (2024, 1.0, 2, "Alba (75.0%), None (12.6%), Côte d'Or (12.5%)")
    ]


def test_destination_rollup_distinguishes_null_country_from_subtotal():
    ranking_df = facts.destination_ranking(
        make_fact_df(
            make_sale(60, country=None),
            make_sale(30),
            make_sale(10, country="Z"),
            make_sale(99, 2020),
        )
    )
    assert_same_rows(
        reports.destination_rollup(ranking_df, n=2).drop("continent"),
        [
            ("country", None, 60.0, 60.0),
            ("country", "Alba", 30.0, 30.0),
            ("continent", None, 90.0, 50.0),
        ],
    )


def make_country_sales_df(*rows):
    return make_df("country_name string, fob_usd double", rows)


def test_opportunity_scores(spark):
    markets_df = opportunities.market_dimension(
        spark, [(name, 0.0 if name == "f" else 2.0, 0.1, 0.2) for name in "abcdef"]
    )
    radar_df = opportunities.opportunity_radar(
        markets_df,
        make_country_sales_df(
            ("b", 5e7), ("c", 1e8), ("d", 3e8), ("e", 3e9), ("f", 1.0)
        ),
    )
    assert collect_sorted_rows(radar_df, "market", "score", "status") == [
        ("a", 0.775, "UNEXPLORED"),
        ("b", 0.755, "UNDEREXPLORED"),
        ("c", 0.736, "DEVELOPING"),
        ("d", 0.658, "MATURE"),
        ("e", -0.387, "MATURE"),
        ("f", None, "MATURE"),
    ]


def test_markets_match_by_pattern_exact_name_or_normalized_name():
    sales_df = make_country_sales_df(
        ("Guiné", 1.0), ("GUINÉ-Bissau", 2.0), (" guine", 4.0), (None, 8.0)
    )
    markets_df = make_df(
        "target_markets",
        [(name, 1.0, 0.0, 0.0) for name in ("Guiné", "g_in_-%u", "Guin\\é")],
    )
    assert_same_rows(
        opportunities.match_markets(markets_df, sales_df).select(
            "market", "country_name"
        ),
        [
            ("Guiné", "Guiné"),
            ("Guiné", "GUINÉ-Bissau"),
            ("g_in_-%u", "GUINÉ-Bissau"),
            ("Guin\\é", None),
        ],
    )
    exact_matches_df = opportunities.match_markets(markets_df, sales_df, mode="exact")
    assert collect_sorted_rows(exact_matches_df.dropna(), "market", "country_name") == [
        ("Guiné", "Guiné")
    ]
    name_matches_df = opportunities.score_markets_by_name(markets_df, sales_df).select(
        "market", "names", "exports_bn"
    )
    assert collect_sorted_rows(name_matches_df.where("names > 0")) == [
        ("Guiné", 2, 5e-9)
    ]


def test_raw_keywords_match_as_case_insensitive_substrings():
    expected = {
        "Granito BRUTO": "RAW",
        "Drawn tile": "RAW",
        "x\nBloco": "RAW",
        "Polido": "PROCESSED",
        None: "PROCESSED",
    }
    classified_df = prices.classify_product(
        make_df("product string", [(name,) for name in expected])
    )
    assert dict(collect_sorted_rows(classified_df)) == expected


@pytest.mark.parametrize(
    ("missing", "align", "expected"),
    [
        (None, "rows", [12.0, 11.88]),
        (5, "rows", [None, 13.0]),
        (5, "calendar", [12.0, 11.88]),
        (1, "calendar", [12.0, None]),
    ],
)
def test_missing_month_shifts_yoy_lag_unless_calendar_aligned(missing, align, expected):
    price_df = make_price_df(
        *(
            (f"{2020 + n // 12}-{n % 12 + 1:02}", None, 100.0 + n)
            for n in range(14)
            if n != missing
        )
    )
    changes = collect_sorted_rows(
        prices.price_yoy(price_df, align=align), "year_month", "yoy_pct"
    )
    assert [change for _, change in changes] == [None] * (len(changes) - 2) + expected


def test_prices_with_duplicate_keys_are_averaged():
    price_df = make_price_df(("2024-01", "Bloco", 10.0), ("2024-01", "Bloco", 20.0))
    assert collect_sorted_rows(prices.price_yoy(price_df), "price") == [(15.0,)]


def test_upgrading_ratio():
    price_df = make_price_df(
        ("2024-01", "Bloco", 42.0),
        ("2024-01", "A", 120.0),
        ("2024-01", None, 150.0),
        ("2024-02", "A", 1.0),
    )
    ratios_df = prices.upgrading_ratio(prices.price_yoy(price_df))
    assert collect_sorted_rows(ratios_df) == [
        ("2024-01", 135.0, 42.0, 3.21),
        ("2024-02", 1.0, None, None),
    ]
    assert collect_sorted_rows(prices.latest_upgrading_ratio(ratios_df)) == [(None,)]


def test_expensive_new_product_does_not_affect_matched_price_index():
    existing_prices = [
        ("2023-12", "A", 10.0),
        ("2024-01", "A", 11.0),
        ("2024-03", "A", 50.0),
    ]
    index_df = prices.matched_price_index(
        make_price_df(*existing_prices, ("2024-01", "New", 900.0))
    )
    expected = [("2023-12", 0, 100.0), ("2024-01", 1, 110.0), ("2024-03", 0, 110.0)]
    assert_same_rows(index_df.select("year_month", "matched", "price_index"), expected)


def test_price_trends_recover_constant_growth_rate_despite_missing_months():
    months = [(n, f"{2020 + n // 12}-{n % 12 + 1:02}") for n in range(0, 36, 3)]
    price_df = make_price_df(
        *((label, "Up", 1.1 ** (n / 12)) for n, label in months),
        *((label, "Flat", 0.1) for _, label in months),
    )
    expected = [
        ("Up", 12, 10.0, 1.0, "2022-10", 1.1 ** (34 / 12)),
        ("Flat", 12, 0.0, None, "2022-10", 0.1),
    ]
    assert_same_rows(prices.product_price_trends(price_df), expected)


def test_lane_activity_period_spans_year_boundary():
    fact_df = make_fact_df(
        make_sale(1, 2023, 12),
        make_sale(2, 2024, 1),
        make_sale(4, 2024, 1, continent="South"),
        make_sale(8, 2024, 4),
        make_sale(9, 2024, 13),
    )
    periods_df = lanes.lane_activity_periods(fact_df).drop(*lanes.LANE_KEYS)
    assert collect_sorted_rows(periods_df) == [
        ("2023-12", "2024-01", 2, 7.0, None, False),
        ("2024-04", "2024-04", 1, 8.0, 2, True),
    ]
