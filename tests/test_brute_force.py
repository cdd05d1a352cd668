"""Check operators that cannot be expressed in SQL against brute-force reference implementations."""

import itertools
import random
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest

from stonetrade.operators import identities, outliers, price_levels
from stonetrade.plans import analysis, quality
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    run_reference_sql,
)
from tests.samples import export, make_fact_df, make_df, make_bulletin_line, make_sale


def reference_price_clipping(prices_by_code):
    for code, prices in prices_by_code.items():
        retained, iterations = prices, 0
        while len(set(retained)) > 1:
            mean, stddev = statistics.fmean(retained), statistics.stdev(retained)
            inliers = [price for price in retained if abs(price - mean) <= 3 * stddev]
            if len(inliers) == len(retained):
                break
            retained, iterations = inliers, iterations + 1
        yield code, len(prices), len(retained), iterations, statistics.fmean(
            retained
        ), (statistics.stdev(retained) if retained[1:] else None)


def test_price_clipping_matches_reference_on_full_tables(spark, data_dir):
    prices_by_code = defaultdict(list)
    for code, price in (
        run_reference_sql(data_dir, "valid_records")
        .select("tariff_code, price")
        .fetchall()
    ):
        prices_by_code[code].append(price)
    assert_same_rows(
        quality.iterative_price_clipping(spark, data_dir),
        reference_price_clipping(prices_by_code),
    )


@pytest.mark.parametrize("parts", [8, 4096])
def test_price_clipping_matches_reference_on_edge_case_distributions(parts):
    rng = random.Random(5)
    prices_by_code = {
        "one": [3.0],
        "equal": [0.1] * 40,
        "equal but one": [0.1] * 40 + [0.1001],
        "a cascade": [1.0] * 30 + [10.0**power for power in range(1, 60)],
        "both tails": [
            1000 + rng.choice([-1, 1]) * min(rng.paretovariate(1.5), 900)
            for _ in range(3000)
        ],
        "within one cell": [5 + 1e-4 * rng.lognormvariate(0, 1) for _ in range(3000)],
    }
    fact_df = make_fact_df(
        *(
            make_sale(price, product=code)
            for code, prices in prices_by_code.items()
            for price in prices
        )
    )
    assert_same_rows(
        outliers.iterative_price_clipping(fact_df, parts=parts),
        reference_price_clipping(prices_by_code),
    )


def reference_spelling_map(names):
    def normalize_name(name):
        base_chars = (
            char
            for char in unicodedata.normalize("NFD", name)
            if not unicodedata.combining(char)
        )
        return " ".join("".join(base_chars).lower().split())

    def is_within_one_edit(a, b):
        prefix_len = next(
            (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        a, b = a[prefix_len:], b[prefix_len:]
        return a[1:] == b[1:] or a[1:] == b or a == b[1:]

    name_counts = Counter(name for name in names if name is not None)
    normalized = {name: normalize_name(name) for name in name_counts}
    for name in name_counts:
        matches = [
            other
            for other in name_counts
            if is_within_one_edit(normalized[name], normalized[other])
        ]
        yield name, name_counts[name], min(
            matches, key=lambda other: (-name_counts[other], other)
        ), len(matches) - 1


def test_spelling_map_matches_reference_on_full_tables(spark, larger_dir):
    names = [
        name
        for (name,) in connect_duckdb(larger_dir)
        .sql("SELECT produto FROM bronze_bulletins")
        .fetchall()
    ]
    assert_same_rows(
        quality.product_spelling_map(spark, larger_dir), reference_spelling_map(names)
    )


def test_spelling_map_matches_reference_on_short_and_long_names():
    rng = random.Random(11)
    words = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product("aÁb 😀", repeat=length)
    ]
    long_text = "note " * 20_000
    names = [word for word in words for _ in range(rng.randint(0, 3))]
    names += [None, long_text + "a", long_text + "b", "x" + long_text + "a"]
    spelling_map_df = identities.product_spelling_map(
        make_df("bronze_bulletins", [make_bulletin_line(name) for name in names])
    )
    assert_same_rows(spelling_map_df, reference_spelling_map(names))


def test_alias_groups_are_transitive_and_never_equate_codes_with_names():
    chain = [(f"{n + step:03}", f"Name {n}") for n in range(40) for step in (0, 1)]
    pairs = [*chain, ("007", "Name 7"), ("900", "000"), (None, "Name 1"), ("900", None)]
    groups_df = identities.country_alias_groups(
        make_df(
            "bronze_exports",
            [export(country_code=code, country_name=name) for code, name in pairs],
        )
    )
    summary_df = groups_df.groupBy("group_code", "group_name", "group_pairs").count()
    assert collect_sorted_rows(summary_df) == [
        ("000", "Name 7", 80, 80),
        ("900", "000", 1, 1),
    ]


def test_price_levels_match_reference_on_full_tables(spark, data_dir):
    fact_pdf = (
        run_reference_sql(data_dir, "dollar_fact")
        .df()
        .dropna(subset=["year", "country_code"])
        .assign(level=1.0)
    )

    def yearly_sum_by(values, key):
        return values.groupby([fact_pdf["year"], fact_pdf[key]]).transform("sum")

    for _ in range(10):
        price = yearly_sum_by(
            fact_pdf["fob_usd"] / fact_pdf["level"], "tariff_code"
        ) / yearly_sum_by(fact_pdf["weight_kg"], "tariff_code")
        fact_pdf["level"] = yearly_sum_by(
            fact_pdf["fob_usd"], "country_code"
        ) / yearly_sum_by(fact_pdf["weight_kg"] * price, "country_code")
    levels_pdf = fact_pdf.groupby(["year", "country_code"]).agg(
        {"fob_usd": "sum", "level": "first"}
    )
    expected = [
        (int(year), country, fob, level)
        for (year, country), fob, level in levels_pdf.itertuples()
    ]
    assert_same_rows(analysis.destination_price_levels(spark, data_dir), expected)


def test_price_levels_are_independent_of_product_mix():
    purchases = [
        ("A", "Cheap", 1, 100),
        ("A", "Dear", 50, 1),
        ("B", "Cheap", 1, 1),
        ("B", "Dear", 50, 100),
    ]
    fact_df = make_fact_df(
        *(
            make_sale(price * kg, country=country, product=product, kg=kg)
            for country, product, price, kg in purchases
        )
    )
    assert_same_rows(
        price_levels.destination_price_levels(fact_df).select("price_level"),
        [(1.0,), (1.0,)],
    )
