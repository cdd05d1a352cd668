"""Check that approximate results are within their stated error bounds of the exact values."""

import math

import pytest
from pyspark.sql import functions as F

from stonetrade.operators import estimates
from stonetrade.operators.facts import FACT_KEYS
from stonetrade.plans import analysis
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    run_reference_sql,
)
from tests.samples import make_fact_df, make_sale


@pytest.fixture(params=["larger_dir", "untidy_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_active_lanes_match_exact_counts_on_full_tables(spark, data_dir):
    valid_keys_filter = "state IS NOT NULL AND country_code IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12"
    columns = "year_month, year * 12 + month, (state, country_code, tariff_code)"
    records = (
        run_reference_sql(data_dir, "valid_records")
        .filter(valid_keys_filter)
        .select(columns)
        .fetchall()
    )
    expected = []
    for year_month, month_index in {record[:2] for record in records}:
        month_lanes = [
            lane for _, record_month, lane in records if record_month == month_index
        ]
        trailing_lanes = {
            lane
            for _, record_month, lane in records
            if 0 <= month_index - record_month < 12
        }
        expected.append(
            (year_month, len(month_lanes), len(set(month_lanes)), len(trailing_lanes))
        )
    assert_same_rows(analysis.approx_active_lanes(spark, data_dir), expected)


def test_high_cardinality_lane_estimates_are_accurate_and_ignore_order_and_duplicates(
    spark,
):
    records_df = spark.range(300_000).selectExpr(
        "2024 AS year",
        "CAST(1 + id % 3 AS INT) AS month",
        "'AA' AS state",
        "'001' AS country_code",
        "string(id % 200000) AS tariff_code",
    )
    monthly_estimates = collect_sorted_rows(
        estimates.estimate_active_lanes(records_df), "year_month", "lanes", "lanes_12m"
    )
    assert [lanes for _, lanes, _ in monthly_estimates] == pytest.approx(
        [100_000] * 3, rel=0.05
    )
    assert monthly_estimates[-1][2] == pytest.approx(200_000, rel=0.05)
    duplicated_df = records_df.union(records_df).repartition(5)
    assert (
        collect_sorted_rows(
            estimates.estimate_active_lanes(duplicated_df),
            "year_month",
            "lanes",
            "lanes_12m",
        )
        == monthly_estimates
    )


def test_price_quantile_rank_error_is_within_one_percent(spark, any_dir):
    records = run_reference_sql(any_dir, "valid_records").filter("year IS NOT NULL")
    sorted_prices = records.aggregate(
        "year, tariff_code, list_sort(list(price))"
    ).fetchall()
    prices_by_group = {(year, code): prices for year, code, prices in sorted_prices}
    for year, code, count, *quantiles in collect_sorted_rows(
        analysis.approx_price_quantiles(spark, any_dir)
    ):
        prices = prices_by_group.pop((year, code))
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count) + 1, count)
            assert prices[min_rank - 1] <= estimate <= prices[max_rank - 1]
    assert not prices_by_group


def test_heavy_flows_match_exact_counts(spark, any_dir):
    expected = connect_duckdb(any_dir).sql("""
        SELECT country_code, ncm_code, count(*) AS n, sum(n) OVER () AS total FROM bronze_exports
        WHERE country_code IS NOT NULL AND ncm_code IS NOT NULL GROUP BY 1, 2 QUALIFY n * 500 >= total
    """)
    assert_same_rows(analysis.approx_heavy_flows(spark, any_dir), expected.fetchall())


def test_preview_sample_estimates_subtotals_within_tolerance(spark, any_dir):
    fact_pdf = run_reference_sql(any_dir, "dollar_fact").filter("year IS NOT NULL").df()
    sample_pdf = analysis.fact_preview_sample(spark, any_dir).toPandas()
    assert (
        sample_pdf.groupby("year").size().tolist()
        == fact_pdf.groupby("year").size().clip(upper=2000).tolist()
    )
    assert (
        not sample_pdf.duplicated(list(FACT_KEYS)).any()
        and (sample_pdf["sample_weight"] >= 1).all()
    )

    sample_pdf["estimate"] = sample_pdf["sample_weight"] * sample_pdf["fob_usd"]
    for year, year_pdf in fact_pdf.groupby("year"):
        for key in ("year", "continent", "state"):
            estimate = (
                sample_pdf[sample_pdf["year"] == year]
                .groupby(key, dropna=False)["estimate"]
                .sum()
            )
            error = estimate.sub(
                year_pdf.groupby(key, dropna=False)["fob_usd"].sum(), fill_value=0
            )
            assert error.abs().max() <= 0.1 * year_pdf["fob_usd"].sum()


def test_preview_sample_keeps_all_rows_of_small_years_and_is_independent_of_partitioning():
    skewed_sales = [
        make_sale(1e12),
        *(make_sale(1, product=f"P{n}") for n in range(500)),
    ]
    fact_df = make_fact_df(
        *skewed_sales,
        *(make_sale(n + 1, 2020, product=f"P{n}") for n in range(50)),
        make_sale(1, year=None),
    )
    sample_df = estimates.preview_sample(fact_df, size=50)
    counts_df = sample_df.groupBy("year").agg(
        F.count("*"), F.count_if(F.col("sample_weight") == 1)
    )
    assert collect_sorted_rows(counts_df) == [(2020, 50, 50), (2024, 50, 1)]
    assert_same_rows(
        estimates.preview_sample(fact_df.repartition(3), size=50), sample_df
    )
