"""Property-based invariants for export records, and physical plan checks for the core queries."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stonetrade.operators import cleaning, currency, facts, vulnerability
from stonetrade.plans.layers import Layers
from stonetrade.storage.scratch import materialize
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.samples import export, make_df, make_fx_quote

amounts = st.integers(1, 10**9).map(float)
records = st.builds(
    export,
    amounts,
    amounts,
    year=st.sampled_from([2023, 2024]),
    month=st.sampled_from([1, 2, None]),
    country_name=st.sampled_from(["Alba", "alba", "", None]),
    ncm_code=st.sampled_from(["68010000", "68020000"]),
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(records, min_size=25, max_size=60))
def test_totals_shares_and_ranks_are_consistent(valid_records):
    bronze_df = make_df("bronze_exports", valid_records)
    rates_df = currency.monthly_fx(
        make_df("bronze_fx", [make_fx_quote("2024-01-02", 5.0)])
    )
    exports_df = materialize(cleaning.clean_exports(bronze_df))
    fact_df = materialize(facts.build_export_fact(exports_df, rates_df))
    assert_same_rows(
        exports_df.select("weight_kg"),
        [(record["metric_kg"],) for record in valid_records],
    )
    assert_same_rows(
        fact_df.groupBy().sum("fob_usd", "weight_kg"),
        exports_df.groupBy().sum("fob_usd", "weight_kg"),
    )
    assert_same_rows(
        facts.build_export_fact(
            cleaning.clean_exports(bronze_df.repartition(3)), rates_df
        ),
        fact_df,
    )

    for hhi, num_countries in collect_sorted_rows(
        vulnerability.vulnerability_index(fact_df), "hhi_destination", "countries"
    ):
        assert round(1 / num_countries, 4) <= hhi <= 1
    for _, year_pdf in (
        facts.destination_ranking(fact_df)
        .toPandas()
        .sort_values("rank")
        .groupby("year")
    ):
        assert (
            year_pdf["rank"].tolist() == list(range(1, len(year_pdf) + 1))
            and year_pdf["fob_usd"].is_monotonic_decreasing
        )
        assert year_pdf["pct_total"].sum() == pytest.approx(
            100, abs=0.01 * len(year_pdf)
        )


def test_fact_plan_shuffles_records_once_and_uses_broadcast_join(spark, sample_dir):
    layers = Layers(spark, sample_dir)
    plan = get_physical_plan(facts.build_export_fact(layers.exports, layers.rates))
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "Python" not in plan
    )
    assert plan.count("hashpartitioning(year") == 1


def test_ranking_plan_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_physical_plan(Layers(spark, sample_dir).ranking)
    read_schemas = " ".join(
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert "country_name" in read_schemas
    assert not [
        column
        for column in ("ncm_desc", "state", "month", "batch_id", "ingested_at")
        if column in read_schemas
    ]
    assert "GreaterThan(metric_fob,0.0)" in plan
