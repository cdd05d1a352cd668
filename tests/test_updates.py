"""Incremental updates and batch withdrawals match a full rebuild while processing only what changed."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stonetrade import cli
from stonetrade.errors import MissingDataError
from stonetrade.jobs import adhoc, export_pieces, incremental, refresh
from stonetrade.jobs.current import CurrentTables
from stonetrade.jobs.update import update_lake, withdraw_batches
from stonetrade.operators import cleaning, currency, facts, quality
from stonetrade.operators.prices import product_prices
from stonetrade.plans import sql, tables, upkeep
from stonetrade.plans.layers import open_layers
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.lake import Lake
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.samples import export, make_df, make_bulletin_line, make_fx_quote
from tests.stopping import Stopped, fail_before_commit

WITH_SQL = sorted({*refresh.SILVER_TABLES, *refresh.GOLD_TABLES} & set(sql.names()))


@pytest.fixture
def bronze(spark, tmp_path):
    bronze = BronzeStore(spark, f"{tmp_path}/bronze")
    bronze.append("fx", make_df("bronze_fx", [make_fx_quote("2024-01-02", 5.0)]))
    return bronze


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.under(spark, str(tmp_path))


def add_batch(bronze, batch_id, prices, *extra_records):
    records = [
        *(export(price, 1.0, month=n % 2 + 1) for n, price in enumerate(prices)),
        *extra_records,
    ]
    bronze.append(
        "trade",
        make_df(
            "bronze_exports", [{**record, "batch_id": batch_id} for record in records]
        ),
    )


def assert_exports_match_rebuild(bronze, lake):
    exports_df = cleaning.clean_exports(bronze.scan("trade"))
    fact_df = facts.build_export_fact(
        exports_df, currency.monthly_fx(bronze.scan("fx"))
    )
    assert lake.silver.read("silver_exports").dtypes == exports_df.dtypes
    assert_same_rows(lake.silver.read("silver_exports"), exports_df)
    assert_same_rows(lake.gold.read("gold_export_fact"), fact_df)
    assert_same_rows(
        lake.gold.read("reconcile_fob"),
        quality.reconcile_fob(bronze.scan("trade"), fact_df),
    )


def assert_all_tables_match(lake, data_dir, query_suffix=""):
    version = lake.latest().version
    for name in WITH_SQL:
        assert_matches_sql(lake.find(name, version), data_dir, name + query_suffix)
    assert_matches_sql(
        refresh.audit_version(lake, version).drop("version"),
        data_dir,
        "refresh_all_tables" + query_suffix,
    )


def test_old_batches_are_reread_only_when_outlier_bounds_affect_settled_prices(
    bronze, lake, batches_read
):
    def update_and_verify(*expected_reads):
        batches_read.clear()
        update_lake(bronze, lake)
        assert batches_read == set(expected_reads)
        assert_exports_match_rebuild(bronze, lake)
        return (
            lake.gold.read("gold_export_fact").where("year = 2021").first()["fob_usd"]
        )

    edge_cases = (
        export(120.0, 1.0, year=2021),
        export(kg=0.0),
        export(7.0, ncm_code="rare", year=None, state=None),
    )
    add_batch(bronze, "wide", [1.0 + n % 19 for n in range(190)] + [900.0], *edge_cases)
    assert update_and_verify("wide") == 120
    add_batch(bronze, "a/b: 1", [10.0, 10.5, 2000.0])
    assert update_and_verify("a%2Fb%3A 1") == 120
    add_batch(bronze, "narrow", [10.0, 10.5] * 5000)
    assert update_and_verify("narrow", "wide") < 11
    bronze.withdraw("trade", ["narrow", "a/b: 1"])
    assert update_and_verify() == 120
    bronze.append(
        "fx", make_df("bronze_fx", [make_fx_quote("2024-02-02", 7.0, batch_id="b2")])
    )
    silver_version = lake.silver.commit("silver_exports").version
    assert (
        update_and_verify() == 120
        and lake.silver.commit("silver_exports").version == silver_version
    )


def test_withdrawing_very_large_values_leaves_no_rounding_error(bronze, lake):
    add_batch(bronze, "usual", [10.1 + n % 3 for n in range(120)])
    add_batch(bronze, "giant", [], export(11e18, 1e18))
    update_lake(bronze, lake)
    withdraw_batches(bronze, lake, {"trade": ["giant"]})
    assert_exports_match_rebuild(bronze, lake)


def test_update_rewrites_aggregates_only_for_affected_years(bronze, lake):
    def update_and_get_unchanged_partitions():
        files_before = set(lake.state.read(export_pieces.SUMS).inputFiles())
        update_lake(bronze, lake)
        assert_exports_match_rebuild(bronze, lake)
        return {
            Path(file).parent.name
            for file in files_before
            & set(lake.state.read(export_pieces.SUMS).inputFiles())
        }

    add_batch(
        bronze,
        "b1",
        [],
        *(
            export(10.0 + n % 3, 1.0, year=y)
            for n in range(40)
            for y in (2020, 2021, None)
        ),
    )
    update_lake(bronze, lake)
    add_batch(
        bronze,
        "b2",
        [],
        export(11.0, 1.0, year=2021),
        export(11.0, 1.0, year=None),
        export(9.0, 1.0, year=2022),
    )
    assert update_and_get_unchanged_partitions() == {"year=2020"}
    bronze.withdraw("trade", ["b2"])
    assert update_and_get_unchanged_partitions() == {"year=2020"}


def test_only_fact_rows_with_unsettled_records_are_reaggregated(
    bronze, lake, monkeypatch
):
    add_batch(
        bronze,
        "b1",
        [10.0 + n % 3 for n in range(120)],
        export(50e-15, 1e-15, state="odd"),
    )
    add_batch(bronze, "b2", [], export(1.1, 0.1, state="odd"))
    add_batch(bronze, "b3", [], export(2.2, 0.2, state="odd"))
    update_lake(bronze, lake)
    for batch_id in ("b2", "b3"):
        withdraw_batches(bronze, lake, {"trade": [batch_id]})
    assert_exports_match_rebuild(bronze, lake)
    assert collect_sorted_rows(
        lake.gold.read("gold_export_fact").where("state = 'odd'"), "weight_kg"
    ) == [(1e-15,)]

    captured_dfs = []
    original_dollar_fact = facts.dollar_fact
    monkeypatch.setattr(
        facts,
        "dollar_fact",
        lambda df: captured_dfs.append(df) or original_dollar_fact(df),
    )
    assert export_pieces.dollar_fact(lake).count() == 3
    assert [set(collect_sorted_rows(df, "state")) for df in captured_dfs] == [
        {("odd",)}
    ]


def test_update_supports_aggregates_without_unsettled_column(bronze, lake):
    add_batch(bronze, "b1", [10.0 + n % 3 for n in range(120)] + [50.0])
    inputs = update_lake(bronze, lake).inputs
    lake.state.publish(
        export_pieces.SUMS, lake.state.read(export_pieces.SUMS).drop("unsettled")
    )
    lake.publish(inputs)
    assert_same_rows(
        export_pieces.dollar_fact(lake),
        lake.gold.read("gold_export_fact").drop("fx_rate", "fob_brl"),
    )
    add_batch(bronze, "b2", [11.0])
    update_lake(bronze, lake)
    assert_exports_match_rebuild(bronze, lake)


@pytest.mark.parametrize("table", [export_pieces.SUMS, "gold_annual_totals"])
def test_interrupted_update_is_invisible_and_recovers_even_if_batch_is_withdrawn(
    bronze, lake, monkeypatch, table
):
    add_batch(bronze, "b1", [10.0 + n % 3 for n in range(120)])
    update_lake(bronze, lake)
    add_batch(bronze, "b2", [11.0, 500.0])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_before_commit(patch, table)
        update_lake(bronze, lake)
    lake.expire(keep_versions=1)
    for name in ("silver_exports", "gold_export_fact", "gold_destination_ranking"):
        assert collect_sorted_rows(
            CurrentTables(lake.gold, lake.silver).read(name).agg(F.sum("fob_usd"))
        ) == [(1320,)]
    bronze.withdraw("trade", ["b2"] if table == "gold_annual_totals" else [])
    assert update_lake(bronze, lake).version == update_lake(bronze, lake).version == 2
    assert_exports_match_rebuild(bronze, lake)


def test_new_bulletins_or_markets_rewrite_only_dependent_tables(bronze, lake):
    def update_and_get_changed_tables(*markets):
        before = lake.latest()
        update_lake(
            bronze, lake, make_df("target_markets", markets) if markets else None
        )
        return lake.changed_since(before)

    with pytest.raises(MissingDataError, match="trade"):
        update_lake(bronze, lake)
    add_batch(bronze, "b1", [10.0])
    update_lake(bronze, lake)
    assert update_and_get_changed_tables(("Alba", 1.0, 0.1, 0.2)) == {
        "latest_year_exports",
        "opportunity_radar",
    }
    bronze.append(
        "bulletins", make_df("bronze_bulletins", [make_bulletin_line("Slab")])
    )
    assert update_and_get_changed_tables() == {
        "silver_bulletins",
        *refresh.PRICE_TABLES,
    }
    assert update_and_get_changed_tables() == set()


def test_new_bulletins_are_appended_incrementally(bronze, lake):
    def update_and_list_files():
        update_lake(bronze, lake, keep_versions=1)
        bulletins_df = cleaning.normalize_bulletins(bronze.scan("bulletins"))
        assert_same_rows(lake.silver.read("silver_bulletins"), bulletins_df)
        assert_same_rows(
            lake.gold.read("gold_product_prices"), product_prices(bulletins_df)
        )
        return set(lake.silver.read("silver_bulletins").inputFiles())

    add_batch(bronze, "b1", [10.0])
    bronze.append(
        "bulletins", make_df("bronze_bulletins", [make_bulletin_line("Slab")])
    )
    initial_files = update_and_list_files()
    bronze.append(
        "bulletins",
        make_df(
            "bronze_bulletins",
            [{**make_bulletin_line("Slab", fob="7"), "batch_id": "b2"}],
        ),
    )
    assert initial_files < update_and_list_files()
    bronze.withdraw("bulletins", ["b1"])
    assert not initial_files & update_and_list_files()


def test_sql_and_dashboard_match_regardless_of_which_job_ran_last(
    spark, bronze, lake, tmp_path
):
    def assert_total(expected):
        layers = open_layers(spark, "unused", str(tmp_path))
        for dashboard_df, name, metric_expr in [
            (layers.ranking, "gold_destination_ranking", "fob_usd"),
            (layers.totals, "gold_annual_totals", "total_fob_brl / 5"),
            (layers.radar, "opportunity_radar", "exports_bn * 1e9"),
        ]:
            assert_same_rows(
                adhoc.query_gold(lake.gold, f"SELECT {metric_expr} FROM {name}"),
                [(expected,)],
            )
            assert_same_rows(dashboard_df.selectExpr(metric_expr), [(expected,)])

    add_batch(bronze, "b1", [10.0])
    refresh.rebuild(
        bronze.scan_sources(),
        make_df("target_markets", [("Alba", 1.0, 0.1, 0.2)]),
        lake.silver,
        lake.gold,
    )
    add_batch(bronze, "b2", [20.0])
    incremental.refresh_lake_fact(lake.gold, bronze)
    assert_total(30)
    add_batch(bronze, "b3", [40.0])
    update_lake(bronze, lake)
    assert_total(70)
    add_batch(bronze, "b4", [80.0])
    incremental.refresh_lake_fact(lake.gold, bronze)
    withdraw_batches(bronze, lake, {"trade": ["b4"]})
    assert_total(70)


def test_latest_batches_of_all_sources_are_applied_once_to_every_table(
    spark, untidy_dir, lake, tmp_path
):
    upkeep.update_published_lake(spark, untidy_dir, str(tmp_path))
    rerun_df = upkeep.update_published_lake(spark, untidy_dir, str(tmp_path))
    assert_matches_sql(rerun_df, untidy_dir, "update_published_lake")
    assert_all_tables_match(lake, untidy_dir)
    first_version_df = adhoc.query_gold(
        lake.gold, "SELECT * FROM gold_annual_totals", version=1
    )
    assert_matches_sql(first_version_df, untidy_dir, "gold_annual_totals__earlier")
    assert lake.versions() == [1, 2]


def test_withdrawn_batches_are_removed_downstream_but_retained_in_bronze(
    spark, untidy_dir, lake, tmp_path
):
    upkeep.withdraw_bronze_batches(spark, untidy_dir, str(tmp_path))
    rerun_df = upkeep.withdraw_bronze_batches(spark, untidy_dir, str(tmp_path))
    assert_matches_sql(rerun_df, untidy_dir, "withdraw_bronze_batches")
    assert_all_tables_match(lake, untidy_dir, "__remaining")
    bronze = BronzeStore(spark, f"{tmp_path}/bronze")
    assert (
        lake.versions() == [1, 2]
        and not bronze.read_batch("trade", bronze.withdrawn_ids("trade")[0]).isEmpty()
    )
    rebuilt_df = tables.refresh_all_tables(spark, untidy_dir, str(tmp_path))
    assert_matches_sql(rebuilt_df, untidy_dir, "refresh_all_tables__remaining")


def test_cli_withdraws_batch_from_one_source_leaving_it_empty_but_readable(
    bronze, lake, tmp_path
):
    path_args = [
        f"--{layer}={tmp_path}/{layer}" for layer in ("bronze", "silver", "gold")
    ]
    add_batch(bronze, "b1", [10.0])
    assert cli.main(["update", *path_args]) == 0
    assert (
        cli.main(["withdraw", *path_args, "fx=b1", "trade=b2", "--keep-versions=1"])
        == 0
    )
    assert collect_sorted_rows(
        lake.gold.read("gold_export_fact"), "fob_usd", "fob_brl"
    ) == [(10, None)] and lake.versions() == [2]
    add_batch(bronze, "b2", [20.0])
    assert (
        collect_sorted_rows(bronze.scan("trade").agg(F.sum("metric_fob"))) == [(30,)]
        and bronze.scan("fx").isEmpty()
    )
    for invalid_args in (
        ["withdraw", *path_args, "colour=b1"],
        ["expire", *path_args[1:], "--keep-versions=0"],
    ):
        with pytest.raises(SystemExit):
            cli.main(invalid_args)
