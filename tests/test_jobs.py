"""Tests for batch jobs: retries, recovery from partial failures, and missing inputs."""

import logging

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from stonetrade.errors import MissingDataError, NonReadOnlyStatementError
from stonetrade.jobs import adhoc, incremental, refresh
from stonetrade.jobs.revisions import merge_export_batches
from stonetrade.operators import cleaning, currency, facts
from stonetrade.plans import ingestion, sql, tables
from stonetrade.plans.layers import Layers
from stonetrade.schemas import BRONZE_TABLES
from stonetrade.sources import SOURCES
from stonetrade.sources.base import read_table, table_path
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.tables import TableStore
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.samples import (
    make_attempt,
    export,
    make_landed_row,
    make_df,
    make_bulletin_line,
    make_fx_quote,
    make_trade_body,
    make_trade_record,
    write_tables,
)
from tests.stopping import Stopped, fail_before_commit


def test_inputs_without_usable_payload_are_rejected(spark, tmp_path):
    landing_dir = write_tables(
        tmp_path,
        trade_responses=[
            make_attempt(1, 1, None, 500),
            make_attempt(1, 2, make_trade_body(make_trade_record())),
            make_attempt(2, 1, make_trade_body()),
        ],
        fx_responses=[make_landed_row(response_id=3, body="{}")],
        industry_responses=[make_landed_row(None, response_id=4)],
        production_pages=[make_landed_row(page_id=5, html="<p>")],
        bulletin_pages=[
            make_landed_row(bulletin_id=6, page=page, mes="2024-01") for page in (1, 2)
        ],
    )
    assert collect_sorted_rows(ingestion.rejected_inputs(spark, landing_dir)) == [
        ("bulletins", 6, "UNREADABLE"),
        ("fx", 3, "BAD_JSON"),
        ("industry", 4, "NO_RESPONSE"),
        ("production", 5, "NO_TABLE"),
        ("trade", 2, "NO_RECORDS"),
    ]


def test_rebuild_after_failure_publishes_all_tables_in_full(
    spark, untidy_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_before_commit(patch, "gold_export_fact")
        tables.refresh_all_tables(spark, untidy_dir, str(tmp_path))
    assert_matches_sql(
        tables.refresh_all_tables(spark, untidy_dir, str(tmp_path)),
        untidy_dir,
        "refresh_all_tables",
    )
    for name in {*refresh.SILVER_TABLES, *refresh.GOLD_TABLES} & set(sql.names()):
        assert_matches_sql(spark.table(name), untidy_dir, name)


def test_rebuild_unpublishes_tables_of_missing_source(spark, tmp_path, caplog):
    silver_store = TableStore(spark, str(tmp_path / "silver"))
    gold_store = TableStore(spark, str(tmp_path / "gold"))
    gold_store.publish(
        "price_yoy", make_df("bronze_bulletins", [make_bulletin_line("Stale")])
    )
    bronze_dfs = {
        "trade": make_df("bronze_exports", [export(), export(kg=0.0)]),
        "fx": make_df("bronze_fx", []),
    }
    with caplog.at_level(logging.INFO, "stonetrade"):
        refresh.rebuild(
            bronze_dfs, make_df("target_markets", []), silver_store, gold_store
        )
    assert set(gold_store.names()) == set(refresh.GOLD_TABLES) - set(
        refresh.PRICE_TABLES
    )
    assert silver_store.names() == ["silver_exports", "silver_monthly_fx"]
    assert (
        "reconciliation WARN" in caplog.text
        and "silver_exports holds 1 rows" in caplog.text
    )


def test_missing_rates_fail_before_anything_is_written(spark, tmp_path, store):
    BronzeStore(spark, f"{tmp_path}/bronze").append(
        "trade", make_df("bronze_exports", [export()])
    )
    with pytest.raises(MissingDataError, match="fx"):
        refresh.refresh_tables(
            spark,
            f"{tmp_path}/bronze",
            f"{tmp_path}/silver",
            f"{tmp_path}/gold",
            make_df("target_markets", []),
        )
    assert [directory.name for directory in tmp_path.iterdir()] == ["bronze"]
    with pytest.raises(MissingDataError, match="silver_exports"):
        refresh.publish_export_fact(store, store)


def test_pipeline_retry_processes_existing_and_new_batches_exactly_once(
    spark, data_dir, tmp_path, monkeypatch
):
    combined_dir = str(tmp_path / "together")
    for name, table in BRONZE_TABLES.items():
        new_df = SOURCES[name].decode(
            read_table(spark, data_dir, SOURCES[name].landed_table)
        )
        read_table(spark, data_dir, table).unionByName(new_df, True).write.parquet(
            table_path(combined_dir, table)
        )
    totals_sql, index_sql, production_sql, prices_sql = map(
        sql.statement,
        (
            "gold_annual_totals",
            "vulnerability_index",
            "silver_mineral_production",
            "gold_product_prices",
        ),
    )
    expected = connect_duckdb(combined_dir).sql(f"""
        SELECT
            year, total_fob_usd, total_fob_brl, index_value, risk_level,
            (SELECT sum(production_tonnes) FROM ({production_sql}) m WHERE m.year = t.year),
            (SELECT sum(fob_usd) FROM ({prices_sql}) WHERE starts_with(year_month, t.year::VARCHAR))
        FROM ({totals_sql}) t JOIN ({index_sql}) USING (year)
    """)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_before_commit(patch, "silver_exports")
        tables.ingest_and_refresh(spark, data_dir, str(tmp_path / "lake"), "new")
    assert_same_rows(
        tables.ingest_and_refresh(spark, data_dir, str(tmp_path / "lake"), "new"),
        expected.fetchall(),
    )


def test_batch_merge_is_order_independent_and_idempotent(spark, untidy_dir, store):
    bronze_df = read_table(spark, untidy_dir, "bronze_exports")
    for day_pattern in ("[26]", "[017]", "[26]", "[345]", "0"):
        merged_df = merge_export_batches(
            store, bronze_df.where(F.col("batch_id").rlike(f"^2024070{day_pattern}"))
        )
    assert_matches_sql(merged_df, untidy_dir, "upsert_export_revisions")


def test_each_incremental_refresh_matches_full_rebuild(store):
    typical_records = [export(10.0 + n % 3, 1.0, month=n % 2 + 1) for n in range(30)]
    batches = {
        "b1": [*typical_records, export(100.0, 1.0, state="Outlier at first")],
        "b2": [export(5000.0, 1.0, state="Hides the first")],
        "b0": typical_records * 1000,
    }
    records, quotes = [], []
    for batch_number, (batch_id, rows) in enumerate(batches.items(), 1):
        records += [{**row, "batch_id": batch_id} for row in rows]
        quotes.append(
            make_fx_quote(
                f"2024-0{batch_number + 1}-01", float(batch_number), batch_id=batch_id
            )
        )
        bronze_df = make_df("bronze_exports", records)
        quotes_df = make_df("bronze_fx", quotes)
        fact_df = incremental.refresh_fact(store, bronze_df, quotes_df)
        assert_same_rows(
            fact_df.drop("is_new"),
            facts.build_export_fact(
                cleaning.clean_exports(bronze_df), currency.monthly_fx(quotes_df)
            ),
        )
        assert fact_df.where("is_new").count() == {"b1": 3, "b2": 1, "b0": 0}[batch_id]
        assert (
            fact_df.where("state = 'Outlier at first'").first()["fob_usd"] == 100
        ) == (batch_id == "b2")


def test_incremental_refresh_rereads_old_records_only_when_outlier_bounds_affect_them(
    store,
):
    def make_batch(batch_id, prices, **overrides):
        return [export(price, 1.0, batch_id=batch_id, **overrides) for price in prices]

    initial_batch = make_batch(
        "b1", [1.0 + n % 19 for n in range(190)] + [900.0], year=2020
    ) + make_batch("b1", [4.0] * 150, ncm_code="1")
    initial_batch += make_batch("b1", [120.0], year=2021)
    similar_batch = make_batch("b2", [5.0, 15.0, 2000.0]) + make_batch(
        "b2", [4.5], ncm_code="1", month=None
    )
    low_variance_batch = make_batch("b3", [10.0, 10.5] * 5000)
    quotes_df = make_df("bronze_fx", [make_fx_quote("2024-01-02", 5.0)])

    def refresh_and_verify(input_records, reference_records):
        fact_df = incremental.refresh_fact(
            store, make_df("bronze_exports", input_records), quotes_df
        )
        exports_df = cleaning.clean_exports(
            make_df("bronze_exports", reference_records)
        )
        assert_same_rows(
            fact_df.drop("is_new"),
            facts.build_export_fact(exports_df, currency.monthly_fx(quotes_df)),
        )
        return fact_df.where("year = 2021").first()["fob_usd"]

    refresh_and_verify(initial_batch, initial_batch)
    null_fob_batch = [{**record, "metric_fob": None} for record in initial_batch]
    assert (
        refresh_and_verify(
            null_fob_batch + similar_batch, initial_batch + similar_batch
        )
        == 120
    )
    assert (
        refresh_and_verify(
            initial_batch + similar_batch + low_variance_batch,
            initial_batch + similar_batch + low_variance_batch,
        )
        < 11
    )


def test_incremental_refresh_applies_each_batch_exactly_once(
    spark, untidy_dir, store, monkeypatch
):
    layers = Layers(spark, untidy_dir)
    bronze_df = layers.bronze_exports
    quotes_df = layers.table("bronze_fx")
    earlier_batches_df = bronze_df.where("batch_id < '20240707'")
    incremental.refresh_fact(store, earlier_batches_df, quotes_df)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_before_commit(patch, incremental.FACT_TABLE)
        incremental.refresh_fact(store, bronze_df, quotes_df)

    incremental.refresh_fact(store, bronze_df, quotes_df)
    commit = store.commit(incremental.FACT_TABLE)
    assert_matches_sql(
        incremental.refresh_fact(store, bronze_df, quotes_df),
        untidy_dir,
        "incremental_fact_refresh",
    )
    assert (
        store.commit(incremental.FACT_TABLE) == commit
        and commit.notes["export_batches"][-1] == "20240707_000000"
    )
    with pytest.raises(MissingDataError, match="20240707_000000"):
        incremental.refresh_fact(store, earlier_batches_df, quotes_df)


@pytest.fixture
def gold(store):
    store.publish("buyers", make_df("name string", [("Côte d'Or",), ("Alba",)]))
    return store


def test_bound_parameters_are_not_parsed_as_sql(gold):
    statement = "WITH named AS (SELECT * FROM buyers WHERE name = :name) SELECT name FROM named; "
    assert collect_sorted_rows(
        adhoc.query_gold(gold, statement, {"name": "Côte d'Or"})
    ) == [("Côte d'Or",)]
    # Simulate a SQL injection attempt.
    assert adhoc.query_gold(gold, statement, {"name": "x' OR '1' = '1"}).isEmpty()
    assert collect_sorted_rows(
        adhoc.query_gold(gold, "SELECT ?, 'DROP TABLE buyers' -- INSERT", [7])
    ) == [(7, "DROP TABLE buyers")]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW buyers",
        "/* SELECT */ INSERT INTO buyers VALUES ('x')",
        "WITH t AS (SELECT 'x') INSERT OVERWRITE buyers SELECT * FROM t",
        "FROM buyers INSERT INTO buyers SELECT name",
        "CREATE TABLE copied AS SELECT * FROM buyers",
        "SET spark.sql.ansi.enabled = false",
        "EXECUTE IMMEDIATE 'DROP VIEW buyers'",
        "BEGIN DROP VIEW buyers; END",
        "SELECT TRANSFORM(name) USING 'cat' FROM buyers",
        "SELECT (SELECT reflect('java.lang.Math', 'abs', -1))",
    ],
)
def test_non_read_only_statements_are_rejected(spark, gold, statement):
    with pytest.raises(NonReadOnlyStatementError):
        adhoc.query_gold(gold, statement)
    assert spark.table("buyers").count() == 2


@pytest.mark.parametrize(
    ("statement", "error"),
    [
        ("SELEC 1", ParseException),
        ("SELECT 1; DROP VIEW buyers", ParseException),
        ("SELECT x FROM buyers", AnalysisException),
    ],
)
def test_invalid_statement_raises(gold, statement, error):
    with pytest.raises(error):
        adhoc.query_gold(gold, statement)
