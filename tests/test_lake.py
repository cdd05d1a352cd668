"""Integration tests checking that data one job writes to the lake is visible to other jobs and the dashboard."""

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from stonetrade import cli
from stonetrade.errors import ChangedInputError
from stonetrade.jobs import adhoc, incremental
from stonetrade.plans import (
    analysis,
    dashboard,
    ingestion,
    quality,
    sql,
    streams,
    tables,
)
from stonetrade.sources import SOURCES
from stonetrade.sources.base import read_table, table_path
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.tables import TableStore
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.samples import (
    add_file,
    make_attempt,
    export,
    make_landed_row,
    make_df,
    make_fx_quote,
    make_trade_body,
    make_trade_record,
    write_tables,
)
from tests.stopping import fail_before_commit


def test_streamed_rows_are_published_after_failure_and_restart(
    spark, tmp_path, monkeypatch, batches_read
):
    data_dir = write_tables(
        tmp_path / "data",
        bronze_exports=[export(30.0)],
        bronze_fx=[make_fx_quote("2024-01-02", 5.0)],
    )
    lake_dir = str(tmp_path / "lake")
    add_file(
        data_dir,
        "trade_responses",
        [
            make_attempt(
                1, 2, make_trade_body(make_trade_record(countryName="Replaced"))
            )
        ],
    )
    assert streams.stream_lake_refresh(spark, data_dir, lake_dir).count() == 2
    batches_read.clear()

    add_file(
        data_dir,
        "trade_responses",
        [
            make_attempt(
                1,
                1,
                make_trade_body(make_trade_record(countryName="Bria", metricFOB=70)),
            )
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        fail_before_commit(patch, "gold_export_fact")
        streams.stream_lake_refresh(spark, data_dir, lake_dir)
    expected_ranking = [
        (2024, "Bria", None, 70, 70, 1),
        (2024, "Alba", "North", 30, 30, 2),
    ]
    assert_same_rows(
        streams.stream_lake_refresh(spark, data_dir, lake_dir),
        [(*row, 500, 0.464, "MEDIUM") for row in expected_ranking],
    )
    assert batches_read == {"table_version=2/delivery=1"}
    assert collect_sorted_rows(
        analysis.latest_year_exports(spark, data_dir, lake_dir)
    ) == [("Alba", 30), ("Bria", 70)]
    assert collect_sorted_rows(
        quality.unit_price_stats(spark, data_dir, lake_dir), "records", "mean_price"
    ) == [(2, 5)]
    with pytest.raises(ChangedInputError):
        incremental.refresh_lake_fact(
            TableStore(spark, f"{lake_dir}/gold"),
            BronzeStore(spark, f"{lake_dir}/bronze"),
        )


def test_incremental_refresh_rewrites_only_affected_months_and_updates_dashboard(
    spark, tmp_path
):
    bronze_store = BronzeStore(spark, f"{tmp_path}/bronze")
    gold_store = TableStore(spark, f"{tmp_path}/gold")
    bronze_store.append(
        "trade",
        make_df("bronze_exports", [export(10.0, month=month) for month in (1, 2, 3)]),
    )
    bronze_store.append("fx", make_df("bronze_fx", [make_fx_quote("2024-01-02", 5.0)]))
    incremental.refresh_lake_fact(gold_store, bronze_store)
    initial_partitions = gold_store.commit(incremental.FACT_TABLE).folders
    bronze_store.append(
        "trade", make_df("bronze_exports", [export(7.0, month=3, batch_id="b2")])
    )
    bronze_store.append(
        "fx", make_df("bronze_fx", [make_fx_quote("2024-01-03", 7.0, batch_id="b2")])
    )
    incremental.refresh_lake_fact(gold_store, bronze_store)
    assert set(initial_partitions) & set(
        gold_store.commit(incremental.FACT_TABLE).folders
    ) == set(initial_partitions[:2])
    assert collect_sorted_rows(
        dashboard.top_destination_shares(spark, "unused", str(tmp_path)), "fob_usd"
    ) == [(37,)]
    assert collect_sorted_rows(
        adhoc.query_gold(
            gold_store, f"SELECT sum(fob_brl) FROM {incremental.FACT_TABLE}"
        )
    ) == [(222,)]


def test_adhoc_query_cannot_access_tables_from_another_lake(spark, store, tmp_path):
    store.publish("elsewhere", make_df("name string", [("Alba",)]))
    with pytest.raises(AnalysisException, match="elsewhere"):
        adhoc.query_gold(
            TableStore(spark, str(tmp_path / "empty")), "SELECT * FROM elsewhere"
        )


def test_batch_without_commit_marker_is_ignored_and_reloaded(spark, tmp_path):
    bronze_store = BronzeStore(spark, str(tmp_path))
    # Simulate the partial output left on an object store by a failure while moving batch b1 into place.
    make_df("bronze_exports", [export(1.0)]).write.partitionBy("batch_id").parquet(
        str(tmp_path / "trade")
    )
    bronze_store.append(
        "trade", make_df("bronze_exports", [export(4.0, batch_id="b2")])
    )
    assert collect_sorted_rows(bronze_store.scan("trade"), "metric_fob") == [(4,)]
    bronze_store.append("trade", make_df("bronze_exports", [export(1.0), export(2.0)]))
    assert collect_sorted_rows(bronze_store.scan("trade"), "metric_fob") == [
        (1,),
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "trade")), "metric_fob"
    ) == [(1,), (2,), (4,)]


def test_batch_reload_preserves_files_from_previous_attempt(spark, tmp_path):
    def read_parquet_bytes():
        return {file.name: file.read_bytes() for file in tmp_path.rglob("*.parquet")}

    make_df("bronze_exports", [export(1.0)]).write.partitionBy("batch_id").parquet(
        str(tmp_path / "trade")
    )
    previous_files = read_parquet_bytes()
    BronzeStore(spark, str(tmp_path)).append(
        "trade", make_df("bronze_exports", [export(2.0)])
    )
    assert previous_files and previous_files.items() < read_parquet_bytes().items()


def test_backfill_adds_only_missing_records_from_extended_period(
    spark, sample_dir, tmp_path
):
    expected = []
    for name in ("trade", "fx"):
        landed_df = read_table(spark, sample_dir, SOURCES[name].landed_table)
        key_columns = SOURCES[name].input_id, "record_no"
        default_keys = set(
            collect_sorted_rows(SOURCES[name].decode(landed_df), *key_columns)
        )
        extended_keys = collect_sorted_rows(
            ingestion.WIDER_PERIOD.sources()[name].decode(landed_df), *key_columns
        )
        expected += [(name, *key, key not in default_keys) for key in extended_keys]
    result_df = ingestion.backfill_ingest_period(spark, sample_dir, str(tmp_path))
    assert_same_rows(
        result_df.select("source", "input_id", "record_no", "backfilled"), expected
    )
    assert any(backfilled for *_, backfilled in expected)
    rerun_df = ingestion.backfill_ingest_period(
        spark, sample_dir, str(tmp_path), "another"
    )
    assert_same_rows(
        rerun_df.select("source", "input_id", "record_no", "backfilled"), expected
    )


def test_cli_accepts_period_options_and_fails_when_nothing_is_loaded(spark, tmp_path):
    landing_dir = write_tables(
        tmp_path / "landed",
        trade_responses=[
            make_attempt(
                1,
                1,
                make_trade_body(
                    make_trade_record(year=2016), make_trade_record(year=2026)
                ),
            )
        ],
        fx_responses=[
            make_landed_row(response_id=1, body='[{"day": "01/06/2016", "rate": 3}]')
        ],
    )
    path_args = [f"--landed={landing_dir}", f"--bronze={tmp_path}/bronze"]
    assert cli.main(["ingest", *path_args, "--batch-id=a"]) == 1
    assert cli.main(["ingest", *path_args, "--batch-id=b", "--last-year=2026"]) == 0
    assert (
        cli.main(
            [
                "backfill",
                *path_args,
                "--batch-id=c",
                "--first-year=2016",
                "--first-day=2016-01-01",
            ]
        )
        == 0
    )
    bronze_store = BronzeStore(spark, f"{tmp_path}/bronze")
    assert collect_sorted_rows(bronze_store.scan("trade"), "batch_id", "year") == [
        ("b", 2026),
        ("c", 2016),
    ]
    assert bronze_store.batch_ids("fx") == ["c"]


def test_replayed_history_matches_full_rebuild_at_every_cutoff(spark, untidy_dir):
    history_df = analysis.replay_indicator_history(spark, untidy_dir)
    connection = connect_duckdb(untidy_dir)
    expected = []
    totals_sql = sql.statement("gold_annual_totals")
    index_sql = sql.statement("vulnerability_index")
    for (cutoff,) in connection.sql(
        "SELECT DISTINCT batch_id FROM bronze_exports"
    ).fetchall():
        for table in ("bronze_exports", "bronze_fx"):
            connection.read_parquet(table_path(untidy_dir, table)).filter(
                f"batch_id <= '{cutoff}'"
            ).create_view(table)
        expected += connection.sql(f"""
            SELECT '{cutoff}', year, total_fob_usd, total_fob_brl, index_value, risk_level
            FROM ({totals_sql}) JOIN ({index_sql}) USING (year)
        """).fetchall()
    assert_same_rows(history_df, expected)
