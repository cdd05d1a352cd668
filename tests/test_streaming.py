"""Tests for streaming queries: out-of-order data, restarts, and micro-batch replay."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stonetrade.errors import ChangedInputError
from stonetrade.plans import sql, streams
from stonetrade.plans.catalog import named_queries
from stonetrade.schemas import TABLE_SCHEMAS
from stonetrade.sources.base import table_path
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.tables import TableStore
from stonetrade.streaming import exports, landed
from stonetrade.streaming.feeds import stream_table
from stonetrade.streaming.sinks import SMALL_STATE_PARTITIONS, StreamTarget
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.samples import (
    add_file,
    make_attempt,
    export,
    make_trade_body,
    make_trade_record,
    write_tables,
)
from tests.stopping import uncommit_last_micro_batch, fail_before_commit

STREAMS = {
    name: query
    for name, query in named_queries().items()
    if query.__module__ == streams.__name__
}


@pytest.mark.parametrize("name", sorted(STREAMS.keys() & sql.names()))
def test_stream_resumes_without_losing_or_duplicating_rows(
    spark, untidy_dir, tmp_path, name
):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    rng, remaining_rows = random.Random(name), {}
    for table in TABLE_SCHEMAS:
        rows = pq.read_table(table_path(untidy_dir, table)).to_pylist()
        rng.shuffle(rows)
        if (name, table) == ("stream_price_alerts", "bronze_exports"):
            # The historical baseline for alerts must be available in the first run.
            rows.sort(key=lambda row: row["ingested_at"] >= streams.ALERTS_SINCE)
        split_index = len(rows) if table == "bronze_fx" else len(rows) * 4 // 5
        add_file(input_dir, table, rows[:split_index])
        remaining_rows[table] = rows[split_index:]

    STREAMS[name](spark, input_dir, output_dir)
    uncommit_last_micro_batch(output_dir)
    for table, rows in remaining_rows.items():
        add_file(input_dir, table, rows)
    assert_matches_sql(STREAMS[name](spark, input_dir, output_dir), untidy_dir, name)


def test_single_file_is_split_into_micro_batches_and_processed_once(
    spark, untidy_dir, tmp_path
):
    for _ in range(2):
        result_df = streams.stream_late_arrivals(spark, untidy_dir, str(tmp_path))
        assert (
            TableStore(spark, f"{tmp_path}/live")
            .commit(exports.LATE_ARRIVALS_TABLE)
            .version
            == 3
        )
    assert_matches_sql(result_df, untidy_dir, "stream_late_arrivals")


def test_small_state_store_ignores_session_shuffle_partitions(
    spark, untidy_dir, tmp_path, set_conf, monkeypatch
):
    set_conf("spark.sql.shuffle.partitions", "500")
    with monkeypatch.context() as patch:
        patch.setattr(
            spark.conf,
            "set",
            lambda *_: pytest.fail("the caller's session was changed"),
        )
        streams.stream_late_arrivals(spark, untidy_dir, str(tmp_path))
    assert (
        len(list(tmp_path.glob("live/*/_checkpoint/state/0/[0-9]*")))
        == SMALL_STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_lower_numbered_attempt_replaces_loaded_attempt_even_if_out_of_scope(
    spark, tmp_path
):
    def ingest(*attempts):
        add_file(tmp_path / "inbox", "trade_responses", attempts)
        stored_df = streams.stream_trade_ingest(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )
        return collect_sorted_rows(stored_df, "request_id", "attempt", "record_no")

    one_record_body = make_trade_body(make_trade_record())
    two_record_body = make_trade_body(make_trade_record(), make_trade_record())
    large_id = 10**9
    assert ingest(
        make_attempt(1, 3, one_record_body), make_attempt(large_id, 3, two_record_body)
    ) == [(1, 3, 1), (large_id, 3, 1), (large_id, 3, 2)]
    assert ingest(
        make_attempt(1, 1, make_trade_body(make_trade_record(year=2017))),
        make_attempt(large_id, 2, one_record_body),
    ) == [(large_id, 2, 1)]
    # The last body is deliberately truncated.
    assert ingest(
        make_attempt(1, 2, one_record_body),
        make_attempt(large_id, 2, one_record_body),
        make_attempt(large_id, 1, two_record_body[:-5]),
    ) == [(large_id, 2, 1)]


def test_new_and_duplicate_requests_do_not_rewrite_trade_files(
    spark, tmp_path, monkeypatch
):
    def ingest(*request_ids):
        attempts = [
            make_attempt(request_id, 1, make_trade_body(make_trade_record()))
            for request_id in request_ids
        ]
        add_file(tmp_path / "inbox", "trade_responses", attempts)
        return streams.stream_trade_ingest(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )

    before_df = ingest(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        fail_before_commit(patch, landed.TRADE_TABLE)
        ingest(1, 2)
    after_df = ingest(2, 3)
    assert collect_sorted_rows(after_df, "request_id") == [(1,), (2,), (3,)]
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())


def test_old_micro_batches_are_compacted_and_their_requests_can_still_be_replaced(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landed, "DELIVERIES_PER_BLOCK", 2)
    stream_store = BronzeStore(spark, f"{tmp_path}/out/bronze").streamed

    def ingest(request_id, attempt_no):
        add_file(
            tmp_path / "inbox",
            "trade_responses",
            [
                make_attempt(
                    request_id, attempt_no, make_trade_body(make_trade_record())
                )
            ],
        )
        streams.stream_trade_ingest(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )
        return collect_sorted_rows(
            stream_store.read(landed.TRADE_TABLE), "request_id", "attempt", "delivery"
        )

    for request_id in range(4):
        ingest(request_id, 2)
    assert ingest(4, 2) == [(0, 2, 0), (1, 2, 0), (2, 2, 2), (3, 2, 3), (4, 2, 4)]
    assert len(stream_store.commit(landed.TRADE_TABLE).folders) == 4
    uncommit_last_micro_batch(tmp_path / "out")
    assert ingest(1, 1) == [(0, 2, 0), (1, 1, 5), (2, 2, 2), (3, 2, 3), (4, 2, 4)]


def test_upsert_does_not_overwrite_with_late_older_batch(spark, tmp_path):
    for batch_id, fob in (("002", 30.0), ("003", 70.0), ("001", 5.0)):
        add_file(tmp_path, "bronze_exports", [export(fob, batch_id=batch_id)])
        current_df = streams.stream_export_upsert(spark, str(tmp_path), str(tmp_path))
    assert collect_sorted_rows(current_df, "batch_id", "fob_usd") == [("003", 70.0)]


def test_running_stream_publishes_after_each_micro_batch(spark, store, tmp_path):
    add_file(tmp_path, "bronze_exports", [export(30.0)])
    source = stream_table(
        spark, str(tmp_path), "bronze_exports", str(tmp_path / "staged")
    )
    query = exports.track_destination_concentration(
        source, StreamTarget(store, interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(store.read(exports.CONCENTRATION_TABLE)) == [
            (2024, 30.0, 1, 1.0, "Alba", 1.0)
        ]
        add_file(tmp_path, "bronze_exports", [export(70.0, country_name=None)])
        query.processAllAvailable()
        assert collect_sorted_rows(store.read(exports.CONCENTRATION_TABLE)) == [
            (2024, 100.0, 2, 0.58, None, 0.7)
        ]
    finally:
        query.stop()


def test_modified_single_file_input_is_rejected(spark, tmp_path):
    streams.stream_late_arrivals(
        spark, write_tables(tmp_path, bronze_exports=[export()]), str(tmp_path)
    )
    with pytest.raises(ChangedInputError, match="bronze_exports"):
        streams.stream_late_arrivals(
            spark, write_tables(tmp_path, bronze_exports=[export()] * 9), str(tmp_path)
        )


@pytest.mark.parametrize(("delivery_bytes", "deliveries"), [(1, 4), (1 << 30, 1)])
def test_micro_batches_are_sized_by_byte_limit_not_backlog(
    spark, tmp_path, delivery_bytes, deliveries
):
    for _ in range(4):
        add_file(tmp_path, "bronze_exports", [export()])
    streams.stream_late_arrivals(
        spark, str(tmp_path), str(tmp_path), delivery_bytes=delivery_bytes
    )
    assert (
        TableStore(spark, f"{tmp_path}/live")
        .commit(exports.LATE_ARRIVALS_TABLE)
        .version
        == deliveries
    )


def test_late_record_rewrites_only_its_month_partition(spark, tmp_path):
    def ingest(*months):
        add_file(tmp_path, "bronze_exports", [export(month=month) for month in months])
        return set(
            streams.stream_export_upsert(
                spark, str(tmp_path), str(tmp_path)
            ).inputFiles()
        )

    files_before = ingest(1, 2, 3)
    files_after = ingest(2)
    assert len(files_before & files_after) == 2 and len(files_after) == 3
