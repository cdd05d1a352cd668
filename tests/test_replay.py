"""Compare span-based replay of past loads with reclassifying every record after each load. All data is synthetic."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stonetrade.distributed.spans import block_widths, partial_sums_per_step
from stonetrade.operators.history import restatement_bridge
from stonetrade.operators.replay import replay_loads
from stonetrade.plans import analysis, sql
from stonetrade.sources.base import table_path
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.samples import export, make_df, make_fx_quote, write_tables

NUM_LOADS = 70


def generate_drifting_records():
    """Generate records with changing price variance so outlier flags flip both ways. Weight serves as a unique key."""
    rng, records = random.Random(11), []
    for step in range(NUM_LOADS):
        for code in ["often"] * 6 + ["seldom"] * (4 if step % 9 == 2 else 0) + ["flat"]:
            stddev = 12.0 if step % 25 == 1 else 1.0
            price = 64.0 if code == "flat" else 64.0 + stddev * rng.gauss(0, 1)
            kg = len(records) + 1.0
            dimensions = {
                "year": rng.choice([2023, 2024, 2024, None]),
                "month": rng.choice([1, 2, None]),
            }
            dimensions |= {
                "country_name": rng.choice(["Alba", "Brill", None]),
                "ncm_code": code,
                "ncm_desc": code,
            }
            records.append(export(price * kg, kg, batch_id=f"b{step:03}", **dimensions))
    return records


@pytest.fixture(scope="module")
def drifting_dir(tmp_path_factory):
    rate_by_batch = {"b005": 5.0, "b020x": 6.0, "b999": 90.0}
    quotes = [
        make_fx_quote("2024-01-02", rate, batch_id=batch_id)
        for batch_id, rate in rate_by_batch.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("drifting"),
        bronze_exports=generate_drifting_records(),
        bronze_fx=quotes,
    )


def test_replayed_outlier_flags_match_recomputation_after_every_load(spark):
    records = generate_drifting_records()
    expected = []
    for step in range(NUM_LOADS):
        for code in {record["ncm_code"] for record in records}:
            loaded_records = [
                row
                for row in records
                if row["ncm_code"] == code and row["batch_id"] <= f"b{step:03}"
            ]
            prices = {
                row["metric_kg"]: row["metric_fob"] / row["metric_kg"]
                for row in loaded_records
            }
            threshold = 3 * statistics.stdev(prices.values()) if len(prices) > 1 else 0
            mean = statistics.fmean(prices.values()) if prices else None
            expected += [
                (kg, step, 0 < threshold < abs(price - mean))
                for kg, price in prices.items()
            ]

    outlier_flags_df = replay_loads(make_df("bronze_exports", records)).verdicts
    spans = collect_sorted_rows(
        outlier_flags_df, "weight_kg", "first_step", "last_step", "is_outlier"
    )
    actual = [
        (kg, step, is_outlier)
        for kg, first, last, is_outlier in spans
        for step in range(first, last + 1)
    ]
    assert sorted(actual) == sorted(expected)
    assert 1 < max(Counter(span[0] for span in spans).values()) < NUM_LOADS / 2


def test_replayed_history_matches_full_rebuilds_across_many_loads(spark, drifting_dir):
    connection = connect_duckdb(drifting_dir)
    expected = []
    totals_sql = sql.statement("gold_annual_totals")
    index_sql = sql.statement("vulnerability_index")
    for cutoff in (f"b{step:03}" for step in range(NUM_LOADS)):
        for table in ("bronze_exports", "bronze_fx"):
            snapshot = connection.read_parquet(table_path(drifting_dir, table)).filter(
                f"batch_id <= '{cutoff}'"
            )
            snapshot.create_view(table)
        expected += connection.sql(f"""
            SELECT '{cutoff}', year, total_fob_usd, total_fob_brl, index_value, risk_level
            FROM ({totals_sql}) JOIN ({index_sql}) USING (year)
        """).fetchall()
    assert_same_rows(analysis.replay_indicator_history(spark, drifting_dir), expected)


def test_restatement_bridge_matches_sql_with_auto_broadcast_disabled(
    spark, drifting_dir, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    bridge_df = analysis.restatement_bridge(spark, drifting_dir)
    assert_matches_sql(bridge_df, drifting_dir, "restatement_bridge")
    assert all(
        bridge_df.agg(F.sum("repaired_records"), F.sum("restored_records")).first()
    )


def test_year_without_new_rows_is_restated_by_later_prices(spark):
    def make_batch(batch_id, count, price, year=2024):
        return [export(price, 1.0, batch_id=batch_id, year=year)] * count

    later_records = (
        make_batch("b2", 19, 1.0)
        + make_batch("b3", 20, 1.0)
        + make_batch("b4", 40, 21.0)
        + make_batch("b5", 1, -1.0)
    )
    bridge_df = restatement_bridge(
        make_df("bronze_exports", make_batch("b1", 1, 21.0, year=2023) + later_records)
    )
    assert_same_rows(
        bridge_df.where("year = 2023").drop("year"),
        [
            ("b1", 0.0, 1, 21.0, 0, 0.0, 0, 0.0, 0.0, 21.0),
            ("b2", 21.0, 0, 0.0, 1, -19.0, 0, 0.0, 0.0, 2.0),
            ("b3", 2.0, 0, 0.0, 0, 0.0, 0, 0.0, -0.5, 1.5),
            ("b4", 1.5, 0, 0.0, 0, 0.0, 1, 19.5, 0.0, 21.0),
            ("b5", 21.0, 0, 0.0, 0, 0.0, 0, 0.0, 0.0, 21.0),
        ],
    )


def test_large_amount_causes_no_precision_loss_after_its_span_ends(spark):
    spans = [
        (None, 0, 3, 1.0),
        (None, 1, 1, 1e300),
        (None, 2, 3, 0.25),
        (None, 2, 3, 0.25),
        ("a", 1, 1, None),
    ]
    spans_df = make_df(
        "key string, first_step int, last_step int, amount double", spans
    )
    sums_df = (
        partial_sums_per_step(spans_df, ["key"], ["amount"])
        .groupBy("key", "step")
        .sum("amount")
    )
    assert set(collect_sorted_rows(sums_df)) == {
        (None, 0, 1.0),
        (None, 1, 1e300),
        (None, 2, 1.5),
        (None, 3, 1.5),
        ("a", 1, None),
    }


def test_number_of_block_widths_grows_logarithmically_with_step_count():
    assert [block_widths(num_steps) for num_steps in (0, 64, 65, 512, 513)] == [
        [8],
        [8],
        [64, 8],
        [64, 8],
        [512, 64, 8],
    ]
