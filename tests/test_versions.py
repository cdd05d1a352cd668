"""Tests for diffing lake versions, restoring a version, and verifying the latest version against a full rebuild."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stonetrade import cli
from stonetrade.errors import ExpiredVersionError, MissingDataError
from stonetrade.jobs import adhoc, incremental, refresh, versions
from stonetrade.jobs.update import update_lake
from stonetrade.operators.changes import count_changes, diff_by_key, diff_records
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.lake import Lake
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import export, make_df, make_bulletin_line, make_fx_quote
from tests.stopping import Stopped, fail_before_commit
from tests.test_updates import add_batch, assert_exports_match_rebuild


@pytest.fixture
def bronze(spark, tmp_path):
    return BronzeStore(spark, f"{tmp_path}/bronze")


@pytest.fixture
def lake(spark, bronze, tmp_path):
    """Build a lake: version 1 totals $1,320 FOB; version 2 adds two $11 exports (January, March) and a bulletin."""
    lake = Lake.under(spark, str(tmp_path))
    bronze.append("fx", make_df("bronze_fx", [make_fx_quote("2024-01-02", 5.0)]))
    add_batch(bronze, "b1", [10.0 + n % 3 for n in range(120)])
    update_lake(bronze, lake)
    add_batch(bronze, "b2", [11.0], export(11.0, 1.0, month=3))
    bronze.append(
        "bulletins", make_df("bronze_bulletins", [make_bulletin_line("Slab")])
    )
    update_lake(bronze, lake)
    return lake


def query_total_fob(lake):
    return adhoc.query_gold(
        lake.gold, "SELECT sum(fob_usd) FROM gold_destination_ranking"
    ).first()[0]


def test_diff_by_key_detects_changes_beyond_float_tolerance(spark):
    equal_pairs = [
        (0.1 + 0.2, 0.3),
        (1e12, 1e12 + 0.001),
        (1e-17, 0.0),
        (None, None),
        (math.nan,) * 2,
        (math.inf,) * 2,
    ]
    changed_pairs = [
        (1.0, 1.000001),
        (None, 0.0),
        (2.0, None),
        (math.nan, 1.0),
        (1.0, math.inf),
        (math.inf, -math.inf),
    ]
    old_rows, new_rows = (
        [(key, pair[side], "x") for key, pair in enumerate(equal_pairs + changed_pairs)]
        for side in (0, 1)
    )
    before_df = spark.createDataFrame(
        [*old_rows, (None, 1.0, "x"), (-1, None, None)],
        "key int, value double, label string",
    )
    after_df = spark.createDataFrame(
        [*new_rows, (None, 2.0, None), (-2, None, None)], before_df.schema
    )
    diff_df = diff_by_key(before_df, after_df, ["key"])
    updates = [
        (len(equal_pairs) + n, "UPDATED", "value") for n in range(len(changed_pairs))
    ]
    expected = [
        *updates,
        (None, "UPDATED", "value,label"),
        (-1, "DELETED", None),
        (-2, "INSERTED", None),
    ]
    assert_same_rows(diff_df.select("key", "change", "changed_columns"), expected)
    assert collect_sorted_rows(diff_df.where("key IS NULL")) == [
        (None, "UPDATED", "value,label", 1.0, 2.0, "x", None)
    ]
    assert collect_sorted_rows(count_changes(diff_df)) == [(1, 1, 7)]
    assert diff_by_key(before_df.limit(0), after_df.limit(0), []).isEmpty()
    duplicate_key_df = before_df.union(before_df.where("key = 0"))
    assert collect_sorted_rows(
        diff_by_key(duplicate_key_df, before_df, ["key"]), "key", "change"
    ) == [(0, "DELETED")]


def test_diff_records_matches_multiset_difference(spark):
    choice = random.Random(7).choice
    values = [None, 0.0, 0.01, 1234567.89, 1234567.9, -3.5, 1e305, math.inf]
    old_rows, new_rows = (
        [(choice(["a", "b", None]), choice(values)) for _ in range(200)]
        for _ in range(2)
    )
    before_df = spark.createDataFrame(
        [*old_rows, ("noisy", 0.1 + 0.2)], "name string, value double"
    )
    after_df = spark.createDataFrame([*new_rows, ("noisy", 0.3)], before_df.schema)
    diffs = {
        "INSERTED": Counter(new_rows) - Counter(old_rows),
        "DELETED": Counter(old_rows) - Counter(new_rows),
    }
    expected = {
        (*record, change, copies)
        for change, counts in diffs.items()
        for record, copies in counts.items()
    }
    diff_df = diff_records(before_df, after_df)
    assert Counter(collect_sorted_rows(diff_df)) == Counter(expected)
    assert collect_sorted_rows(count_changes(diff_df)) == [
        (diffs["INSERTED"].total(), diffs["DELETED"].total(), 0)
    ]


def test_table_keys_cover_all_published_tables():
    assert set(versions.TABLE_KEYS) == {*refresh.SILVER_TABLES, *refresh.GOLD_TABLES}


def test_table_changes_skips_directories_shared_by_both_versions(lake):
    changes_df = versions.table_changes(lake, "silver_exports")
    assert collect_sorted_rows(changes_df, "month", "change", "copies") == [
        (1, "INSERTED", 1),
        (3, "INSERTED", 1),
    ]
    assert any(
        "batch-b1" in path for path in lake.silver.read("silver_exports").inputFiles()
    )
    assert not any("batch-b1" in path for path in changes_df.inputFiles())
    assert not versions.table_changes(lake, "silver_monthly_fx").inputFiles()
    reverse_changes_df = versions.table_changes(
        lake, "gold_export_fact", since=2, version=1
    )
    expected = [(3, "DELETED", None), (1, "UPDATED", "fob_usd,weight_kg,fob_brl")]
    assert_same_rows(
        reverse_changes_df.select("month", "change", "changed_columns"), expected
    )
    assert collect_sorted_rows(
        versions.table_changes(lake, "price_yoy"), "product", "change"
    ) == [("Slab", "INSERTED")]
    assert collect_sorted_rows(
        count_changes(versions.table_changes(lake, "silver_exports", version=1))
    ) == [(120, 0, 0)]
    with pytest.raises(MissingDataError, match="neither version"):
        versions.table_changes(lake, "silver_mineral_production")
    lake.expire(keep_versions=1)
    for operation in (versions.change_summary, versions.restore_version):
        with pytest.raises(ExpiredVersionError):
            operation(lake, 1)


def test_restore_is_zero_copy_survives_source_expiry_and_allows_updates(
    bronze, lake, tmp_path
):
    files_before = set(tmp_path.rglob("*.parquet"))
    assert (
        versions.restore_version(lake, 1).version
        == versions.restore_version(lake, 1).version
        == 3
    )
    assert set(tmp_path.rglob("*.parquet")) == files_before and not lake.gold.exists(
        "price_yoy"
    )
    assert lake.expire(keep_versions=1) == [] and query_total_fob(lake) == 1320
    assert collect_sorted_rows(lake.find("silver_exports", 3).agg(F.count("*"))) == [
        (120,)
    ]
    update_lake(bronze, lake, keep_versions=1)
    assert_exports_match_rebuild(bronze, lake)
    assert (
        lake.gold.exists("price_yoy")
        and len(list(tmp_path.glob("gold/gold_annual_totals/table_version=*"))) == 1
    )


def test_restore_is_atomic_after_incremental_fact_refresh(bronze, lake, monkeypatch):
    add_batch(bronze, "b3", [10.0])
    incremental.refresh_lake_fact(lake.gold, bronze)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_before_commit(patch, "vulnerability_index")
        versions.restore_version(lake, 1)
    assert query_total_fob(lake) == 1352
    versions.restore_version(lake, 1)
    assert query_total_fob(lake) == 1320
    versions.restore_version(lake, 2)
    assert query_total_fob(lake) == 1342 and lake.versions() == [1, 2, 3, 4]


def test_cli_verify_restore_and_changes_commands(spark, lake, tmp_path, capsys):
    bronze_arg, *lake_args = (
        f"--{layer}={tmp_path}/{layer}" for layer in ("bronze", "silver", "gold")
    )
    assert cli.main(["verify", bronze_arg, *lake_args]) == 0
    assert spark.table("gold_export_fact").count() == 3 and lake.versions() == [1, 2]
    assert cli.main(["restore", *lake_args, "9"]) == 1
    assert cli.main(["restore", *lake_args, "1"]) == 0
    assert (
        cli.main(["verify", bronze_arg, *lake_args, f"--save={tmp_path}/lacking"]) == 1
    )
    assert "differ from a rebuild" in capsys.readouterr().err
    assert (
        cli.main(["changes", *lake_args, "--version=2", f"--save={tmp_path}/undone"])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/lacking"),
        spark.read.parquet(f"{tmp_path}/undone"),
    )
