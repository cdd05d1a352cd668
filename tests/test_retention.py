"""Version expiry deletes only the files that no retained version references."""

from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from stonetrade.errors import ExpiredVersionError, MissingDataError
from stonetrade.plans import streams, upkeep
from stonetrade.storage import ownership
from stonetrade.storage.files import Location
from stonetrade.storage.lake import Lake
from stonetrade.streaming import exports
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.samples import (
    add_file,
    make_attempt,
    export,
    make_df,
    make_fx_quote,
    make_trade_body,
    make_trade_record,
    write_tables,
)
from tests.stopping import Stopped, fail_before_commit


def make_year_df(*rows):
    return make_df("year int, label string", rows)


def list_data_files(*directories):
    return {
        file
        for directory in directories
        for file in Path(directory).rglob("part-*.parquet")
    }


def list_input_files(*dfs):
    return {
        Path(unquote(urlparse(file).path)) for df in dfs for file in df.inputFiles()
    }


def collect_lake_tables(lake):
    tables = {
        (version, name): lake.find(name, version)
        for version in lake.versions()
        for name in ("once", "merged")
    }
    return {key: collect_sorted_rows(df) for key, df in tables.items()}


@pytest.fixture
def lake(spark, tmp_path):
    """Build a lake with three versions: one table is written once, one is merged into, and one is retired."""
    lake = Lake.under(spark, str(tmp_path))
    lake.silver.publish("once", make_year_df((1, "a")))
    lake.gold.publish("retired", make_year_df((1, "a")))
    lake.gold.publish("merged", make_year_df((1, "a"), (2, "a")), partition_by="year")
    lake.publish()
    lake.gold.retire("retired")
    for label in "bc":
        lake.gold.merge(
            "merged", make_year_df((2, label)), lambda old, new: new, "year"
        )
        lake.publish()
    return lake


def test_expire_keeps_only_files_of_retained_versions(lake, tmp_path):
    before = collect_lake_tables(lake)
    for _ in range(2):
        assert lake.expire(keep_versions=2) == []
        assert collect_lake_tables(lake) == {
            key: rows for key, rows in before.items() if key[0] > 1
        }
        assert list_data_files(tmp_path) == list_input_files(
            *(lake.find(name, version) for version, name in collect_lake_tables(lake))
        )
    assert lake.expire(keep_versions=5) == [] and lake.versions() == [2, 3]
    with pytest.raises(ExpiredVersionError, match="oldest one kept is 2"):
        lake.find("once", 1)
    with pytest.raises(MissingDataError, match="expired"):
        lake.gold.read("merged", version=1)
    with pytest.raises(ValueError):
        lake.expire(keep_versions=0)


def test_expire_preserves_unmanaged_files_and_in_progress_writes(
    lake, tmp_path, monkeypatch
):
    unmanaged_files = [
        tmp_path / "gold/retired/table_version=1" / name
        for name in ("notes.txt", "part-mine.parquet")
    ]
    unmanaged_files += [
        tmp_path / "gold/merged/table_version=copy",
        tmp_path / "gold/readme.txt",
    ]
    for file in unmanaged_files:
        file.write_text("not the lake's")
    lake.silver.publish("once", make_year_df((1, "committed but not released")))
    files_before = list_data_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_before_commit(patch, "merged")
        lake.gold.publish("merged", make_year_df((1, "not committed")))
    uncommitted_files = list_data_files(tmp_path) - files_before
    assert lake.expire(keep_versions=1) == [str(unmanaged_files[0].parent)]
    assert uncommitted_files and all(
        file.exists() for file in [*unmanaged_files, *uncommitted_files]
    )
    assert collect_lake_tables(lake) == {
        (3, "once"): [(1, "a")],
        (3, "merged"): [(1, "a"), (2, "c")],
    }
    assert collect_sorted_rows(lake.silver.read("once")) == [
        (1, "committed but not released")
    ]


def test_expire_reports_files_from_previous_runs_without_deleting_them(
    lake, tmp_path, monkeypatch
):
    files = set(tmp_path.rglob("*"))
    monkeypatch.setattr(ownership, "_finished_at", {})
    skipped_dirs = lake.expire(keep_versions=1)
    assert files <= set(tmp_path.rglob("*")) and lake.versions() == [3]
    assert list_data_files(tmp_path) - list_data_files(
        *skipped_dirs
    ) == list_input_files(lake.find("once", 3), lake.find("merged", 3))


def test_interrupted_expire_preserves_data_and_can_be_resumed(
    lake, tmp_path, monkeypatch
):
    original_unlink = Location.unlink
    allowed_deletes = iter(range(3))

    def unlink_or_fail(location):
        if next(allowed_deletes, None) is None:
            raise Stopped
        original_unlink(location)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "unlink", unlink_or_fail)
        lake.expire(keep_versions=1)
    assert collect_lake_tables(lake) == {
        (3, "once"): [(1, "a")],
        (3, "merged"): [(1, "a"), (2, "c")],
    }
    assert lake.expire(keep_versions=1) == []
    assert list_data_files(tmp_path) == list_input_files(
        lake.find("once", 3), lake.find("merged", 3)
    )


def test_reader_finds_latest_version_after_intermediate_versions_expire(
    spark, lake, tmp_path
):
    reader = Lake.under(spark, str(tmp_path)).gold
    assert reader.commit("merged").version == 3
    for label in "de":
        lake.gold.merge(
            "merged", make_year_df((3, label)), lambda old, new: new, "year"
        )
    lake.gold.expire_before("merged", 5)
    assert collect_sorted_rows(reader.read("merged")) == [(1, "a"), (2, "c"), (3, "e")]


def test_retained_versions_match_rebuild_after_repeated_expiry(
    spark, untidy_dir, tmp_path
):
    upkeep.expire_table_versions(spark, untidy_dir, str(tmp_path))
    rerun_df = upkeep.expire_table_versions(spark, untidy_dir, str(tmp_path))
    assert_matches_sql(rerun_df, untidy_dir, "expire_table_versions")
    assert [
        directory.name
        for directory in tmp_path.glob("gold/gold_export_fact/table_version=*")
    ] == ["table_version=2"]


def test_storage_stays_bounded_over_twenty_micro_batches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        bronze_exports=[export(10.0 + n % 9) for n in range(120)],
        bronze_fx=[make_fx_quote("2024-01-02", 5.0)],
        target_markets=[("Bria", 1.0, 0.1, 0.2)],
    )
    for index in range(20):
        record = make_trade_record(
            countryName="Bria", ncmCode="68020000", metricFOB=14, metricKG=10
        )
        add_file(
            data_dir,
            "trade_responses",
            [make_attempt(index % 4, 5 - index // 4, make_trade_body(record))],
        )
    ranking_df = streams.stream_lake_refresh(
        spark, data_dir, str(tmp_path), delivery_bytes=1, keep_versions=2
    )
    lake = Lake.under(spark, str(tmp_path))
    assert collect_sorted_rows(
        ranking_df.where("country_name = 'Bria'"), "fob_usd"
    ) == [(56,)] and lake.versions() == [19, 20]
    assert_same_rows(
        lake.gold.read("opportunity_radar").selectExpr("exports_bn * 1e9"), [(56,)]
    )
    assert lake.find("silver_exports", 19).count() == 124
    dir_counts = Counter(
        directory.parent.name for directory in tmp_path.rglob("table_version=*")
    )
    # These two tables keep one directory per retained increment: five micro-batches, plus the initial batch in silver.
    assert (dir_counts.pop("silver_exports"), dir_counts.pop("live_bronze_trade")) == (
        6,
        5,
    ) and max(dir_counts.values()) == 2


def test_stream_expires_old_versions_of_its_table(spark, tmp_path):
    for _ in range(4):
        add_file(tmp_path, "bronze_exports", [export()])
    latest_df = streams.stream_late_arrivals(
        spark, str(tmp_path), str(tmp_path), delivery_bytes=1, keep_versions=1
    )
    assert list_data_files(
        tmp_path / "live" / exports.LATE_ARRIVALS_TABLE
    ) == list_input_files(latest_df)
