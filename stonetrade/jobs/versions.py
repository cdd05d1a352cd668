"""Lake version management: diff two versions, restore an earlier version, and verify the latest one."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonetrade.errors import MissingDataError
from stonetrade.functions.shaping import union_all
from stonetrade.jobs import incremental, refresh
from stonetrade.operators import changes, facts, opportunities
from stonetrade.session import bind_to_session, create_isolated_session
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.files import TemporaryFolder
from stonetrade.storage.lake import Lake
from stonetrade.storage.releases import Release
from stonetrade.storage.scratch import materialize, scratch_root
from stonetrade.storage.tables import TableStore, validate_retention

# Primary key columns of each published table. None marks a keyless table, which may contain duplicate rows.
TABLE_KEYS = {
    "silver_exports": None,
    "silver_monthly_fx": ("year_month",),
    "silver_mineral_production": ("year", "substance"),
    "silver_bulletins": None,
    "gold_export_fact": facts.FACT_KEYS,
    "gold_annual_totals": ("year",),
    "gold_destination_ranking": ("year", "country_name", "continent"),
    "hhi_destination": ("year",),
    "hhi_product": ("year",),
    "seasonality": ("year",),
    "vulnerability_index": ("year",),
    "latest_year_exports": ("country_name",),
    "opportunity_radar": ("market", "country_name"),
    "reconcile_fob": (),
    "gold_product_prices": ("year_month", "product"),
    "price_yoy": ("year_month", "product"),
    "upgrading_ratio": ("year_month",),
}


def table_changes(
    lake: Lake, table_name: str, since: int | None = None, version: int | None = None
) -> DataFrame:
    """Return the rows of a table that changed between two versions, using `diff_by_key` or `diff_records`.

    Defaults to comparing the latest version with the previous one. Version 0 is the empty lake, and a
    table missing from one version is treated as empty there. Directories shared by both versions are skipped,
    so after an update, diffing the export records reads only the new data and the parts with suspect prices.
    """
    since, version = _resolve_version_range(lake, since, version)
    snapshots = lake.unshared_rows(table_name, since, version)
    if snapshots is None:
        raise MissingDataError(
            f"neither version {since} nor version {version} has a table {table_name}"
        )
    return _diff_table(table_name, *snapshots)


def change_summary(
    lake: Lake, since: int | None = None, version: int | None = None
) -> DataFrame:
    """Count the `inserted`, `deleted` and `updated` rows per `table_name`, as reported by `table_changes`."""
    version_range = _resolve_version_range(lake, since, version)
    return _summarize_changes(
        {name: lake.unshared_rows(name, *version_range) for name in TABLE_KEYS}
    )


def restore_version(
    lake: Lake, version: int, keep_versions: int | None = None
) -> Release:
    """Republish a retained version as a new version for all readers. Idempotent; no rows are read or copied.

    Bronze is not modified, so also withdraw any bad batch, or the next update will reapply it.
    The incremental fact table would shadow the restored tables, so it is retired and rebuilt on its next refresh.
    """
    validate_retention(keep_versions)
    release = lake.restore(version, retiring=[incremental.FACT_TABLE])
    lake.expire(keep_versions)
    return release


def verify_lake(bronze: BronzeStore, lake: Lake) -> DataFrame:
    """Return the `change_summary` from the latest version to a full rebuild from `bronze`.

    All counts are zero for a consistent lake. Nonzero counts indicate unapplied batches, or lost or altered rows.
    The rebuild runs in scratch space using the markets of the stored radar, and does not write to the lake.
    """
    # Publishing registers views, so use an isolated session to avoid replacing the caller's.
    spark = create_isolated_session(lake.spark)
    stored_lake = Lake(
        TableStore(spark, lake.silver.root.path), TableStore(spark, lake.gold.root.path)
    )
    version = _get_latest_version(stored_lake)
    radar = stored_lake.find("opportunity_radar", version)
    markets = None if radar is None else opportunities.markets_from_radar(radar)
    temp_dir = TemporaryFolder(spark, scratch_root(spark))
    try:
        rebuilt_lake = Lake.under(spark, temp_dir.path)
        refresh.rebuild(
            BronzeStore(spark, bronze.root.path).scan_sources(),
            markets,
            rebuilt_lake.silver,
            rebuilt_lake.gold,
        )
        snapshots = {
            name: _fill_missing_snapshot(
                stored_lake.find(name, version), rebuilt_lake.find(name, version=1)
            )
            for name in TABLE_KEYS
        }
        return bind_to_session(materialize(_summarize_changes(snapshots)), lake.spark)
    finally:
        temp_dir.remove()


def _get_latest_version(lake: Lake) -> int:
    if (release := lake.latest()) is None:
        raise MissingDataError(
            f"no version has been released under {lake.gold.root.path}"
        )
    return release.version


def _resolve_version_range(
    lake: Lake, since: int | None, version: int | None
) -> tuple[int, int]:
    version = _get_latest_version(lake) if version is None else version
    return version - 1 if since is None else since, version


def _fill_missing_snapshot(
    before: DataFrame | None, after: DataFrame | None
) -> tuple[DataFrame, DataFrame] | None:
    if before is None:
        return None if after is None else (after.limit(0), after)
    return before, before.limit(0) if after is None else after


def _diff_table(table_name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    keys = TABLE_KEYS[table_name]
    return (
        changes.diff_records(before, after)
        if keys is None
        else changes.diff_by_key(before, after, keys)
    )


def _summarize_changes(
    snapshots: Mapping[str, tuple[DataFrame, DataFrame] | None],
) -> DataFrame:
    counts = {
        name: changes.count_changes(_diff_table(name, *pair))
        for name, pair in snapshots.items()
        if pair
    }
    if not counts:
        raise MissingDataError("neither version has any table")
    return union_all(
        [df.select(F.lit(name).alias("table_name"), "*") for name, df in counts.items()]
    )
