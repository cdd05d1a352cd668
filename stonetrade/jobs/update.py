"""Incrementally sync a published lake with bronze.

Each release records the bronze pieces it was built from. An update diffs those against the current
pieces and writes only the affected tables. This covers new batches, streamed deliveries, replaced
attempts and withdrawn batches. Changes take effect only when the next release is committed, so
retrying an interrupted run starts from the same release and is idempotent.
"""

import logging
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonetrade.distributed.concurrency import run_concurrently
from stonetrade.jobs import export_pieces, incremental, refresh
from stonetrade.operators import cleaning, currency, opportunities
from stonetrade.schemas import BRONZE_TABLES
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.lake import Lake
from stonetrade.storage.releases import Release
from stonetrade.storage.tables import validate_retention

log = logging.getLogger(__name__)

# Maps each source to the tables derived only from it.
_TABLES_BY_SOURCE = {
    "trade": export_pieces.TABLES,
    "fx": ("silver_monthly_fx",),
    "production": ("silver_mineral_production",),
    "bulletins": ("silver_bulletins", *refresh.PRICE_TABLES),
    "markets": ("opportunity_radar",),
}


def update_lake(
    bronze: BronzeStore,
    lake: Lake,
    markets: DataFrame | None = None,
    keep_versions: int | None = None,
) -> Release:
    """Update all published tables to match a full rebuild from `bronze`, and return the resulting release.

    For exports, only new pieces and records whose price needs re-evaluation are read; the fact table and
    its summaries are then rewritten from stored aggregates. The first update of a lake, and the first
    after a full rebuild, scans all of bronze. If nothing has changed, nothing is written.

    If `markets` is None, the opportunity radar reuses its existing markets. Tables whose source was
    never ingested are left unchanged. If `keep_versions` is set, older versions are expired afterwards.
    """
    validate_retention(keep_versions)
    pieces = {
        source: source_pieces
        for source in BRONZE_TABLES
        if (source_pieces := bronze.pieces(source)) is not None
    }
    refresh.require_sources(pieces)
    incremental.drop_fact_if_withdrawn(lake.gold, bronze)
    if markets is None and lake.gold.exists("opportunity_radar"):
        markets = opportunities.markets_from_radar(lake.gold.read("opportunity_radar"))
    inputs = {source: sorted(source_pieces) for source, source_pieces in pieces.items()}
    if markets is not None:
        inputs["markets"] = list(
            markets.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
        )

    release = lake.latest()
    base = release if release and release.inputs else None
    unreleased_tables = (
        lake.changed_since(base) - {incremental.FACT_TABLE} if base else set()
    )
    applied = base.inputs if base else {}
    stale_sources = {
        name
        for name in inputs
        if inputs[name] != applied.get(name)
        or unreleased_tables & {*_TABLES_BY_SOURCE[name]}
    }
    if stale_sources or unreleased_tables:
        log.info("updating the tables of: %s", ", ".join(sorted(stale_sources)))
        _publish_tables(
            bronze,
            pieces,
            lake.next_version(),
            base,
            markets,
            stale_sources,
            bool(unreleased_tables),
        )
        release = lake.publish(inputs)
    lake.expire(keep_versions)
    return release


def withdraw_batches(
    bronze: BronzeStore,
    lake: Lake,
    batches: Mapping[str, Collection[str]],
    markets: DataFrame | None = None,
    keep_versions: int | None = None,
) -> Release:
    """Remove `batches` (ids keyed by source) from all published tables. Their bronze rows are retained for auditing.

    Later rebuilds and updates also exclude them. Withdrawing an unknown or already withdrawn batch is a no-op.
    """
    validate_retention(keep_versions)
    for source, batch_ids in batches.items():
        bronze.withdraw(source, batch_ids)
    return update_lake(bronze, lake, markets, keep_versions)


def _publish_tables(
    bronze: BronzeStore,
    pieces: Mapping[str, Mapping[str, str]],
    lake: Lake,
    base: Release | None,
    markets: DataFrame | None,
    stale_sources: set[str],
    has_unreleased_tables: bool,
) -> None:
    silver, gold = lake.silver, lake.gold

    def read_source(source: str) -> DataFrame:
        return bronze.read_pieces(source, pieces[source].values())

    def update_exports() -> None:
        if "fx" in stale_sources:
            refresh.publish_monthly_fx(read_source("fx"), silver)
        if "trade" in stale_sources:
            export_pieces.apply_pieces(bronze, pieces["trade"], lake, base)
        if stale_sources & {"trade", "fx"} or has_unreleased_tables:
            converted_fact = currency.with_local_currency_value(
                export_pieces.dollar_fact(lake), silver.read("silver_monthly_fx")
            )
            gold.publish("gold_export_fact", converted_fact, partition_by="year")
            fact = gold.in_small_splits().read("gold_export_fact")
            refresh.publish_summaries(
                fact, export_pieces.reported_values(lake), markets, gold
            )
        elif "markets" in stale_sources:
            refresh.publish_opportunities(gold.read("gold_export_fact"), markets, gold)

    def update_bulletins() -> None:
        bulletin_pieces = pieces["bulletins"]
        applied = set(base.inputs.get("bulletins", ())) if base else set()
        if applied and applied < bulletin_pieces.keys():
            new_bulletins = bronze.read_pieces(
                "bulletins",
                [bulletin_pieces[name] for name in bulletin_pieces.keys() - applied],
            )
            version = base.commits["silver"]["silver_bulletins"]
            silver.splice(
                "silver_bulletins",
                cleaning.normalize_bulletins(new_bulletins),
                None,
                version,
                dropping=(),
            )
            refresh.publish_prices(silver.read("silver_bulletins"), gold)
        else:
            refresh.rebuild_prices(read_source("bulletins"), silver, gold)

    tasks = [update_exports]
    if "production" in stale_sources:
        tasks.append(
            partial(refresh.rebuild_production, read_source("production"), silver)
        )
    if "bulletins" in stale_sources:
        tasks.append(update_bulletins)
    run_concurrently(lake.spark, tasks)
