"""Full rebuild from bronze: silver snapshots, gold tables, metrics and a final reconciliation.

Every table is fully overwritten and the new versions become visible atomically, so an interrupted run
leaves the previous state intact and a retry gives the same result as a clean run.
"""

import logging
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonetrade.distributed.concurrency import run_concurrently
from stonetrade.errors import MissingDataError
from stonetrade.jobs.ingest import ingest_sources
from stonetrade.operators import (
    cleaning,
    currency,
    facts,
    opportunities,
    prices,
    quality,
    reports,
    vulnerability,
)
from stonetrade.sources import DEFAULT_PERIOD, LoadPeriod
from stonetrade.storage.bronze import BatchSelection, BronzeStore
from stonetrade.storage.lake import Lake
from stonetrade.storage.scratch import materialize
from stonetrade.storage.tables import TableStore, validate_retention

log = logging.getLogger(__name__)

REQUIRED_SOURCES = ("trade", "fx")

SILVER_TABLES = (
    "silver_exports",
    "silver_monthly_fx",
    "silver_mineral_production",
    "silver_bulletins",
)
PRICE_TABLES = ("gold_product_prices", "price_yoy", "upgrading_ratio")
GOLD_TABLES = (
    "gold_export_fact",
    "gold_annual_totals",
    "gold_destination_ranking",
    "hhi_destination",
    "hhi_product",
    "seasonality",
    "vulnerability_index",
    "latest_year_exports",
    "opportunity_radar",
    "reconcile_fob",
    *PRICE_TABLES,
)


def refresh_tables(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    gold_root: str,
    markets: DataFrame,
    batches: BatchSelection = "all",
    keep_versions: int | None = None,
) -> DataFrame:
    """Rebuild every table from the bronze layer, and return each table's row count and control total."""
    silver = TableStore(spark, silver_root)
    gold = TableStore(spark, gold_root)
    rebuild(
        BronzeStore(spark, bronze_root).scan_sources(batches),
        markets,
        silver,
        gold,
        keep_versions,
    )
    return audit_tables(silver, gold)


def ingest_and_refresh(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str,
    markets: DataFrame,
    batch_id: str | None = None,
    ingested_at: datetime | None = None,
    period: LoadPeriod = DEFAULT_PERIOD,
    keep_versions: int | None = None,
) -> DataFrame:
    """Ingest a batch into `<lake_root>/bronze`, rebuild `silver` and `gold`, and return yearly indicators."""
    bronze_root = f"{lake_root}/bronze"
    silver = TableStore(spark, f"{lake_root}/silver")
    gold = TableStore(spark, f"{lake_root}/gold")
    ingest_sources(spark, landing_dir, bronze_root, batch_id, ingested_at, period)
    rebuild(
        BronzeStore(spark, bronze_root).scan_sources(),
        markets,
        silver,
        gold,
        keep_versions,
    )
    return reports.yearly_indicators(
        gold.read("gold_annual_totals"),
        gold.read("vulnerability_index"),
        silver.find("silver_mineral_production"),
        gold.find("gold_product_prices"),
    )


def rebuild(
    bronze: Mapping[str, DataFrame],
    markets: DataFrame | None,
    silver: TableStore,
    gold: TableStore,
    keep_versions: int | None = None,
) -> None:
    """Rebuild all tables from the bronze sources and publish them as a new lake version.

    Exports and exchange rates are required. If production or bulletins are missing, their tables are
    retired rather than left stale. If `keep_versions` is set, older versions are expired afterwards.
    """
    validate_retention(keep_versions)
    require_sources(bronze)
    lake = Lake(silver, gold).next_version()
    tasks = (
        partial(
            _rebuild_exports,
            bronze["trade"],
            bronze["fx"],
            markets,
            lake.silver,
            lake.gold,
        ),
        partial(rebuild_production, bronze.get("production"), lake.silver),
        partial(rebuild_prices, bronze.get("bulletins"), lake.silver, lake.gold),
    )
    run_concurrently(lake.spark, tasks)
    for name in lake.state.names():
        lake.state.retire(name)
    lake.publish()
    lake.expire(keep_versions)


def require_sources(bronze: Collection[str]) -> None:
    """Fail before any writes if exports or exchange rates are missing."""
    if missing := [source for source in REQUIRED_SOURCES if source not in bronze]:
        raise MissingDataError(
            f"cannot build the export fact without bronze data for: {', '.join(missing)}"
        )


def audit_tables(silver: TableStore, gold: TableStore) -> DataFrame:
    """Read back each rebuilt table and return its row count and USD total."""
    tables = {name: silver.find(name) for name in SILVER_TABLES} | {
        name: gold.find(name) for name in GOLD_TABLES
    }
    return quality.table_row_counts(
        {name: df for name, df in tables.items() if df is not None}
    )


def audit_version(lake: Lake, version: int) -> DataFrame:
    """Return the `audit_tables` report for a specific lake `version`."""
    tables = {name: lake.find(name, version) for name in (*SILVER_TABLES, *GOLD_TABLES)}
    audit = quality.table_row_counts(
        {name: df for name, df in tables.items() if df is not None}
    )
    return audit.select(F.lit(version).alias("version"), "*")


def publish_silver_exports(bronze: DataFrame, silver: TableStore) -> DataFrame:
    """Overwrite the silver exports snapshot and log its row count."""
    exports = silver.publish("silver_exports", cleaning.clean_exports(bronze))
    log.info("silver_exports holds %d rows", exports.count())
    return exports


def publish_monthly_fx(quotes: DataFrame, silver: TableStore) -> DataFrame:
    """Overwrite the silver exchange-rate snapshot."""
    return silver.publish("silver_monthly_fx", currency.monthly_fx(quotes))


def publish_fact_inputs(
    bronze: DataFrame, quotes: DataFrame, silver: TableStore
) -> None:
    """Overwrite the two silver snapshots that feed the export fact table."""
    tasks = (
        partial(publish_silver_exports, bronze, silver),
        partial(publish_monthly_fx, quotes, silver),
    )
    run_concurrently(silver.spark, tasks)


def publish_export_fact(silver: TableStore, gold: TableStore) -> DataFrame:
    """Build the export fact table from the silver snapshots and publish it partitioned by year."""
    fact = facts.build_export_fact(
        silver.in_small_splits().read("silver_exports"),
        silver.read("silver_monthly_fx"),
    )
    return gold.publish("gold_export_fact", fact, partition_by="year")


def publish_vulnerability(fact: DataFrame, gold: TableStore) -> DataFrame:
    """Publish the index and its three component tables in one pass over `fact`, and return the index history."""
    components = materialize(vulnerability.index_components(fact))
    tables = {
        "vulnerability_index": vulnerability.yearly_index(components),
        "hhi_destination": vulnerability.hhi_destination(components),
        "hhi_product": vulnerability.hhi_product(components),
        "seasonality": vulnerability.seasonality(components),
    }
    index, *_ = run_concurrently(
        gold.spark, (partial(gold.publish, name, df) for name, df in tables.items())
    )
    return reports.index_history(index)


def publish_opportunities(
    fact: DataFrame,
    markets: DataFrame,
    gold: TableStore,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Publish the latest year's exports and the scored markets, and return the markets by descending score."""
    latest_exports = gold.publish(
        "latest_year_exports", opportunities.latest_year_exports(fact, outline)
    )
    radar = gold.publish(
        "opportunity_radar", opportunities.opportunity_radar(markets, latest_exports)
    )
    return radar.orderBy(F.desc_nulls_last("score"), "market", "country_name")


def publish_reconciliation(
    bronze: DataFrame, fact: DataFrame, gold: TableStore
) -> DataFrame:
    """Publish and log the bronze-to-gold FOB reconciliation. A mismatch logs a warning and never fails the job."""
    reconciliation = gold.publish("reconcile_fob", quality.reconcile_fob(bronze, fact))
    result = reconciliation.first()
    level = logging.WARNING if result["status"] == "WARN" else logging.INFO
    message = "reconciliation %(status)s: bronze %(bronze_fob).2f, gold %(gold_fob).2f, gap in percent %(diff_pct)s"
    log.log(level, message, result.asDict())
    return reconciliation


def publish_summaries(
    fact: DataFrame, bronze: DataFrame, markets: DataFrame | None, gold: TableStore
) -> None:
    """Publish all tables derived from `fact` and reconcile it. Skip the opportunity radar if `markets` is None."""
    tasks = [
        partial(gold.publish, "gold_annual_totals", facts.annual_totals(fact)),
        partial(
            gold.publish, "gold_destination_ranking", facts.destination_ranking(fact)
        ),
        partial(publish_vulnerability, fact, gold),
        partial(publish_reconciliation, bronze, fact, gold),
    ]
    if markets is None:
        tasks.append(
            partial(
                gold.publish,
                "latest_year_exports",
                opportunities.latest_year_exports(fact),
            )
        )
    else:
        tasks.append(partial(publish_opportunities, fact, markets, gold))
    run_concurrently(gold.spark, tasks)


def rebuild_production(bronze: DataFrame | None, silver: TableStore) -> None:
    """Overwrite the production snapshot, or retire it if its source is missing."""
    if bronze is None:
        log.warning("no production data; skipping its table")
        silver.retire("silver_mineral_production")
    else:
        silver.publish("silver_mineral_production", cleaning.mineral_production(bronze))


def rebuild_prices(
    bronze: DataFrame | None, silver: TableStore, gold: TableStore
) -> None:
    """Overwrite the tables derived from bulletins, or retire them if that source is missing."""
    if bronze is None:
        log.warning("no bulletins; skipping the price tables")
        silver.retire("silver_bulletins")
        for name in PRICE_TABLES:
            gold.retire(name)
    else:
        publish_prices(
            silver.publish("silver_bulletins", cleaning.normalize_bulletins(bronze)),
            gold,
        )


def publish_prices(bulletins: DataFrame, gold: TableStore) -> None:
    """Publish all tables derived from the silver bulletins."""
    price_table = gold.publish("gold_product_prices", prices.product_prices(bulletins))
    yoy = gold.publish("price_yoy", prices.price_yoy(price_table))
    gold.publish("upgrading_ratio", prices.upgrading_ratio(yoy))


def _rebuild_exports(
    bronze: DataFrame,
    quotes: DataFrame,
    markets: DataFrame | None,
    silver: TableStore,
    gold: TableStore,
) -> None:
    publish_fact_inputs(bronze, quotes, silver)
    publish_summaries(publish_export_fact(silver, gold), bronze, markets, gold)
