"""Build and publish the silver, gold and metric tables. Each query returns its table as stored."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonetrade.distributed.concurrency import run_concurrently
from stonetrade.jobs import adhoc, incremental, ingest, refresh
from stonetrade.jobs.revisions import merge_export_batches
from stonetrade.operators import facts, prices, revisions
from stonetrade.plans.layers import (
    Layers,
    is_before_latest_batch,
    output_root,
    output_store,
)
from stonetrade.sources.base import read_bronze_tables, read_table
from stonetrade.storage.bronze import BronzeStore

LEADING_DESTINATIONS = """
    SELECT year, rank, country_name, fob_usd, risk_level
    FROM gold_destination_ranking JOIN vulnerability_index USING (year)
    WHERE year >= :first_year AND (rank <= :top OR contains(country_name, :needle))
"""


def refresh_all_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Rebuild all silver, gold and metric tables and return each table's row count and USD total.

    Batches withdrawn from the lake under `output_dir` are excluded.
    """
    root = output_root(spark, output_dir)
    silver = output_store(spark, root, "silver")
    gold = output_store(spark, root, "gold")
    get_withdrawn_ids = BronzeStore(spark, f"{root}/bronze").withdrawn_ids
    inputs = read_bronze_tables(spark, data_dir)
    bronze_dfs = {
        source: df.where(~F.col("batch_id").isin(get_withdrawn_ids(source)))
        for source, df in inputs.items()
    }
    refresh.rebuild(
        bronze_dfs,
        read_table(spark, data_dir, "target_markets"),
        silver,
        gold,
        keep_versions,
    )
    return refresh.audit_tables(silver, gold)


def ingest_and_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Append landed responses to the existing bronze batches, rebuild all tables and return the annual indicators."""
    root = output_root(spark, output_dir)
    ingest.import_bronze_tables(spark, data_dir, f"{root}/bronze")
    return refresh.ingest_and_refresh(
        spark, data_dir, root, read_table(spark, data_dir, "target_markets"), batch_id
    )


def silver_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid, typed export records, with price outliers revalued at their tariff code's mean price."""
    bronze_df = read_table(spark, data_dir, "bronze_exports")
    return refresh.publish_silver_exports(
        bronze_df, output_store(spark, output_dir, "silver")
    )


def silver_monthly_fx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean USD/BRL exchange rate for each month."""
    quotes_df = read_table(spark, data_dir, "bronze_fx")
    return refresh.publish_monthly_fx(
        quotes_df, output_store(spark, output_dir, "silver")
    )


def silver_mineral_production(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish mineral production tonnage, value and mean price by year and substance."""
    silver = output_store(spark, output_dir, "silver")
    return silver.publish(
        "silver_mineral_production", Layers(spark, data_dir).production
    )


def silver_bulletins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish bulletin rows with their numeric fields parsed."""
    return output_store(spark, output_dir, "silver").publish(
        "silver_bulletins", Layers(spark, data_dir).bulletins
    )


def gold_export_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish exports by month, country, product and state, in USD and BRL, from the stored silver tables."""
    layers = Layers(spark, data_dir)
    root = output_root(spark, output_dir)
    silver = output_store(spark, root, "silver")
    refresh.publish_fact_inputs(
        layers.bronze_exports, layers.table("bronze_fx"), silver
    )
    return refresh.publish_export_fact(silver, output_store(spark, root, "gold"))


def gold_annual_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish annual export totals in USD, BRL and tonnes, with distinct country and tariff code counts."""
    totals_df = facts.annual_totals(Layers(spark, data_dir).valued_exports)
    return output_store(spark, output_dir, "gold").publish(
        "gold_annual_totals", totals_df
    )


def gold_destination_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each year's destinations ranked by export value, with their shares."""
    return output_store(spark, output_dir, "gold").publish(
        "gold_destination_ranking", Layers(spark, data_dir).ranking
    )


def gold_product_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each bulletin product's monthly volume, value and price per square metre."""
    return output_store(spark, output_dir, "gold").publish(
        "gold_product_prices", Layers(spark, data_dir).prices
    )


def vulnerability_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an annual index and risk level measuring export concentration by destination, product and month."""
    return refresh.publish_vulnerability(
        Layers(spark, data_dir).exports, output_store(spark, output_dir, "gold")
    )


def opportunity_radar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish target markets scored by size, growth, risk and untapped market share, highest score first."""
    layers = Layers(spark, data_dir)
    gold = output_store(spark, output_dir, "gold")
    exports_df, outline = layers.outlined_exports("year")
    return refresh.publish_opportunities(
        exports_df, layers.table("target_markets"), gold, outline
    )


def price_yoy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each product's price change over a 12-observation lag, labelled as raw or processed stone."""
    return output_store(spark, output_dir, "gold").publish(
        "price_yoy", Layers(spark, data_dir).yoy
    )


def upgrading_ratio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly price ratio of processed stone to raw stone."""
    ratios_df = prices.upgrading_ratio(Layers(spark, data_dir).yoy)
    return output_store(spark, output_dir, "gold").publish("upgrading_ratio", ratios_df)


def reconcile_fob(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether validation and repair changed the total export value by more than one percent."""
    layers = Layers(spark, data_dir)
    gold = output_store(spark, output_dir, "gold")
    return refresh.publish_reconciliation(layers.bronze_exports, layers.exports, gold)


def export_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a cube of export totals by year, country, product and state, including subtotals."""
    layers = Layers(spark, data_dir)
    cube_df = facts.export_cube(facts.build_export_fact(layers.exports, layers.rates))
    return output_store(spark, output_dir, "gold").publish("export_cube", cube_df)


def upsert_export_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the earlier batches, then upsert the latest, keeping each key's values from its most recent batch."""
    bronze_df = read_table(spark, data_dir, "bronze_exports")
    silver = output_store(spark, output_dir, "silver")
    is_earlier_batch = is_before_latest_batch(bronze_df)
    merge_export_batches(silver, bronze_df.where(is_earlier_batch))
    return merge_export_batches(silver, bronze_df.where(~is_earlier_batch))


def export_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every version of each export total, with the batch range in which it was current."""
    history_df = revisions.revision_history(
        revisions.batch_totals(read_table(spark, data_dir, "bronze_exports"))
    )
    return output_store(spark, output_dir, "silver").publish(
        "export_revision_history", history_df
    )


def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest batches to the export fact table, bootstrapping it from earlier batches if it is missing."""
    bronze_df, quotes_df = (
        read_table(spark, data_dir, name) for name in ("bronze_exports", "bronze_fx")
    )
    gold = output_store(spark, output_dir, "gold")
    if not gold.exists(incremental.FACT_TABLE):
        earlier_batches = (
            df.where(is_before_latest_batch(df)) for df in (bronze_df, quotes_df)
        )
        incremental.refresh_fact(gold, *earlier_batches)
    return incremental.refresh_fact(gold, bronze_df, quotes_df)


def query_published_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = 2020,
    top: int = 3,
    needle: str = "d'",
) -> DataFrame:
    """Run parameterized SQL on published tables for each year's top destinations and any names containing `needle`."""
    layers = Layers(spark, data_dir)
    gold = output_store(spark, output_dir, "gold")
    tables = {
        "gold_destination_ranking": layers.ranking,
        "vulnerability_index": layers.index,
    }
    run_concurrently(
        spark, (partial(gold.publish, name, df) for name, df in tables.items())
    )
    return adhoc.query_gold(
        gold,
        LEADING_DESTINATIONS,
        {"first_year": first_year, "top": top, "needle": needle},
    )
