"""Streaming jobs that read from the tables in a data directory.

Each job processes new files in micro-batches and returns its output table. Rerunning with the same
`output_dir` resumes from the checkpoint. With a trigger `interval`, such as "5 minutes", the job
polls the table directories until it is stopped. `delivery_bytes` limits the total file size per
micro-batch (default 1 GiB). If `keep_versions` is set, older table versions expire as the job runs.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonetrade.distributed.concurrency import run_concurrently
from stonetrade.functions.months import MONTH_PARTITION
from stonetrade.jobs import ingest, refresh, update
from stonetrade.plans.layers import Layers, output_root, output_store
from stonetrade.sources import SOURCES
from stonetrade.sources.base import read_table, table_path
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.files import Location
from stonetrade.storage.lake import Lake
from stonetrade.streaming import exports, lake, landed
from stonetrade.streaming.feeds import MICRO_BATCH_BYTES, stream_table
from stonetrade.streaming.sinks import StreamTarget

ALERTS_SINCE = datetime(2025, 1, 1)


def stream_trade_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    delivery_bytes: int = MICRO_BATCH_BYTES,
    keep_versions: int | None = None,
) -> DataFrame:
    """Stream landed trade responses into bronze, deduplicated by request."""
    bronze = BronzeStore(spark, f"{output_root(spark, output_dir)}/bronze")
    target = StreamTarget(bronze.streamed, interval, keep_versions)
    stream_df = _read_source_stream(target, data_dir, "trade_responses", delivery_bytes)
    landed.load_trade_responses(stream_df, target).awaitTermination()
    return target.store.read(landed.TRADE_TABLE).drop(
        "ingested_at", "batch_id", "delivery"
    )


def stream_lake_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    delivery_bytes: int = MICRO_BATCH_BYTES,
    keep_versions: int | None = None,
) -> DataFrame:
    """Refresh the lake from streamed trade responses and return the destination ranking with annual indicators."""
    root = output_root(spark, output_dir)
    bronze = ingest.import_bronze_tables(
        spark, data_dir, f"{root}/bronze", refresh.REQUIRED_SOURCES
    )
    target_lake = Lake.under(spark, root)
    has_markets = Location(spark, table_path(data_dir, "target_markets")).exists()
    gold = target_lake.gold
    markets_df = read_table(spark, data_dir, "target_markets") if has_markets else None
    stream_df = _read_source_stream(
        StreamTarget(bronze.streamed), data_dir, "trade_responses", delivery_bytes
    )
    lake.start_lake_refresh_stream(
        stream_df, bronze, target_lake, markets_df, interval, keep_versions
    ).awaitTermination()
    # The stream only applies the imported batches when a new response arrives, so update explicitly.
    update.update_lake(bronze, target_lake, markets_df, keep_versions)
    totals_df = gold.read("gold_annual_totals").select(
        F.col("year").alias("total_year"), "total_fob_brl"
    )
    ranking_df = gold.read("gold_destination_ranking").join(
        totals_df, F.col("year").eqNullSafe(F.col("total_year"))
    )
    index_df = gold.read("vulnerability_index").select(
        "year", "index_value", "risk_level"
    )
    return ranking_df.drop("total_year").join(index_df, "year", "left")


def stream_product_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    delivery_bytes: int = MICRO_BATCH_BYTES,
    keep_versions: int | None = None,
) -> DataFrame:
    """Update monthly product prices as bulletin pages arrive."""
    target = _target(spark, output_dir, interval, keep_versions)
    stream_df = _read_source_stream(target, data_dir, "bulletin_pages", delivery_bytes)
    landed.track_product_prices(stream_df, target).awaitTermination()
    return target.store.read(landed.PRICES_TABLE).drop("year")


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    delivery_bytes: int = MICRO_BATCH_BYTES,
    keep_versions: int | None = None,
) -> DataFrame:
    """Monitor each source's fetch failure rate over 24-hour windows that slide every six hours."""
    target = _target(spark, output_dir, interval, keep_versions)
    tables = (source.landed_table for source in SOURCES.values())
    streams = run_concurrently(
        spark,
        (
            partial(_read_source_stream, target, data_dir, table, delivery_bytes)
            for table in tables
        ),
    )
    landed.track_fetch_health(
        dict(zip(SOURCES, streams, strict=True)), target
    ).awaitTermination()
    return target.store.read(landed.HEALTH_TABLE).drop(MONTH_PARTITION)


def stream_monthly_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    delivery_bytes: int = MICRO_BATCH_BYTES,
    keep_versions: int | None = None,
) -> DataFrame:
    """Maintain monthly export totals per country, in USD and BRL."""
    target = _target(spark, output_dir, interval, keep_versions)
    stream_df = _read_source_stream(target, data_dir, "bronze_exports", delivery_bytes)
    exports.track_monthly_exports(
        stream_df, Layers(spark, data_dir).rates, target
    ).awaitTermination()
    return target.store.read(exports.MONTHLY_TABLE)


def stream_destination_concentration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    delivery_bytes: int = MICRO_BATCH_BYTES,
    keep_versions: int | None = None,
) -> DataFrame:
    """Maintain the destination concentration and top destination for each year."""
    target = _target(spark, output_dir, interval, keep_versions)
    stream_df = _read_source_stream(target, data_dir, "bronze_exports", delivery_bytes)
    exports.track_destination_concentration(stream_df, target).awaitTermination()
    return target.store.read(exports.CONCENTRATION_TABLE)


def stream_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    delivery_bytes: int = MICRO_BATCH_BYTES,
    keep_versions: int | None = None,
) -> DataFrame:
    """Monitor the count and value of export records by arrival delay in months."""
    target = _target(spark, output_dir, interval, keep_versions)
    stream_df = _read_source_stream(target, data_dir, "bronze_exports", delivery_bytes)
    exports.track_late_arrivals(stream_df, target).awaitTermination()
    return target.store.read(exports.LATE_ARRIVALS_TABLE)


def stream_export_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    delivery_bytes: int = MICRO_BATCH_BYTES,
    keep_versions: int | None = None,
) -> DataFrame:
    """Upsert new and revised records into the current-state export table as they arrive."""
    target = _target(spark, output_dir, interval, keep_versions)
    stream_df = _read_source_stream(target, data_dir, "bronze_exports", delivery_bytes)
    exports.track_current_exports(stream_df, target).awaitTermination()
    return target.store.read(exports.CURRENT_TABLE).drop(MONTH_PARTITION)


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    delivery_bytes: int = MICRO_BATCH_BYTES,
    *,
    since: datetime = ALERTS_SINCE,
) -> DataFrame:
    """Alert on price outliers in exports ingested at or after `since`, using earlier records as the baseline."""
    target = _target(spark, output_dir, interval, keep_versions=None)
    is_history = F.col("ingested_at") < F.lit(since.isoformat()).cast("timestamp_ntz")
    stream_df = _read_source_stream(
        target, data_dir, "bronze_exports", delivery_bytes
    ).where(~is_history)
    history_df = Layers(spark, data_dir).bronze_exports.where(is_history)
    exports.raise_price_alerts(stream_df, history_df, target).awaitTermination()
    return target.read_appended(exports.ALERTS_TABLE)


def _target(
    spark: SparkSession,
    output_dir: str | None,
    interval: str | None,
    keep_versions: int | None,
) -> StreamTarget:
    return StreamTarget(
        output_store(spark, output_dir, "live"), interval, keep_versions
    )


def _read_source_stream(
    target: StreamTarget, data_dir: str, name: str, delivery_bytes: int
) -> DataFrame:
    return stream_table(
        target.store.spark,
        data_dir,
        name,
        f"{target.store.root.path}/staged",
        delivery_bytes,
    )
