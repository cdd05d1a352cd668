"""Ingestion of landed responses into bronze. Loads are idempotent for a given `batch_id`."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stonetrade.functions.shaping import union_all
from stonetrade.jobs import ingest
from stonetrade.operators import quality
from stonetrade.plans.layers import output_root
from stonetrade.sources import SOURCES, DEFAULT_PERIOD, LoadPeriod, trade
from stonetrade.sources.base import Source, read_table
from stonetrade.storage.bronze import BronzeStore

WIDER_PERIOD = LoadPeriod(first_year=2017, last_year=2026, first_day=date(2017, 11, 1))


def ingest_all_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
    period: LoadPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Load all five sources as one bronze batch and return the status of each."""
    return ingest.ingest_sources(
        spark, data_dir, _bronze_root(spark, output_dir), batch_id, period=period
    )


def ingest_trade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
    period: LoadPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Load the stone export records from the first usable attempt of each trade request."""
    return _ingest(period.sources()["trade"], spark, data_dir, output_dir, batch_id)


def ingest_fx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
    period: LoadPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Load daily USD quotes from the well-formed exchange-rate responses."""
    return _ingest(period.sources()["fx"], spark, data_dir, output_dir, batch_id)


def ingest_industry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load annual output, employment and value from the industry-statistics responses."""
    return _ingest(SOURCES["industry"], spark, data_dir, output_dir, batch_id)


def ingest_production(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load the first HTML table of each mineral-production page."""
    return _ingest(SOURCES["production"], spark, data_dir, output_dir, batch_id)


def ingest_bulletins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load the product lines of every readable bulletin page."""
    return _ingest(SOURCES["bulletins"], spark, data_dir, output_dir, batch_id)


def backfill_ingest_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
    period: LoadPeriod = WIDER_PERIOD,
) -> DataFrame:
    """Backfill bronze to cover `period` and return its trade and FX records with a `backfilled` flag.

    Sources with no batches are first loaded for the default period.
    """
    bronze = BronzeStore(spark, _bronze_root(spark, output_dir))
    initial_batch = ingest.Batch.start()
    backfill_batch = ingest.Batch.start(
        batch_id or f"{initial_batch.batch_id}_backfill"
    )
    empty_sources = [
        name for name in ingest.DATED_SOURCES if not bronze.batch_ids(name)
    ]
    ingest.backfill(
        spark, data_dir, bronze, DEFAULT_PERIOD, initial_batch, empty_sources, tag=""
    )
    ingest.backfill(spark, data_dir, bronze, period, backfill_batch)

    def read_records(
        source_name: str, year: Column, month: Column, amount_column: str
    ) -> DataFrame:
        bronze_df = bronze.scan(source_name)
        return (
            bronze.read_batch(source_name, backfill_batch.batch_id)
            if bronze_df is None
            else bronze_df
        ).select(
            "source",
            F.col(SOURCES[source_name].input_id).alias("input_id"),
            "record_no",
            F.col("batch_id")
            .isin(bronze.batch_ids(source_name, ingest.BACKFILL_TAG))
            .alias("backfilled"),
            year.cast("bigint").alias("year"),
            month.cast("bigint").alias("month"),
            F.col(amount_column).alias("amount"),
        )

    fx_records = read_records("fx", F.year("data"), F.month("data"), "usd_brl")
    return read_records("trade", F.col("year"), F.col("month"), "metric_fob").union(
        fx_records
    )


def trade_attempt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each trade request attempt was ingested or skipped."""
    return trade.audit_attempts(read_table(spark, data_dir, "trade_responses"))


def rejected_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed inputs that ingestion rejects across all sources, with the rejection reason."""
    return ingest.rejected_inputs(spark, data_dir)


def scan_bronze_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the bronze tables as batch directories and summarise all batches and the latest batch per source."""
    bronze = ingest.import_bronze_tables(
        spark, data_dir, _bronze_root(spark, output_dir)
    )
    scans = [
        bronze.lineage(mode).withColumn("mode", F.lit(mode))
        for mode in ("all", "latest")
    ]
    return quality.batch_summary(union_all(scans), ["source", "mode"])


def _bronze_root(spark: SparkSession, output_dir: str | None) -> str:
    return f"{output_root(spark, output_dir)}/bronze"


def _ingest(
    source: Source,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    batch_id: str | None,
) -> DataFrame:
    landed = read_table(spark, data_dir, source.landed_table)
    bronze = BronzeStore(spark, _bronze_root(spark, output_dir))
    return ingest.ingest_source(
        source, landed, bronze, ingest.Batch.start(batch_id)
    ).drop("ingested_at", "batch_id")
