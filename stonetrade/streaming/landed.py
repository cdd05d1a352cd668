"""Streaming tables derived from raw responses in the landing zone."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stonetrade.functions.months import MONTH_PARTITION, label_year, month_number
from stonetrade.functions.shaping import union_all
from stonetrade.jobs.ingest import Batch
from stonetrade.operators.cleaning import normalize_bulletins
from stonetrade.operators.prices import product_month_totals
from stonetrade.sources import bulletins, trade
from stonetrade.sources.base import classify_fetch_error, add_lineage_columns
from stonetrade.storage.bronze import STREAMED_PREFIX
from stonetrade.storage.scratch import materialized
from stonetrade.storage.tables import TableStore
from stonetrade.streaming.sinks import CommitMetadata, StreamTarget

TRADE_TABLE = STREAMED_PREFIX + trade.SOURCE.name
ATTEMPTS_TABLE = "usable_trade_attempts"
PRICES_TABLE = "live_product_prices"
HEALTH_TABLE = "fetch_health"

# The attempt log is partitioned by request ID range, modulo `_RANGES` to bound the partition count.
_REQUESTS_PER_RANGE = 1 << 14
_RANGES = 1 << 12
# Number of old micro-batches compacted into one partition. The layout of existing tables depends on this value.
DELIVERIES_PER_BLOCK = 64


def load_trade_responses(
    responses: DataFrame,
    target: StreamTarget,
    after_each: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Maintain a bronze table with the records from each request's lowest-numbered valid attempt.

    Each micro-batch adds a `delivery` partition. An older partition is rewritten when one of its requests
    is superseded, and once when its block is compacted under the block's first micro-batch ID.
    """
    return target.each_delivery(
        TRADE_TABLE,
        responses,
        partial(_load_micro_batch, target),
        after_each=after_each,
    )


def track_product_prices(pages_df: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain monthly prices per product in a table partitioned by `year`."""
    totals_df = product_month_totals(
        normalize_bulletins(bulletins.SOURCE.decode(pages_df))
    )
    updates_df = totals_df.withColumn("year", label_year(F.col("year_month")))
    return target.merge(PRICES_TABLE, updates_df, ["year_month", "product"], "year")


def track_fetch_health(
    landed: Mapping[str, DataFrame],
    target: StreamTarget,
    window: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain fetch and failure counts per source and sliding window. `landed` maps source names to streams."""

    def select_fetch_results(source: str, responses: DataFrame) -> DataFrame:
        if source == trade.SOURCE.name:
            # Only trade attempts can land twice. The deduplication state holds two numbers per attempt.
            responses = responses.drop("body").dropDuplicates(["request_id", "attempt"])
        return responses.select(
            F.lit(source).alias("source"),
            "fetched_at",
            classify_fetch_error().alias("problem"),
        )

    windowed_df = (
        union_all(
            [
                select_fetch_results(source, responses)
                for source, responses in landed.items()
            ]
        )
        .groupBy("source", F.window("fetched_at", window, slide))
        .agg(F.count("*").alias("fetches"), F.count("problem").alias("failures"))
    )
    failure_rate = (F.col("failures") / F.col("fetches")).alias("failure_rate")
    health_df = windowed_df.select(
        "source",
        F.col("window.start").alias("window_start"),
        "fetches",
        "failures",
        failure_rate,
    )
    updates_df = health_df.withColumn(
        MONTH_PARTITION, month_number(F.year("window_start"), F.month("window_start"))
    )
    return target.merge(
        HEALTH_TABLE, updates_df, ["source", "window_start"], MONTH_PARTITION
    )


def _load_micro_batch(
    target: StreamTarget, responses: DataFrame, notes: CommitMetadata
) -> None:
    """Insert records for new requests and replace those for which this micro-batch has a lower attempt number."""
    payloads_df = trade.first_usable_payload(responses).withColumn(
        "delivery", F.lit(notes["delivery"])
    )
    with (
        materialized(payloads_df.where(F.col("problem").isNull())) as valid_df,
        materialized(
            _log_attempts(target.store, valid_df, notes["delivery"])
        ) as loaded_df,
    ):
        joined_df = valid_df.join(loaded_df, "request_id", "left")
        is_lower_attempt = F.col("attempt") < F.col("loaded.attempt")
        upserts_df = joined_df.where(F.col("loaded").isNull() | is_lower_attempt)
        superseded_df = joined_df.where(is_lower_attempt).select(
            "request_id", "loaded.delivery"
        )

        batch = Batch.start()
        records = add_lineage_columns(
            trade.decode_trade_json(upserts_df),
            trade.SOURCE.name,
            batch.batch_id,
            batch.ingested_at,
        )
        _store_records(target.store, records, superseded_df, notes)
    target.expire(ATTEMPTS_TABLE)


def _store_records(
    store: TableStore,
    records: DataFrame,
    superseded_df: DataFrame,
    notes: CommitMetadata,
) -> None:
    """Append a micro-batch's records, delete those of superseded requests, and compact a block if one is due.

    Compaction waits until the next block is also full, since most replacements arrive soon after the original.
    """
    micro_batch_id = notes["delivery"]
    delivery = F.col("delivery")
    compaction_cutoff = (
        max(micro_batch_id // DELIVERIES_PER_BLOCK - 1, 0) * DELIVERIES_PER_BLOCK
    )
    partition = F.when(
        delivery < compaction_cutoff, delivery - delivery % DELIVERIES_PER_BLOCK
    ).otherwise(delivery)
    partitions_df = superseded_df.select(
        F.explode(F.array(delivery, partition)).alias("delivery")
    )
    if compaction_cutoff and micro_batch_id % DELIVERIES_PER_BLOCK == 0:
        partitions_df = partitions_df.union(
            store.spark.range(
                compaction_cutoff - DELIVERIES_PER_BLOCK, compaction_cutoff
            )
        )

    def merge_records(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        retained_df = existing_df.join(superseded_df, "request_id", "left_anti")
        return retained_df.withColumn("delivery", partition).unionByName(updates_df)

    store.merge(
        TRADE_TABLE,
        records.withColumn("delivery", F.lit(micro_batch_id)),
        merge_records,
        "delivery",
        notes,
        partitions_df,
    )


def _log_attempts(store: TableStore, valid_df: DataFrame, delivery: int) -> DataFrame:
    """Log a micro-batch's valid attempts and return the previously `loaded` attempt and micro-batch ID per request.

    This cannot be derived from the bronze table, as a loaded attempt may have no in-scope records.
    Replays are idempotent: a micro-batch overwrites its own log entries and gets the same result. Only
    the incoming ID ranges are read, and their earlier entries are deduplicated to one per request.
    """
    id_range = F.pmod(
        F.expr(f"request_id div {_REQUESTS_PER_RANGE}"), F.lit(_RANGES)
    ).alias("id_range")
    attempts_df = valid_df.select(
        "request_id", F.struct("attempt", "delivery").alias("loaded"), id_range
    )

    def get_prior_attempts(log_df: DataFrame) -> DataFrame:
        by_request = log_df.where(F.col("loaded.delivery") < delivery).groupBy(
            "request_id", "id_range"
        )
        return by_request.agg(F.min("loaded").alias("loaded"))

    loaded_df = get_prior_attempts(
        store.read_partitions(ATTEMPTS_TABLE, attempts_df, "id_range")
    )
    store.merge(
        ATTEMPTS_TABLE,
        attempts_df,
        lambda log_df, updates_df: updates_df.unionByName(get_prior_attempts(log_df)),
        "id_range",
    )
    return loaded_df.join(
        attempts_df.select("request_id"), "request_id", "left_semi"
    ).drop("id_range")
