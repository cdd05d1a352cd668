"""Incremental refresh of the published export indicators from a stream of trade responses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stonetrade.jobs.update import update_lake
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.lake import Lake
from stonetrade.streaming import landed
from stonetrade.streaming.sinks import StreamTarget


def start_lake_refresh_stream(
    responses: DataFrame,
    bronze_store: BronzeStore,
    lake: Lake,
    markets_df: DataFrame | None = None,
    trigger_interval: str | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Load each micro-batch into bronze, then run `update_lake`.

    Each micro-batch reads its own records, those of earlier micro-batches in which it replaces an attempt,
    records with suspect prices, and the fact table's aggregates. The rest of bronze is not scanned.
    """
    refresh_lake = partial(update_lake, bronze_store, lake, markets_df, keep_versions)
    return landed.load_trade_responses(
        responses,
        StreamTarget(bronze_store.streamed, trigger_interval, keep_versions),
        refresh_lake,
    )
