"""Streaming tables derived from bronze export records. Values are as reported, without outlier correction."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stonetrade.functions.months import (
    MONTH_PARTITION,
    month_number,
    with_month_partition,
    year_month,
)
from stonetrade.functions.numeric import is_positive, sum_or_zero
from stonetrade.operators.cleaning import (
    flag_price_outliers,
    unit_price_stats,
    valid_exports,
)
from stonetrade.operators.currency import with_local_currency_value
from stonetrade.operators.facts import sum_fob_by
from stonetrade.operators.revisions import (
    batch_totals,
    newest_figures_of_parts,
    upserted,
)
from stonetrade.operators.vulnerability import destination_concentration
from stonetrade.storage.scratch import materialize, materialized
from stonetrade.streaming.sinks import CommitMetadata, StreamTarget

MONTHLY_TABLE = "live_monthly_exports"
CONCENTRATION_TABLE = "live_destination_concentration"
LATE_ARRIVALS_TABLE = "late_arrivals"
CURRENT_TABLE = "live_current_exports"
ALERTS_TABLE = "price_alerts"


def track_monthly_exports(
    bronze_df: DataFrame, rates_df: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain monthly totals per country, converted using a snapshot of the monthly FX rates taken at startup."""
    totals_df = (
        valid_exports(bronze_df)
        .groupBy("year_month", "country_code")
        .agg(
            F.count("*").alias("records"),
            F.sum("fob_usd").alias("fob_usd"),
            F.sum("weight_kg").alias("weight_kg"),
        )
    )
    rates_snapshot_df = materialize(rates_df)
    return target.republish(
        MONTHLY_TABLE,
        totals_df,
        lambda df: with_local_currency_value(df, rates_snapshot_df).drop("fx_rate"),
    )


def track_destination_concentration(
    bronze_df: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain the destination concentration and top destination country for each year."""
    country_totals_df = sum_fob_by(
        valid_exports(bronze_df).where(F.col("year").isNotNull()),
        "year",
        "country_name",
    )
    return target.republish(
        CONCENTRATION_TABLE, country_totals_df, destination_concentration
    )


def track_late_arrivals(bronze_df: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Count all records and sum positive FOB values by arrival month and delay in months."""
    arrival = F.year("ingested_at"), F.month("ingested_at")
    delay = month_number(*arrival) - month_number(
        F.col("year").try_cast("int"), F.col("month")
    )
    positive_fob = F.when(is_positive(F.col("metric_fob")), F.col("metric_fob"))
    by_delay = bronze_df.groupBy(
        year_month(*arrival).alias("arrival_month"),
        delay.try_cast("int").alias("delay_months"),
    )
    totals_df = by_delay.agg(
        F.count("*").alias("records"), sum_or_zero(positive_fob).alias("fob_usd")
    )
    return target.republish(LATE_ARRIVALS_TABLE, totals_df)


def track_current_exports(bronze_df: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert each key's metrics from its latest ingestion batch, summing batches that span several micro-batches.

    Each micro-batch rewrites only the month partitions it contains.
    """
    return target.each_delivery(
        CURRENT_TABLE, bronze_df, partial(_upsert_export_metrics, target)
    )


def raise_price_alerts(
    bronze_df: DataFrame, history_df: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Append an alert for each record whose unit price is an outlier relative to the bronze records in `history_df`."""
    stats_df = materialize(unit_price_stats(valid_exports(history_df)))
    outliers_df = flag_price_outliers(
        valid_exports(bronze_df, keep=["batch_id"]), stats_df
    ).where("is_outlier")
    alerts_df = outliers_df.select(
        "batch_id",
        "year",
        "month",
        "country_code",
        "tariff_code",
        "state",
        "fob_usd",
        "weight_kg",
        "z_score",
        F.col("repaired_fob").alias("suggested_fob"),
    )
    return target.append(ALERTS_TABLE, alerts_df)


def _upsert_export_metrics(
    target: StreamTarget, delivery: DataFrame, notes: CommitMetadata
) -> None:
    with materialized(with_month_partition(batch_totals(delivery))) as metrics_df:
        merge_fn = partial(upserted, newest=newest_figures_of_parts)
        target.store.merge(CURRENT_TABLE, metrics_df, merge_fn, MONTH_PARTITION, notes)
