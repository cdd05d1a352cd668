"""Current versions and revision history of resent export figures.

Silver sums all batches. Here, a later batch supersedes earlier batches for the same natural key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.functions.months import MONTH_PARTITION, with_month_partition
from stonetrade.functions.numeric import percent, round_half_up
from stonetrade.operators.cleaning import valid_exports

NATURAL_KEY = ("year", "month", "country_code", "tariff_code", "state")


def batch_totals(bronze: DataFrame) -> DataFrame:
    """Aggregate the count, FOB value and weight of valid records by natural key and batch."""
    return _sum_by_key_and_batch(
        valid_exports(bronze, keep=["batch_id"]).withColumn("records", F.lit(1))
    )


def newest_figures(figures: DataFrame) -> DataFrame:
    """Deduplicate by key, keeping one row from the latest batch. Idempotent and safe to apply incrementally."""
    return _keep_latest_per_key(figures, F.row_number())


def newest_figures_of_parts(parts: DataFrame) -> DataFrame:
    """Like `newest_figures`, but treat rows from the same batch as partial aggregates and sum them."""
    return _sum_by_key_and_batch(_keep_latest_per_key(parts, F.rank()))


def upserted(
    stored: DataFrame, figures: DataFrame, newest: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Upsert `figures` into `stored`, resolving incoming keys with `newest`. Other keys pass through unsorted."""
    incoming_keys = figures.select(F.struct(*NATURAL_KEY).alias("sent_key"))
    key_matches = F.struct(*NATURAL_KEY) == F.col("sent_key")
    merged = newest(
        stored.join(incoming_keys, key_matches, "left_semi").unionByName(figures)
    ).drop(MONTH_PARTITION)
    rebalanced = with_month_partition(merged).hint("rebalance", MONTH_PARTITION)
    return stored.join(incoming_keys, key_matches, "left_anti").unionByName(rebalanced)


def resend_overcount(figures: DataFrame) -> DataFrame:
    """Compare yearly record counts and FOB value across all batches with those of each key's latest batch."""
    latest_batch_id = F.max("batch_id").over(Window.partitionBy(*NATURAL_KEY))
    flagged = figures.withColumn("is_current", F.col("batch_id") == latest_batch_id)
    is_current = F.col("is_current")
    current_value = F.sum(F.when(is_current, F.col("fob_usd")))
    return flagged.groupBy("year").agg(
        F.sum("records").alias("records"),
        F.sum(F.when(is_current, 0).otherwise(F.col("records"))).alias(
            "superseded_records"
        ),
        F.sum("fob_usd").alias("fob_usd"),
        current_value.alias("current_fob_usd"),
        percent(F.sum("fob_usd") - current_value, current_value).alias("inflation_pct"),
    )


def revision_history(figures: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per key, using batch IDs as the validity range.

    A batch does not create a new version if its value and weight are unchanged at two decimal places.
    """
    window = Window.partitionBy(*NATURAL_KEY).orderBy("batch_id")
    rounded = figures.withColumns(
        {
            measure: round_half_up(F.col(measure), 2)
            for measure in ("fob_usd", "weight_kg")
        }
    )
    measures = F.struct("fob_usd", "weight_kg")
    changes = rounded.withColumn(
        "is_change", ~measures.eqNullSafe(F.lag(measures).over(window))
    ).where("is_change")
    return changes.select(
        *NATURAL_KEY,
        F.row_number().over(window).alias("version"),
        "fob_usd",
        "weight_kg",
        F.col("batch_id").alias("valid_from"),
        F.lead("batch_id").over(window).alias("valid_to"),
    )


def _sum_by_key_and_batch(parts: DataFrame) -> DataFrame:
    sums = (
        F.sum(measure).alias(measure) for measure in ("records", "fob_usd", "weight_kg")
    )
    return parts.groupBy(*NATURAL_KEY, "batch_id").agg(*sums)


def _keep_latest_per_key(figures: DataFrame, rank_expr: Column) -> DataFrame:
    window = Window.partitionBy(*NATURAL_KEY).orderBy(F.desc("batch_id"))
    return (
        figures.withColumn("age", rank_expr.over(window))
        .where(F.col("age") == 1)
        .drop("age")
    )
