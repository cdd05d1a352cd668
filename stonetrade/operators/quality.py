"""Data quality checks and reconciliation for ingested and cleaned data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.functions.numeric import (
    finite_or_null,
    is_positive,
    percent,
    sum_or_zero,
)
from stonetrade.functions.shaping import union_all
from stonetrade.operators.cleaning import (
    flag_price_outliers,
    is_valid_export,
    normalize_exports,
    unit_price_stats,
    valid_exports,
)
from stonetrade.schemas import EXPORT_FIELDS

# Warn if cleaning changes the total export value by more than this percentage.
TOLERANCE_PCT = 1.0


def reconcile_fob(
    bronze: DataFrame, fact: DataFrame, tolerance_pct: float = TOLERANCE_PCT
) -> DataFrame:
    """Return a single row comparing total FOB value in bronze (including rejected records) and the fact table.

    The status is WARN above the tolerance, OK within it, and SKIPPED if the bronze total is not positive.
    """
    values = union_all(
        [
            bronze.select(finite_or_null(F.col("metric_fob")).alias("bronze_fob")),
            fact.select(F.col("fob_usd").alias("gold_fob")),
        ]
    )
    totals = values.agg(
        sum_or_zero("bronze_fob").alias("bronze_fob"),
        sum_or_zero("gold_fob").alias("gold_fob"),
    )
    bronze_fob = F.col("bronze_fob")
    diff_pct = F.when(
        bronze_fob > 0, percent(F.abs(bronze_fob - F.col("gold_fob")), bronze_fob)
    )
    status = (
        F.when(diff_pct.isNull(), "SKIPPED")
        .when(diff_pct > tolerance_pct, "WARN")
        .otherwise("OK")
    )
    return totals.withColumns({"diff_pct": diff_pct, "status": status})


def reconciliation_bridge(bronze: DataFrame) -> DataFrame:
    """Reconcile FOB value per year: bronze, minus rejected records, plus outlier adjustments, equals gold."""
    is_valid = F.col("is_valid")
    is_outlier = F.col("is_outlier")
    reported_fob = F.col("fob_usd")
    validated = bronze.withColumn(
        "is_valid", F.coalesce(is_valid_export(), F.lit(False))
    )
    # Null out the weight of rejected records so they have no unit price and outlier repair skips them.
    records = normalize_exports(validated, keep=["is_valid"]).withColumns(
        {
            "fob_usd": finite_or_null(reported_fob),
            "weight_kg": F.when(is_valid, F.col("weight_kg")),
        }
    )
    flagged = flag_price_outliers(records, unit_price_stats(valid_exports(bronze)))
    return flagged.groupBy("year").agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(~is_valid).alias("rejected_rows"),
        F.count_if(is_outlier).alias("repaired_rows"),
        sum_or_zero(reported_fob).alias("bronze_fob"),
        sum_or_zero(F.when(~is_valid, reported_fob)).alias("rejected_fob"),
        sum_or_zero(F.when(is_outlier, F.col("repaired_fob") - reported_fob)).alias(
            "repair_change"
        ),
        sum_or_zero(F.when(is_valid, F.col("repaired_fob"))).alias("gold_fob"),
    )


def price_repair_audit(bronze: DataFrame) -> DataFrame:
    """Return the records changed by outlier repair, with their batch ID and original and repaired values."""
    repaired = flag_price_outliers(valid_exports(bronze, keep=["batch_id"])).where(
        "is_outlier"
    )
    return repaired.select(
        "batch_id",
        "year",
        "month",
        "country_code",
        "tariff_code",
        "state",
        "weight_kg",
        F.col("fob_usd").alias("original_fob"),
        "repaired_fob",
        "z_score",
        F.when(F.col("z_score") > 0, "HIGH").otherwise("LOW").alias("side"),
    )


def batch_quality(bronze: DataFrame) -> DataFrame:
    """Count invalid and duplicate rows per export batch, and link each duplicate batch to its first occurrence.

    Rows are reduced to a 128-bit hash before the shuffle. Batches are compared by an order-independent
    fingerprint of those hashes and their counts, which avoids joining batches to each other.
    """
    checks = {
        "null_code": F.col("ncm_code").isNull(),
        "bad_fob": ~is_positive(F.col("metric_fob")).eqNullSafe(True),
        "bad_weight": ~is_positive(F.col("metric_kg")).eqNullSafe(True),
        "valid_rows": is_valid_export(),
    }
    # Spark's hash skips nulls, so include a null indicator for each field.
    hashes = {
        f"hash_{seed}": F.xxhash64(
            F.lit(seed), *EXPORT_FIELDS, *map(F.isnull, EXPORT_FIELDS)
        )
        for seed in (1, 2)
    }
    hash_counts = (
        bronze.withColumns(hashes | checks)
        .groupBy("batch_id", *hashes, *checks)
        .count()
    )
    batches = hash_counts.groupBy("batch_id").agg(
        F.sum("count").alias("row_count"),
        *(
            F.sum(F.when(F.col(check), F.col("count")).otherwise(0)).alias(check)
            for check in checks
        ),
        (F.sum("count") - F.count("*")).alias("repeated_rows"),
        F.array(
            *(F.bit_xor(F.xxhash64(hash_column, "count")) for hash_column in hashes)
        ).alias("fingerprint"),
    )
    original_id = F.min("batch_id").over(
        Window.partitionBy("row_count", "repeated_rows", "fingerprint")
    )
    return batches.withColumn(
        "copy_of", F.when(original_id < F.col("batch_id"), original_id)
    ).drop("fingerprint")


def batch_summary(bronze: DataFrame, keys: Sequence[str] = ("source",)) -> DataFrame:
    """Aggregate batch count, row count and first and last ingestion timestamps by `keys`."""
    return bronze.groupBy(*keys).agg(
        F.count_distinct("batch_id").alias("batches"),
        F.count("*").alias("row_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and, if it has a USD FOB column, its sum as a control total."""

    def audit_table(name: str, df: DataFrame) -> DataFrame:
        fob = next(
            (
                F.col(column)
                for column in ("fob_usd", "total_fob_usd")
                if column in df.columns
            ),
            F.lit(None),
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(fob.cast("double")).alias("fob_usd"),
        )

    return union_all([audit_table(name, df) for name, df in tables.items()])
