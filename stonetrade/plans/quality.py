"""Data quality checks and audits of the cleaning steps."""

from pyspark.sql import DataFrame, SparkSession

from stonetrade.operators import (
    cleaning,
    identities,
    outliers,
    prices,
    quality,
    revisions,
)
from stonetrade.plans.layers import open_layers


def bronze_batch_quality(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count invalid and duplicate rows per export batch and flag reloads of earlier batches."""
    return quality.batch_quality(open_layers(spark, data_dir, lake_dir).bronze_exports)


def duplicate_load_overstatement(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Measure how much resent or reloaded records overstate annual exports, as silver does not deduplicate them."""
    return revisions.resend_overcount(
        revisions.batch_totals(open_layers(spark, data_dir, lake_dir).bronze_exports)
    )


def unit_price_stats(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the mean, standard deviation and accepted range of price per kilogram for each tariff code."""
    return cleaning.unit_price_stats(
        open_layers(spark, data_dir, lake_dir).valid_exports
    )


def price_repair_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the export records changed by outlier repair, with their original and repaired values."""
    return quality.price_repair_audit(
        open_layers(spark, data_dir, lake_dir).bronze_exports
    )


def reconciliation_bridge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reconcile bronze and gold value per year, attributing the difference to rejected records and repairs."""
    return quality.reconciliation_bridge(
        open_layers(spark, data_dir, lake_dir).bronze_exports
    )


def robust_price_outliers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the price outliers a median-based test detects per tariff code, and those the repair misses."""
    return outliers.robust_price_outliers(
        open_layers(spark, data_dir, lake_dir).valid_exports
    )


def iterative_price_clipping(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute price statistics per tariff code after iteratively removing outliers until convergence."""
    return outliers.iterative_price_clipping(
        open_layers(spark, data_dir, lake_dir).valid_exports
    )


def country_alias_groups(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Group the codes and names that refer to the same country due to renaming, recoding or misspelling."""
    return identities.country_alias_groups(
        open_layers(spark, data_dir, lake_dir).bronze_exports
    )


def product_spelling_map(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Map each bulletin product name to the most frequent spelling within an edit distance of one."""
    return identities.product_spelling_map(
        open_layers(spark, data_dir, lake_dir).table("bronze_bulletins")
    )


def recent_product_prices(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the 20 most recent price rows with a positive volume as a spot check."""
    return prices.recent_product_prices(open_layers(spark, data_dir, lake_dir).prices)
