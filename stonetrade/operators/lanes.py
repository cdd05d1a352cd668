"""Trade lanes: combinations of exporting state, destination country and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.functions.months import is_calendar_month, month_label, month_number
from stonetrade.functions.shaping import with_shuffle_reuse
from stonetrade.operators.facts import sum_fob_by

LANE_KEYS = ("state", "country_code", "tariff_code")


def filter_dated_lane_rows(fact: DataFrame) -> DataFrame:
    """Keep rows with a known lane and a valid calendar month, and add that month as `month_no`."""
    year, month = F.col("year"), F.col("month")
    is_valid = (
        F.col("state").isNotNull()
        & F.col("country_code").isNotNull()
        & is_calendar_month(year, month)
    )
    return fact.where(is_valid).withColumn("month_no", month_number(year, month))


def lane_activity_periods(fact: DataFrame) -> DataFrame:
    """Return each lane's periods of consecutive months with sales, with the preceding gap and an `ongoing` flag."""
    monthly = with_shuffle_reuse(
        sum_fob_by(filter_dated_lane_rows(fact), *LANE_KEYS, "month_no")
    )
    lane_window = Window.partitionBy(*LANE_KEYS)
    # Gaps and islands: month minus row number is constant over consecutive months, so it identifies the period.
    period_id = F.col("month_no") - F.row_number().over(lane_window.orderBy("month_no"))
    active_months = monthly.withColumn("spell", period_id)
    periods = active_months.groupBy(*LANE_KEYS, "spell").agg(
        F.min("month_no").alias("first"),
        F.max("month_no").alias("last"),
        F.sum("fob_usd").alias("fob_usd"),
    )
    first_month = F.col("first")
    last_month = F.col("last")
    return periods.select(
        *LANE_KEYS,
        month_label(first_month).alias("first_month"),
        month_label(last_month).alias("last_month"),
        (last_month - first_month + 1).cast("int").alias("months"),
        "fob_usd",
        (first_month - F.lag(last_month).over(lane_window.orderBy(first_month)) - 1)
        .cast("int")
        .alias("idle_before"),
        (last_month == monthly.agg(F.max("month_no")).scalar()).alias("ongoing"),
    )
