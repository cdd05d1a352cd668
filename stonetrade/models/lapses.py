"""Predict which trade lanes will lapse, meaning they have no sales in the following year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.functions.months import MONTHS_PER_YEAR
from stonetrade.operators.lanes import LANE_KEYS
from stonetrade.storage.scratch import materialize


def predict_lapses(fact: DataFrame, training_years: int | None = None) -> DataFrame:
    """Return the `lapsed` outcome and its predicted probability for each lane in the year before the latest.

    A logistic regression is trained on each lane's trade recency, frequency and value in earlier
    years. No data from the latest year leaks into the features or training labels. Training uses
    all years with a known outcome, or the last `training_years` of them.
    """
    lane_years = materialize(_build_lane_year_features(fact))
    years_back = F.lit(lane_years.agg(F.max("year")).first()[0]).cast("bigint") - F.col(
        "year"
    )
    is_training = (
        years_back >= 2
        if training_years is None
        else years_back.between(2, training_years + 1)
    )
    probability = _fit_lapse_probability(lane_years.where(is_training))
    return lane_years.where(years_back == 1).select(
        *LANE_KEYS,
        F.col("fob_usd").alias("prior_fob"),
        "lapsed",
        probability.alias("lapse_probability")
    )


def _fit_lapse_probability(training_df: DataFrame) -> Column:
    """Fit the model and return the lapse probability as an expression over `_build_lane_year_features` rows."""
    if not training_df.agg(F.bool_or("lapsed") & ~F.bool_and("lapsed")).first()[0]:
        # Without both classes to train on, fall back to a heuristic: more active months means lower risk.
        return 1 / (1 + F.col("active_months"))
    labeled_df = training_df.select(
        array_to_vector("inputs").alias("features"),
        F.col("lapsed").cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(labeled_df)
    terms = (
        weight * F.col("inputs")[i]
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_lane_year_features(fact: DataFrame) -> DataFrame:
    """Return one row per lane and year with sales, with features as of year end (`inputs`) and the `lapsed` label."""
    valid_df = fact.where(
        F.col("year").isNotNull()
        & F.col("state").isNotNull()
        & F.col("country_code").isNotNull()
    )
    month = F.when(
        F.col("month").between(1, MONTHS_PER_YEAR), F.col("month")
    ).otherwise(0)
    # A bitmask counts distinct months without a second shuffle; bit 0 represents an unknown month.
    month_bitmask = F.bit_or(F.pow(2, month).cast("int"))
    yearly_df = valid_df.groupBy(*LANE_KEYS, "year").agg(
        F.sum("fob_usd").alias("fob_usd"),
        F.bit_count(month_bitmask).alias("active_months"),
        F.max(month).alias("last_month"),
    )
    lane_window = Window.partitionBy(*LANE_KEYS).orderBy(F.col("year").cast("bigint"))
    prior_year_months, earlier_months, next_year_months = (
        F.coalesce(
            F.sum("active_months").over(lane_window.rangeBetween(*bounds)), F.lit(0)
        )
        for bounds in ((-1, -1), (Window.unboundedPreceding, -2), (1, 1))
    )
    log_features = map(
        F.log1p,
        (F.col("active_months"), prior_year_months, earlier_months, F.col("fob_usd")),
    )
    features = F.array(*log_features, F.col("last_month") / MONTHS_PER_YEAR)
    return yearly_df.withColumns({"inputs": features, "lapsed": next_year_months == 0})
