"""Predict a product's price per kilogram from its destination, origin, date and weight."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.distributed.joins import join_lookup
from stonetrade.functions.months import MONTHS_PER_YEAR
from stonetrade.operators.cleaning import unit_price
from stonetrade.operators.facts import FACT_KEYS
from stonetrade.storage.scratch import materialize

CATEGORICAL_FEATURES = ("country_code", "state", "tariff_code")
# Ridge penalty as a row count: a category with this many rows has its observed effect shrunk by half.
PRIOR_ROWS = 3.0

_NUMERIC_FEATURES = ("one", "years", "log_weight")
_CROSS_PRODUCT_PAIRS = [
    (left, right)
    for left in _NUMERIC_FEATURES
    for right in (*_NUMERIC_FEATURES, "log_price")
]
_BASE_YEAR = 2020


def score_fair_prices(fact: DataFrame, num_iterations: int = 2) -> DataFrame:
    """Return the latest year's fact rows with their `price`, `baseline_price` and `predicted_price`.

    The baseline is the tariff code's geometric mean price in earlier years. A ridge regression on
    those years models log(price / baseline) from time, weight, and an effect per product, country
    and state. It is fitted with `num_iterations` backfitting passes over per-lane aggregates, so the
    effects stay in DataFrames and scale to any cardinality. Rare and unseen categories fall back to
    the baseline. If there is no earlier year, the baseline is null and every prediction is 1.
    """
    features_df = _with_features(fact)
    keys = [f"{feature}_key" for feature in CATEGORICAL_FEATURES]
    cross_products = (
        F.sum(F.col(left) * F.col(right)).alias(f"{left}_{right}")
        for left, right in _CROSS_PRODUCT_PAIRS
    )
    lane_years = materialize(features_df.groupBy("year", *keys).agg(*cross_products))
    latest_year = F.lit(lane_years.agg(F.max("year")).first()[0])
    training_df = lane_years.where(F.col("year") < latest_year)

    mean_log_price = (F.sum("one_log_price") / F.sum("one_one")).alias("log_baseline")
    baselines = materialize(training_df.groupBy("tariff_code_key").agg(mean_log_price))
    global_log_baseline = training_df.agg(mean_log_price).first()[0]
    scoring_df = join_lookup(
        features_df.where(F.col("year") == latest_year), baselines, ["tariff_code_key"]
    )
    scoring_df = scoring_df.withColumn(
        "log_baseline", F.coalesce("log_baseline", F.lit(global_log_baseline))
    )
    prediction = F.lit(1.0)
    if global_log_baseline is not None:
        slopes, effects = _back_fit(
            join_lookup(training_df, baselines, ["tariff_code_key"]),
            keys,
            num_iterations,
        )
        scoring_df = _with_log_price_level(scoring_df, effects)
        prediction = F.exp(F.col("level") + _linear_predictor(slopes, "{}"))
    return scoring_df.select(
        *FACT_KEYS,
        unit_price().alias("price"),
        F.exp("log_baseline").alias("baseline_price"),
        prediction.alias("predicted_price"),
    )


def _with_features(fact: DataFrame) -> DataFrame:
    mid_year = (1 + MONTHS_PER_YEAR) / 2
    month = F.when(
        F.col("month").between(1, MONTHS_PER_YEAR), F.col("month")
    ).otherwise(mid_year)
    return fact.withColumns(
        {
            # Build null-safe join keys, since null is treated as its own category.
            **{
                f"{feature}_key": F.concat_ws("=", F.lit(""), feature)
                for feature in CATEGORICAL_FEATURES
            },
            "one": F.lit(1.0),
            "years": F.col("year").cast("double")
            - _BASE_YEAR
            + month / MONTHS_PER_YEAR,
            "log_weight": F.log("weight_kg"),
            "log_price": F.log("fob_usd") - F.log("weight_kg"),
        }
    )


def _back_fit(
    lanes: DataFrame, keys: list[str], num_iterations: int
) -> tuple[list[float], dict[str, DataFrame]]:
    """Fit the slopes, then each categorical feature's effects, to the residuals of all other terms."""
    slopes = [0.0] * len(_NUMERIC_FEATURES)
    effects = {}
    for _ in range(num_iterations):
        slopes = _fit_slopes(_with_log_price_level(lanes, effects))
        residual = (
            F.col("one_log_price")
            - F.col("one_one") * F.col("level")
            - _linear_predictor(slopes, "one_{}")
        )
        effect = (F.sum(residual) / (F.sum("one_one") + PRIOR_ROWS)).alias("effect")
        for key in keys:
            effects.pop(key, None)
            effects[key] = materialize(
                _with_log_price_level(lanes, effects).groupBy(key).agg(effect)
            )
    return slopes, effects


def _fit_slopes(lanes: DataFrame) -> list[float]:
    residual_products = {
        f"{name}_log_price": F.col(f"{name}_log_price")
        - F.col(f"{name}_one") * F.col("level")
        for name in _NUMERIC_FEATURES
    }
    totals = (
        lanes.withColumns(residual_products)
        .agg(*(F.sum(f"{left}_{right}") for left, right in _CROSS_PRODUCT_PAIRS))
        .first()
    )
    normal_equations = np.reshape(totals, (len(_NUMERIC_FEATURES), -1))
    penalty = np.diag(
        [0.0 if name == "one" else PRIOR_ROWS for name in _NUMERIC_FEATURES]
    )
    return np.linalg.solve(
        normal_equations[:, :-1] + penalty, normal_equations[:, -1]
    ).tolist()


def _with_log_price_level(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    """Add `level`: the log baseline plus the row's categorical effects."""
    df = df.withColumn("level", F.col("log_baseline"))
    for key, effect_df in effects.items():
        df = join_lookup(df, effect_df, [key]).withColumn(
            "level", F.col("level") + F.zeroifnull("effect")
        )
        df = df.drop("effect")
    return df


def _linear_predictor(slopes: list[float], column_pattern: str) -> Column:
    return sum(
        slope * F.col(column_pattern.format(name))
        for slope, name in zip(slopes, _NUMERIC_FEATURES, strict=True)
    )
