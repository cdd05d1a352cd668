"""Forecast each country's monthly purchases twelve months ahead.

A single country's history is too short and noisy to estimate seasonality or trend, so both are pooled
across countries. Only the level is estimated per country, as the interquartile mean of its last
twelve seasonally adjusted months, which is robust to a single very large shipment.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.functions.months import (
    MONTHS_PER_YEAR,
    is_calendar_month,
    month_label,
    month_number,
)
from stonetrade.functions.numeric import sum_or_zero
from stonetrade.functions.shaping import array_sum
from stonetrade.operators.facts import sum_fob_by
from stonetrade.storage.scratch import materialize

# Seasonal effects are averaged with this many non-seasonal years, shrinking them when data is sparse.
PRIOR_YEARS = 10


def forecast_next_year(fact: DataFrame) -> DataFrame:
    """Forecast the twelve months after the latest in `fact`, with prior-year values as a naive baseline."""
    monthly_df = _monthly_series(fact)
    return _select_with_year_month(
        _forecast_from_origin(monthly_df, _latest_month(monthly_df)),
        "naive_fob",
        "forecast_fob",
    )


def backtest_forecast(fact: DataFrame) -> DataFrame:
    """Forecast the last twelve months from earlier data and return the result alongside the actuals."""
    monthly_df = _monthly_series(fact)
    forecast = _forecast_from_origin(
        monthly_df, _latest_month(monthly_df) - MONTHS_PER_YEAR
    )
    actuals = monthly_df.withColumnRenamed("fob_usd", "actual_fob")
    joined_df = forecast.join(actuals, ["country_code", "month_no"], "left").fillna(
        {"actual_fob": 0.0}
    )
    return _select_with_year_month(joined_df, "actual_fob", "naive_fob", "forecast_fob")


def _monthly_series(fact: DataFrame) -> DataFrame:
    year, month = F.col("year"), F.col("month")
    valid_df = fact.where(
        F.col("country_code").isNotNull() & is_calendar_month(year, month)
    )
    return materialize(
        sum_fob_by(
            valid_df, "country_code", month_number(year, month).alias("month_no")
        )
    )


def _latest_month(monthly_df: DataFrame) -> int:
    return monthly_df.agg(F.max("month_no")).first()[0] or 0


def _forecast_from_origin(monthly_df: DataFrame, origin: int) -> DataFrame:
    """Forecast twelve months for each country with exports up to month `origin`, using no later data."""
    yearly_df = _trailing_years(monthly_df, origin)
    log_seasonality, log_growth = _fit_seasonality_and_growth(yearly_df)

    def seasonal_trend_factor(month_index: Column, years_ahead: int) -> Column:
        return F.exp(F.lit(log_seasonality)[month_index] + log_growth * years_ahead)

    no_sales = F.array_repeat(F.lit(0.0), MONTHS_PER_YEAR)
    last_year_sales = F.coalesce(
        F.max(F.when(F.col("years_back") == 0, F.col("months"))), no_sales
    )
    deseasonalized = F.sort_array(
        F.transform("months", lambda value, i: value / seasonal_trend_factor(i, 0))
    )
    interquartile_values = F.slice(
        deseasonalized, MONTHS_PER_YEAR // 4 + 1, MONTHS_PER_YEAR // 2
    )
    countries = yearly_df.groupBy("country_code").agg(last_year_sales.alias("months"))
    country_months = countries.withColumn("level", _mean(interquartile_values)).select(
        "country_code", "level", F.posexplode("months").alias("slot", "naive_fob")
    )
    month_index = F.col("slot").cast("bigint")
    return country_months.withColumns(
        {
            "month_no": origin + 1 + month_index,
            "forecast_fob": F.col("level") * seasonal_trend_factor(month_index, 1),
        }
    )


def _trailing_years(monthly_df: DataFrame, origin: int) -> DataFrame:
    """Build a `months` array per country and trailing year from `origin`, with 0 for months without sales."""
    month_lag = origin - F.col("month_no")
    monthly_totals = (
        sum_or_zero(
            F.when(month_lag % MONTHS_PER_YEAR == months_back, F.col("fob_usd"))
        )
        for months_back in reversed(range(MONTHS_PER_YEAR))
    )
    years_back = F.floor(month_lag / MONTHS_PER_YEAR).alias("years_back")
    return (
        monthly_df.where(month_lag >= 0)
        .groupBy("country_code", years_back)
        .agg(F.array(*monthly_totals).alias("months"))
    )


def _fit_seasonality_and_growth(yearly_df: DataFrame) -> tuple[list[float], float]:
    """Estimate the twelve seasonal effects and year-over-year growth on a log scale.

    Only years with sales in every month are used. The seasonal effects include within-year growth.
    Booms and downturns are correlated across countries, so growth is only extrapolated to the extent
    that it is consistent across years: it is shrunk by its standard error across them, possibly to zero.
    """
    log_sales_df = yearly_df.where(F.array_min("months") > 0).withColumn(
        "logs", F.transform("months", F.ln)
    )
    prior_year_window = (
        Window.partitionBy("country_code").orderBy("years_back").rangeBetween(1, 1)
    )
    growth_df = log_sales_df.withColumn("level", _mean(F.col("logs"))).withColumn(
        "growth", F.col("level") - F.first("level").over(prior_year_window)
    )
    month_indices = range(MONTHS_PER_YEAR)
    yearly_stats = growth_df.groupBy("years_back").agg(
        F.count("*").alias("countries"),
        F.array(
            *(F.sum(F.col("logs")[i] - F.col("level")) for i in month_indices)
        ).alias("effects"),
        F.avg("growth").alias("growth"),
    )
    seasonality = (
        sum_or_zero(F.col("effects")[i]) / (sum_or_zero("countries") + PRIOR_YEARS)
        for i in month_indices
    )
    trend = F.avg("growth")
    shrinkage = F.try_divide(F.var_samp("growth"), F.count("growth") * trend * trend)
    growth = F.when(shrinkage < 1, trend * (1 - shrinkage)).otherwise(0.0)
    return tuple(
        yearly_stats.agg(
            F.array(*seasonality).alias("season"), growth.alias("growth")
        ).first()
    )


def _mean(values: Column) -> Column:
    return array_sum(values) / F.array_size(values)


def _select_with_year_month(df: DataFrame, *metric_columns: str) -> DataFrame:
    return df.select(
        "country_code",
        month_label(F.col("month_no")).alias("year_month"),
        *metric_columns
    )
