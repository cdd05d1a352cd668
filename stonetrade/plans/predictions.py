"""Forecasts, fair prices, segments and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from stonetrade.models import fair_price, forecast, lapses, recommendations, segments
from stonetrade.plans.layers import open_layers


def forecast_destination_exports(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backtest each country's export forecast against actuals, holding out the last 12 months."""
    return forecast.backtest_forecast(open_layers(spark, data_dir, lake_dir).exports)


def next_year_export_forecast(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Forecast exports per country for the 12 months after the data ends."""
    return forecast.forecast_next_year(open_layers(spark, data_dir, lake_dir).exports)


def fair_price_model(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Predict the price per kilogram for the latest year's fact rows with a model trained on earlier years."""
    return fair_price.score_fair_prices(
        open_layers(spark, data_dir, lake_dir).dollar_fact
    )


def destination_segments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Cluster destination countries into five segments by product mix."""
    return segments.destination_segments(open_layers(spark, data_dir, lake_dir).exports)


def lane_lapse_prediction(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    training_years: int | None = None
) -> DataFrame:
    """Predict the probability that each prior-year lane (state, country, product) has no sales in the latest year."""
    return lapses.predict_lapses(
        open_layers(spark, data_dir, lake_dir).exports, training_years
    )


def recommend_products_for_markets(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recommend 10 products each destination has not yet bought, based on purchases by similar countries."""
    return recommendations.recommend_products(
        open_layers(spark, data_dir, lake_dir).exports
    )
