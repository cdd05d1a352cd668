"""Monthly exchange rates and conversion from USD to local currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonetrade.functions.months import month_number, parse_month
from stonetrade.functions.numeric import percent, sum_or_zero


def monthly_fx(quotes: DataFrame) -> DataFrame:
    """Return the unweighted mean of each month's quotes, or null if they are all null or NaN."""
    rate = F.when(~F.isnan("usd_brl"), F.col("usd_brl"))
    dated_quotes = quotes.where(F.col("data").isNotNull())
    return dated_quotes.groupBy(
        F.date_format("data", "yyyy-MM").alias("year_month")
    ).agg(F.avg(rate).alias("fx_rate"))


def fallback_fx(rates: DataFrame) -> DataFrame:
    """Return one row with the mean of all monthly rates, used as the fallback for months without a rate."""
    return rates.agg(F.avg("fx_rate").alias("fallback_rate"))


def with_local_currency_value(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add each row's monthly or fallback rate as `fx_rate`, and `fob_usd` converted at that rate as `fob_brl`.

    The month is taken from `year` and `month` if present, otherwise from `year_month`.
    """
    rate = F.coalesce("fx_rate", fallback_fx(rates).scalar())
    with_rate_df = _join_monthly_rate(df, rates).select(
        *df.columns, rate.alias("fx_rate")
    )
    return with_rate_df.withColumn("fob_brl", F.col("fob_usd") * F.col("fx_rate"))


def rate_coverage(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Report the number of months and USD value missing an exchange rate per year, with the fallback rate used."""
    monthly_df = fact.groupBy("year", "year_month").agg(
        F.sum("fob_usd").alias("fob_usd")
    )
    is_rate_missing = F.col("fx_rate").isNull()
    fallback_fob = sum_or_zero(F.when(is_rate_missing, F.col("fob_usd")))
    yearly_df = (
        _join_monthly_rate(monthly_df, rates)
        .groupBy("year")
        .agg(
            F.sum("fob_usd").alias("fob_usd"),
            F.count(F.when(is_rate_missing, F.col("year_month"))).alias(
                "months_without_rate"
            ),
            fallback_fob.alias("fallback_fob_usd"),
            percent(fallback_fob, F.sum("fob_usd")).alias("fallback_pct"),
        )
    )
    return yearly_df.withColumn("fallback_rate", fallback_fx(rates).scalar())


def forward_fill_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the latest rate as of each row's `year_month`, the month of that rate, and the converted `fob_usd`.

    This is an as-of join. The rates (twelve per year) are collected into one sorted array, so `df` is
    neither shuffled nor sorted. Each row scans that array, so aggregate `df` by month first.
    """
    valid_rates = rates.where(F.col("fx_rate").isNotNull())
    rate_history = valid_rates.agg(
        F.sort_array(F.collect_list(F.struct("year_month", "fx_rate")))
    ).scalar()
    rates_to_date = F.filter(
        "history", lambda rate: rate["year_month"] <= F.col("year_month")
    )
    filled_df = df.withColumn("history", rate_history).withColumn(
        "carried", F.try_element_at(rates_to_date, F.lit(-1))
    )
    return filled_df.select(
        *df.columns,
        F.col("carried.year_month").alias("rate_month"),
        F.col("carried.fx_rate").alias("carried_rate"),
        (F.col("fob_usd") * F.col("carried.fx_rate")).alias("carried_fob_brl"),
    )


def _join_monthly_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    parsed_month = parse_month(F.col("year_month"))
    # A numeric join key avoids formatting and hashing a string for every record.
    join_key = (
        month_number(F.col("year"), F.col("month"))
        if "month" in df.columns
        else parsed_month
    )
    # Safe to broadcast: there are at most twelve rates per year, regardless of export volume.
    lookup = F.broadcast(rates.select(parsed_month.alias("rate_month_no"), "fx_rate"))
    return df.join(lookup, join_key == F.col("rate_month_no"), "left")
