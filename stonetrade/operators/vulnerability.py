"""Export vulnerability metrics: destination concentration, product concentration and seasonality.

Concentration is the Herfindahl-Hirschman index (HHI): the sum of squared shares, from 1/n for n
equal members up to 1 for a single one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.distributed.ranking import label_of_largest
from stonetrade.functions.months import (
    is_calendar_month,
    month_label,
    month_number,
    explode_trailing_windows,
)
from stonetrade.functions.numeric import round_half_up
from stonetrade.operators.facts import sum_fob_by

INDEX_DECIMALS = 4
MEMBER_COLUMNS = ("country_name", "tariff_desc", "month")


@dataclass(frozen=True)
class IndexRules:
    """Component weights and risk thresholds for the vulnerability index."""

    destination_weight: Decimal = Decimal("0.5")
    product_weight: Decimal = Decimal("0.3")
    seasonality_weight: Decimal = Decimal("0.2")
    medium_risk: Decimal = Decimal("0.35")
    high_risk: Decimal = Decimal("0.65")


STANDARD_RULES = IndexRules()


def herfindahl(value: Column) -> Column:
    """Return the HHI aggregate over one row per member, written as a ratio of sums to avoid a window."""
    return F.try_divide(F.sum(value * value), F.sum(value) * F.sum(value))


def top_share(value: Column) -> Column:
    """Return an aggregate for the largest member's share of the total. Expects one row per member."""
    return F.try_divide(F.max(value), F.sum(value))


def index_components(fact: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """Compute the three index components and the top destination per `keys` in one scan of the fact table.

    Countries are grouped by name and products by description; a null name, description or month
    forms its own group. Seasonality is the coefficient of variation of the monthly totals.
    """
    return components_from_totals(member_totals(fact, keys), keys)


def member_totals(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum FOB value per `keys` into `fob_by_<member>`, with one grouping set each for country, product and month."""
    return fact.groupingSets(
        [[*keys, member] for member in MEMBER_COLUMNS], *keys, *MEMBER_COLUMNS
    ).agg(
        *(
            F.when(F.grouping(member) == 0, F.sum("fob_usd")).alias(f"fob_by_{member}")
            for member in MEMBER_COLUMNS
        )
    )


def components_from_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `index_components` from the output of `member_totals`."""
    by_country, by_product, by_month = (
        F.col(f"fob_by_{member}") for member in MEMBER_COLUMNS
    )
    monthly_cv = F.coalesce(
        F.try_divide(F.stddev_samp(by_month), F.avg(by_month)), F.lit(0.0)
    )
    return totals.groupBy(*keys).agg(
        round_half_up(herfindahl(by_country), INDEX_DECIMALS).alias("hhi_destination"),
        round_half_up(herfindahl(by_product), INDEX_DECIMALS).alias("hhi_product"),
        round_half_up(monthly_cv, INDEX_DECIMALS).alias("seasonality"),
        F.count(by_country).alias("countries"),
        label_of_largest(F.col("country_name"), by_country).alias("top_country"),
        top_share(by_country).alias("top_share"),
    )


def hhi_destination(components: DataFrame) -> DataFrame:
    """Select the destination HHI and country count per year."""
    return components.select("year", "hhi_destination", "countries")


def hhi_product(components: DataFrame) -> DataFrame:
    """Select the product HHI per year."""
    return components.select("year", "hhi_product")


def seasonality(components: DataFrame) -> DataFrame:
    """Select the seasonality (coefficient of variation of monthly exports) per year."""
    return components.select("year", "seasonality")


def score_components(
    components: DataFrame, rules: IndexRules = STANDARD_RULES
) -> DataFrame:
    """Add `index_value` and `risk_level`.

    The weighted sum uses decimal arithmetic on the published, rounded components, so it is reproducible
    by hand and floating-point error cannot push a value below a threshold. Seasonality is capped at 1.
    """
    decimal_type = "decimal(12,4)"
    score = (
        F.col("hhi_destination").cast(decimal_type) * rules.destination_weight
        + F.col("hhi_product").cast(decimal_type) * rules.product_weight
        + F.least("seasonality", F.lit(1.0)).cast(decimal_type)
        * rules.seasonality_weight
    )
    level = (
        F.when(score >= rules.high_risk, "HIGH")
        .when(score >= rules.medium_risk, "MEDIUM")
        .otherwise("LOW")
    )
    return components.withColumns(
        {
            "index_value": F.round(score, INDEX_DECIMALS).cast("double"),
            "risk_level": level,
        }
    )


_INDEX_COLUMNS = (
    "hhi_destination",
    "hhi_product",
    "seasonality",
    "countries",
    "index_value",
    "risk_level",
)


def yearly_index(
    components: DataFrame, rules: IndexRules = STANDARD_RULES
) -> DataFrame:
    """Compute the index for each non-null year from the output of `index_components`."""
    return score_components(components.where(F.col("year").isNotNull()), rules).select(
        "year", *_INDEX_COLUMNS
    )


def vulnerability_index(
    fact: DataFrame, rules: IndexRules = STANDARD_RULES
) -> DataFrame:
    """Compute the index and its components for each non-null year."""
    return yearly_index(index_components(fact), rules)


def state_vulnerability_index(
    fact: DataFrame, rules: IndexRules = STANDARD_RULES
) -> DataFrame:
    """Compute the index and top destination for each non-null state and year."""
    keys = ["year", "state"]
    valid_rows = fact.where(F.col("year").isNotNull() & F.col("state").isNotNull())
    scored = score_components(index_components(valid_rows, keys), rules)
    return scored.select(*keys, *_INDEX_COLUMNS, "top_country", "top_share")


def destination_concentration(buyers: DataFrame) -> DataFrame:
    """Compute each year's total, HHI and top destination. Expects one row per year and `country_name`."""
    fob_usd = F.col("fob_usd")
    return buyers.groupBy("year").agg(
        F.sum(fob_usd).alias("fob_usd"),
        F.count("*").alias("countries"),
        round_half_up(herfindahl(fob_usd), INDEX_DECIMALS).alias("hhi_destination"),
        label_of_largest(F.col("country_name"), fob_usd).alias("top_country"),
        top_share(fob_usd).alias("top_share"),
    )


def rolling_destination_concentration(fact: DataFrame, months: int = 12) -> DataFrame:
    """Compute the destination HHI over a trailing window of `months` for each tariff code and month with sales."""
    year, month = F.col("year"), F.col("month")
    valid_rows = fact.where(is_calendar_month(year, month))
    monthly_totals = sum_fob_by(
        valid_rows,
        "tariff_code",
        "country_name",
        month_number(year, month).alias("month_no"),
    )
    # Repartition by tariff code and country first, so the exploded rows aggregate without a shuffle.
    exploded = monthly_totals.repartition("tariff_code", "country_name").withColumn(
        "window_end", explode_trailing_windows(F.col("month_no"), months)
    )
    country_totals = exploded.groupBy("tariff_code", "country_name", "window_end").agg(
        F.sum("fob_usd").alias("fob_usd"), F.max("month_no").alias("last_sale")
    )
    fob_usd = F.col("fob_usd")
    window_stats = country_totals.groupBy("tariff_code", "window_end").agg(
        F.sum(fob_usd).alias("fob_usd"),
        F.count("*").alias("countries"),
        herfindahl(fob_usd).alias("hhi"),
        top_share(fob_usd).alias("top_share"),
        F.max("last_sale").alias("last_sale"),
    )
    return window_stats.where(F.col("last_sale") == F.col("window_end")).select(
        "tariff_code",
        month_label(F.col("window_end")).alias("year_month"),
        "fob_usd",
        "countries",
        "hhi",
        "top_share",
    )
