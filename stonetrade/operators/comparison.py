"""Compare exports between two years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.distributed.ranking import top_n_per_group, with_position
from stonetrade.functions.months import MONTHS_PER_YEAR, is_calendar_month, month_number
from stonetrade.functions.numeric import percent, round_half_even, sum_or_zero
from stonetrade.operators.overview import dimension_values

DIMENSIONS = ("country_name", "tariff_desc", "state", "month")

MILLION = 1e6
HALF_CENT = 0.005

_METRIC_COLUMNS = ("fob_base", "fob_target", "change_abs", "change_pct")


def compare_years(
    fact: DataFrame,
    base_year: int | None = None,
    target_year: int | None = None,
    dimension: str | None = None,
    distinct_keys: DataFrame | None = None,
) -> DataFrame:
    """Return both years' FOB value and the change for each member of `dimension`, or of all four dimensions.

    The target year defaults to the latest, and the base year to the last year with data before the target.
    A zero base value is replaced by 1 in the denominator, so new business shows as a very
    large percentage rather than null.
    """
    if dimension is not None and dimension not in DIMENSIONS:
        raise ValueError(f"dimension must be one of {DIMENSIONS}, not {dimension!r}")
    dimension_columns = [
        F.col(name).cast("string").alias(name)
        for name in ([dimension] if dimension else DIMENSIONS)
    ]
    unpivoted_df = _filter_compared_years(
        fact, base_year, target_year, distinct_keys
    ).unpivot(
        ["year", "base_year", "target_year", "fob_usd"],
        dimension_columns,
        "dimension",
        "member",
    )
    totals = unpivoted_df.groupBy(
        "dimension", "member", "base_year", "target_year"
    ).agg(
        _sum_fob_for_year("base_year").alias("fob_base"),
        _sum_fob_for_year("target_year").alias("fob_target"),
    )
    base = F.col("fob_base")
    change = F.col("fob_target") - base
    change_pct = round_half_even(
        percent(change, F.when(base == 0, 1.0).otherwise(base)), 1
    )
    return totals.withColumns({"change_abs": change, "change_pct": change_pct})


def comparison_totals(
    fact: DataFrame,
    base_year: int | None = None,
    target_year: int | None = None,
    distinct_keys: DataFrame | None = None,
) -> DataFrame:
    """Return one row with both years' totals and the change. The percentage change is 0 if the base is 0."""
    filtered_df = _filter_compared_years(fact, base_year, target_year, distinct_keys)
    sums = _sum_fob_for_year("base_year").alias("total_base"), _sum_fob_for_year(
        "target_year"
    ).alias("total_target")
    if base_year is None or target_year is None:
        totals = filtered_df.groupBy("base_year", "target_year").agg(*sums)
    else:
        # When both years are given, a global aggregation returns totals even if neither year has data.
        totals = filtered_df.agg(
            F.lit(base_year).alias("base_year"),
            F.lit(target_year).alias("target_year"),
            *sums,
        )
    base = F.col("total_base")
    change = F.col("total_target") - base
    change_pct = F.when(base > 0, percent(change, base)).otherwise(0.0)
    return totals.withColumns({"change_abs": change, "change_pct": change_pct})


def comparison_leaders(comparison: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` members of each dimension with the highest value in the target year."""
    return _top_members(comparison, F.desc("fob_target"), n)


def comparison_laggards(comparison: DataFrame, n: int = 15) -> DataFrame:
    """Return the `n` members of each dimension with the lowest percentage change, which may still be positive."""
    return _top_members(comparison, F.asc("change_pct"), n)


def format_comparison(comparison: DataFrame) -> DataFrame:
    """Format the comparison as report text, such as `US$ 1.2M` and `+3.4%`, ranked by target-year value."""
    sign = F.when(F.col("change_abs") < 0, "-").otherwise("+")

    def to_abs_millions(column: str) -> Column:
        return round_half_even(F.abs(column) / MILLION, 1)

    return with_position(
        comparison, ["dimension"], [F.desc("fob_target"), F.asc_nulls_last("member")]
    ).select(
        "dimension",
        "member",
        "position",
        F.format_string("US$ %.1fM", to_abs_millions("fob_base")).alias("base_text"),
        F.format_string("US$ %.1fM", to_abs_millions("fob_target")).alias(
            "target_text"
        ),
        F.format_string("%s%.1f%%", sign, F.abs("change_pct")).alias("change_pct_text"),
        F.format_string("US$ %s%.1fM", sign, to_abs_millions("change_abs")).alias(
            "change_abs_text"
        ),
    )


def year_to_date_movers(
    fact: DataFrame, distinct_keys: DataFrame | None = None
) -> DataFrame:
    """Compare each country's year-to-date value with the same period a year earlier and classify the change."""
    year, month = F.col("year"), F.col("month")
    valid_df = fact.where(is_calendar_month(year, month))
    latest_month = (
        (distinct_keys or fact)
        .where(is_calendar_month(year, month))
        .agg(F.max(month_number(year, month)))
        .scalar()
    )
    with_bounds_df = valid_df.withColumn("latest", latest_month).withColumns(
        {
            "target_year": F.floor(F.col("latest") / MONTHS_PER_YEAR),
            "base_year": F.floor(F.col("latest") / MONTHS_PER_YEAR) - 1,
            "through_month": (F.pmod("latest", F.lit(MONTHS_PER_YEAR)) + 1).cast("int"),
        }
    )
    in_period = (year >= F.col("base_year")) & (month <= F.col("through_month"))
    totals = (
        with_bounds_df.where(in_period & F.col("country_code").isNotNull())
        .groupBy("country_code", "through_month")
        .agg(
            _sum_fob_for_year("base_year").alias("fob_base"),
            _sum_fob_for_year("target_year").alias("fob_target"),
        )
    )
    base = F.col("fob_base")
    target = F.col("fob_target")
    movement = (
        F.when(base == 0, "NEW")
        .when(target == 0, "LOST")
        .when(target >= 2 * base, "DOUBLED")
        .when(target < base, "DOWN")
        .otherwise("UP")
    )
    return totals.withColumns(
        {"change_pct": percent(target - base, base), "movement": movement}
    )


def price_volume_fx_effects(fact: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in local-currency revenue per country and product into three effects.

    The volume effect is applied first, at the prior year's price and rate, followed by the USD price
    and then the exchange rate. The effects sum to the total change. Amounts under half a cent are set to 0.
    """
    group_keys = ("country_code", "tariff_code")
    valid_df = fact.where(F.col("year").isNotNull() & F.col("country_code").isNotNull())
    metrics = F.struct(
        "year",
        F.sum("fob_brl").alias("revenue"),
        F.sum("weight_kg").alias("volume"),
        (F.sum("fob_usd") / F.sum("weight_kg")).alias("price"),
        (F.sum("fob_brl") / F.sum("fob_usd")).alias("rate"),
    )
    yearly_df = valid_df.groupBy("year", *group_keys).agg(metrics.alias("now"))
    lagged_df = yearly_df.withColumn(
        "before", F.lag("now").over(Window.partitionBy(*group_keys).orderBy("year"))
    )
    current, prior = F.col("now"), F.col("before")
    amounts = {
        "change_brl": current["revenue"] - prior["revenue"],
        "volume_effect": (current["volume"] - prior["volume"])
        * prior["price"]
        * prior["rate"],
        "price_effect": current["volume"]
        * (current["price"] - prior["price"])
        * prior["rate"],
        "fx_effect": current["volume"]
        * current["price"]
        * (current["rate"] - prior["rate"]),
    }
    return lagged_df.where(prior["year"] + 1 == current["year"]).select(
        "year",
        *group_keys,
        *(
            F.when(F.abs(amount) < HALF_CENT, 0.0).otherwise(amount).alias(name)
            for name, amount in amounts.items()
        ),
    )


def _filter_compared_years(
    fact: DataFrame,
    base_year: int | None,
    target_year: int | None,
    distinct_keys: DataFrame | None,
) -> DataFrame:
    """Filter to the two compared years and add them as the `base_year` and `target_year` columns."""
    years = dimension_values(distinct_keys or fact, "year")
    if target_year is None:
        last_two_years = years.orderBy(F.desc("year")).limit(2)
        default_years = last_two_years.agg(
            F.struct(F.min("year").alias("base"), F.max("year").alias("target"))
        ).scalar()
        base = default_years["base"]
        target = default_years["target"]
    else:
        target = F.lit(target_year)
        base = F.coalesce(
            years.where(F.col("year") < target).agg(F.max("year")).scalar(), target
        )
    if base_year is not None:
        base = F.lit(base_year)
    filtered_df = fact.where((F.col("year") == base) | (F.col("year") == target))
    return filtered_df.withColumns({"base_year": base, "target_year": target})


def _sum_fob_for_year(year_column: str) -> Column:
    return sum_or_zero(F.when(F.col("year") == F.col(year_column), F.col("fob_usd")))


def _top_members(comparison: DataFrame, order: Column, n: int) -> DataFrame:
    return top_n_per_group(comparison, ["dimension"], order, ["member"], n).select(
        "rank", "dimension", "member", *_METRIC_COLUMNS
    )
