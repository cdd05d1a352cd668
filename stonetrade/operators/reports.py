"""Summary reports built from the gold and metric tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.functions.months import label_year
from stonetrade.functions.numeric import percent, round_half_up
from stonetrade.operators.facts import BILLION, filter_latest_year
from stonetrade.operators.vulnerability import INDEX_DECIMALS


def index_history(index: DataFrame) -> DataFrame:
    """Return the vulnerability index sorted by year."""
    return index.orderBy("year")


def latest_index_change(index: DataFrame) -> DataFrame:
    """Return the latest year's index and its change from the previous available year, or from 0 if there is none."""
    last_two_years = index.orderBy(F.desc("year")).limit(2)
    latest = last_two_years.agg(
        *(
            F.max_by(column, "year").alias(column)
            for column in ("year", "index_value", "risk_level")
        ),
        F.when(F.count("*") == 2, F.min_by("index_value", "year"))
        .otherwise(0.0)
        .alias("previous_index"),
    )
    change = round_half_up(
        F.col("index_value") - F.col("previous_index"), INDEX_DECIMALS
    )
    return latest.where(F.col("year").isNotNull()).withColumn("index_change", change)


def latest_top_destinations(ranking: DataFrame, n: int) -> DataFrame:
    """Return the top `n` destinations for the latest year in the ranking."""
    top_rows = (
        ranking.where(F.col("year").isNotNull())
        .orderBy(F.desc("year"), "rank")
        .limit(n)
    )
    # The unpartitioned window runs over at most `n` rows. Drop earlier years if the latest has fewer than `n`.
    with_latest_year = top_rows.withColumn(
        "latest", F.max("year").over(Window.partitionBy())
    )
    return with_latest_year.where(F.col("year") == F.col("latest")).drop("latest")


def top_destination_shares(ranking: DataFrame, n: int = 8) -> DataFrame:
    """Return the latest year's top `n` destinations with their shares of all exports and of the top-`n` total."""
    pct_of_top = percent(
        F.col("fob_usd"), F.sum("fob_usd").over(Window.partitionBy("year"))
    )
    return latest_top_destinations(ranking, n).select(
        "rank",
        "year",
        "country_name",
        "continent",
        "fob_usd",
        "pct_total",
        pct_of_top.alias("pct_of_top"),
    )


def destination_rollup(ranking: DataFrame, n: int = 12) -> DataFrame:
    """Build treemap nodes for the latest year's top `n` destinations, with subtotals by continent.

    A continent's `pct_total` is the FOB-weighted mean of its countries' shares and sets its tile colour.
    """
    is_subtotal = F.grouping("country_name") == 1
    weighted_share = F.sum(F.col("pct_total") * F.col("fob_usd")) / F.sum("fob_usd")
    nodes = (
        latest_top_destinations(ranking, n)
        .groupingSets(
            [["continent", "country_name"], ["continent"]], "continent", "country_name"
        )
        .agg(
            F.when(is_subtotal, "continent").otherwise("country").alias("node"),
            F.sum("fob_usd").alias("fob_usd"),
            F.when(is_subtotal, weighted_share)
            .otherwise(F.max("pct_total"))
            .alias("pct_total"),
        )
    )
    return nodes.select("node", "continent", "country_name", "fob_usd", "pct_total")


def executive_summary(
    totals: DataFrame, index: DataFrame, ranking: DataFrame, n: int = 3
) -> DataFrame:
    """Summarize the latest year in one row: FOB value, country count, vulnerability and top `n` destinations."""
    share = F.round(F.col("pct_total").cast("decimal(9,2)"), 1)
    label = F.format_string(
        "%s (%s%%)", F.coalesce("country_name", F.lit("None")), share.cast("string")
    )
    sorted_labels = F.sort_array(
        F.collect_list(F.struct("rank", label.alias("mention")))
    )["mention"]
    top_by_year = ranking.where(F.col("rank") <= n).groupBy("year")
    destinations = top_by_year.agg(
        F.array_join(sorted_labels, ", ").alias("top_destinations")
    )
    summary = (
        filter_latest_year(totals)
        .join(index.drop("countries"), "year")
        .join(destinations, "year")
    )
    fob_bn = round_half_up(F.col("total_fob_usd") / BILLION, 2).alias("fob_bn")
    return summary.select(
        "year", fob_bn, "countries", "index_value", "risk_level", "top_destinations"
    )


def yearly_indicators(
    totals: DataFrame,
    index: DataFrame,
    production: DataFrame | None,
    prices: DataFrame | None,
) -> DataFrame:
    """Return export value, vulnerability, tonnes mined and bulletin FOB value for each export year.

    `mined_tonnes` and `bulletin_fob_usd` are null if their source table is None.
    """
    yearly = totals.select("year", "total_fob_usd", "total_fob_brl").join(
        index.select("year", "index_value", "risk_level"), "year"
    )
    yearly = _with_yearly_sum(
        yearly, "mined_tonnes", production, F.col("year"), "production_tonnes"
    )
    return _with_yearly_sum(
        yearly, "bulletin_fob_usd", prices, label_year(F.col("year_month")), "fob_usd"
    )


def sector_yearbook(
    totals: DataFrame, production: DataFrame, industry: DataFrame, prices: DataFrame
) -> DataFrame:
    """Full outer join exports, mining output and jobs by year, and add the bulletin price where available."""
    exports = totals.select(
        "year",
        F.col("total_tonnes").alias("export_tonnes"),
        F.col("total_fob_brl").alias("export_brl"),
    )
    mining = production.groupBy("year").agg(
        F.sum("production_tonnes").alias("mined_tonnes")
    )
    jobs = industry.groupBy(F.col("ano").try_cast("int").alias("year")).agg(
        F.try_sum("empregos_diretos").alias("jobs")
    )
    bulletins = (
        prices.where(F.col("price").isNotNull())
        .groupBy(label_year(F.col("year_month")).alias("year"))
        .agg(F.try_divide(F.sum("fob_usd"), F.sum("volume_m2")).alias("bulletin_price"))
    )
    yearly = (
        exports.join(mining, "year", "full")
        .join(jobs, "year", "full")
        .where(F.col("year").isNotNull())
    )
    return yearly.join(bulletins, "year", "left").withColumns(
        {
            "export_share": F.try_divide("export_tonnes", "mined_tonnes"),
            "brl_per_job": F.try_divide("export_brl", "jobs"),
        }
    )


def _with_yearly_sum(
    yearly: DataFrame, name: str, source: DataFrame | None, year: Column, measure: str
) -> DataFrame:
    if source is None:
        return yearly.withColumn(name, F.lit(None).cast("double"))
    return yearly.join(
        source.groupBy(year.alias("year")).agg(F.sum(measure).alias(name)),
        "year",
        "left",
    )
