"""Opportunity scoring for target markets, based on size, growth, risk and untapped market share."""

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stonetrade.distributed.ranking import rank_within_group
from stonetrade.functions.numeric import round_half_up
from stonetrade.functions.text import plain_form
from stonetrade.operators.facts import BILLION, sum_fob_by, filter_latest_year
from stonetrade.operators.selection import Filters, apply_filters, fill_missing_filters
from stonetrade.schemas import TABLE_SCHEMAS

# Score weights and the market share thresholds that determine a market's status.
SIZE_WEIGHT = 0.4
GROWTH_WEIGHT = 0.3
RISK_WEIGHT = 0.3
DEVELOPING_SHARE = 0.05
MATURE_SHARE = 0.15
# The market share assumed to be attainable.
TARGET_SHARE = 0.08

RADAR_COLUMNS = (
    "market",
    "country_name",
    "size_bn",
    "growth",
    "risk",
    "exports_bn",
    "score",
    "status",
)

_NGRAM_LENGTH = 4


def market_dimension(
    spark: SparkSession, rows: Iterable[tuple[str, float, float, float]]
) -> DataFrame:
    """Create a `target_markets` table from (name, size in billions of USD, growth, risk) tuples."""
    return spark.createDataFrame(list(rows), TABLE_SCHEMAS["target_markets"])


def latest_year_exports(fact: DataFrame, outline: DataFrame | None = None) -> DataFrame:
    """Sum export value by country name for the latest year, even if that year is incomplete."""
    return sum_fob_by(filter_latest_year(fact, outline), "country_name")


def match_markets(
    markets: DataFrame,
    latest_exports: DataFrame,
    mode: Literal["pattern", "exact"] = "pattern",
) -> DataFrame:
    """Left join target markets to `latest_year_exports`: one row per match, or one with nulls if unmatched.

    In `pattern` mode, a market matches every country name that contains it, case-insensitively, with
    `_` and `%` as SQL LIKE wildcards. In `exact` mode, the names must be equal.
    """
    renamed_markets = _rename_market_columns(markets)
    if mode == "exact":
        return renamed_markets.join(
            latest_exports, F.col("market") == F.col("country_name"), "left"
        )
    if mode != "pattern":
        raise ValueError(f"mode must be 'pattern' or 'exact', not {mode!r}")
    # A matching name must contain a literal n-gram from the pattern, so an equi-join on that
    # n-gram finds the candidates without a cross join.
    patterns = renamed_markets.withColumn(
        "needed_gram", _required_ngram(F.lower("market"))
    )
    country_ngrams = latest_exports.withColumn(
        "gram", F.explode(_name_ngrams(F.lower("country_name")))
    )
    like_pattern = F.concat(
        F.lit("%"), F.replace("market", F.lit("\\"), F.lit("\\\\")), F.lit("%")
    )
    join_condition = (F.col("needed_gram") == F.col("gram")) & F.ilike(
        "country_name", like_pattern
    )
    return patterns.join(country_ngrams, join_condition, "left").drop(
        "needed_gram", "gram"
    )


def score_opportunities(matched_markets: DataFrame) -> DataFrame:
    """Add `exports_bn`, `score` and `status` to markets already joined to their `fob_usd`.

    The score is negative when exports exceed the market's stated size, and null when the size is 0.
    """
    exports_bn = F.coalesce("fob_usd", F.lit(0.0)) / BILLION
    share = F.try_divide(exports_bn, F.col("size_bn"))
    base_score = SIZE_WEIGHT * F.col("size_bn") * (1 + GROWTH_WEIGHT * F.col("growth"))
    score = base_score * (1 - share) * (1 - RISK_WEIGHT * F.col("risk"))
    status = (
        F.when(exports_bn == 0, "UNEXPLORED")
        .when(share < DEVELOPING_SHARE, "UNDEREXPLORED")
        .when(share < MATURE_SHARE, "DEVELOPING")
        .otherwise("MATURE")
    )
    return matched_markets.withColumns(
        {"exports_bn": exports_bn, "score": round_half_up(score, 3), "status": status}
    )


def opportunity_radar(markets: DataFrame, latest_exports: DataFrame) -> DataFrame:
    """Score the target markets, returning one row per matching country name in `latest_year_exports`."""
    return score_opportunities(match_markets(markets, latest_exports)).select(
        *RADAR_COLUMNS
    )


def markets_from_radar(radar: DataFrame) -> DataFrame:
    """Reconstruct the source `target_markets` table from a radar table."""
    markets = radar.select("market", "size_bn", "growth", "risk").distinct()
    return markets.toDF(*StructType.fromDDL(TABLE_SCHEMAS["target_markets"]).names)


def score_markets_by_name(markets: DataFrame, latest_exports: DataFrame) -> DataFrame:
    """Return one scored row per target market, summing the exports that match its normalized full name.

    Unlike `opportunity_radar`, this ignores accents and does not match substrings (Guinea in Guinea-Bissau).
    """
    exports_by_name = latest_exports.groupBy(
        plain_form(F.col("country_name")).alias("plain_name")
    ).agg(F.count("*").alias("names"), F.sum("fob_usd").alias("fob_usd"))
    normalized_markets = _rename_market_columns(markets).withColumn(
        "plain_name", plain_form(F.col("market"))
    )
    scored = score_opportunities(
        normalized_markets.join(exports_by_name, "plain_name", "left").fillna(
            {"names": 0}
        )
    )
    return scored.select("market", "names", "exports_bn", "score", "status")


def filter_opportunities(radar: DataFrame, filters: Filters) -> DataFrame:
    """Return the radar rows matching each filter's statuses. An empty status list matches no rows."""
    return apply_filters(radar, filters, {"status": "statuses"}, empty_keeps_all=False)


def market_potential(radar: DataFrame, target_share: float = TARGET_SHARE) -> DataFrame:
    """Add each market's potential value at `target_share` and the gap between that and current exports."""
    potential = target_share * F.col("size_bn")
    return radar.withColumns(
        {"potential_bn": potential, "gap_bn": potential - F.col("exports_bn")}
    )


def opportunity_gaps(
    radar: DataFrame, filters: Filters, target_share: float = TARGET_SHARE
) -> DataFrame:
    """Return each filter's markets with their potential, ranked by score."""
    rank = rank_within_group(
        ["filter_id"], F.desc_nulls_last("score"), ["market", "country_name"]
    )
    return market_potential(
        filter_opportunities(radar, filters), target_share
    ).withColumn("rank", rank)


def opportunity_counts(radar: DataFrame, filters: Filters) -> DataFrame:
    """Count the total, unexplored and underexplored radar rows matching each filter."""
    filtered = filter_opportunities(radar, filters)
    counts = filtered.groupBy("filter_id").agg(
        F.count("*").alias("markets"),
        F.count_if(F.col("status") == "UNEXPLORED").alias("unexplored"),
        F.count_if(F.col("status") == "UNDEREXPLORED").alias("underexplored"),
    )
    return fill_missing_filters(counts, filters)


def _rename_market_columns(markets: DataFrame) -> DataFrame:
    return markets.select(
        F.col("pais").alias("market"),
        F.col("mercado_bi_usd").alias("size_bn"),
        F.col("crescimento_anual").alias("growth"),
        F.col("risco_geopolitico").alias("risk"),
    )


def _required_ngram(pattern: Column) -> Column:
    """Return the leading n-gram of the pattern's longest literal segment; empty if the pattern is all wildcards."""
    segments = F.transform(
        F.split(pattern, "[_%]"),
        lambda segment: F.struct(F.length(segment), segment.alias("text")),
    )
    return F.substring(F.array_max(segments)["text"], 1, _NGRAM_LENGTH)


def _name_ngrams(name: Column) -> Column:
    """Return every distinct substring of `name` that `_required_ngram` could produce."""

    def ngrams_at(start: Column) -> Column:
        return F.array(
            *(F.substring(name, start, length) for length in range(_NGRAM_LENGTH + 1))
        )

    start_positions = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    return F.array_distinct(F.flatten(F.transform(start_positions, ngrams_at)))
