"""Recommend new products to each country based on what similar countries buy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.distributed.ranking import top_n_per_group, with_position
from stonetrade.models.segments import cluster_countries
from stonetrade.storage.scratch import materialize

_COUNTRY_PRODUCT_KEYS = ["country_code", "tariff_code"]
# Every buyer adds this weight to a product's score; a buyer in the country's own segment adds 1 more.
OUT_OF_SEGMENT_WEIGHT = 0.025


def recommend_products(
    fact: DataFrame, n: int = 10, num_segments: int = 8
) -> DataFrame:
    """Return each country's top `n` tariff codes among those it had not bought before the latest year.

    Countries are clustered by their purchases in earlier years, and each is recommended the most
    popular products in its segment. `bought` indicates whether it bought the product in the latest year.
    """
    valid_df = fact.where(F.col("year").isNotNull() & F.col("country_code").isNotNull())
    country_products = materialize(
        valid_df.groupBy(*_COUNTRY_PRODUCT_KEYS).agg(
            F.min("year").alias("first_year"), F.max("year").alias("last_year")
        )
    )
    is_prior_purchase = F.col("first_year") < F.lit(
        country_products.agg(F.max("last_year")).first()[0]
    )
    history = country_products.where(is_prior_purchase).select(*_COUNTRY_PRODUCT_KEYS)

    # L2-normalize the profiles so that distance reflects product overlap rather than product count.
    weight = 1 / F.sqrt(F.count("*").over(Window.partitionBy("country_code")))
    assignments = cluster_countries(
        materialize(history.withColumn("weight", weight)), num_segments
    )
    purchases = history.join(assignments, "country_code")

    # If a country already buys b products, its top n new ones are within its segment's top b + n.
    product_counts = purchases.groupBy("country_code", "segment").count()
    candidate_ranks = product_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("count") + n))
    )
    ranked_products = candidate_ranks.join(
        _rank_products_by_segment(purchases, num_segments), ["segment", "place"]
    ).join(country_products, _COUNTRY_PRODUCT_KEYS, "left")
    candidates = ranked_products.where(
        F.col("first_year").isNull() | ~is_prior_purchase
    )
    return top_n_per_group(candidates, ["country_code"], F.asc("place"), [], n).select(
        "country_code",
        F.col("rank").cast("int"),
        "tariff_code",
        F.col("first_year").isNotNull().alias("bought"),
    )


def _rank_products_by_segment(purchases: DataFrame, num_segments: int) -> DataFrame:
    """Return every product's rank (`place`) in every segment, by descending popularity score."""
    scores = (
        F.count_if(F.col("segment") == segment) + OUT_OF_SEGMENT_WEIGHT * F.count("*")
        for segment in range(1, num_segments + 1)
    )
    products = purchases.groupBy("tariff_code").agg(F.array(*scores).alias("appeals"))
    segment_scores = products.select(
        "tariff_code", F.posexplode("appeals").alias("index", "appeal")
    )
    ranked_df = with_position(
        segment_scores, ["index"], [F.desc("appeal"), "tariff_code"]
    )
    return ranked_df.select(
        (F.col("index") + 1).alias("segment"),
        F.col("position").alias("place"),
        "tariff_code",
    )
