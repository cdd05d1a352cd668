"""Cluster destination countries by the mix of products they buy."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stonetrade.operators.facts import sum_fob_by
from stonetrade.storage.scratch import IterationMaterializer, materialize

# Shares and squared distances are rounded to this many decimals; further digits depend on summation order.
_SHARE_DECIMALS = 12
_DISTANCE_DECIMALS = 10


def destination_segments(fact: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster countries by value share per tariff code, returning each one's segment and centroid distance.

    Segments are numbered from 1, ordered by their minimum country code.
    """
    purchases = sum_fob_by(
        fact.where(F.col("country_code").isNotNull()), "country_code", "tariff_code"
    )
    share = F.col("fob_usd") / F.sum("fob_usd").over(Window.partitionBy("country_code"))
    profiles = materialize(
        purchases.withColumn("weight", F.round(share, _SHARE_DECIMALS))
    )
    return _centroid_distances(profiles, cluster_countries(profiles, num_segments))


def cluster_countries(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Assign each country a `segment` by running k-means to convergence on (`country_code`, `tariff_code`, `weight`).

    Centroids stay distributed as rows per tariff code; only a few statistics per segment are collected.
    Seeds are chosen by hashing the country code, so row order and partitioning do not matter. An empty
    segment is reseeded with the country farthest from its centroid, so there are fewer segments only if
    there are fewer distinct profiles. `profiles` is read on every iteration and should be materialized.
    """
    fingerprint = F.bit_xor(F.xxhash64("tariff_code", "weight")).alias("fingerprint")
    countries = profiles.groupBy("country_code").agg(fingerprint)
    distinct_profiles = countries.groupBy("fingerprint").agg(
        F.min("country_code").alias("country_code")
    )
    seeds = [
        row["country_code"]
        for row in distinct_profiles.orderBy(F.xxhash64("country_code")).take(
            num_segments
        )
    ]
    country = F.col("country_code")
    segment = F.col("segment")
    assignments = countries.select(
        country,
        _one_based_index(seeds, country).alias("segment"),
        F.lit(True).alias("has_moved"),
    )
    segment_ids = range(1, len(seeds) + 1)
    materializer = IterationMaterializer()
    while seeds:
        inner_products = materializer.advance(
            _segment_inner_products(profiles, assignments, segment_ids)
        )
        aggregates = F.count("*").alias("size"), F.sum(
            F.get("overlaps", segment - 1)
        ).alias("squared_total")
        summary = inner_products.groupBy(segment).agg(
            *aggregates, F.min(country).alias("least"), F.bool_or("has_moved")
        )
        segment_stats = {row["segment"]: row for row in summary.collect()}
        if len(segment_stats) == len(seeds) and not any(
            has_moved for *_, has_moved in segment_stats.values()
        ):
            sorted_ids = sorted(
                segment_stats, key=lambda segment_id: segment_stats[segment_id]["least"]
            )
            return inner_products.select(
                country, _one_based_index(sorted_ids, segment).alias("segment")
            )
        assignments = _reassign_segments(
            inner_products,
            {i: segment_stats[i] for i in segment_ids if i in segment_stats},
            segment_ids,
        )
    return assignments.drop("has_moved")


def _segment_inner_products(
    profiles: DataFrame, assignments: DataFrame, segment_ids: range
) -> DataFrame:
    """Compute each country's squared norm and its inner product with the sum of each segment's profiles."""
    joined_df = profiles.join(assignments, "country_code")
    weight = F.col("weight")
    totals = (
        F.sum(F.when(F.col("segment") == i, weight).otherwise(0.0)) for i in segment_ids
    )
    totals_by_code = joined_df.groupBy("tariff_code").agg(
        F.array(*totals).alias("totals")
    )
    inner_products = F.array(
        *(F.sum(weight * F.col("totals")[i - 1]) for i in segment_ids)
    )
    by_country = joined_df.join(totals_by_code, "tariff_code").groupBy(
        *assignments.columns
    )
    return by_country.agg(
        F.sum(weight**2).alias("squared_length"), inner_products.alias("overlaps")
    )


def _reassign_segments(
    inner_products: DataFrame, segment_stats: dict[int, Row], segment_ids: range
) -> DataFrame:
    """Reassign countries that have a strictly closer centroid or, if a segment is empty, reseed it with one country."""

    def squared_distance_to(segment_id: int) -> Column:
        if segment_id not in segment_stats:
            return F.lit(None).cast("double")
        size = segment_stats[segment_id]["size"]
        squared_total = segment_stats[segment_id]["squared_total"]
        squared_distance = (
            F.col("squared_length")
            - 2 * F.col("overlaps")[segment_id - 1] / size
            + squared_total / size**2
        )
        return F.round(squared_distance, _DISTANCE_DECIMALS)

    country = F.col("country_code")
    segment = F.col("segment")
    distances_df = inner_products.withColumn(
        "gaps", F.array(*map(squared_distance_to, segment_ids))
    )
    current_distance = F.get("gaps", segment - 1)
    if empty_segments := [i for i in segment_ids if i not in segment_stats]:
        reseed_candidates = distances_df.where(
            segment.isin([i for i, row in segment_stats.items() if row["size"] > 1])
        )
        farthest_country = reseed_candidates.orderBy(
            current_distance.desc(), country
        ).first()["country_code"]
        new_segment = F.when(country == farthest_country, empty_segments[0]).otherwise(
            segment
        )
    else:
        nearest_segment = F.array_position("gaps", F.array_min("gaps")).cast("int")
        new_segment = F.when(
            current_distance == F.array_min("gaps"), segment
        ).otherwise(nearest_segment)
    return distances_df.select(
        country,
        new_segment.alias("segment"),
        (new_segment != segment).alias("has_moved"),
    )


def _one_based_index(values: list, value: Column) -> Column:
    """Return the 1-based index of `value` in `values`, or 0 if it is not found."""
    return F.array_position(F.lit(values), value).cast("int")


def _centroid_distances(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each country's FOB value, segment and Euclidean distance from the segment centroid.

    Profiles are sparse, so only the codes a country bought are compared directly. All other codes
    together contribute the remainder of the centroid's squared norm.
    """
    sizes = assignments.groupBy("segment").agg(F.count("*").alias("members"))
    joined_df = profiles.join(assignments, "country_code")
    totals = joined_df.groupBy("segment", "tariff_code").agg(
        F.sum("weight").alias("total")
    )
    # `sizes` and `squared_norms` have one row per segment, so they are safe to broadcast.
    centroids = totals.join(F.broadcast(sizes), "segment").withColumn(
        "centre", F.col("total") / F.col("members")
    )
    centroid = F.col("centre")
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(centroid**2).alias("squared_length"), F.count("*").alias("codes")
    )

    by_country = joined_df.join(centroids, ["segment", "tariff_code"]).groupBy(
        "country_code", "segment"
    )
    countries = by_country.agg(
        F.sum("fob_usd").alias("fob_usd"),
        F.sum((F.col("weight") - centroid) ** 2).alias("over_bought"),
        F.sum(centroid**2).alias("covered"),
        F.count("*").alias("bought"),
    )
    remainder = F.when(
        F.col("bought") < F.col("codes"), F.col("squared_length") - F.col("covered")
    )
    distance = F.sqrt(F.col("over_bought") + F.greatest(remainder, F.lit(0.0))).alias(
        "distance"
    )
    return countries.join(F.broadcast(squared_norms), "segment").select(
        "country_code", "fob_usd", "segment", distance
    )
