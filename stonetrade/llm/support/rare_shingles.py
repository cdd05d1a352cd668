"""Rebucket texts that collide in LSH bands, such as pages from one template, without losing a match.

This is the prefix and positional filter of Xiao et al., "Efficient similarity joins for near
duplicate detection" (2008). Order all shingles from rare to common. The overlap of two sets cannot
exceed either set's suffix starting at their first shared shingle. So each shingle of a set has a
*reach*: the size of the largest set for which that suffix could still meet the threshold. A set need
only be indexed by the few rare shingles with enough reach, which for a templated page are unique to it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.llm.kernels.arrays import list_array
from stonetrade.llm.kernels.sketches import Sketcher
from stonetrade.llm.support.batches import apply_kernel
from stonetrade.llm.support.groups import with_group_totals
from stonetrade.llm.support.workspace import Workspace


def rare_shingle_buckets(
    items: DataFrame, sketcher: Sketcher, workspace: Workspace
) -> DataFrame:
    """Bucket texts (`item`, `excerpt`) by rare shingles, so that any two similar texts share a bucket.

    Returns `item`, `size`, `bucket` and `reach`. Shingles that index the same items are merged into one bucket.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = sketcher.shingle_sets(texts.to_pylist())
        return list_array(sets.bounds, sets.values.view(np.int64))

    numerator, denominator = sketcher.exact_threshold.as_integer_ratio()
    is_shared = F.count("*") > 1
    with Workspace() as scratch:
        shingles = apply_kernel(
            items.sparkSession, hash_shingles, F.col("excerpt"), "array<long>"
        ).alias("shingles")
        sets = scratch.store(items.select("item", shingles))
        postings = sets.selectExpr(
            "item", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
        )
        # Shingles unique to one item sort first, so dropping them does not change any suffix length.
        counted = with_group_totals(
            postings, "shingle", "item", {"holders": F.count("*")}, is_shared
        )
        suffix_length = (
            F.row_number()
            .over(Window.partitionBy("item").orderBy(F.desc("holders"), "shingle"))
            .cast("long")
        )
        reach = F.call_function(
            "div", suffix_length * (denominator + numerator), F.lit(numerator)
        ) - F.col("size")
        with_reach = counted.select("item", "size", "shingle", reach.alias("reach"))
        prefixes = scratch.store(
            with_reach.where(F.col("reach") * denominator >= F.col("size") * numerator)
        )

        size_bounds = {"smallest": F.min("size"), "farthest": F.max("reach")}
        with_bounds = with_group_totals(
            prefixes, "shingle", "item", size_bounds, is_shared
        )
        candidates = scratch.store(
            with_bounds.where("reach >= smallest AND size <= farthest").drop(
                *size_bounds
            )
        )
        bucketed = with_group_totals(
            candidates,
            "shingle",
            "item",
            {"bucket": F.bit_xor(F.xxhash64("item"))},
            is_shared,
        )
        return workspace.store(
            bucketed.groupBy("item", "size", "bucket").agg(
                F.max("reach").alias("reach")
            )
        )
