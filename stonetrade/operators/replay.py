"""Reconstruct each export record's price outlier status as of every past load.

Every load changes the outlier bounds of its tariff codes, which can reclassify any earlier record.
To avoid evaluating each record once per load, it is compared with the narrowest and widest bounds
over a span of loads. A span is split only if the record may cross a bound within it.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.distributed.joins import join_lookup
from stonetrade.distributed.spans import (
    SPAN_COLUMNS,
    block_index,
    block_widths,
    split_into_blocks,
    split_into_runs,
)
from stonetrade.functions.numeric import is_positive
from stonetrade.operators import cleaning
from stonetrade.storage.scratch import materialize

# Prices within this relative tolerance of a bound are evaluated per load, so rounding cannot misclassify them.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Replay:
    """Outlier history of the export records, equivalent to a full rebuild after each load.

    - `loads`: each `batch_id` and its zero-based `step`.
    - `prices`: each `tariff_code`'s `mean_price` and `std_price` as of every `step` since it first appeared.
    - `verdicts`: each valid record with its `load_step`, one row per span of steps over which
      `is_outlier` is constant. A record's spans cover every step from its load onward exactly once.
    """

    loads: DataFrame
    last_step: int
    prices: DataFrame
    verdicts: DataFrame


def replay_loads(bronze: DataFrame) -> Replay:
    """Replay all bronze export batches in `batch_id` order."""
    # The unpartitioned window has only one row per ingestion run, regardless of batch size.
    step = F.row_number().over(Window.orderBy("batch_id")) - 1
    loads = materialize(bronze.select("batch_id").distinct().withColumn("step", step))
    last_step = loads.count() - 1

    records = cleaning.valid_exports(bronze, keep=["batch_id"])
    stats = materialize(_running_stats(records, loads))
    effective_step = F.explode(
        F.sequence("step", F.coalesce(F.col("next_step") - 1, F.lit(last_step)))
    )
    # Materialize the lookup because the planner's size estimate ignores the rows added by explode.
    prices = materialize(
        stats.select(
            "tariff_code", effective_step.alias("step"), "mean_price", "std_price"
        )
    )

    bounds = stats.select(
        "tariff_code", "batch_id", F.col("step").alias("load_step"), *_bounds_envelope()
    )
    full_span = {
        "first_step": F.col("load_step"),
        "last_step": F.lit(last_step),
        "is_outlier": _stable_outlier_flag(),
    }
    flagged = join_lookup(records, bounds, ["tariff_code", "batch_id"]).withColumns(
        full_span
    )
    spans = flagged.select(*records.columns, "load_step", *SPAN_COLUMNS, "is_outlier")
    is_never_outlier = F.col("is_outlier").eqNullSafe(False)
    # A literal flag lets the optimizer prune this branch and its bronze scan when a query filters for outliers.
    inliers = spans.where(is_never_outlier).withColumn("is_outlier", F.lit(False))
    resolved = materialize(
        _resolve_outlier_spans(spans.where(~is_never_outlier), prices, last_step + 1)
    )
    return Replay(loads, last_step, prices, inliers.unionByName(resolved))


def _running_stats(records: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute cumulative price statistics per tariff code and batch, and the `_bounds_envelope` from that batch on."""
    price = cleaning.unit_price()
    count = F.col("records")
    mean = F.col("batch_mean")
    batches = records.groupBy("tariff_code", "batch_id").agg(
        F.count("*").alias("records"),
        F.avg(price).alias("batch_mean"),
        F.var_pop(price).alias("variance"),
        F.min(price).alias("lowest"),
        F.max(price).alias("highest"),
    )
    window = Window.partitionBy("tariff_code").orderBy("step")
    # Centre on the first batch's mean to avoid catastrophic cancellation in the sums of squares.
    origin = F.first(mean).over(window)
    centred = join_lookup(batches, loads, ["batch_id"]).withColumns(
        {"origin": origin, "offset": mean - origin}
    )
    total_count = F.sum(count).over(window)
    offset_sum = F.sum(count * F.col("offset")).over(window)
    sum_squares = (
        F.sum(count * (F.col("variance") + F.col("offset") ** 2)).over(window)
        - offset_sum**2 / total_count
    )
    raw_stddev = F.sqrt(
        F.try_divide(F.greatest(sum_squares, F.lit(0.0)), total_count - 1)
    )
    stddev = cleaning.price_stddev(
        raw_stddev, F.min("lowest").over(window), F.max("highest").over(window)
    )
    stats = centred.withColumns(
        {"mean_price": F.col("origin") + offset_sum / total_count, "std_price": stddev}
    )

    reverse_window = Window.partitionBy("tariff_code").orderBy(F.desc("step"))
    envelope = {
        name: bound.over(reverse_window) for name, bound in _bounds_envelope().items()
    }
    return stats.withColumns(
        {"next_step": F.lag("step").over(reverse_window), **envelope}
    )


def _bounds_envelope() -> dict[str, Column]:
    """Return aggregate expressions for a tariff code's narrowest (inner) and widest (outer) outlier bounds."""
    mean = F.col("mean_price")
    stddev = F.col("std_price")
    threshold = cleaning.OUTLIER_SIGMAS * stddev
    tolerance = (mean + threshold) * _ROUNDING_TOLERANCE

    def compute_bound(sign: int, distance: Column) -> Column:
        return F.when(
            is_positive(stddev) & is_positive(tolerance), mean + sign * distance
        ).otherwise(sign * math.inf)

    return {
        "inner_low": F.max(compute_bound(-1, threshold - tolerance)),
        "inner_high": F.min(compute_bound(1, threshold - tolerance)),
        "outer_low": F.min(compute_bound(-1, threshold + tolerance)),
        "outer_high": F.max(compute_bound(1, threshold + tolerance)),
    }


def _stable_outlier_flag() -> Column:
    """Return the outlier flag if it is constant across a `_bounds_envelope`, or null if it may change."""
    price = cleaning.unit_price()
    is_inlier = price.between(F.col("inner_low"), F.col("inner_high"))
    return F.when(is_inlier, False).when(
        ~price.between(F.col("outer_low"), F.col("outer_high")), True
    )


def _resolve_outlier_spans(
    spans: DataFrame, prices: DataFrame, num_steps: int
) -> DataFrame:
    """Split spans with a null `is_outlier` until the flag is resolved for every span."""
    columns = spans.columns

    def join_block_stats(
        df: DataFrame, width: int, aggregations: dict[str, Column]
    ) -> DataFrame:
        grouped = prices.groupBy(
            "tariff_code", block_index("step", width).alias("block")
        )
        blocks = grouped.agg(*(expr.alias(name) for name, expr in aggregations.items()))
        return join_lookup(
            split_into_blocks(df, width, F.col("is_outlier").isNull()),
            blocks,
            ["tariff_code", "block"],
        )

    def is_outlier(stats: Column) -> Column:
        return cleaning.is_price_outlier(
            cleaning.unit_price(), stats["mean_price"], stats["std_price"]
        )

    *coarse_widths, min_width = block_widths(num_steps)
    for width in coarse_widths:
        subspans = join_block_stats(spans, width, _bounds_envelope())
        spans = subspans.withColumn(
            "is_outlier", F.coalesce("is_outlier", _stable_outlier_flag())
        ).select(*columns)

    history = F.sort_array(F.collect_list(F.struct("step", "mean_price", "std_price")))
    span_history = F.filter("stats", lambda stats: stats["step"] >= F.col("first_step"))
    flags = F.coalesce(F.transform(span_history, is_outlier), F.array("is_outlier"))
    return split_into_runs(
        join_block_stats(spans, min_width, {"stats": history}), flags, "is_outlier"
    ).select(*columns)
