"""Operations on rows valid over a span of numbered steps, such as lake loads, without duplicating them per step.

A span is the inclusive interval from `first_step` to `last_step`. Steps are 0-based.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.functions.shaping import let

SPAN_COLUMNS = ("first_step", "last_step")

_FAN_OUT = 8


def block_widths(num_steps: int) -> list[int]:
    """Return hierarchical block widths as descending powers of `_FAN_OUT`, ending at `_FAN_OUT`."""
    widths = [_FAN_OUT]
    while widths[0] * _FAN_OUT < num_steps:
        widths.insert(0, widths[0] * _FAN_OUT)
    return widths


def block_index(step: str, width: int) -> Column:
    """Return the index of the block containing `step`, for blocks of `width` steps."""
    return F.expr(f"{step} div {width}").cast("int")


def split_into_blocks(df: DataFrame, width: int, condition: Column) -> DataFrame:
    """Split spans matching `condition` into one row per overlapping `block`. Other rows get a null `block`."""
    blocks = F.when(
        condition, F.sequence(*(block_index(bound, width) for bound in SPAN_COLUMNS))
    )
    start = F.col("block") * width
    clipped_bounds = {
        "first_step": F.greatest("first_step", start),
        "last_step": F.least("last_step", start + width - 1),
    }
    return df.withColumn("block", F.explode_outer(blocks)).withColumns(clipped_bounds)


def split_into_runs(df: DataFrame, step_values: Column, value_column: str) -> DataFrame:
    """Split each span into runs of equal values, storing each run's value in `value_column`.

    `step_values` is an array of non-null values starting at `first_step`. Its last value extends to the end of the span.
    """
    first_step, last_step = map(F.col, SPAN_COLUMNS)

    def encode_runs(values: Column) -> Column:
        def build_run(start: Column, next_start: Column) -> Column:
            bounds = (first_step + start).alias("first_step"), F.coalesce(
                first_step + next_start - 1, last_step
            ).alias("last_step")
            return F.struct(*bounds, F.get(values, start).alias(value_column))

        indices = F.sequence(F.lit(0), F.size(values) - 1)
        run_starts = F.filter(
            indices, lambda i: ~F.get(values, i).eqNullSafe(F.get(values, i - 1))
        )
        return let(
            run_starts,
            lambda starts: F.transform(
                starts, lambda start, i: build_run(start, F.get(starts, i + 1))
            ),
        )

    runs = df.withColumn("run", F.explode_outer(let(step_values, encode_runs)))
    return runs.withColumns(
        {column: F.col("run")[column] for column in (*SPAN_COLUMNS, value_column)}
    ).drop("run")


def partial_sums_per_step(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return partial sums of `measures` by `keys` and `step` that add up to the total of all spans covering the step.

    Spans with the same `last_step` share one running sum. If they were split using `block_widths`,
    each key and step therefore has at most one row per width, plus one per step of the smallest block.
    Values are never subtracted, so a very large value leaves no floating-point error after its span ends.
    """
    spans = df.groupBy(*keys, *SPAN_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    window = Window.partitionBy(*keys, "last_step").orderBy("first_step")
    valid_until = F.coalesce(F.lead("first_step").over(window) - 1, "last_step")
    running_sums = spans.withColumns(
        {"until": valid_until, **{name: F.sum(name).over(window) for name in measures}}
    )
    return running_sums.select(
        *keys, F.explode(F.sequence("first_step", "until")).alias("step"), *measures
    )
