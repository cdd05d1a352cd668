"""Helpers for building column expressions and reshaping DataFrames."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating an expensive `value` only once however often `body` references it."""
    return F.transform(F.array(value), body)[0]


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def explode_with_position(
    df: DataFrame, array: Column | str, position_column: str, element_column: str
) -> DataFrame:
    """Explode `array` into one row per element, adding `element_column` and a 1-based `position_column`."""
    # An inner explode would make Spark infer a non-empty filter that re-evaluates the array.
    exploded = df.select(
        "*", F.posexplode_outer(array).alias(position_column, element_column)
    )
    return exploded.where(F.col(position_column).isNotNull()).withColumn(
        position_column, F.col(position_column) + 1
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_shuffle_reuse(aggregated: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that several branches of a query share an aggregate and scan its input once.

    Spark only reuses a shuffle between identical subplans, and per-branch predicate pushdown and
    column pruning would make them differ. A generator blocks both optimizations.
    """
    return aggregated.select(F.inline(F.array(F.struct("*"))))
