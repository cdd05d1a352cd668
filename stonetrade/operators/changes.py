"""Diff two snapshots of a table, ignoring floating-point noise.

The last digits of a floating-point sum depend on summation order, so an exact comparison would flag
nearly every value in a rebuilt table. The snapshots are unioned and aggregated once instead of
joined, so null keys match and heavily skewed records are counted map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.functions.numeric import finite_or_null

INSERTED, DELETED, UPDATED = CHANGES = "INSERTED", "DELETED", "UPDATED"

# Record comparison ignores this many of a double's 53 mantissa bits, leaving over nine significant digits.
_NOISE_BITS = 22


def diff_by_key(
    before: DataFrame, after: DataFrame, keys: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Return one row per changed key: the `keys`, the `change` type, and other columns as `_before` and `_after`.

    For updates, `changed_columns` is a comma-separated list of the columns that differ. Doubles are
    equal within `tolerance * max(abs(old), abs(new), 1)`. Null equals only null, and NaN only NaN.
    A duplicate key, as in a corrupted table, is reported as inserted or deleted if its row count
    rose or fell, and is otherwise compared by each column's maximum value.
    """
    column_types = {name: dtype for name, dtype in after.dtypes if name not in keys}
    side_filters = {"before": F.col("_sign") < 0, "after": F.col("_sign") > 0}
    counts = {
        f"_rows_{side}": F.count_if(is_side) for side, is_side in side_filters.items()
    }
    values = {
        f"{name}_{side}": F.max(F.when(side_filters[side], F.col(name)))
        for name in column_types
        for side in side_filters
    }
    aggregates = (value.alias(name) for name, value in (counts | values).items())
    paired_df = _union_with_sign(before, after).groupBy(*keys).agg(*aggregates)

    def has_changed(name: str) -> Column:
        old = F.col(f"{name}_before")
        new = F.col(f"{name}_after")
        return ~(
            old.eqNullSafe(new)
            | (
                _is_close(old, new, tolerance)
                if column_types[name] == "double"
                else False
            )
        )

    count_before, count_after = map(F.col, counts)
    changed_columns = F.when(
        count_before == count_after,
        F.concat_ws(",", *(F.when(has_changed(name), name) for name in column_types)),
    )
    change_type = (
        F.when(count_before < count_after, INSERTED)
        .when(count_before > count_after, DELETED)
        .when(changed_columns != "", UPDATED)
    )
    diff_df = paired_df.select(
        *keys,
        change_type.alias("change"),
        changed_columns.alias("changed_columns"),
        *values,
    )
    return diff_df.where(F.col("change").isNotNull())


def diff_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff a keyless table, returning each changed record's `change` (INSERTED or DELETED) and number of `copies`.

    An updated record appears as a delete and an insert. Doubles are rounded to about nine digits before
    comparison, so noise is only reported when it crosses a rounding boundary (about one in a million noisy values).
    """
    double_columns = [name for name, dtype in after.dtypes if dtype == "double"]
    group_keys = (
        (
            _round_mantissa(F.col(name)).alias(f"_coarse_{name}")
            if name in double_columns
            else name
        )
        for name in after.columns
    )
    unrounded_values = (F.min(name).alias(name) for name in double_columns)
    net_counts_df = (
        _union_with_sign(before, after)
        .groupBy(*group_keys)
        .agg(F.sum("_sign").alias("_net"), *unrounded_values)
    )
    net_count = F.col("_net")
    change_type = F.when(net_count > 0, INSERTED).otherwise(DELETED)
    return net_counts_df.where(net_count != 0).select(
        *after.columns, change_type.alias("change"), F.abs(net_count).alias("copies")
    )


def count_changes(changes: DataFrame) -> DataFrame:
    """Return one row of `inserted`, `deleted` and `updated` counts from a keyed or keyless diff."""
    copies = F.col("copies") if "copies" in changes.columns else F.lit(1)
    totals = {
        change_type.lower(): F.sum(F.when(F.col("change") == change_type, copies))
        for change_type in CHANGES
    }
    return changes.agg(
        *(F.coalesce(total, F.lit(0)).alias(name) for name, total in totals.items())
    )


def _union_with_sign(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumn("_sign", F.lit(-1)).unionByName(
        after.withColumn("_sign", F.lit(1))
    )


def _is_close(old: Column, new: Column, tolerance: float) -> Column:
    max_difference = tolerance * F.greatest(F.abs(old), F.abs(new), F.lit(1.0))
    return (finite_or_null(F.abs(old - new)) <= max_difference).eqNullSafe(True)


def _round_mantissa(value: Column) -> Column:
    """Round in binary using Veltkamp splitting, since monetary amounts often lie on a decimal rounding boundary."""
    scaled = value * (2.0**_NOISE_BITS + 1)
    return F.nanvl(scaled - (scaled - value), value)
