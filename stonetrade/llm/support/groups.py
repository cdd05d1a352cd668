"""Attach group aggregates to rows, using salted joins to handle skew such as one key holding a third of all rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each salt uses one bit of a long. Adaptive query execution splits any partition that is still too large.
_NUM_SALTS = 64


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a `salt` column by hashing `salt_by`, so that it is deterministic across task retries."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)).cast("int")
    )


def salt_bitmask() -> Column:
    """Aggregate a group's salt values into a bitmask named `salts`."""
    return F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each group once per salt it uses. The number of copies never exceeds the group's row count."""
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda salt: F.getbit("salts", salt) == 1,
    )
    return groups.withColumn("salt", F.explode_outer(used_salts)).drop("salts")


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add aggregates over all rows with the same `key`, keeping only the groups that satisfy `having`.

    This works like a window partitioned by `key`, but uses map-side aggregation and joins the results
    back on key and salt, so no task has to process a whole group. `df` is scanned twice.
    """
    df = with_salt(df, salt_by)
    group_filter = F.lit(True) if having is None else having
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = (
        df.groupBy(key)
        .agg(*agg_columns, salt_bitmask(), group_filter.alias("wanted"))
        .where("wanted")
        .drop("wanted")
    )
    return df.join(explode_salts(groups), [key, "salt"]).drop("salt")
