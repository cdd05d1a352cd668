"""Apply dashboard filters from a single user's selection or a DataFrame of selections."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stonetrade.distributed.joins import join_lookup


@dataclass(frozen=True)
class Selection:
    """One user's filter values, mirroring a `dashboard_filters` row. A field set to None matches all rows."""

    filter_id: int = 0
    years: Sequence[int] | None = None
    countries: Sequence[str] | None = None
    descriptions: Sequence[str] | None = None
    products: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    statuses: Sequence[str] | None = None


Filters = DataFrame | Selection


def apply_filters(
    df: DataFrame,
    filters: Filters,
    field_map: Mapping[str, str],
    *,
    empty_keeps_all: bool,
) -> DataFrame:
    """Return each row once per matching filter, with `filter_id` as the first column.

    `field_map` maps columns of `df` to the filter fields listing their allowed values, most selective first.
    Matching is exact and null values never match. Pages treat empty lists differently, so `empty_keeps_all`
    controls whether an empty list matches all rows or none.
    """
    if isinstance(filters, Selection):
        return _apply_selection(df, filters, field_map, empty_keeps_all)
    return _join_filters(df, filters, field_map, empty_keeps_all)


def fill_missing_filters(metrics: DataFrame, filters: Filters) -> DataFrame:
    """Add a row of zeros to the per-filter metrics for each filter that matched no rows."""
    return (
        _filter_ids(metrics.sparkSession, filters)
        .join(metrics, "filter_id", "left")
        .fillna(0)
    )


def _filter_ids(spark: SparkSession, filters: Filters) -> DataFrame:
    if isinstance(filters, Selection):
        return spark.range(filters.filter_id, filters.filter_id + 1).toDF("filter_id")
    return filters.select("filter_id")


def _apply_selection(
    df: DataFrame,
    selection: Selection,
    field_map: Mapping[str, str],
    empty_keeps_all: bool,
) -> DataFrame:
    """Apply a single selection as IN predicates, which allow partition and row group pruning."""
    for column, name in field_map.items():
        selected_values = getattr(selection, name)
        if selected_values is not None and (selected_values or not empty_keeps_all):
            df = df.where(F.col(column).isin(list(selected_values)))
    return df.select(F.lit(selection.filter_id).cast("bigint").alias("filter_id"), "*")


def _join_filters(
    df: DataFrame,
    filters: DataFrame,
    field_map: Mapping[str, str],
    empty_keeps_all: bool,
) -> DataFrame:
    """Match rows to filters with an equi-join to avoid testing every row against every filter.

    Each filter gets one join key per value in its first active list, or a wildcard key if it has
    none. Each row joins on its own values and the wildcard, and the candidate matches are then
    checked against the filter's remaining lists.
    """
    if empty_keeps_all:
        filters = filters.withColumns(
            {c: F.when(F.array_size(c) > 0, F.col(c)) for c in field_map.values()}
        )
    wildcard = F.lit("")
    filter_keys = F.coalesce(
        *(_filter_join_keys(c, F.col(name)) for c, name in field_map.items()),
        F.array(wildcard),
    )
    filter_index = filters.select("filter_id", F.explode(filter_keys).alias("slot"))

    row_keys = F.array(
        *(_value_join_key(column, F.col(column)) for column in field_map), wildcard
    )
    matches = join_lookup(
        df.withColumn("slot", F.explode(row_keys)), filter_index, ["slot"], "inner"
    )
    matches = join_lookup(
        matches,
        filters.select("filter_id", *field_map.values()),
        ["filter_id"],
        "inner",
    )
    for column, name in field_map.items():
        matched_on_column = F.col("slot").startswith(f"{column}=")
        matches = matches.where(
            F.col(name).isNull()
            | matched_on_column
            | F.array_contains(name, F.col(column))
        )
    return matches.select("filter_id", *df.columns)


def _filter_join_keys(column: str, selected_values: Column) -> Column:
    return F.array_distinct(
        F.transform(selected_values, lambda value: _value_join_key(column, value))
    )


def _value_join_key(column: str, value: Column) -> Column:
    return F.concat(F.lit(f"{column}="), value.cast("string"))
