"""Monthly price bulletins, landed as the cell grids of each page's tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonetrade.errors import MissingDataError
from stonetrade.functions.shaping import explode_with_position, union_all
from stonetrade.sources.base import Source, classify_fetch_error, payload_if_valid

# Column names for the leading cells of a product row: name, USD value, square metres and reported price.
CELL_COLUMNS = ("produto", "fob_usd", "volume_m2", "preco_m2_usd")


def screen_pages(pages: DataFrame) -> DataFrame:
    """Validate each page and add a `problem` code, which is null for valid pages."""
    return pages.withColumn(
        "problem", classify_fetch_error().when(F.col("grids").isNull(), "UNREADABLE")
    )


def flatten_bulletin_tables(pages: DataFrame) -> DataFrame:
    """Explode valid pages into product rows of raw strings, skipping table headers and incomplete rows."""
    grids_df = explode_with_position(
        pages, payload_if_valid(F.col("grids")), "grid_no", "grid"
    )
    rows_df = explode_with_position(grids_df, "grid", "row_no", "cells")
    products_df = rows_df.where(
        (F.col("row_no") > 1) & (F.array_size("cells") >= len(CELL_COLUMNS))
    )
    cell_exprs = (
        F.get("cells", position).alias(name)
        for position, name in enumerate(CELL_COLUMNS)
    )
    return products_df.select(
        "bulletin_id", "page", "grid_no", "row_no", "mes", *cell_exprs
    )


def union_bulletins(batches: Iterable[DataFrame | None]) -> DataFrame:
    """Union bulletin batches, skipping unreadable ones (None)."""
    readable_batches = [batch for batch in batches if batch is not None]
    if not readable_batches:
        raise MissingDataError("none of the bulletin batches could be read")
    return union_all(readable_batches)


SOURCE = Source(
    "bulletins", "bulletin_pages", "bulletin_id", screen_pages, flatten_bulletin_tables
)
