"""Mineral production, published as the first table of an HTML page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.functions.markup import (
    cell_text,
    extract_first_table,
    extract_row_cells,
    extract_table_rows,
)
from stonetrade.functions.numeric import parse_whole_number
from stonetrade.functions.shaping import explode_with_position
from stonetrade.sources.base import Source, classify_fetch_error, payload_if_valid


def screen_pages(pages: DataFrame) -> DataFrame:
    """Parse and validate each page's first table, returning its `header`, data `rows` and `problem` code, if any."""
    parsed_df = pages.withColumn(
        "table", extract_first_table(F.col("html"))
    ).withColumn("rows", extract_table_rows(F.col("table")))
    problem = (
        classify_fetch_error()
        .when(F.coalesce("table", F.lit("")) == "", "NO_TABLE")
        .when(F.array_size("rows") < 2, "NO_RECORDS")
    )
    return parsed_df.select(
        "page_id",
        problem.alias("problem"),
        F.transform(extract_row_cells(F.get("rows", 0)), cell_text).alias("header"),
        F.slice("rows", 2, F.array_size("rows")).alias("rows"),
    )


def extract_first_html_table(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per table row, with `header` and `cells` as string arrays."""
    rows_df = explode_with_position(
        pages, payload_if_valid(F.col("rows")), "record_no", "row"
    )
    return rows_df.select(
        "page_id",
        "record_no",
        "header",
        F.transform(extract_row_cells(F.col("row")), cell_text).alias("cells"),
    )


def decode_production(pages: DataFrame) -> DataFrame:
    """Decode production records from valid pages. Columns are matched by header name, in any order."""
    return extract_first_html_table(pages).select(
        "page_id",
        "record_no",
        _parse_number_by_header("ano"),
        _get_cell_by_header("substancia").alias("substancia"),
        _parse_number_by_header("producao_ton"),
        _parse_number_by_header("valor_brl"),
        _parse_number_by_header("preco_medio_ton"),
    )


def _get_cell_by_header(column_name: str) -> Column:
    return F.get("cells", F.array_position("header", column_name).cast("int") - 1)


def _parse_number_by_header(column_name: str) -> Column:
    return parse_whole_number(
        F.replace(_get_cell_by_header(column_name), F.lit(","))
    ).alias(column_name)


SOURCE = Source(
    "production", "production_pages", "page_id", screen_pages, decode_production
)
