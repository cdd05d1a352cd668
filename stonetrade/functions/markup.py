"""Parsing of flat HTML tables with Spark's built-in regex functions.

Nested tables and cells that span rows or columns are not supported.
"""

import json
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from stonetrade.functions.shaping import let

# Matches the rest of a tag after its name. Quoted attribute values may contain `>`.
_TAG_SUFFIX = r"""(?=[\s/>])(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+>"""
_ANY_TAG = rf"</?[A-Za-z][^\s/>]*+{_TAG_SUFFIX}"
_NON_RENDERED_MARKUP = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)[\s>].*?(?:</\1\s*>|\z))"
)
_TABLE = rf"(?i)<table{_TAG_SUFFIX}(?:[^<]++|<(?!/table[\s>]))*+"
# End tags are optional for rows and cells, so the next start tag also closes the element.
_ROW = rf"(?i)<tr{_TAG_SUFFIX}((?:[^<]++|<(?!/?tr[\s/>]))*+)"
_CELL = rf"(?i)<t[dh]{_TAG_SUFFIX}((?:[^<]++|<(?!/?t[dh][\s/>]))*+)"

_ENTITY = r"^&(#?\w+);"
_NAMED_CHARACTERS = json.dumps({**name2codepoint, "apos": ord("'")})
_REPLACEMENT_CHARACTER = 0xFFFD


def extract_first_table(html: Column) -> Column:
    """Extract the HTML of a page's first table, or an empty string if there is none."""
    return F.regexp_extract(F.regexp_replace(html, _NON_RENDERED_MARKUP, ""), _TABLE, 0)


def extract_table_rows(table: Column) -> Column:
    """Extract the inner HTML of each row in a table."""
    return F.regexp_extract_all(table, F.lit(_ROW), 1)


def extract_row_cells(row: Column) -> Column:
    """Extract the inner HTML of each header or data cell in a row."""
    return F.regexp_extract_all(row, F.lit(_CELL), 1)


def cell_text(cell: Column) -> Column:
    """Return a cell's visible text with whitespace collapsed and trimmed, or null if it is empty."""
    decoded = decode_entities(F.regexp_replace(cell, _ANY_TAG, ""))
    normalized = F.trim(F.regexp_replace(decoded, r"(?U)\s+", " "))
    # Fast path: most cells are a single plain word or number and need no cleanup.
    text = F.when(cell.rlike(r"(?U)[<&\s]"), normalized).otherwise(cell)
    return let(text, lambda value: F.when(value != "", value))


def decode_entities(text: Column) -> Column:
    """Decode HTML entities such as `&amp;`, `&#225;` and `&#xE1;`, leaving unknown named entities unchanged."""
    return F.array_join(F.transform(F.split(text, "(?=&)"), _decode_leading_entity), "")


def _decode_leading_entity(piece: Column) -> Column:
    entity = F.regexp_extract(piece, _ENTITY, 1)
    digits = F.regexp_replace(entity, "^#[xX]?0*", "0")
    code_point = (
        F.when(piece.rlike(r"^&#0*\d{1,8};"), digits.try_cast("bigint"))
        .when(
            piece.rlike(r"^&#[xX]0*\p{XDigit}{1,8};"),
            F.conv(digits, 16, 10).try_cast("bigint"),
        )
        .when(piece.rlike(r"^&#(\d+|[xX]\p{XDigit}+);"), _REPLACEMENT_CHARACTER)
        .otherwise(
            F.try_element_at(
                F.from_json(F.lit(_NAMED_CHARACTERS), "map<string,bigint>"), entity
            )
        )
    )
    decoded = F.concat(
        let(code_point, _code_point_to_char), F.regexp_replace(piece, _ENTITY, "")
    )
    return F.coalesce(F.when(piece.startswith("&"), decoded), piece)


def _code_point_to_char(code_point: Column) -> Column:
    is_invalid = ~code_point.between(1, 0x10FFFF) | code_point.between(0xD800, 0xDFFF)
    valid_code_point = F.when(is_invalid, _REPLACEMENT_CHARACTER).otherwise(code_point)
    return F.decode(F.unhex(F.lpad(F.hex(valid_code_point), 8, "0")), "UTF-32")
