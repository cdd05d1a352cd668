"""Strict parsing of JSON payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stonetrade.functions.shaping import let

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(body: Column, schema: str) -> Column:
    """Parse `body` using `schema`, returning null unless the entire body is well-formed JSON.

    On its own, `from_json` ignores trailing content and returns partial results for malformed
    input. To detect this, a sentinel field is appended, which the parser only reaches if the body
    is complete, valid and has no trailing content. Trailing content that parses as extra fields
    would pass that check, so the body must also form a single-element array when wrapped in brackets.
    """
    wrapped = F.concat(F.lit('{"body":'), body, F.lit(',"complete":true}'))
    parsed = F.from_json(wrapped, f"body {schema}, complete boolean", _STRICT_JSON)
    is_single_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return let(
        parsed, lambda value: F.when(value["complete"] & is_single_value, value["body"])
    )
