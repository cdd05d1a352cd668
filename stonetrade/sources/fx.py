"""Daily USD/BRL quotes: a JSON array of objects, each with two fields, a date and a rate."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.functions.numeric import parse_number
from stonetrade.functions.payloads import parse_json
from stonetrade.functions.shaping import explode_with_position
from stonetrade.sources.base import Source, classify_fetch_error, payload_if_valid

DEFAULT_START_DATE = date(2018, 1, 1)


def screen_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate each response, returning its `quotes` and its `problem` code, if any.

    Field names vary, so fields are read by position. A single element with an unexpected shape or
    an invalid date makes the positions unreliable, so the whole response is rejected.
    """
    elements = parse_json(F.col("body"), "array<map<string,string>>")
    parsed_df = responses.withColumn("quotes", F.transform(elements, _parse_quote))
    problem = (
        classify_fetch_error()
        .when(F.col("quotes").isNull(), "BAD_JSON")
        .when(F.array_size("quotes") == 0, "NO_RECORDS")
        .when(
            ~F.forall("quotes", lambda quote: quote["fields"].eqNullSafe(2)),
            "BAD_SHAPE",
        )
        .when(F.exists("quotes", lambda quote: quote["day"].isNull()), "BAD_DATE")
    )
    return parsed_df.select("response_id", problem.alias("problem"), "quotes")


def decode_fx_json(
    payloads: DataFrame, first_day: date = DEFAULT_START_DATE
) -> DataFrame:
    """Explode valid responses into quotes dated on or after `first_day`. Unparseable rates are kept as null."""
    quotes_df = explode_with_position(
        payloads, payload_if_valid(F.col("quotes")), "record_no", "quote"
    )
    return quotes_df.where(F.col("quote.day") >= first_day).select(
        "response_id",
        "record_no",
        F.col("quote.day").alias("data"),
        parse_number(F.col("quote.rate")).alias("usd_brl"),
    )


def _parse_quote(element: Column) -> Column:
    values = F.map_values(element)
    date_str = F.get(values, 0)
    quote_date = F.when(
        date_str.rlike(r"^\d\d?/\d\d?/(?!0000)\d{4}\z"),
        F.try_to_date(date_str, "d/M/yyyy"),
    )
    return F.struct(
        F.array_size(values).alias("fields"),
        quote_date.alias("day"),
        F.get(values, 1).alias("rate"),
    )


SOURCE = Source("fx", "fx_responses", "response_id", screen_responses, decode_fx_json)
