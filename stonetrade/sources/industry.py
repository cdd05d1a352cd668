"""Annual industry statistics: a JSON array of objects, the first of which is a header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonetrade.functions.numeric import parse_whole_number
from stonetrade.functions.payloads import parse_json
from stonetrade.functions.shaping import explode_with_position
from stonetrade.sources.base import Source, classify_fetch_error, payload_if_valid

# Year, tonnes produced, direct jobs, and production value in BRL.
FIELDS = ("ano", "producao_ton", "empregos_diretos", "valor_producao_brl")


def screen_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate each response, returning its `header` keys, data `records` and `problem` code, if any."""
    parsed_df = responses.withColumn(
        "elements", parse_json(F.col("body"), "array<map<string,string>>")
    )
    problem = (
        classify_fetch_error()
        .when(F.col("elements").isNull(), "BAD_JSON")
        .when(F.exists("elements", F.isnull), "BAD_SHAPE")
        .when(F.array_size("elements") < 2, "NO_RECORDS")
    )
    return parsed_df.select(
        "response_id",
        problem.alias("problem"),
        F.map_keys(F.get("elements", 0)).alias("header"),
        F.slice("elements", 2, F.array_size("elements")).alias("records"),
    )


def decode_header_first_json(
    payloads: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Explode valid responses into records and parse `fields` as integers. Fields missing from the header are null."""

    def parse_field(name: str) -> Column:
        return F.when(
            F.array_contains("header", name), parse_whole_number(F.col("record")[name])
        ).alias(name)

    records_df = explode_with_position(
        payloads, payload_if_valid(F.col("records")), "record_no", "record"
    )
    return records_df.select("response_id", "record_no", *map(parse_field, fields))


SOURCE = Source(
    "industry",
    "industry_responses",
    "response_id",
    screen_responses,
    decode_header_first_json,
)
