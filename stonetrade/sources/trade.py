"""Parse export records from the trade API: `{"data": {"list": [records]}}`. A request may have several attempts."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonetrade.functions.numeric import parse_number, parse_whole_number
from stonetrade.functions.payloads import parse_json
from stonetrade.functions.shaping import explode_with_position, let
from stonetrade.sources.base import Source, classify_fetch_error, payload_if_valid

# The tariff headings of chapter 68 that cover worked natural stone and articles made of it.
STONE_HEADINGS = ("6801", "6802", "6803", "6804", "6809", "6810")

# Fields are read as strings because the API quotes numbers inconsistently.
# The two codes are variants so that numeric codes can be normalized while string codes are left unchanged.
_RECORD = (
    "struct<year: string, month: string, countryCode: variant, countryName: string, continent: string, "
    "ncmCode: variant, ncmDesc: string, state: string, metricFOB: string, metricKG: string>"
)


@dataclass(frozen=True)
class Scope:
    """The tariff headings (or other code prefixes) and year range to load. Empty `headings` matches all codes."""

    headings: Sequence[str] = STONE_HEADINGS
    first_year: int = 2018
    last_year: int = 2025

    def holds(self, tariff_code: Column, year: Column) -> Column:
        in_headings = tariff_code.rlike(
            f"^(?:{'|'.join(map(re.escape, self.headings))})"
        )
        return in_headings & year.between(self.first_year, self.last_year)


STONE_SCOPE = Scope()


def validate_attempts(attempts: DataFrame) -> DataFrame:
    """Parse each raw attempt into `records` and set `problem` to an error code if it is invalid."""
    parsed_df = attempts.withColumn("response", _parse_response(F.col("body")))
    records = F.col("response.records")
    error_code = (
        classify_fetch_error()
        .when(F.col("response").isNull(), "BAD_JSON")
        .when(F.coalesce(F.array_size(records), F.lit(0)) == 0, "NO_RECORDS")
        .when(
            ~F.exists(
                records, lambda record: _normalize_code(record["ncmCode"]).isNotNull()
            ),
            "NO_CODES",
        )
    )
    return parsed_df.select(
        "request_id", "attempt", error_code.alias("problem"), records.alias("records")
    )


def first_usable_payload(attempts: DataFrame) -> DataFrame:
    """Return the earliest valid attempt for each request, falling back to its earliest failed attempt."""
    attempt = F.struct(
        "attempt", "problem", payload_if_valid(F.col("records")).alias("records")
    )
    sort_key = F.struct(F.col("problem").isNotNull(), "attempt")
    selected_df = (
        validate_attempts(attempts)
        .groupBy("request_id")
        .agg(F.min_by(attempt, sort_key).alias("chosen"))
    )
    return selected_df.select("request_id", "chosen.*")


def decode_trade_json(payloads: DataFrame, scope: Scope = STONE_SCOPE) -> DataFrame:
    """Explode validated payloads into typed records and filter them to `scope`.

    `record_no` is the position in the response, so identical records remain distinct rows.
    """
    records_df = explode_with_position(
        payloads, payload_if_valid(F.col("records")), "record_no", "record"
    )
    typed_df = records_df.select(
        "request_id",
        "record_no",
        "attempt",
        parse_whole_number(F.col("record.year")).alias("year"),
        parse_whole_number(F.col("record.month")).alias("month"),
        _normalize_code(F.col("record.countryCode")).alias("country_code"),
        F.col("record.countryName").alias("country_name"),
        F.col("record.continent").alias("continent"),
        _normalize_code(F.col("record.ncmCode")).alias("ncm_code"),
        F.col("record.ncmDesc").alias("ncm_desc"),
        F.col("record.state").alias("state"),
        parse_number(F.col("record.metricFOB")).alias("metric_fob"),
        parse_number(F.col("record.metricKG")).alias("metric_kg"),
    )
    return typed_df.where(scope.holds(F.col("ncm_code"), F.col("year")))


def audit_attempts(attempts: DataFrame, scope: Scope = STONE_SCOPE) -> DataFrame:
    """Report why each attempt was loaded or skipped, with record counts for the valid attempts."""
    records = payload_if_valid(F.col("records"))
    in_scope = F.filter(
        records,
        lambda record: scope.holds(
            _normalize_code(record["ncmCode"]), parse_whole_number(record["year"])
        ),
    )
    counts_df = validate_attempts(attempts).withColumns(
        {
            "records": F.array_size(records).cast("bigint"),
            "in_scope": F.array_size(in_scope).cast("bigint"),
        }
    )
    deduplicated_df = counts_df.groupBy(*counts_df.columns).agg(
        F.count("*").alias("copies")
    )
    # Rows are already deduplicated, so each window partition holds only a few attempts.
    first_valid_attempt = F.min(payload_if_valid(F.col("attempt"))).over(
        Window.partitionBy("request_id")
    )
    outcome = F.coalesce(
        "problem",
        F.when(F.col("attempt") == first_valid_attempt, "CHOSEN").otherwise("UNUSED"),
    )
    return deduplicated_df.select(
        "request_id",
        "attempt",
        "copies",
        outcome.alias("outcome"),
        "records",
        "in_scope",
    )


def _parse_response(body: Column) -> Column:
    """Parse a response body into `struct<records>`, or null if it is not a JSON object.

    The record array is parsed in a single pass. That fails if any element is not a record, in which
    case parsing falls back to one element at a time.
    """

    def parse_body(element_type: str) -> Column:
        return parse_json(body, f"struct<data: struct<list: array<{element_type}>>>")

    def wrap_records(records: Column) -> Column:
        return F.when(records.isNotNull(), F.struct(records.alias("records")))

    def parse_elements(response: Column) -> Column:
        records = F.transform(
            response["data"]["list"], lambda element: F.from_json(element, _RECORD)
        )
        return F.when(response.isNotNull(), F.struct(records.alias("records")))

    return F.coalesce(
        let(parse_body(_RECORD)["data"]["list"], wrap_records),
        let(parse_body("string"), parse_elements),
    )


def _normalize_code(value: Column) -> Column:
    """Cast a code to string, formatting JSON numbers such as 249.0 or 6.8021E7 as integers."""
    text = value.try_cast("string")
    is_decimal_number = text.contains(".") & (F.schema_of_variant(value) != "STRING")
    return F.coalesce(
        F.when(is_decimal_number, parse_whole_number(text).cast("string")), text
    )


SOURCE = Source(
    "trade", "trade_responses", "request_id", first_usable_payload, decode_trade_json
)
