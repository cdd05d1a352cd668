"""Definitions, readers and validation helpers shared by all sources."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stonetrade.schemas import BRONZE_TABLES, TABLE_SCHEMAS
from stonetrade.storage.files import Location

MIN_HTTP_ERROR_STATUS = 400

# Reasons for rejecting an input, keyed by `problem` code.
PROBLEM_DESCRIPTIONS = {
    "NO_RESPONSE": "the fetch timed out",
    "HTTP_ERROR": "the server answered with an error status",
    "BAD_JSON": "the body is not well-formed JSON of the expected kind",
    "BAD_SHAPE": "an element does not have the expected fields",
    "BAD_DATE": "an element has no real date",
    "NO_RECORDS": "there are no records",
    "NO_CODES": "no record has a tariff code",
    "NO_TABLE": "the page has no table",
    "UNREADABLE": "the page's tables could not be extracted",
}


@dataclass(frozen=True)
class Source:
    """Defines how a source's landed responses are decoded into bronze rows.

    `screen` parses and validates each input, setting `problem` to a code from `PROBLEM_DESCRIPTIONS`,
    or null if it is valid. `flatten` explodes valid inputs into one row per record. Invalid inputs
    are reported and never replaced with fallback data.
    """

    name: str
    landed_table: str
    input_id: str
    screen: Callable[[DataFrame], DataFrame]
    flatten: Callable[[DataFrame], DataFrame]

    def decode(self, landed_df: DataFrame) -> DataFrame:
        """Return the records from all valid inputs."""
        return self.flatten(self.screen(landed_df))


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data directory: either a Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_markets(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained list of target markets from Parquet or a CSV file with a header."""
    reader = spark.read.schema(TABLE_SCHEMAS["target_markets"])
    if path.lower().endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)


def read_bronze_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the bronze tables that exist in the data directory, keyed by source."""
    return {
        source: read_table(spark, data_dir, name)
        for source, name in BRONZE_TABLES.items()
        if Location(spark, table_path(data_dir, name)).exists()
    }


def classify_fetch_error() -> Column:
    """Return the `problem` code for a failed fetch, or null. Decoders chain `when` calls to add their own checks."""
    status = F.col("http_status")
    return F.when(status.isNull(), "NO_RESPONSE").when(
        status >= MIN_HTTP_ERROR_STATUS, "HTTP_ERROR"
    )


def payload_if_valid(payload: Column) -> Column:
    """Return `payload` if the input passed validation, otherwise null."""
    return F.when(F.col("problem").isNull(), payload)


def add_lineage_columns(
    df: DataFrame, source: str, batch_id: str, ingested_at: datetime
) -> DataFrame:
    """Add columns for the source name, batch ID and ingestion timestamp (wall-clock time, no time zone)."""
    ingested_at_ntz = F.lit(ingested_at.replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    return df.withColumns(
        {
            "source": F.lit(source),
            "ingested_at": ingested_at_ntz,
            "batch_id": F.lit(batch_id),
        }
    )
