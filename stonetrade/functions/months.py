"""Calendar months, as `YYYY-MM` labels and as consecutive numbers for arithmetic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS_PER_YEAR = 12
MONTH_PARTITION = "month_no"


def year_month(year: Column, month: Column) -> Column:
    """Format a year and month as `YYYY-MM`, or return null if either is null."""
    separator = F.when(month.between(0, 9), "-0").otherwise("-")
    return F.concat(year.cast("string"), separator, month.cast("string"))


def is_calendar_month(year: Column, month: Column) -> Column:
    """Check that the year is non-null and the month is between 1 and 12."""
    return year.isNotNull() & month.between(1, MONTHS_PER_YEAR)


def month_number(year: Column, month: Column) -> Column:
    """Return the number of months since January of year 0, or null for an invalid calendar month."""
    return F.when(
        is_calendar_month(year, month),
        year.cast("bigint") * MONTHS_PER_YEAR + month - 1,
    )


def with_month_partition(df: DataFrame) -> DataFrame:
    """Add the `month_number` as the partition column used by merge target tables."""
    return df.withColumn(MONTH_PARTITION, month_number(F.col("year"), F.col("month")))


def month_label(month_no: Column) -> Column:
    """Format a `month_number` as `YYYY-MM`."""
    return year_month(
        F.floor(month_no / MONTHS_PER_YEAR), F.pmod(month_no, MONTHS_PER_YEAR) + 1
    )


def label_year(label: Column) -> Column:
    """Extract the leading four-digit year from a label, or null if there is none."""
    return F.regexp_extract(label, r"^\d{4}", 0).try_cast("int")


def parse_month(label: Column) -> Column:
    """Parse a `YYYY-MM` label into a `month_number`, or null if it is invalid."""
    month = F.regexp_extract(label, r"^\d{4}-(\d{2})\z", 1).try_cast("int")
    return month_number(F.substring(label, 1, 4).try_cast("int"), month)


def explode_trailing_windows(month_no: Column, window_size: int) -> Column:
    """Emit the end month of each trailing window of `window_size` months that contains `month_no`, one per row."""
    return F.explode(F.sequence(month_no, month_no + (window_size - 1)))
