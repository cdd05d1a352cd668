"""Numeric validation, rounding and parsing."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits this far beyond the rounding precision are treated as floating-point noise, so that a
# result that is an exact tie in decimal arithmetic is still rounded as a tie.
_NOISE_DIGITS = 9
# Above this magnitude, a double has no significant fractional digits to round.
_LARGEST_WITH_FRACTION = 1e15

_INTEGER = r"^-?\d+\z"
_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_PLAIN_DECIMAL = r"^-?\d+(\.\d+)?\z"


def is_positive(value: Column) -> Column:
    """Check that the value is finite and positive. Spark sorts NaN above infinity, so NaN is rejected too."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(F.abs(value) < math.inf, value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null when `total` is 0."""
    return F.try_divide(100 * part, total)


def round_half_up(value: Column, places: int) -> Column:
    """Round to `places` decimals, with ties rounded away from zero.

    Uses double arithmetic for speed on large tables; Spark's `round` converts through a string and a decimal.
    """
    scale = 10.0**places
    scaled = value * scale
    # The relative epsilon covers large values, where the absolute tolerance is lost to limited precision.
    adjusted = (
        scaled * (1 + sys.float_info.epsilon) + F.signum(scaled) * 10.0**-_NOISE_DIGITS
    )
    # Adding zero turns -0.0 into 0.0.
    return F.when(
        F.abs(scaled) < _LARGEST_WITH_FRACTION, F.rint(adjusted) / scale + 0.0
    ).otherwise(value)


def round_half_even(value: Column, places: int) -> Column:
    """Round to `places` decimals, with ties rounded to even (banker's rounding)."""
    return F.bround(F.round(value, places + _NOISE_DIGITS), places)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation into a finite double, or null if it is invalid.

    A plain cast would also accept `NaN`, `1d` and `0x1p3`.
    """
    return F.when(text.rlike(_NUMBER), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer in any notation (`2018`, `2018.0`, `2.018e3`) into a bigint, or null if it is invalid."""
    as_decimal = text.try_cast("decimal(38,19)")
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint")).when(
        as_decimal % 1 == 0, as_decimal.try_cast("bigint")
    )


def parse_printed_number(text: Column) -> Column:
    """Parse a number formatted as `1.234,56` or `1234.56` into a double, or null if it is invalid.

    If a comma is present, it is the decimal separator and dots are thousands separators.
    """
    trimmed = F.trim(text)
    with_decimal_point = F.replace(
        F.replace(trimmed, F.lit(".")), F.lit(","), F.lit(".")
    )
    normalized = F.when(trimmed.contains(","), with_decimal_point).otherwise(trimmed)
    # Validate the format first, because a failed cast is much more expensive than a successful one.
    return F.when(normalized.rlike(_PLAIN_DECIMAL), normalized.try_cast("double"))
