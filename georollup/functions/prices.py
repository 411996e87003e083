"""Convert prices of any type to doubles, preserving their original decimal value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    nullif,
    printf,
    transform,
    when,
)
from pyspark.sql.types import DataType, FloatType, StringType

#: Sentinel value that upstream systems use for an unknown price.
PLACEHOLDER_PRICE = -1.0
#: Prices that differ by at most this amount are treated as unchanged.
PRICE_TOLERANCE = 1e-6

# Digits with an optional sign, decimal point, exponent and surrounding spaces.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_FLOAT_DIGITS = 9


def nullify_placeholder(price: Column | str) -> Column:
    return nullif(price, lit(PLACEHOLDER_PRICE))


def prices_match(left_col: str, right_col: str, tolerance: float) -> Column:
    """Return whether two prices are both null or within ``tolerance``. Never returns null."""
    left, right = col(left_col), col(right_col)
    return coalesce(F.abs(left - right) <= tolerance, left.eqNullSafe(right))


def text_to_price(text: Column) -> Column:
    """Parse a string as a double, or return null if it is not a plain, finite decimal number."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & _is_finite(number), number)


def float_to_price(value: Column) -> Column:
    """Convert a 32-bit float to a double via its shortest round-trip decimal, so 0.1 stays 0.1.

    The JVM prints that decimal in the range where it does not use scientific notation. Outside
    that range, older versions print extra digits, so each precision is tried in turn.
    """
    formats = lit([f"%.{precision}e" for precision in range(_FLOAT_DIGITS)])
    candidates = transform(formats, lambda fmt: printf(fmt, value.cast("double")))
    shortest = get(
        F.filter(candidates, lambda text: text.try_cast("float") == value), 0
    )
    is_plain = F.abs(value).between(1e-3, 1e7)
    return (
        when(is_plain, value.cast("string"))
        .when(_is_finite(value), shortest)
        .cast("double")
    )


def to_price(value: Column, data_type: DataType) -> Column:
    """Convert a numeric or string price column to a double."""
    if isinstance(data_type, StringType):
        return text_to_price(value)
    if isinstance(data_type, FloatType):
        return float_to_price(value)
    return value.cast("double")


def quote_price_source() -> Column:
    """Return a label for the quote's price source: the first non-null of its three columns."""
    return (
        when(col("price_text").isNotNull(), "text")
        .when(col("price_decimal").isNotNull(), "decimal")
        .when(col("price_float").isNotNull(), "float")
        .otherwise("none")
    )


def quote_price() -> Column:
    """Return a quote's price. Unparseable text gives null, with no fallback to other columns."""
    text = col("price_text")
    number = coalesce(
        col("price_decimal").cast("double"), float_to_price(col("price_float"))
    )
    return when(text.isNotNull(), text_to_price(text)).otherwise(number)


def _is_finite(number: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(number) < float("inf")
