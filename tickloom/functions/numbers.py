"""Numeric parsing for untrusted strings, and arithmetic that returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, rint, try_divide, when

PRICE_DECIMALS = 6
PERCENT_DECIMALS = 4

# Spark's cast also accepts padded strings, "NaN", "1d" and hexadecimal, which are not valid prices.
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Fast path: nearly all numbers match this format, which cannot overflow a double.
_PLAIN_DECIMAL_PATTERN = r"\A-?\d{1,300}+(?:\.\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def is_valid_price(price: Column) -> Column:
    """Check that a price is finite and positive. NaN fails, as Spark orders it above infinity."""
    return (price > 0) & (price < math.inf)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), number).when(
        text.rlike(_DECIMAL_PATTERN), finite_or_null(number)
    )


def parse_whole_number(text: Column) -> Column:
    """Parse `text` as a 64-bit integer, or null if invalid. `7`, `7.0` and `0.7e1` all yield 7."""
    number = parse_number(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long")).when(
        number == rint(number), number.try_cast("long")
    )


def percent_of(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return try_divide(100 * part, total)


def percent_change(new: Column, old: Column) -> Column:
    """Return the percentage change from `old` to `new`, or null if `old` is zero."""
    return percent_of(new - old, old)


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division; `/` would cast to double."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)
