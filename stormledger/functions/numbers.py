"""Deterministic arithmetic, independent of row order and of a double's string representation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_CHARS_PATTERN = r"\A[0123456789.eE+-]++\z"
_FULL_PRECISION_FORMAT = "0.0" + "#" * 339
_SPLITTER = 2.0**27 + 1


def round_half_even(value: Column, digits: int) -> Column:
    """Round the exact binary value of a double half-to-even, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the decimal representation, so they treat 2.675 (stored as
    2.67499...) as a tie. Scaling can also introduce a false tie; the product's rounding error, recovered
    exactly with Dekker's splitting, determines which way to round. ``value`` is referenced several
    times, so pass a column rather than a complex expression.
    """
    scale = 10.0**digits
    scaled = value * scale
    nearest = F.rint(scaled)
    split_product = value * _SPLITTER
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    is_tie = F.abs(scaled - nearest) == 0.5
    return (
        F.when(is_tie, F.rint(scaled + F.signum(error) * 0.25)).otherwise(nearest)
        / scale
    )


def sum_millionths(col_name: str) -> Column:
    """Sum a column's values rounded to six decimals, as fixed-point millionths. Return 0 if there are no values.

    Integer sums are exact, so the total is independent of partitioning, and they are much cheaper than decimal
    arithmetic. Keep totals in millionths and divide only once, or equal averages can differ in their last digit.
    """
    integer_sum = f"sum(rint(`{col_name}`))"
    fractional_sum = f"sum(floor(`{col_name}` * 1e6 - rint(`{col_name}`) * 1e6 + 0.5))"
    return F.expr(f"coalesce({integer_sum} * 1e6 + {fractional_sum}, 0)")


def total(value: Column) -> Column:
    """Sum integer values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def finite_or_null(value: Column) -> Column:
    """Replace infinity and NaN with null. Taking a finite value modulo infinity leaves it unchanged."""
    return F.nanvl(value % math.inf, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a string as a finite decimal number, or return null. A plain cast would accept '1d' or 'NaN'."""
    return finite_or_null(
        F.when(text.rlike(_DECIMAL_CHARS_PATTERN), text).try_cast("double")
    )


def format_plain_decimal(value: Column) -> Column:
    """Format a value as the shortest round-trip string with at least one decimal place and no exponent."""
    return F.call_function("format_number", value, F.lit(_FULL_PRECISION_FORMAT))
