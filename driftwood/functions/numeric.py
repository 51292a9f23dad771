"""Number parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftwood.functions.text import strip_space

# A plain decimal number: sign, digits with an optional fraction, optional
# exponent. NaN, infinities and other words are not numbers.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_decimal_number(c: Column) -> Column:
    """Text to double, surrounding spaces ignored; NULL for anything else, also if too large for a double."""
    stripped = strip_space(c)
    number = stripped.try_cast("double")
    return F.when(stripped.rlike(DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Decimal rounding half away from zero (Spark's ``round`` on decimals)."""
    return F.round(c, scale)
