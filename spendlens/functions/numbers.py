"""Exact arithmetic for money and rates, so that results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY = "decimal(18,2)"

_MAX_DIGITS = 4


def to_cents(amount: str) -> Column:
    """Round an amount to two decimal places, half away from zero. Return null on NaN or overflow."""
    return expr(f"try_cast({amount} AS {MONEY})")


def nan_to_null(number: str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return expr(f"nanvl({number}, NULL)")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles without rounding, returning null on division by zero."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def rounded_ratio(numerator: str, denominator: str, digits: int) -> Column:
    """Divide counts or amounts with exact rounding, half away from zero. Return null on division by zero.

    Decimal division rounds implicitly, and double rounding can push a value just below the midpoint over it.
    Subtracting the remainder first makes the division exact, truncating the quotient to ``digits + 1`` places.
    """
    if not 0 <= digits <= _MAX_DIGITS:
        raise ValueError(f"digits must lie between 0 and {_MAX_DIGITS}, not {digits}")
    dividend = f"CAST({numerator} AS decimal(30,2))"
    divisor = f"CAST({denominator} AS decimal(30,2))"
    step = f"0.{'0' * digits}1"
    truncated = f"({dividend} - {dividend} % ({divisor} * {step})) / {divisor}"
    return expr(
        f"CASE WHEN {divisor} != 0 THEN double(round({truncated}, {digits})) END"
    )
